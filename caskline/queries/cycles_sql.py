"""DuckDB reference SQL for the queries in :mod:`caskline.queries.cycles`."""

from caskline.queries.shared_sql import (
    AS_OF_SQL,
    VALID_ENTRIES,
    VALID_LINES,
    LAST_DAY_LOADS,
    MERGED_TARGET,
    NET_CHANGES,
    NEXT_RUN_ID,
    SALE_COLUMNS_SQL,
    UNMERGED_ROWS,
    annual_revenue_sql,
)
from caskline.schema import KEY

ELT_INITIAL_LOAD = annual_revenue_sql(VALID_LINES)

ELT_INCREMENTAL_RUN = f"""
WITH landing AS (
    SELECT {SALE_COLUMNS_SQL} FROM liquor_landing
    UNION ALL
    SELECT {SALE_COLUMNS_SQL} FROM {VALID_LINES} ANTI JOIN copy_history USING (file_name)
), merged AS (
    SELECT {SALE_COLUMNS_SQL} FROM liquor_target UNION ALL SELECT * FROM landing ANTI JOIN liquor_target USING ({KEY})
)
{annual_revenue_sql("merged")}
"""

ELT_CYCLE = f"""
SELECT {NEXT_RUN_ID} AS run_id,
       {AS_OF_SQL} AS run_time,
       (SELECT count(*) FROM {UNMERGED_ROWS}) AS rows_inserted,
       (SELECT count(*) FROM {MERGED_TARGET}) AS target_rows,
       (SELECT count(*) FROM ({annual_revenue_sql(MERGED_TARGET)})) AS revenue_rows,
       (SELECT sum(sale_dollars) FROM {MERGED_TARGET}) AS total_sales,
       (SELECT count(*) FROM {NET_CHANGES}) AS changes_archived,
       (SELECT count(*) FROM liquor_archive) + (SELECT count(*) FROM {NET_CHANGES}) AS archive_rows,
       count(*) FILTER (status = 'Loaded') AS files_loaded,
       count(*) FILTER (status = 'Partially loaded') AS files_partially_loaded,
       count(*) FILTER (status = 'Load failed') AS files_failed
FROM {LAST_DAY_LOADS}
"""

CYCLE_RESTART = f"""
SELECT run_id, rows_inserted, target_rows,
       (SELECT count(*) FROM {MERGED_TARGET} WHERE {KEY} IS NULL) AS null_key_rows,
       total_sales, archive_rows, 0::BIGINT AS pending_changes, 1::BIGINT AS outbox_rows,
       (SELECT count(*) + 1 FROM cycle_runs) AS log_rows
FROM ({ELT_CYCLE})
"""

TRIGGERED_CYCLE = f"""
WITH ticked AS (
    SELECT row_id,
           time_bucket(INTERVAL 3 MINUTE, changed_at - INTERVAL 1 MICROSECOND) + INTERVAL 3 MINUTE AS tick
    FROM landing_changes
), cycles AS (
    SELECT tick, count(*) AS changes_archived
    FROM (SELECT tick FROM ticked GROUP BY tick, row_id HAVING count(*) = 1)
    GROUP BY tick
), restored AS (
    SELECT tick, row_id, {KEY} FROM cycles, liquor_landing
    UNION ALL
    SELECT tick, row_id, {KEY} FROM cycles JOIN landing_changes ON change_action = 'DELETE' AND changed_at > tick
), offered AS (
    SELECT tick, {KEY}
    FROM restored ANTI JOIN liquor_target USING ({KEY})
    WHERE NOT EXISTS (
        FROM landing_changes later
        WHERE later.row_id = restored.row_id AND change_action = 'INSERT' AND changed_at > tick
    )
), inserted AS (
    SELECT tick, 1 AS one FROM offered QUALIFY {KEY} IS NULL OR tick = min(tick) OVER (PARTITION BY {KEY})
)
SELECT tick AS run_time, count(one) AS rows_inserted, changes_archived,
       ((SELECT count(*) FROM liquor_target) + sum(count(one)) OVER (ORDER BY tick))::BIGINT AS target_rows
FROM cycles LEFT JOIN inserted USING (tick)
GROUP BY tick, changes_archived
"""

SUSPEND_RESUME = f"""
WITH loaded AS (
    SELECT {KEY}, IF(modified_at < {AS_OF_SQL} - INTERVAL 12 HOUR, 1, 2) AS session_no
    FROM {VALID_LINES} JOIN staged_files USING (file_name)
), events AS (
    SELECT unnest([1, 2, 3]) AS session_no, 'start' AS event
    UNION ALL
    SELECT IF(modified_at < {AS_OF_SQL} - INTERVAL 12 HOUR, 1, 2), 'read'
    FROM staged_files SEMI JOIN staged_lines USING (file_name)
    UNION ALL
    SELECT session_no, 'load' FROM loaded
    UNION ALL
    SELECT 1, 'insert' FROM loaded WHERE session_no = 1
    UNION ALL
    SELECT 2, 'insert' FROM loaded ANTI JOIN (FROM loaded WHERE session_no = 1) USING ({KEY})
    WHERE EXISTS (FROM loaded second WHERE second.session_no = 2)
), sessions AS (
    SELECT session_no, count(*) FILTER (event = 'read') AS files_read,
           count(*) FILTER (event = 'load') AS rows_loaded, count(*) FILTER (event = 'insert') AS rows_inserted
    FROM events
    GROUP BY session_no
)
SELECT *, (sum(rows_loaded) OVER so_far)::BIGINT AS landing_rows,
       (sum(rows_inserted) OVER so_far)::BIGINT AS target_rows,
       (sum(rows_loaded) OVER so_far)::BIGINT AS archive_rows
FROM sessions
WINDOW so_far AS (ORDER BY session_no)
"""

FAN_OUT_SINKS = f"""
SELECT 'target' AS sink, count(*) AS row_count, sum(sale_dollars) AS total_dollars FROM {MERGED_TARGET}
UNION ALL
SELECT 'revenue', count(*), sum(sales) FROM ({annual_revenue_sql(MERGED_TARGET)})
UNION ALL
SELECT 'archive', count(*), sum(sale_dollars)
FROM (SELECT sale_dollars FROM liquor_archive UNION ALL SELECT sale_dollars FROM {NET_CHANGES})
"""

RUN_LOG = f"""
SELECT * FROM cycle_runs
UNION ALL
SELECT {NEXT_RUN_ID} + run - 1, {AS_OF_SQL} + to_minutes(run),
       IF(run = 1, (SELECT count(*) FROM {UNMERGED_ROWS}),
                   (SELECT count(*) FROM liquor_landing WHERE {KEY} IS NULL))
FROM range(1, 4) runs(run)
"""

CYCLE_AFTER_EDITS = f"""
WITH marked AS (
    SELECT {KEY}, row_id IN (SELECT row_id FROM landing_changes) AS is_pending FROM liquor_landing
    UNION ALL
    SELECT {KEY}, true FROM {VALID_ENTRIES}
), kept AS (
    SELECT {KEY} FROM liquor_target ANTI JOIN delete_requests USING ({KEY})
)
SELECT {NEXT_RUN_ID} AS run_id, {AS_OF_SQL} AS run_time, count(*) AS rows_inserted,
       ((SELECT count(*) FROM {NET_CHANGES}) + (SELECT count(*) FROM {VALID_ENTRIES}) + (
           SELECT coalesce(sum(IF(is_pending, -1, 1)), 0) FROM marked SEMI JOIN delete_requests USING ({KEY})
       ))::BIGINT AS changes_archived,
       (SELECT count(*) FROM kept) + count(*) AS target_rows
FROM marked ANTI JOIN delete_requests USING ({KEY}) ANTI JOIN kept USING ({KEY})
HAVING changes_archived > 0
"""

SCHEDULED_TASKS = f"""
WITH ticks AS (
    SELECT unnest(generate_series({AS_OF_SQL} - INTERVAL 6 MINUTE, {AS_OF_SQL}, INTERVAL 1 MINUTE)) AS tick
), ticked AS (
    SELECT row_id, (SELECT min(tick) FROM ticks WHERE tick >= changed_at) AS tick FROM landing_changes
), net AS (
    SELECT tick FROM ticked GROUP BY tick, row_id HAVING count(*) = 1
), runs AS (
    SELECT *, {NEXT_RUN_ID} - 1 + row_number() OVER (ORDER BY tick, task) AS run_id
    FROM (
        SELECT tick, 'graph' AS task FROM ticks
        UNION ALL
        SELECT tick, 'cycle' FROM ticks SEMI JOIN net USING (tick) WHERE minute(tick) % 3 = 0
    )
), restored AS (
    SELECT run_id, tick, row_id, {KEY}, sale_dollars FROM runs, liquor_landing
    UNION ALL
    SELECT run_id, tick, row_id, {KEY}, sale_dollars
    FROM runs JOIN landing_changes ON change_action = 'DELETE' AND changed_at > tick
), inserted AS (
    SELECT run_id, sale_dollars
    FROM restored ANTI JOIN liquor_target USING ({KEY})
    WHERE NOT EXISTS (
        FROM landing_changes later
        WHERE later.row_id = restored.row_id AND change_action = 'INSERT' AND changed_at > tick
    )
    QUALIFY {KEY} IS NULL OR run_id = min(run_id) OVER (PARTITION BY {KEY})
), stored AS (
    FROM inserted UNION ALL SELECT {NEXT_RUN_ID}, sale_dollars FROM liquor_target
)
SELECT run_id, tick AS run_time, task,
       (SELECT count(*) FROM inserted WHERE inserted.run_id = runs.run_id) AS rows_inserted,
       (SELECT count(*) FROM stored WHERE stored.run_id <= runs.run_id) AS target_rows,
       (SELECT count(*) FROM liquor_archive) + (SELECT count(*) FROM net WHERE net.tick <= runs.tick) AS archive_rows,
       count(*) FILTER (task = 'cycle') OVER (ORDER BY run_id) AS outbox_rows,
       (SELECT sum(sale_dollars) FROM stored WHERE stored.run_id <= runs.run_id) AS total_sales
FROM runs
"""
