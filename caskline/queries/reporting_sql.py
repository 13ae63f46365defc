"""DuckDB SQL equivalents of the queries in :mod:`caskline.queries.reporting`."""

from caskline.queries.shared_sql import (
    AS_OF_SQL,
    LAST_DAY_LOADS,
    UNMERGED_ROWS,
    rounded_sum_sql,
)

_TIME_AS_TEXT = "strftime(last_load_time, '%d-%m-%Y %H:%M:%S') AS last_load_time"

FILES_LOADED = f"SELECT file_name, {_TIME_AS_TEXT}, status FROM {LAST_DAY_LOADS} WHERE status = 'Loaded'"

FILES_PARTIALLY_LOADED = f"""
SELECT file_name, {_TIME_AS_TEXT}, status, first_error_message FROM {LAST_DAY_LOADS} WHERE status = 'Partially loaded'
"""

FILES_FAILED = f"""
SELECT file_name, {_TIME_AS_TEXT}, status, first_error_message FROM {LAST_DAY_LOADS} WHERE status = 'Load failed'
"""

STATUS_DIGEST = f"""
SELECT 1 AS section, count(*) AS rows_inserted FROM {UNMERGED_ROWS}
UNION ALL BY NAME SELECT 2 AS section, * FROM ({FILES_LOADED})
UNION ALL BY NAME SELECT 3 AS section, * FROM ({FILES_PARTIALLY_LOADED})
UNION ALL BY NAME SELECT 4 AS section, * FROM ({FILES_FAILED})
"""

MERGE_COUNT_MESSAGE = f"""
SELECT count(*) AS rows_inserted, 'no. of rows inserted are ' || count(*) AS plain_body,
       concat_ws(chr(10), '| rows_inserted |', '| ---: |', '| ' || count(*) || ' |') AS markdown_body
FROM {UNMERGED_ROWS}
"""

FILE_MERGE_MESSAGES = f"""
SELECT file_name, 'no. of rows inserted are ' || count(*) AS message FROM {UNMERGED_ROWS} GROUP BY file_name
"""

LOAD_TIMES = f"SELECT file_name, status, {_TIME_AS_TEXT} FROM copy_history"

REPORT_SPANS = """
SELECT file_name, last_load_time, last_load_time + INTERVAL 1 DAY AS reported_until FROM copy_history
"""

LOAD_AGES = f"""
SELECT file_name, max(last_load_time) AS last_load_time, {AS_OF_SQL} AS as_of,
       date_sub('second', max(last_load_time), {AS_OF_SQL}) AS age_seconds
FROM copy_history
GROUP BY file_name
"""

UNRESOLVED_FILES = """
WITH attempts AS (
    SELECT DISTINCT file_name, status, last_load_time,
           list_position(['Loaded', 'Partially loaded', 'Load failed'], status) AS severity
    FROM copy_history
    WHERE last_load_time IS NOT NULL AND severity IS NOT NULL
)
SELECT file_name, status, last_load_time, count(*) OVER (PARTITION BY file_name) AS attempts,
       min(last_load_time) OVER (PARTITION BY file_name) AS first_attempt
FROM attempts
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY last_load_time DESC, severity) = 1 AND severity > 1
"""

LOAD_ERROR_CAUSES = """
SELECT status,
       trim(regexp_replace(string_split(first_error_message, '''')[1], '[0-9]+', '#', 'g'), ' ') AS cause,
       count(*) AS loads, count(DISTINCT file_name) AS files, max(last_load_time) AS last_seen
FROM copy_history
WHERE status IN ('Partially loaded', 'Load failed')
GROUP BY ALL
"""

LOAD_RECONCILE = """
SELECT file_name, bool_or(landed = 0) AS in_history, coalesce(sum(rows_loaded), 0)::BIGINT AS reported_rows,
       sum(landed)::BIGINT AS landed_rows
FROM (
    SELECT file_name, rows_loaded, 0 AS landed FROM (SELECT DISTINCT * FROM copy_history)
    UNION ALL
    SELECT file_name, 0, 1 FROM liquor_landing WHERE file_name IS NOT NULL
)
GROUP BY file_name
HAVING reported_rows <> landed_rows
"""

LOAD_TO_CYCLE_WAIT = """
SELECT loaded_at::DATE AS load_day, count(*) AS landed_rows, count(*) - count(run_time) AS waiting_rows,
       avg(date_sub('second', loaded_at, run_time)) AS mean_wait_seconds,
       max(date_sub('second', loaded_at, run_time)) AS max_wait_seconds
FROM liquor_landing ASOF LEFT JOIN (SELECT DISTINCT run_time FROM cycle_runs) ON loaded_at <= run_time
GROUP BY ALL
"""

LATE_ARRIVALS = f"""
SELECT year(date)::INT AS yearly,
       CASE WHEN delay > 365 THEN 'over 365' WHEN delay > 30 THEN '31-365' WHEN delay > 7 THEN '8-30'
            WHEN delay >= 0 THEN '0-7' WHEN delay < 0 THEN 'future' ELSE 'unknown' END AS delay_band,
       count(*) AS line_count, {rounded_sum_sql("sale_dollars")} AS sales, max(delay)::INT AS max_delay_days
FROM (SELECT *, loaded_at::DATE - date AS delay FROM liquor_landing)
GROUP BY ALL
"""
