"""DuckDB SQL that reproduces the final results of :mod:`caskline.queries.streams`."""

from caskline.queries.shared_sql import rounded_sum_sql
from caskline.schema import KEY

STREAM_ANNUAL_REVENUE = f"""
SELECT store_name, city, year(date)::INT AS yearly, count(*) AS line_count, {rounded_sum_sql("sale_dollars")} AS sales
FROM (FROM liquor_landing QUALIFY {KEY} IS NULL OR loaded_at = min(loaded_at) OVER (PARTITION BY {KEY}))
GROUP BY ALL
"""

STREAM_STORE_DELTAS = f"""
SELECT year(date)::INT AS sale_year, store_name, sum(sign)::BIGINT AS net_rows,
       coalesce({rounded_sum_sql("sign * sale_dollars")}, 0) AS net_sales,
       coalesce(sum(sign * bottles_sold), 0)::BIGINT AS net_bottles
FROM (SELECT *, IF(change_action = 'INSERT', 1, -1) AS sign FROM landing_changes)
WHERE date IS NOT NULL
GROUP BY ALL
"""

STREAM_LOAD_HEALTH = """
SELECT last_load_time::DATE AS load_day,
       count(*) FILTER (status = 'Loaded') AS loaded,
       count(*) FILTER (status = 'Partially loaded') AS partially_loaded,
       count(*) FILTER (status = 'Load failed') AS failed,
       count(*) - loaded - partially_loaded - failed AS other_status,
       coalesce(sum(rows_parsed) FILTER (rows_loaded IS NOT NULL), 0)::BIGINT AS total_parsed,
       coalesce(sum(rows_loaded) FILTER (rows_parsed IS NOT NULL), 0)::BIGINT AS total_loaded,
       (total_parsed - total_loaded) / nullif(total_parsed, 0) AS reject_rate
FROM copy_history
WHERE last_load_time IS NOT NULL
GROUP BY load_day
"""

STREAM_FAILURE_BURSTS = """
WITH failed AS (
    SELECT file_name, last_load_time AS failed_at,
           coalesce(failed_at > lag(failed_at) OVER (ORDER BY failed_at) + INTERVAL 30 MINUTE, true) AS starts
    FROM copy_history
    WHERE status = 'Load failed' AND last_load_time IS NOT NULL
)
SELECT min(failed_at) AS burst_start, max(failed_at) AS burst_end, count(*) AS failures,
       count(DISTINCT file_name) AS files
FROM (SELECT *, sum(starts::INT) OVER (ORDER BY failed_at) AS burst FROM failed)
GROUP BY burst
HAVING count(*) > 1
"""
