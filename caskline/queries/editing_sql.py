"""DuckDB reference SQL for the queries in :mod:`caskline.queries.editing`."""

from caskline.queries.shared_sql import (
    AS_OF_SQL,
    VALID_ENTRIES,
    ROW_NUMBER_LATEST_FIRST,
    MERGED_TARGET,
    NET_CHANGES,
    PARSED_ENTRIES,
    SALE_COLUMNS_SQL,
    UNMERGED_ROWS,
    rounded_sum_sql,
)
from caskline.schema import KEY

MERGE_INSERT_ONLY = f"SELECT {SALE_COLUMNS_SQL} FROM {UNMERGED_ROWS}"

MERGE_INSERT_AUDITED = f"SELECT * FROM {MERGED_TARGET}"

MERGE_ROW_COUNT = f"SELECT count(*) AS rows_inserted FROM {UNMERGED_ROWS}"

MERGE_UPSERT = f"""
SELECT stored.* REPLACE (
    IF(latest.row_id IS NULL, stored.store_name, latest.store_name) AS store_name,
    IF(latest.row_id IS NULL, stored.updated_time, {AS_OF_SQL}) AS updated_time
)
FROM liquor_target stored
LEFT JOIN (FROM liquor_landing QUALIFY {ROW_NUMBER_LATEST_FIRST} = 1) latest ON stored.{KEY} = latest.{KEY}
UNION ALL
SELECT {SALE_COLUMNS_SQL}, {AS_OF_SQL}, {AS_OF_SQL} FROM {UNMERGED_ROWS}
"""

UPSERT_CONFLICTS = f"""
SELECT {KEY}, count(*) AS landing_rows, target_rows, count(DISTINCT [store_name]) AS store_names
FROM liquor_landing JOIN (SELECT {KEY}, count(*) AS target_rows FROM liquor_target GROUP BY ALL) USING ({KEY})
GROUP BY ALL
HAVING count(*) > 1
"""

INVOICE_LOOKUP = f"SELECT * FROM liquor_target SEMI JOIN delete_requests USING ({KEY})"

DELETE_BY_KEY = f"""
SELECT 'landing' AS table_name, {SALE_COLUMNS_SQL} FROM liquor_landing ANTI JOIN delete_requests USING ({KEY})
UNION ALL
SELECT 'target', {SALE_COLUMNS_SQL} FROM liquor_target ANTI JOIN delete_requests USING ({KEY})
"""

INSERT_VALUES = f"SELECT * FROM {VALID_ENTRIES}"

CONVERTED_ENTRIES = f"""
SELECT entry_id, {SALE_COLUMNS_SQL},
       IF(len(fields) <> 24, len(fields) || ' values for 24 columns',
          'column ' || faults[1][1] || ' cannot take ''' || faults[1][2] || '''') AS error
FROM {PARSED_ENTRIES}
"""

CHANGE_FEED = f"SELECT row_id, change_action, {SALE_COLUMNS_SQL} FROM {NET_CHANGES}"

HAS_CHANGES = (
    f"SELECT count(*) > 0 AS has_changes, count(*) AS net_changes FROM {NET_CHANGES}"
)

CONSUME_CHANGES = f"SELECT * FROM liquor_archive UNION ALL SELECT {SALE_COLUMNS_SQL} FROM {NET_CHANGES}"

RECREATE_ARCHIVE = f"SELECT {SALE_COLUMNS_SQL} FROM {NET_CHANGES}"

ARCHIVE_REQUESTED_LINES = f"SELECT * FROM liquor_archive UNION ALL SELECT {SALE_COLUMNS_SQL} FROM ({INVOICE_LOOKUP})"

SYNC_TARGET_FROM_CHANGES = f"""
SELECT {SALE_COLUMNS_SQL} FROM liquor_target ANTI JOIN {NET_CHANGES} USING ({KEY})
UNION ALL
SELECT {SALE_COLUMNS_SQL} FROM liquor_landing SEMI JOIN {NET_CHANGES} USING ({KEY}) QUALIFY {ROW_NUMBER_LATEST_FIRST} = 1
"""

LANDING_ROLLBACK = f"""
WITH later AS (FROM landing_changes WHERE changed_at > {AS_OF_SQL} - INTERVAL 15 MINUTE)
SELECT * FROM (
    SELECT row_id, {SALE_COLUMNS_SQL} FROM liquor_landing
    UNION ALL
    SELECT row_id, {SALE_COLUMNS_SQL} FROM later WHERE change_action = 'DELETE'
)
WHERE row_id NOT IN (SELECT row_id FROM later WHERE change_action = 'INSERT')
"""

TARGET_DEDUP = f"""
SELECT * FROM liquor_target
QUALIFY row_number() OVER (
    PARTITION BY {KEY}, IF({KEY} IS NULL, struct_pack({SALE_COLUMNS_SQL}), NULL)
    ORDER BY created_time NULLS FIRST, updated_time NULLS FIRST, {SALE_COLUMNS_SQL.replace(",", " NULLS FIRST,")} NULLS FIRST
) = 1
"""

RELOAD_YEAR = f"""
SELECT * FROM liquor_target WHERE year(date) IS DISTINCT FROM 2022
UNION ALL
SELECT {SALE_COLUMNS_SQL}, {AS_OF_SQL}, {AS_OF_SQL} FROM liquor_landing WHERE year(date) = 2022
QUALIFY {KEY} IS NULL OR {ROW_NUMBER_LATEST_FIRST} = 1
"""

TARGET_YEARS = f"""
SELECT year(date)::INT AS yearly, count(*) AS row_count, count(DISTINCT {KEY}) AS key_count,
       {rounded_sum_sql("sale_dollars")} AS sales
FROM liquor_target
GROUP BY ALL
"""
