"""DuckDB SQL equivalents of the queries in :mod:`caskline.queries.quality`."""

from caskline.queries.shared_sql import (
    ROW_NUMBER_LATEST_FIRST,
    SALE_COLUMNS_SQL,
    rounded_sum_sql,
)
from caskline.schema import KEY, SALE_SCHEMA, SALE_COLUMNS, TEXT, VALUE_COLUMNS

_NORMALIZED_KEY = f"translate(trim({KEY}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS line_key"

LANDING_TARGET_RECONCILE = f"""
WITH sides AS (
    SELECT true AS landed, {KEY} AS line, date, sale_dollars,
           EXISTS (FROM liquor_target other WHERE other.{KEY} = own.{KEY}) AS shared
    FROM liquor_landing own
    UNION ALL
    SELECT false, {KEY}, date, sale_dollars, EXISTS (FROM liquor_landing other WHERE other.{KEY} = own.{KEY})
    FROM liquor_target own
)
SELECT year(date)::INT AS yearly,
       count(*) FILTER (landed) AS landing_rows,
       count(*) FILTER (NOT landed) AS target_rows,
       coalesce({rounded_sum_sql("IF(landed, sale_dollars, 0)")}, 0) AS landing_sales,
       coalesce({rounded_sum_sql("IF(landed, 0, sale_dollars)")}, 0) AS target_sales,
       count(line) FILTER (landed AND NOT shared) AS unmerged_rows,
       count(line) FILTER (NOT landed AND NOT shared) AS target_only_rows,
       count(*) FILTER (landed AND line IS NULL) AS landing_null_keys,
       count(*) FILTER (NOT landed AND line IS NULL) AS target_null_keys
FROM sides
GROUP BY ALL
"""

REDELIVERED_LINES = f"""
WITH keyed AS (
    SELECT *, {_NORMALIZED_KEY}
    FROM liquor_landing
)
SELECT line_key, count(*) AS deliveries, count(DISTINCT struct_pack({", ".join(VALUE_COLUMNS)})) AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       {rounded_sum_sql("IF(delivery > 1, sale_dollars, 0)")} AS extra_sales
FROM (SELECT *, row_number() OVER (PARTITION BY line_key ORDER BY loaded_at, row_id) AS delivery FROM keyed)
WHERE line_key <> ''
GROUP BY line_key
HAVING count(*) > 1
"""

MISSED_CORRECTIONS = f"""
WITH latest AS (FROM liquor_landing SEMI JOIN liquor_target USING ({KEY}) QUALIFY {ROW_NUMBER_LATEST_FIRST} = 1)
""" + "UNION ALL".join(
    f"""
    SELECT {KEY}, '{name}' AS column_name, row_id FROM latest
    WHERE NOT EXISTS (
        FROM liquor_target stored
        WHERE stored.{KEY} = latest.{KEY} AND stored.{name} IS NOT DISTINCT FROM latest.{name}
    )
    """ for name in VALUE_COLUMNS
)

ARCHIVE_REMOVED_ROWS = f"""
SELECT {SALE_COLUMNS_SQL}, count(*) AS archived_copies
FROM liquor_archive archived ANTI JOIN liquor_landing landed
    ON {" AND ".join(f"archived.{name} IS NOT DISTINCT FROM landed.{name}" for name in SALE_COLUMNS)}
GROUP BY ALL
"""

_TEXT_METRICS = "count(*) FILTER (@ LIKE ' %' OR @ LIKE '% ') AS padded_count, max(length(@))::INT AS max_length"

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT year(date)::INT AS yearly, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
           {_TEXT_METRICS.replace("@", field.name) if field.dataType == TEXT else "NULL, NULL"}
    FROM liquor_landing
    GROUP BY yearly
    """ for field in SALE_SCHEMA)

SALE_VALUE_CHECKS = f"""
WITH checked AS (
    SELECT row_id, {KEY},
           {KEY} IS NULL AS missing_key,
           date IS NULL AS missing_date,
           sale_dollars IS NULL AS missing_amount,
           date > loaded_at::DATE AS future_date,
           abs(sale_dollars - bottles_sold * state_bottle_retail) > 0.00500005 AS amount_mismatch,
           abs(volume_sold_liters - bottles_sold::HUGEINT * bottle_volume_ml / 1000) > 0.01000005 AS liters_mismatch,
           state_bottle_retail < state_bottle_cost AS below_cost
    FROM liquor_landing
)
SELECT row_id, check_name, {KEY}
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_id, {KEY})) INTO NAME check_name VALUE failed)
WHERE failed
"""

INVOICE_GAPS = f"""
SELECT left({KEY}, -5) AS invoice, max(right({KEY}, 5))::INT AS last_line,
       last_line - count(DISTINCT {KEY}) AS missing_lines
FROM liquor_target
WHERE length({KEY}) > 5 AND regexp_matches({KEY}, '[0-9]{{5}}$') AND {KEY} NOT LIKE '%00000'
GROUP BY invoice
HAVING missing_lines > 0
"""

DELETE_PREVIEW = f"""
WITH stored AS (
    SELECT {KEY} AS stored_key, {_NORMALIZED_KEY}, true AS landed FROM liquor_landing
    UNION ALL
    SELECT {KEY}, {_NORMALIZED_KEY}, false FROM liquor_target
)
SELECT request_id, {KEY},
       count(*) FILTER (stored_key = {KEY} AND landed) AS landing_rows,
       count(*) FILTER (stored_key = {KEY} AND NOT landed) AS target_rows,
       count(*) FILTER (stored_key <> {KEY}) AS near_misses
FROM (SELECT *, {_NORMALIZED_KEY} FROM delete_requests) LEFT JOIN stored USING (line_key)
GROUP BY ALL
"""
