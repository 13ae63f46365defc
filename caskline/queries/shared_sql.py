"""Shared DuckDB SQL fragments. Snapshot tables are exposed as views with the same names."""

from caskline.queries.workspace import AS_OF
from caskline.schema import DATE, DOUBLE, KEY, LONG, SALE_SCHEMA, SALE_COLUMNS, TEXT

SALE_COLUMNS_SQL = ", ".join(SALE_COLUMNS)
AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"
ROW_NUMBER_LATEST_FIRST = (
    f"row_number() OVER (PARTITION BY {KEY} ORDER BY loaded_at DESC, row_id DESC)"
)

UNMERGED_ROWS = f"(SELECT * FROM liquor_landing ANTI JOIN liquor_target USING ({KEY}))"
MERGED_TARGET = f"(SELECT * FROM liquor_target UNION ALL SELECT {SALE_COLUMNS_SQL}, {AS_OF_SQL}, {AS_OF_SQL} FROM {UNMERGED_ROWS})"
NET_CHANGES = (
    "(SELECT * FROM landing_changes QUALIFY count(*) OVER (PARTITION BY row_id) = 1)"
)
LAST_DAY_LOADS = (
    f"(SELECT * FROM copy_history WHERE last_load_time > {AS_OF_SQL} - INTERVAL 1 DAY)"
)
NEXT_RUN_ID = "(SELECT coalesce(max(run_id), 0) + 1 FROM cycle_runs)"

_NUMERIC_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_CONVERSIONS = {
    TEXT: "@",
    DATE: "IF(regexp_full_match(@, ' *[0-9]{4}(-[0-9]{2}){2} *') AND trim(@) >= '0001', TRY_CAST(@ AS DATE), NULL)",
    LONG: f"IF(regexp_full_match(@, {_NUMERIC_PATTERN}), TRY_CAST(round(TRY_CAST(@ AS DECIMAL(38, 18))) AS BIGINT), NULL)",
    DOUBLE: f"IF(regexp_full_match(@, {_NUMERIC_PATTERN}) AND isfinite(TRY_CAST(@ AS DOUBLE)), TRY_CAST(@ AS DOUBLE), NULL)",
}


def rounded_sum_sql(expr: str) -> str:
    """Build SQL for the exact decimal sum of ``expr``, rounded to two decimal places."""
    return f"round(sum(({expr})::DECIMAL(30, 8)), 2)::DOUBLE"


def annual_revenue_sql(relation: str) -> str:
    """Build SQL that aggregates revenue in ``relation`` by store name, city and year."""
    return f"""
        SELECT store_name, city, sum(sale_dollars) AS sales, year(date)::INT AS yearly FROM {relation} GROUP BY ALL
    """


def parse_fields_sql(relation: str) -> str:
    """Build SQL that casts the ``fields`` list of ``relation`` to sale columns, collecting errors in ``faults``."""
    indexed_fields = list(enumerate(SALE_SCHEMA, start=1))
    cast_exprs = [
        f"{_CONVERSIONS[field.dataType].replace('@', f'fields[{pos}]')} AS {field.name}"
        for pos, field in indexed_fields
    ]
    error_exprs = [
        f"IF(fields[{pos}] IS NOT NULL AND {field.name} IS NULL, ['{field.name}', fields[{pos}]], NULL)"
        for pos, field in indexed_fields
    ]
    return f"""(
        SELECT *, list_filter([{", ".join(error_exprs)}], lambda fault: fault IS NOT NULL) AS faults
        FROM (SELECT *, {", ".join(cast_exprs)} FROM {relation})
    )"""


DATA_LINES = (
    "(SELECT * FROM staged_lines WHERE line_no > 1 AND trim(line_text, ' ') <> '')"
)
SPLIT_LINES = f"""(
    SELECT *, list_transform(string_split(line_text, ','), lambda field: nullif(field, '')) AS fields
    FROM {DATA_LINES}
)"""
PARSED_LINES = parse_fields_sql(SPLIT_LINES)
VALID_LINES = (
    f"(SELECT file_name, {SALE_COLUMNS_SQL} FROM {PARSED_LINES} WHERE len(faults) = 0)"
)
PARSED_ENTRIES = parse_fields_sql(
    "(SELECT entry_id, literals AS fields FROM manual_entries)"
)
VALID_ENTRIES = f"(SELECT entry_id, {SALE_COLUMNS_SQL} FROM {PARSED_ENTRIES} WHERE len(fields) = 24 AND len(faults) = 0)"
