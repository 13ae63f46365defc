"""Data quality checks and profiling for successfully parsed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, length, when
from pyspark.sql.types import StructField

from caskline.functions.clock import sale_year
from caskline.schema import DATE, DOUBLE, KEY, LONG, SALE_SCHEMA, TEXT

# Failure predicate for each check on a landing row. A null result passes. Differences are rounded
# so that floating-point error cannot fail a value that is exactly at the tolerance.
VALUE_CHECKS = {
    "missing_key": f"{KEY} IS NULL",
    "missing_date": "date IS NULL",
    "missing_amount": "sale_dollars IS NULL",
    "future_date": "date > to_date(loaded_at)",
    "amount_mismatch": "round(abs(sale_dollars - double(bottles_sold) * state_bottle_retail), 7) > 0.005D",
    "liters_mismatch": "round(abs(volume_sold_liters - double(bottles_sold) * bottle_volume_ml / 1000), 7) > 0.01D",
    "below_cost": "state_bottle_retail < state_bottle_cost",
}

_VALUE_TYPES = (TEXT, DATE, LONG, DOUBLE)


def find_failed_checks(
    landing: DataFrame, checks: dict[str, str] = VALUE_CHECKS
) -> DataFrame:
    """Return one row per landing row and failed check, using a single scan with no shuffle."""
    failures = array(
        *(when(expr(condition), name) for name, condition in checks.items())
    )
    return landing.select("row_id", explode(failures).alias("check_name"), KEY).filter(
        "check_name IS NOT NULL"
    )


def profile_columns(sales: DataFrame) -> DataFrame:
    """Profile each column per sale year: row, null and exact distinct counts, plus string padding and length.

    Values are pre-aggregated before the shuffle, which distributes each column across all tasks. Columns
    are unpivoted into one value column per data type to avoid casting values to strings.
    """
    typed_columns = [f"as_{value_type.simpleString()}" for value_type in _VALUE_TYPES]
    unpivoted = expr(
        f"stack({len(SALE_SCHEMA)}, {', '.join(map(_build_stack_args, SALE_SCHEMA))})"
    ).alias("column_name", *typed_columns)
    value_counts = (
        sales.select(sale_year(), unpivoted)
        .groupBy("yearly", "column_name", *typed_columns)
        .count()
    )

    row_count = col("count")
    text = col("as_string")
    is_null = expr(" AND ".join(f"{name} IS NULL" for name in typed_columns))
    padded_count = F.sum(
        when(text.startswith(" ") | text.endswith(" "), row_count).otherwise(0)
    )
    is_text = col("column_name").isin(
        [field.name for field in SALE_SCHEMA if field.dataType == TEXT]
    )
    return value_counts.groupBy("yearly", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(is_null, row_count).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_text, padded_count).alias("padded_count"),
        F.max(length(text)).alias("max_length"),
    )


def _build_stack_args(field: StructField) -> str:
    typed_values = (
        f"`{field.name}`" if field.dataType == value_type else "NULL"
        for value_type in _VALUE_TYPES
    )
    return f"'{field.name}', {', '.join(typed_values)}"
