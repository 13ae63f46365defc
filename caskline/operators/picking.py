"""Select one row or value per group. Partial aggregation reduces skewed groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, negative, struct, when

from caskline.schema import KEY, VALUE_COLUMNS


def latest_deliveries(
    landing: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return each non-null key with ``columns`` from its latest landing row, breaking ties by highest row ID."""
    latest = max_by(struct(*columns), struct("loaded_at", "row_id")).alias("latest")
    return (
        landing.filter(col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(latest)
        .select(KEY, "latest.*")
    )


def value_at_max_weight(value_col: str, weight: Column | str) -> Column:
    """Return an aggregate for the non-null value with the highest ``weight``, breaking ties by smallest value."""
    sort_key = when(
        col(value_col).isNotNull(),
        struct(negative(weight), col(value_col).alias("value")),
    )
    return F.min(sort_key)["value"]


def get_mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value of ``value_col`` per ``keys``, breaking ties by smallest value."""
    value_counts = df.groupBy(*keys, value_col).count()
    return value_counts.groupBy(*keys).agg(
        value_at_max_weight(value_col, "count").alias(value_col)
    )
