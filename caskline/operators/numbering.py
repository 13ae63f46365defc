"""Assign consecutive row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, shiftright, xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_rank(
    df: DataFrame,
    name: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number per ``within`` group, ordered by ``bucket`` and then ``order_by``.

    Each bucket is numbered independently and offset by the sizes of the preceding buckets, so a task sorts one
    bucket rather than a whole group. ``bucket`` and ``within`` must not be null. ``df`` is read twice.
    """
    bucket_col, size_col, offset_col = (
        get_temp_column_name(df, f"_{name}_{suffix}")
        for suffix in ("part", "size", "before")
    )
    keys = [*within, bucket_col]
    bucketed = df.withColumn(bucket_col, bucket)
    bucket_sizes = bucketed.groupBy(*keys).agg(count("*").alias(size_col))
    running_total = F.sum(size_col).over(
        Window.partitionBy(*within).orderBy(bucket_col)
    )
    offsets = bucket_sizes.select(
        *keys, (running_total - col(size_col)).alias(offset_col)
    )
    ranked = bucketed.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        ranked.join(offsets, keys)
        .withColumn(name, col(offset_col) + col(name) - 1)
        .drop(bucket_col, offset_col)
    )


def with_hash_rank(
    df: DataFrame, name: str, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_rank` ordered by a hash of ``key``. The order is independent of partitioning and config."""
    key_hash = xxhash64(key)
    return with_rank(
        df,
        name,
        shiftright(key_hash, 61 - get_shuffle_partitions(df).bit_length()),
        [key_hash, key],
        within,
    )
