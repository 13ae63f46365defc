"""Skew-resistant range bucketing, joins and sampling that avoid sending a whole key or group to one task."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from caskline.operators.joins import KeySet, join_per_key
from caskline.operators.numbering import get_shuffle_partitions, get_temp_column_name
from caskline.session import materialize

_RANGES_PER_PARTITION = 8
_MAX_ID = (1 << 63) - 1


def hash_range_bucket(hash_col: Column, num_buckets: Column | int) -> Column:
    """Map a signed 64-bit hash to one of ``num_buckets`` equal-width buckets, numbered in ascending order from 0."""
    return shiftright((shiftright(hash_col, 32) + (1 << 31)) * num_buckets, 32)


def id_range_bucket(docs: DataFrame, tiebreaker: Column | None = None) -> Column:
    """Assign rows to range buckets of roughly equal size, in ascending ``doc_id`` order with nulls first.

    If ``tiebreaker`` (a 64-bit hash) is given, a skewed id that spans several buckets is split across them in hash
    order. This includes null ids. ``tiebreaker`` is not evaluated if there are no such ids.
    """
    num_buckets = _RANGES_PER_PARTITION * get_shuffle_partitions(docs)
    ids = docs.select(
        coalesce(col("doc_id").cast("double"), lit(-math.inf)).alias("doc_id")
    )
    quantiles = ids.approxQuantile(
        "doc_id", [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    bounds = [
        min(int(quantile), _MAX_ID) for quantile in quantiles if math.isfinite(quantile)
    ]
    doc_id = col("doc_id")
    num_null_buckets = len(quantiles) - len(bounds)
    bucket = _bisect_left(bounds, doc_id)
    if tiebreaker is None:
        return bucket
    if hot_id_spans := [
        f"{bound}L, {count}" for bound, count in Counter(bounds).items() if count > 1
    ]:
        bucket += hash_range_bucket(
            tiebreaker, zeroifnull(expr(f"map({', '.join(hot_id_spans)})")[doc_id])
        )
    if num_null_buckets:
        bucket = when(
            doc_id.isNull(),
            hash_range_bucket(tiebreaker, num_null_buckets) - num_null_buckets,
        ).otherwise(bucket)
    return bucket


def _bisect_left(bounds: list[int], value: Column) -> Column:
    """Count the sorted ``bounds`` less than ``value`` using binary search. Return 0 for null."""
    bounds_array = expr(
        f"array({', '.join(f'{bound}L' for bound in [*bounds, _MAX_ID])})"
    )
    strides = lit(
        [1 << power for power in reversed(range((len(bounds) + 1).bit_length()))]
    )

    def bisect_step(low: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, low + stride - 1) < value, low + stride
        ).otherwise(low)

    return aggregate(strides, lit(0), bisect_step)


def salted_left_join(
    docs: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Null-safe left-join ``docs`` to a lookup table with one row per key.

    Documents are salted by id, and each ``lookup`` row is replicated only for the salts that occur with its key.
    This spreads a hot key across all tasks, while a rare key needs just one row. ``docs`` is scanned twice.
    """
    salt_col = get_temp_column_name(docs, "_salt")
    salted_docs = docs.withColumn(
        salt_col, pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(docs)))
    )
    salted_lookup = join_per_key(
        salted_docs.select(*join_keys, salt_col).distinct(), lookup, join_keys
    )
    return join_per_key(
        salted_docs, salted_lookup, [*join_keys, salt_col], "left"
    ).drop(salt_col)


def build_id_set(df: DataFrame) -> KeySet:
    """Build a ``doc_id`` set for filtering documents. Texts are shuffled only if it is too large to broadcast."""
    return KeySet(materialize(df.select("doc_id").distinct(), "ids"))


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the row as a ``doc`` struct to avoid name collisions. Unwrap with ``select("doc.*")``."""
    return docs.select("doc_id", struct("*").alias("doc"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash and return their rows with a ``label`` of 0 or 1.

    Null labels are ignored and conflicting labels resolve to 1. The limit keeps the ids small enough to broadcast.
    """
    doc_labels = labels.filter(col(label_col).isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
    doc_labels = materialize(doc_labels, "labels")
    bucket = pmod(xxhash64("doc_id"), lit(max(doc_labels.count(), 1)))
    return docs.join(
        broadcast(
            doc_labels.filter(bucket < max_rows)
            .orderBy(bucket, "doc_id")
            .limit(max_rows)
        ),
        "doc_id",
    )
