"""Merge the landing table into the target, and look up or remove invoice lines by key.

Keys are compared exactly and null keys never match. The source is never deduplicated: all rows with a
new key are inserted, and rows with a null key are inserted on every merge.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from caskline.functions import clock
from caskline.operators.joins import KeySet, get_distinct_keys, join_sparse
from caskline.schema import KEY, SALE_COLUMNS
from caskline.session import materialize


def unseen_keys(source: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """Return the ``source`` keys missing from ``target``, including null, each with its ``source_rows`` count.

    Only the key column is read, and it is partially aggregated, so duplicates add no shuffle cost.
    """
    source_keys = source.select(key, lit(False).alias("known"))
    target_keys = target.filter(col(key).isNotNull()).select(
        key, lit(True).alias("known")
    )
    keys = (
        source_keys.union(target_keys)
        .groupBy(key)
        .agg(bool_or("known").alias("known"), count("*").alias("source_rows"))
    )
    return keys.filter(~col("known")).drop("known")


def get_rows_to_insert(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the rows of ``source`` that an insert-only merge adds to ``target``."""
    new_keys = KeySet(
        materialize(unseen_keys(source, target, key).select(key), "unseen-keys")
    )
    return new_keys.matching(source, outside=target.filter(col(key).isNotNull()))


def count_rows_to_insert(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Return one row with ``rows_inserted``, the row count of :func:`get_rows_to_insert`, computed without a join."""
    return unseen_keys(source, target, key).agg(
        zeroifnull(F.sum("source_rows")).alias("rows_inserted")
    )


def with_audit_timestamps(sales: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Select the sale columns and set ``created_time`` and ``updated_time`` to ``as_of`` (default: now)."""
    now = clock.at(as_of)
    return sales.select(
        *SALE_COLUMNS, now.alias("created_time"), now.alias("updated_time")
    )


def upsert_rows(
    landing: DataFrame, target: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the target with new rows inserted and matched rows updated from their latest landing row.

    A match updates only ``store_name`` and ``updated_time``. A single per-key summary, partitioned by merge
    action, provides the new store names, the matched keys and the new keys. Most matched rows already have the
    latest name and get their timestamp updated without a shuffle, so only the changed names are joined.
    """
    as_of = clock.resolve_as_of(as_of)
    incoming = landing.select(
        KEY, struct("loaded_at", "row_id", "store_name").alias("delivery")
    )
    existing = target.select(
        KEY, col("store_name").alias("name"), isnull("store_name").alias("nameless")
    )
    # Null keys never match, so each table's null-key rows are aggregated separately.
    keys = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(KEY, isnull(KEY) & isnull("delivery"))
        .agg(
            F.max("delivery").alias("latest"),
            F.min("name").alias("least_name"),
            F.max("name").alias("greatest_name"),
            bool_or("nameless").alias("any_nameless"),
        )
        .withColumn("new_name", col("latest.store_name"))
    )
    name_unchanged = "least_name <=> new_name AND greatest_name <=> new_name AND any_nameless = isnull(new_name)"
    merge_action = when(isnull("any_nameless"), "unseen").when(
        isnull("latest"), "unmatched"
    )
    keys = keys.withColumn(
        "role",
        merge_action.when(expr(name_unchanged), "confirmed").otherwise("renamed"),
    )
    summary = keys.select(
        KEY, when(col("role") == "renamed", col("new_name")).alias("new_name"), "role"
    )
    summary = materialize(summary, "upsert-keys", "role")

    # Each target key is in exactly one of the two sets, so checking the smaller set is enough.
    matched = summary.filter("role IN ('confirmed', 'renamed')")
    unmatched = summary.filter("role = 'unmatched'")
    use_matched = matched.count() <= unmatched.count()
    flagged = KeySet((matched if use_matched else unmatched).select(KEY)).marked(
        target, "is_listed"
    )
    updated = join_sparse(flagged, summary.filter("role = 'renamed'"), KEY).withColumns(
        {
            "store_name": when(col("role").isNotNull(), col("new_name")).otherwise(
                col("store_name")
            ),
            "updated_time": when(
                col("is_listed") == use_matched, clock.at(as_of)
            ).otherwise(col("updated_time")),
        }
    )
    new_rows = KeySet(summary.filter("role = 'unseen'").select(KEY)).matching(landing)
    return updated.select(*target.columns).unionByName(
        with_audit_timestamps(new_rows, as_of)
    )


def find_upsert_conflicts(landing: DataFrame, target: DataFrame) -> DataFrame:
    """Return the target keys that match multiple landing rows, which makes their update ambiguous.

    ``store_names`` counts distinct names, including null. If it exceeds one, the choice of row affects the result.
    """
    name_counts = landing.groupBy(KEY, "store_name").agg(
        count("*").alias("landing_rows")
    )
    target_keys = target.select(KEY, lit(1).alias("target_rows"))
    return (
        name_counts.unionByName(target_keys, allowMissingColumns=True)
        .filter(col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.sum("landing_rows").alias("landing_rows"),
            count("target_rows").alias("target_rows"),
            count("landing_rows").alias("store_names"),
        )
        .filter("landing_rows > 1 AND target_rows > 0")
    )


def filter_by_keys(df: DataFrame, keys: DataFrame | str) -> DataFrame:
    """Filter ``df`` by a single key or a DataFrame of keys. A single key is pushed down to the scan."""
    if isinstance(keys, DataFrame):
        return KeySet(get_distinct_keys(keys, KEY)).matching(df)
    return df.filter(col(KEY) == lit(keys))
