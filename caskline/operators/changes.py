"""Queries over the landing table's change log. Each row id has at most one insert and one later delete."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull

from caskline.functions import clock
from caskline.operators.joins import KeySet, get_distinct_keys, find_duplicate_keys
from caskline.schema import DELETE, INSERT, KEY, SALE_COLUMNS


def get_cancelled_ids(changes: DataFrame) -> DataFrame:
    """Return each ``row_id`` that has both an insert and a delete in ``changes``."""
    return find_duplicate_keys(changes, "row_id")


def net_changes(
    changes: DataFrame, cancelled_ids: DataFrame | None = None
) -> DataFrame:
    """Return the changes left after removing insert/delete pairs with the same row id.

    The cancelled id set is sized eagerly, from ``row_id`` alone, and its rows are filtered out as they are read.
    Pass a cached result of :func:`get_cancelled_ids` to avoid computing it twice.
    """
    return KeySet(
        get_cancelled_ids(changes) if cancelled_ids is None else cancelled_ids
    ).others(changes)


def has_net_change(changes: DataFrame) -> bool:
    """Check whether :func:`net_changes` would return any rows, reading only ``row_id``."""
    return not changes.groupBy("row_id").count().filter("count = 1").isEmpty()


def get_ids_inserted_after(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``row_id`` of each row inserted after ``cutoff``."""
    return _filter_changes_after(changes, INSERT, cutoff).select("row_id")


def get_landing_as_of(
    landing: DataFrame, changes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Reconstruct the landing table as of ``cutoff`` by undoing later deletes, then later inserts.

    The change log has no source metadata, so restored rows have a null source file and load time.
    """
    deleted = _filter_changes_after(changes, DELETE, cutoff).select(
        "row_id", *SALE_COLUMNS
    )
    restored = landing.unionByName(deleted, allowMissingColumns=True)
    return KeySet(get_ids_inserted_after(changes, cutoff).dropna()).others(restored)


def get_keyless_or_later_rows(
    landing: DataFrame, changes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return landing rows that have a null key or were inserted after ``cutoff``, including those deleted since.

    ``inserted_at`` and ``deleted_at`` hold the timestamps of any changes after ``cutoff``.
    Both sets of rows are selected in one pass, with a shuffle only if the inserts are too large to broadcast.
    """
    deleted = _filter_changes_after(changes, DELETE, cutoff).select(
        "row_id", *SALE_COLUMNS, col("changed_at").alias("deleted_at")
    )
    inserted = _filter_changes_after(changes, INSERT, cutoff).select(
        "row_id", col("changed_at").alias("inserted_at")
    )
    inserted_ids = KeySet(inserted.select("row_id"))
    has_null_key = isnull(KEY)
    candidates = landing.unionByName(deleted, allowMissingColumns=True).filter(
        has_null_key | inserted_ids.in_range
    )
    if inserted_ids.is_small:
        inserted = broadcast(inserted)
    else:
        flagged = KeySet(get_distinct_keys(inserted, "row_id")).marked(
            candidates, "is_later"
        )
        candidates = flagged.filter(has_null_key | col("is_later")).drop("is_later")
    return candidates.join(inserted, "row_id", "left").filter(
        has_null_key | isnotnull("inserted_at")
    )


def _filter_changes_after(
    changes: DataFrame, action: str, cutoff: datetime
) -> DataFrame:
    return changes.filter(
        (col("change_action") == action) & (col("changed_at") > clock.at(cutoff))
    )
