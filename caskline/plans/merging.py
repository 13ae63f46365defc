"""Jobs that modify the target: insert-only merge, upsert and repairs."""

from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from caskline.operators import merge, repair
from caskline.operators.joins import KeySet, get_distinct_keys
from caskline.plans.edits import DELETE_LABEL
from caskline.schema import KEY, SALE_COLUMNS
from caskline.session import cached
from caskline.sources.table import APPEND, Table, Write
from caskline.sources.warehouse import Warehouse


class AmbiguousUpsertError(ValueError):
    """Raised when multiple landing rows match the same target row."""


def merge_landing(
    warehouse: Warehouse, as_of: datetime | None = None, label: str | None = None
) -> Write:
    """Run an insert-only merge of landing into the target, incrementally where possible.

    After a merge, the target contains every landing key. As long as the only changes are appends or key deletes
    applied to both tables, the next merge only needs the newly landed rows, plus the null-key rows written by the
    last merge, which are inserted again. Any other change falls back to a full comparison with the same result.
    """
    landing = warehouse.landing
    target = warehouse.target
    bookmark = warehouse.bookmark("merge")
    if label and (existing_write := target.find(label)):
        return existing_write
    state = bookmark.load()
    position = landing.position()
    landing_writes = _get_incremental_writes(landing, state.get("landing"))
    if (
        landing_writes is None
        or _get_incremental_writes(target, state.get("target")) is None
    ):
        merge_write = merge_unseen(landing.read(position), target, as_of, label)
    else:
        new_rows_df = _read_net_appended_rows(
            landing,
            [write for write in landing_writes if write.number <= position],
            position,
        )
        null_key_df = target.scan(target.find(state["label"])).filter(col(KEY).isNull())
        merge_write = merge_small_batch(
            new_rows_df.select(*SALE_COLUMNS).union(null_key_df.select(*SALE_COLUMNS)),
            target,
            as_of,
            label,
        )
    bookmark.save(landing=position, target=merge_write.number, label=merge_write.label)
    return merge_write


def _get_incremental_writes(table: Table, position: int | None) -> list[Write] | None:
    """Return the writes after ``position`` if none are missing and all are appends or line deletes, else None."""
    if position is None:
        return None
    new_writes = [write for write in table.writes() if write.number > position]
    rewrites = [write for write in new_writes if write.mode != APPEND]
    is_complete = not rewrites or new_writes[-1].number - max(position, 0) == len(
        new_writes
    )
    return (
        new_writes
        if is_complete
        and all(write.label.startswith(f"{DELETE_LABEL}-") for write in rewrites)
        else None
    )


def _read_net_appended_rows(
    landing: Table, writes: list[Write], position: int
) -> DataFrame:
    """Return rows appended by ``writes`` and not later deleted. For older rows, only ids in range are read."""
    appended_df = landing.scan(*(write for write in writes if write.mode == APPEND))
    if all(
        write.mode == APPEND
        for write in dropwhile(lambda write: write.mode != APPEND, writes)
    ):
        return appended_df
    live_ids_df = KeySet(appended_df.select("row_id")).narrow(
        landing.read(position).select("row_id")
    )
    return appended_df.join(live_ids_df, "row_id", "left_semi")


def merge_unseen(
    source_df: DataFrame,
    target: Table,
    as_of: datetime | None = None,
    label: str | None = None,
    target_keys_df: DataFrame | None = None,
) -> Write:
    """Append source rows whose key is not in the target, timestamped with ``as_of`` (default: now).

    New keys are computed first from the key columns alone, then used to filter the source rows as they are scanned.
    If given, ``target_keys_df`` is read instead of the target. It may omit keys that are not in ``source_df``.
    """
    existing_df = target.read() if target_keys_df is None else target_keys_df
    with cached(merge.unseen_keys(source_df, existing_df).select(KEY)) as new_keys_df:
        new_rows_df = KeySet(new_keys_df).matching(
            source_df, outside=existing_df.filter(col(KEY).isNotNull())
        )
        return target.append(merge.with_audit_timestamps(new_rows_df, as_of), label)


def merge_small_batch(
    source_df: DataFrame,
    target: Table,
    as_of: datetime | None = None,
    label: str | None = None,
    target_keys_df: DataFrame | None = None,
) -> Write:
    """Merge a small source without shuffling the target, falling back to :func:`merge_unseen` if it is large."""
    with cached(get_distinct_keys(source_df, KEY)) as keys_df:
        source_keys = KeySet(keys_df)
        if not source_keys.is_small:
            return merge_unseen(source_df, target, as_of, label, target_keys_df)
        existing_df = (
            source_keys.within_ranges(target.read().select(KEY))
            if target_keys_df is None
            else target_keys_df
        )
        # The matched keys are a subset of the source keys, so they are also small enough to broadcast.
        matched_keys_df = broadcast(source_keys.matching(existing_df).distinct())
        return target.append(
            merge.with_audit_timestamps(
                source_df.join(matched_keys_df, KEY, "left_anti"), as_of
            ),
            label,
        )


def refresh_known_keys(
    source_df: DataFrame,
    target: Table,
    known_keys_table: Table,
    label: str | None = None,
) -> None:
    """Overwrite ``known_keys_table`` in one scan with the target keys in ``source_df``, plus a few false positives."""
    with cached(get_distinct_keys(source_df, KEY)) as keys_df:
        source_keys = KeySet(keys_df)
        known_keys_table.replace(
            source_keys.candidates(
                source_keys.within_ranges(target.read().select(KEY))
            ).distinct(),
            label,
        )


def upsert(
    landing: DataFrame,
    target: Table,
    as_of: datetime | None = None,
    strict: bool = False,
) -> None:
    """Update the store name of matched lines and insert unmatched ones.

    If multiple landing rows match, use the latest name, or raise :class:`AmbiguousUpsertError` if ``strict``.
    """
    target_df = target.read()
    if strict and (conflict := merge.find_upsert_conflicts(landing, target_df).first()):
        raise AmbiguousUpsertError(
            f"{conflict.landing_rows} landing rows match the key {conflict[KEY]!r}"
        )
    target.replace(merge.upsert_rows(landing, target_df, as_of))


def apply_changes(
    changes_df: DataFrame,
    landing: DataFrame,
    target: Table,
    as_of: datetime | None = None,
) -> None:
    """Apply corrections and deletes to the target by syncing each changed key to its latest landing row."""
    with cached(get_distinct_keys(changes_df, KEY)) as keys_df:
        target.replace(
            repair.resync_keys(target.read(), landing, KeySet(keys_df), as_of)
        )


def sync_target(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Run :func:`apply_changes` on all changes logged since the last sync, including archived ones.

    If a sync is interrupted, the next one reprocesses the same changes.
    """
    feed = warehouse.sync_feed
    if (end := feed.position()) > feed.consumed():
        apply_changes(
            feed.changed_keys(end), warehouse.landing.read(), warehouse.target, as_of
        )
        feed.advance(end)


def remove_repeats(target: Table) -> None:
    """Deduplicate the target, keeping one row per key and one per distinct sale with a null key.

    If few keys have duplicates, only their rows are shuffled.
    """
    target_df = target.read()
    with cached(
        target_df.groupBy(KEY).count().filter("count > 1").select(KEY)
    ) as keys_df:
        duplicate_keys = KeySet(keys_df)
        if duplicate_keys.is_small:
            target.replace(
                duplicate_keys.others(target_df).union(
                    repair.deduplicate_target(duplicate_keys.matching(target_df))
                )
            )
        else:
            target.replace(repair.deduplicate_target(target_df))


def backfill_year(
    landing: DataFrame, target: Table, year: int, as_of: datetime | None = None
) -> None:
    """Overwrite one year of the target with the latest landing version of each line in that year."""
    target.replace_year(year, repair.rebuild_year_from_landing(landing, year, as_of))
