from datetime import date, timedelta

import pytest

from caskline import run_cycle
from caskline.plans import edits, merging, publish
from caskline.schema import KEY, MANUAL_ENTRIES_SCHEMA
from tests.faults import Crash, around_write, crash_after_write, crash_before_write
from tests.support import NOW, make_df, sale, list_table_files, make_target_df, values


def insert(warehouse, *keys, as_of=NOW):
    edits.insert_rows(
        warehouse, make_target_df(warehouse.spark, *map(sale, keys)), as_of
    )


def pending(warehouse):
    return values(warehouse.feed.pending(), "change_action", KEY)


def test_change_feed_lifecycle(warehouse):
    assert not warehouse.feed.has_changes()
    insert(warehouse, "A", "B")
    assert (
        pending(warehouse) == pending(warehouse) == [("INSERT", "A"), ("INSERT", "B")]
    )

    warehouse.feed.consume(warehouse.archive)
    warehouse.feed.consume(warehouse.archive)
    insert(warehouse, "C")
    edits.delete_lines(warehouse, "C")
    assert not warehouse.feed.has_changes()

    edits.delete_lines(warehouse, "A")
    insert(warehouse, "A")
    assert warehouse.feed.has_changes()
    assert pending(warehouse) == [("DELETE", "A"), ("INSERT", "A")]

    warehouse.feed.consume(warehouse.archive)
    assert values(warehouse.archive.read(), KEY) == ["A", "A", "A", "B"]
    assert len(set(values(warehouse.changes.read(), "change_id"))) == 6


def test_changes_stay_pending_if_append_fails(warehouse):
    insert(warehouse, "A")
    with crash_before_write("liquor_archive"), pytest.raises(Crash):
        warehouse.feed.consume(warehouse.archive)
    assert pending(warehouse) == [("INSERT", "A")]


def test_crash_before_offset_commit_does_not_duplicate_append(warehouse):
    insert(warehouse, "A")
    with crash_after_write("liquor_archive"), pytest.raises(Crash):
        warehouse.feed.consume(warehouse.archive)
    insert(warehouse, "B")
    warehouse.feed.consume(warehouse.archive)
    assert values(warehouse.archive.read(), KEY) == ["A", "B"]
    assert pending(warehouse) == []


def test_changes_arriving_during_consume_stay_pending(warehouse):
    def insert_before_write(write):
        insert(warehouse, "B")
        write()

    insert(warehouse, "A")
    with around_write("liquor_archive", insert_before_write):
        warehouse.feed.consume(warehouse.archive)
    assert values(warehouse.archive.read(), KEY) == ["A"]
    assert pending(warehouse) == [("INSERT", "B")]


@pytest.mark.parametrize(
    "table", ["landing_changes", "liquor_landing", "liquor_target"]
)
def test_retried_delete_logs_each_row_once_and_key_stays_deleted(warehouse, table):
    insert(warehouse, "A", "A", "B", None)
    merging.merge_unseen(warehouse.landing.read(), warehouse.target)
    warehouse.feed.consume(warehouse.archive)
    with crash_after_write(table), pytest.raises(Crash):
        edits.delete_lines(warehouse, "A")
    edits.delete_lines(warehouse, "A")
    merging.merge_unseen(warehouse.landing.read(), warehouse.target)
    assert pending(warehouse) == [("DELETE", "A")] * 2
    assert values(warehouse.landing.read(), KEY) == [None, "B"]
    assert values(warehouse.target.read(), KEY) == [None, None, "B"]


def test_deleting_unknown_key_rewrites_nothing(warehouse):
    insert(warehouse, "A", None)
    files_before = list_table_files(warehouse)
    edits.delete_lines(warehouse, "a")
    assert list_table_files(warehouse) == files_before


def test_delete_rewrites_only_affected_year(spark, warehouse):
    sales = [
        sale("A"),
        sale("B"),
        sale("C", date=date(2019, 1, 1)),
        sale("D", date=None),
    ]
    edits.insert_rows(warehouse, make_target_df(spark, *sales))
    edits.delete_lines(warehouse, "A")
    assert values(warehouse.landing.scan(warehouse.landing.current()[-1]), KEY) == ["B"]
    edits.delete_lines(warehouse, "D")
    assert values(warehouse.landing.read(), KEY) == ["B", "C"]


def test_each_manual_entry_is_inserted_or_rejected_atomically(spark, warehouse):
    valid_entry = ["A", " 2024-04-11 ", "", *[None] * 13, "6.5", *[None] * 7]
    entries = [valid_entry, valid_entry[:23], [*valid_entry[:23], ""], []]
    entries_df = make_df(
        spark,
        MANUAL_ENTRIES_SCHEMA,
        (
            {"entry_id": entry_id, "literals": literals}
            for entry_id, literals in enumerate(entries)
        ),
    )
    insert(warehouse, "A")
    for _ in range(2):
        result = edits.insert_entries(warehouse, entries_df, NOW, label="typed-today")
    assert values(result.accepted, "entry_id", "store_number", "pack") == [(0, "", 7)]
    assert values(result.refused, "entry_id", "reason") == [
        (1, "23 values for 24 columns"),
        (2, "column volume_sold_gallons cannot take ''"),
        (3, "0 values for 24 columns"),
    ]
    assert (
        values(warehouse.landing.read(), "pack")
        == values(warehouse.feed.pending(), "pack")
        == [None, 7]
    )


def test_landing_can_be_restored_across_consumed_changes(warehouse):
    insert(warehouse, "A", "B", as_of=NOW)
    insert(warehouse, "C", as_of=NOW + timedelta(minutes=1))
    warehouse.feed.consume(warehouse.archive)
    edits.delete_lines(warehouse, "A", NOW + timedelta(minutes=2))
    assert values(publish.restore_landing(warehouse, NOW).read(), KEY) == ["A", "B"]
    assert values(warehouse.landing.read(), KEY) == ["B", "C"]


@pytest.mark.parametrize("table", ["landing_changes", "liquor_landing"])
def test_rollback_is_logged_once_and_syncs_to_target(warehouse, table):
    later = NOW + timedelta(minutes=1)
    insert(warehouse, "deleted", "kept", as_of=NOW)
    insert(warehouse, "added", "short-lived", as_of=later)
    edits.delete_lines(
        warehouse,
        make_target_df(warehouse.spark, sale("deleted"), sale("short-lived")),
        later,
    )
    merging.merge_landing(warehouse)
    warehouse.feed.consume(warehouse.archive)

    with crash_after_write(table), pytest.raises(Crash):
        edits.roll_back_landing(warehouse, NOW, "bad-load")
    edits.roll_back_landing(warehouse, NOW, "bad-load")
    assert pending(warehouse) == [("DELETE", "added"), ("INSERT", "deleted")]
    assert (
        warehouse.changes.read()
        .groupBy("row_id", "change_action")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    merging.apply_changes(
        warehouse.feed.pending(), warehouse.landing.read(), warehouse.target
    )
    assert (
        values(warehouse.landing.read(), KEY)
        == values(warehouse.target.read(), KEY)
        == ["deleted", "kept"]
    )


def test_delete_across_years_and_null_dates_skips_unaffected_years(spark, warehouse):
    sale_dates = [date(2019, 1, 1), date(2021, 12, 31), date(2023, 6, 1), None]
    sales = [sale(key, date=sale_date) for key in "AB" for sale_date in sale_dates]
    edits.insert_rows(
        warehouse, make_target_df(spark, *sales, sale("C", date=date(2020, 1, 1)))
    )
    edits.delete_lines(warehouse, "A")
    assert values(
        warehouse.landing.scan(*warehouse.landing.current()[1:]), KEY
    ) == list("BBBB")
    assert values(warehouse.landing.read(), KEY) == list("BBBBC")


def test_merge_stays_incremental_after_delete(warehouse, monkeypatch):
    insert(warehouse, "A", "B", None)
    merging.merge_landing(warehouse)
    insert(warehouse, "A", "C", "D")
    edits.delete_lines(
        warehouse, make_target_df(warehouse.spark, sale("A"), sale("B"), sale("C"))
    )
    insert(warehouse, "B")
    monkeypatch.delattr(merging, "merge_unseen")
    assert values(warehouse.target.scan(merging.merge_landing(warehouse)), KEY) == [
        None,
        "B",
        "D",
    ]


def test_sync_applies_corrections_after_archiving_and_compaction(spark, warehouse):
    for amount in (1.0, 9.0):
        edits.insert_rows(
            warehouse, make_target_df(spark, sale("A", sale_dollars=amount))
        )
        run_cycle(warehouse)
    warehouse.feed.fold()
    assert len(warehouse.changes.current()) == 1 and not warehouse.feed.has_changes()
    merging.sync_target(warehouse)
    assert values(warehouse.target.read(), "sale_dollars") == [9.0]
    files_before = list_table_files(warehouse)
    merging.sync_target(warehouse)
    assert list_table_files(warehouse) == files_before
    insert(warehouse, "B")
    assert pending(warehouse) == [("INSERT", "B")]
