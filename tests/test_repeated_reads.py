"""Tests that runs and replays avoid redundant reads and recomputation."""

from contextlib import ExitStack
from datetime import timedelta

import pytest
from pyspark import TaskContext

from caskline.operators import changes, joins
from caskline.plans import cycle, edits
from caskline.schema import CHANGES_SCHEMA, DELETE, INSERT, KEY
from caskline.session import overridden
from caskline.sources.table import Table
from caskline.streaming.cycles import CycleReplay
from caskline.streaming.runner import replay, split_at_boundaries
from tests.faults import Crash, crash_after_write, unreadable
from tests.support import (
    NOW,
    make_df,
    make_landing_df,
    get_physical_plan,
    sale,
    make_target_df,
    values,
)
from tests.test_key_sets import HINTED_BROADCAST_ONLY


def minute(offset):
    return NOW + timedelta(minutes=offset)


def make_change_log_df(spark, *events):
    rows = (
        sale(key, changed_at=minute(offset), change_action=action, row_id=row_id)
        for offset, action, row_id, key in events
    )
    return make_df(spark, CHANGES_SCHEMA, rows)


@pytest.mark.parametrize("large", [False, True])
def test_later_replay_cycles_do_not_reread_initial_target(
    spark, warehouse, tmp_path, monkeypatch, large
):
    if large:
        monkeypatch.setattr(joins, "_BYTES_PER_ROW", joins.BROADCAST_BYTES)
    arrivals = [
        (1, "A"),
        (4, "old"),
        (4, "A"),
        (4, "B"),
        (4, "B"),
        (4, None),
        (7, "B"),
        (7, "old"),
        (7, ""),
    ]
    landing_df = make_landing_df(spark, *(sale(key) for _, key in arrivals))
    inserts = [
        (offset, INSERT, row_id, key)
        for row_id, (offset, key) in enumerate(arrivals, 1)
    ]
    changes_df = make_change_log_df(
        spark, *inserts, (5, INSERT, 99, "gone"), (8, DELETE, 99, "gone")
    )
    initial_write = warehouse.target.append(
        make_target_df(spark, sale("old"), sale("old"), sale(None))
    )
    first_batch, second_batch = split_at_boundaries(
        changes_df, "changed_at", [minute(5)]
    )

    cycle_replay = CycleReplay(warehouse, landing_df, changes_df)
    replay([first_batch], str(tmp_path / "inbox"), cycle_replay.start)
    with unreadable(initial_write):
        replay([second_batch], str(tmp_path / "inbox"), cycle_replay.start)
        cycle_replay.finish()
    merged_keys = [
        values(warehouse.target.scan(write), KEY)
        for write in warehouse.target.appends_since(initial_write.number)
    ]
    assert merged_keys == [["A"], [None, "B", "B", "gone"], [None, ""]]


@pytest.mark.parametrize(
    "write, expected", [("append", ["A", "B", "old"]), ("replace", ["B", "old"])]
)
def test_restarted_replay_detects_external_target_writes(
    spark, warehouse, tmp_path, write, expected
):
    changes_df = make_change_log_df(
        spark,
        (1, INSERT, 9, "A"),
        (4, DELETE, 9, "A"),
        (4, INSERT, 1, "old"),
        (4, INSERT, 2, "B"),
    )
    warehouse.target.append(make_target_df(spark, sale("old")))
    cycle_replay = CycleReplay(
        warehouse, make_landing_df(spark, sale("old"), sale("B")), changes_df
    )
    with crash_after_write("replay_keys"), pytest.raises(
        Exception, match=Crash.__name__
    ):
        replay([changes_df], str(tmp_path / "inbox"), cycle_replay.start)
    getattr(warehouse.target, write)(make_target_df(spark, sale("B")))
    replay([changes_df.limit(0)], str(tmp_path / "inbox"), cycle_replay.start)
    cycle_replay.finish()
    assert values(warehouse.target.read(), KEY) == expected


@pytest.mark.parametrize("threshold", ["1", "-1"])
@pytest.mark.parametrize("count", [0, 1_000])
def test_candidates_include_all_matches_with_few_false_positives(
    spark, threshold, count
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        candidate_ids = values(
            joins.KeySet(spark.range(0, 10 * count, 10)).candidates(
                spark.range(20_000)
            ),
            "id",
        )
    assert (
        set(range(0, 10 * count, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= 1.1 * count
    )


def test_cycle_reports_row_counts_without_rereading_writes(spark, warehouse):
    warehouse.target.append(make_target_df(spark, sale("old"), sale(None)))
    for keys in (["old", "A", "A", None], ["A", ""]):
        edits.insert_rows(warehouse, make_target_df(spark, *map(sale, keys)), NOW)
        with ExitStack() as stack:

            def make_writes_unreadable(step):
                if step == "archive":
                    for table in (warehouse.target, warehouse.archive):
                        stack.enter_context(unreadable(table.writes()[-1]))

            cycle.run_cycle(warehouse, NOW, on_step=make_writes_unreadable)
    assert values(warehouse.run_log.read()) == [
        (1, NOW, 3, 4, 5, "cycle"),
        (2, NOW, 2, 2, 7, "cycle"),
    ]
    body_by_run_id = dict(values(warehouse.outbox.read(), "run_id", "body"))
    assert "<td>3</td>" in body_by_run_id[1] and "<td>2</td>" in body_by_run_id[2]


def test_rows_are_counted_once_in_retried_empty_and_earlier_writes(spark, warehouse):
    def fail_once_after_all_rows(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    sales_df = spark.range(0, 400, 1, 4).selectExpr(f"string(id) AS {KEY}")
    warehouse.target.append(sales_df.limit(7), "earlier")
    target = warehouse.pinned().target
    retried_write = target.append(
        sales_df.mapInArrow(fail_once_after_all_rows, sales_df.schema)
    )
    writes = [
        retried_write,
        target.append(sales_df.limit(0)),
        target.append(sales_df, "earlier"),
    ]
    counts_df = spark.range(1).select(
        *map(target.row_count, writes), target.row_count(*writes), target.row_count()
    )
    assert values(counts_df) == [(400, 0, 7, 407, 0)]


def test_archiving_aggregates_row_ids_once(spark, warehouse, monkeypatch):
    events = [
        (INSERT, 1, "A"),
        (INSERT, 2, "gone"),
        (DELETE, 2, "gone"),
        (DELETE, 3, None),
        *[(INSERT, None, "B")] * 2,
    ]
    warehouse.changes.append(
        make_change_log_df(spark, *((0, *event) for event in events))
    )
    plans, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_write(*args),
    )
    warehouse.feed.consume(warehouse.archive)
    assert "HashAggregate" not in plans[0].split("InMemoryRelation")[0]
    assert values(warehouse.archive.read(), KEY) == [None, "A", "B", "B"]


@pytest.mark.parametrize("large", [False, True])
def test_get_keyless_or_later_rows_scans_landing_once(
    spark, warehouse, monkeypatch, large
):
    if large:
        monkeypatch.setattr(joins, "_BYTES_PER_ROW", joins.BROADCAST_BYTES)
    warehouse.landing.append(
        make_landing_df(spark, *map(sale, [None, "A", "old", None, "twice"]))
    )
    inserts = [
        (0, INSERT, 3, "old"),
        (1, INSERT, 2, "A"),
        (2, INSERT, 4, None),
        *[(3, INSERT, 5, "twice")] * 2,
    ]
    changes_df = make_change_log_df(
        spark,
        *inserts,
        (4, INSERT, 6, "B"),
        (5, DELETE, 6, "B"),
        (6, DELETE, 7, None),
        (7, DELETE, 8, "C"),
    )
    with overridden(spark, HINTED_BROADCAST_ONLY):
        at_start_df, at_end_df = (
            changes.get_keyless_or_later_rows(
                warehouse.landing.read(), changes_df, minute(offset)
            )
            for offset in (0, 9)
        )
        assert values(at_start_df, "row_id", KEY, "inserted_at", "deleted_at") == [
            (1, None, None, None),
            (2, "A", minute(1), None),
            (4, None, minute(2), None),
            *[(5, "twice", minute(3), None)] * 2,
            (6, "B", minute(4), minute(5)),
            (7, None, None, minute(6)),
        ]
        assert values(at_end_df, "row_id") == [1, 4]
        assert (
            get_physical_plan(at_start_df.select("sale_dollars")).count(
                "sale_dollars:double"
            )
            == 1
        )
        assert ("SortMergeJoin" in get_physical_plan(at_start_df)) == large
