import time
from collections.abc import Callable
from datetime import timedelta

import pytest

from caskline import Warehouse, incremental_run, initial_load
from caskline.plans import cycle, edits, pipeline
from caskline.schema import CHANGES_SCHEMA, KEY, SALE_COLUMNS
from caskline.sources.folder import Folder
from caskline.streaming.cycles import (
    CycleReplay,
    TaskReplay,
    start_cycles,
    start_merges,
)
from caskline.streaming.ingest import start_ingest
from caskline.streaming.runner import replay, split_at_boundaries
from tests.faults import Crash, crash_after_write, crash_before_write, unreadable
from tests.support import (
    NOW,
    make_csv_line,
    make_df,
    make_landing_df,
    remove_superseded_files,
    sale,
    list_table_files,
    make_target_df,
    upload_to_stage,
    values,
)

CYCLE_TABLES = [
    "liquor_target",
    "sales_final",
    "liquor_archive",
    "outbox",
    "cycle_runs",
]


def insert(warehouse, *keys):
    edits.insert_rows(
        warehouse,
        make_target_df(warehouse.spark, *(sale(key, sale_dollars=1.0) for key in keys)),
        NOW,
    )


def wait_until(condition: Callable[[], object], timeout_seconds: int = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("table", CYCLE_TABLES)
def test_cycle_recovers_from_crash_after_any_write(spark, warehouse, table):
    insert(warehouse, "A", "A", None)
    with crash_after_write(table), pytest.raises(Crash):
        cycle.run_cycle(warehouse, NOW)

    restarted = Warehouse(spark, warehouse.root)
    cycle.run_cycle(restarted, NOW + timedelta(hours=1))
    assert values(restarted.run_log.read()) == [(1, NOW, 3, 3, 3, "cycle")]
    assert (
        values(restarted.target.read(), KEY)
        == values(restarted.archive.read(), KEY)
        == [None, "A", "A"]
    )
    assert values(restarted.revenue.read(), "sales") == [3.0]
    assert values(restarted.outbox.read(), "run_id") == [1]
    assert cycle.run_if_changed(restarted) is None


def test_rows_arriving_during_outage_are_merged_before_archiving(warehouse, stage):
    insert(warehouse, "A")
    with crash_after_write("liquor_target"), pytest.raises(Crash):
        cycle.run_cycle(warehouse, NOW)
    upload_to_stage(stage, "b.csv", make_csv_line("B"))
    incremental_run(stage, warehouse, NOW)
    assert values(
        warehouse.run_log.read(), "run_id", "rows_inserted", "changes_archived"
    ) == [(1, 1, 1), (2, 1, 1)]
    assert (
        values(warehouse.target.read(), KEY)
        == values(warehouse.archive.read(), KEY)
        == ["A", "B"]
    )


def test_run_if_changed_resumes_interrupted_run_without_pending_changes(warehouse):
    insert(warehouse, "A")
    with crash_before_write("outbox"), pytest.raises(Crash):
        cycle.run_cycle(warehouse, NOW)
    assert not warehouse.feed.has_changes()
    assert cycle.run_if_changed(warehouse).run_id == 1
    assert warehouse.outbox.read().count() == 1


def test_run_if_changed_writes_nothing_without_net_changes(warehouse):
    insert(warehouse, "A")
    edits.delete_lines(warehouse, "A")
    files_before = list_table_files(warehouse)
    assert cycle.run_if_changed(warehouse) is None
    assert list_table_files(warehouse) == files_before


def test_downstream_tasks_run_independently_after_merge_succeeds(warehouse):
    insert(warehouse, "A")
    with crash_before_write("liquor_target"), pytest.raises(Crash):
        cycle.run_fan_out(warehouse)
    assert not (warehouse.revenue.writes() or warehouse.archive.writes())
    with crash_before_write("sales_final"), pytest.raises(Crash):
        cycle.run_fan_out(warehouse)
    assert values(warehouse.archive.read(), KEY) == ["A"]
    cycle.run_fan_out(warehouse)
    assert [
        len(table.writes())
        for table in (warehouse.target, warehouse.revenue, warehouse.archive)
    ] == [1, 1, 1]


def test_unconditional_merge_logs_and_reports_zero_rows(warehouse):
    cycle.run_merge(warehouse, NOW, notify=True)
    assert values(warehouse.run_log.read(), "run_id", "rows_inserted") == [(1, 0)]
    bodies = dict(values(warehouse.outbox.read(), "mime_type", "body"))
    assert bodies["text/plain"] == "no. of rows inserted are 0"
    assert bodies["text/markdown"].splitlines()[2] == "| 0 |"


def test_initial_load_overwrites_existing_tables(warehouse, stage):
    upload_to_stage(
        stage,
        "a.csv",
        make_csv_line("A", sale_dollars="1.5"),
        make_csv_line("", sale_dollars="2"),
    )
    insert(warehouse, "old")
    incremental_run(stage, warehouse, NOW)
    assert initial_load(stage, warehouse, NOW).run_id == 2
    sales = [
        values(table.read(), *SALE_COLUMNS)
        for table in (warehouse.landing, warehouse.target, warehouse.archive)
    ]
    assert sales[0] == sales[1] == sales[2]
    assert values(warehouse.revenue.read(), "sales") == [3.5]
    assert values(warehouse.history.read(), "file_name") == ["a.csv"]


def test_pipeline_resumes_after_compaction_and_retention(spark, warehouse, stage):
    for name in "ab":
        upload_to_stage(stage, f"{name}.csv", make_csv_line(name))
        incremental_run(stage, warehouse, NOW)
    pipeline.compact_tables(warehouse)
    remove_superseded_files(warehouse)
    upload_to_stage(stage, "c.csv", make_csv_line("c"))
    incremental_run(stage, Warehouse(spark, warehouse.root), NOW)
    assert values(warehouse.run_log.read(), "run_id", "rows_inserted") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert values(warehouse.archive.read(), KEY) == ["a", "b", "c"]
    assert len(set(values(warehouse.landing.read(), "row_id"))) == 3


@pytest.mark.parametrize("table", ["liquor_landing", "liquor_archive"])
def test_retention_preserves_writes_needed_for_crash_recovery(warehouse, stage, table):
    upload_to_stage(stage, "a.csv", make_csv_line("A"), make_csv_line(""))
    with crash_after_write(table), pytest.raises(Crash):
        incremental_run(stage, warehouse, NOW)
    pipeline.compact_tables(warehouse)
    remove_superseded_files(warehouse)
    incremental_run(stage, warehouse, NOW)
    assert values(warehouse.run_log.read()) == [(1, NOW, 2, 2, 2, "cycle")]
    assert values(warehouse.archive.read(), KEY) == [None, "A"]


def test_streaming_pipeline_updates_revenue_from_staged_file(warehouse, stage):
    upload_to_stage(stage, "a.csv", make_csv_line("A", sale_dollars="4"))
    queries = [
        start_ingest(stage, warehouse, interval="200 milliseconds"),
        start_cycles(warehouse, "200 milliseconds"),
    ]
    try:
        wait_until(lambda: warehouse.run_log.writes() and warehouse.history.writes())
    finally:
        for query in queries:
            query.stop()
    assert values(warehouse.revenue.read(), "sales") == [4.0]
    assert values(warehouse.run_log.read(), "rows_inserted") == [1]


def test_streaming_merge_runs_without_changes(warehouse):
    query = start_merges(warehouse, "200 milliseconds")
    try:
        wait_until(lambda: len(warehouse.run_log.writes()) >= 2)
    finally:
        query.stop()
    assert values(warehouse.run_log.read(), "run_id", "rows_inserted")[:2] == [
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize("cuts, crashes", [([], False), ([2, 5, 8], False), ([], True)])
def test_cycle_replay_is_independent_of_batching_and_restarts(
    spark, warehouse, tmp_path, cuts, crashes
):
    def at_minute(offset):
        return NOW + timedelta(minutes=offset)

    change_log = [
        (1, "INSERT", 1, "A"),
        (3, "INSERT", 2, None),
        (4, "INSERT", 3, "cancelled"),
        (5, "DELETE", 3, "cancelled"),
        (7, "DELETE", 1, "A"),
        (8, "INSERT", 4, "B"),
    ]
    changes_df = make_df(
        spark,
        CHANGES_SCHEMA,
        (
            sale(key, changed_at=at_minute(offset), change_action=action, row_id=row_id)
            for offset, action, row_id, key in change_log
        ),
    )
    landing_df = make_landing_df(spark, sale(None, row_id=2), sale("B", row_id=4))
    input_dir = str(tmp_path / "inbox")
    batches = split_at_boundaries(
        changes_df, "changed_at", [at_minute(boundary) for boundary in cuts]
    )
    if crashes:
        with crash_after_write("liquor_archive"), pytest.raises(
            Exception, match="Crash"
        ):
            replay(
                batches, input_dir, CycleReplay(warehouse, landing_df, changes_df).start
            )
        batches = [changes_df.limit(0)]
    cycle_replay = CycleReplay(Warehouse(spark, warehouse.root), landing_df, changes_df)
    replay(batches, input_dir, cycle_replay.start)
    cycle_replay.finish()
    assert values(warehouse.run_log.read()) == [
        (1, at_minute(3), 2, 2, 2, "cycle"),
        (2, at_minute(9), 2, 2, 4, "cycle"),
    ]
    assert values(warehouse.outbox.read(), "run_id") == [1, 2]


@pytest.mark.parametrize(
    "table, other", list(zip(CYCLE_TABLES, [cycle.run_merge, cycle.run_fan_out] * 3))
)
def test_other_task_first_resumes_interrupted_cycle_with_original_steps(
    warehouse, table, other
):
    insert(warehouse, "A")
    with crash_after_write(table), pytest.raises(Crash):
        cycle.run_cycle(warehouse, NOW, "https://dashboard.example")
    insert(warehouse, "B")
    run = other(warehouse)
    assert values(warehouse.run_log.read(), "run_id", "task", "target_rows") == [
        (1, "cycle", 1),
        (2, run.task, 2),
    ]
    (message,) = warehouse.outbox.read().collect()
    assert message.run_id == 1 and "https://dashboard.example" in message.body


def test_resumed_merge_is_not_reported_as_cycle(warehouse):
    with crash_after_write("liquor_target"), pytest.raises(Crash):
        cycle.run_merge(warehouse)
    assert cycle.run_if_changed(warehouse) is None
    assert (
        values(warehouse.run_log.read(), "task") == ["merge"]
        and not warehouse.outbox.writes()
    )


def test_cycle_avoids_repeated_listings_and_counts_target_rows_incrementally(
    warehouse, monkeypatch
):
    insert(warehouse, "A")
    cycle.run_cycle(warehouse)
    insert(warehouse, "B")
    list_calls, original_list = [], Folder._list
    monkeypatch.setattr(
        Folder,
        "_list",
        lambda *args: list_calls.append((args[0].uri, args[1])) or original_list(*args),
    )
    cycle.run_if_changed(warehouse)
    assert len(list_calls) == len(set(list_calls)) <= 20

    with unreadable(warehouse.target.current()[0]):
        single_row_df = make_target_df(warehouse.spark, sale("C"))
        cycle.run_task(
            warehouse,
            cycle.MERGE_TASK,
            merge=lambda tables, _, label: tables.target.append(single_row_df, label),
        )
    assert values(warehouse.run_log.read(), "target_rows") == [1, 2, 3]


def test_task_replay_recovers_from_crash_and_reads_landing_only_on_first_trigger(
    spark, warehouse, tmp_path
):
    change_log = [
        (0, "INSERT", 1, None),
        (0, "INSERT", 2, None),
        (1, "DELETE", 1, None),
        (1, "INSERT", 3, "A"),
    ]
    changes_df = make_df(
        spark,
        CHANGES_SCHEMA,
        (
            sale(
                key,
                changed_at=NOW + timedelta(minutes=offset),
                change_action=action,
                row_id=row_id,
            )
            for offset, action, row_id, key in [*change_log, (9, "INSERT", 4, "late")]
        ),
    )
    landing_write = warehouse.landing.append(
        make_landing_df(
            spark, sale(None, row_id=2), sale("A", row_id=3), sale(row_id=4)
        )
    )
    task_replay = TaskReplay(
        warehouse, warehouse.landing.read(), changes_df, NOW, NOW + timedelta(minutes=1)
    )
    with crash_before_write("outbox"), pytest.raises(Exception, match="Crash"):
        replay([changes_df], str(tmp_path / "inbox"), task_replay.start)
    with unreadable(landing_write):
        replay([changes_df.limit(0)], str(tmp_path / "inbox"), task_replay.start)
        task_replay.finish()
    runs = values(
        warehouse.run_log.read(), "run_id", "task", "rows_inserted", "changes_archived"
    )
    assert runs == [(1, "cycle", 2, 2), (2, "graph", 2, 0), (3, "graph", 2, 2)]
    assert values(warehouse.outbox.read(), "run_id") == [1] and values(
        warehouse.feed.pending(), KEY
    ) == ["late"]
