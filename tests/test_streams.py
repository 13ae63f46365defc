"""Tests for streaming aggregations with out-of-order rows and retried micro-batches."""

from datetime import timedelta

import pytest

from caskline import Warehouse
from caskline.analytics.revenue import REVENUE_GROUP_KEYS
from caskline.operators.joins import HOT_KEY_ROWS
from caskline.plans import edits
from caskline.queries import streams_sql
from caskline.schema import LOAD_FAILED, LOAD_HISTORY_SCHEMA
from caskline.sources.snapshot import Snapshot
from caskline.streaming.bursts import BURST_LOG_SCHEMA, FAILURE_BURSTS
from caskline.streaming.monitors import LOAD_HEALTH, STORE_DELTAS
from caskline.streaming.revenue import live_revenue, start_live_revenue
from caskline.streaming.runner import split_into_time_batches, replay
from tests.awkward import generate_edge_case_tables, write_snapshot
from tests.faults import crash_after_write
from tests.support import (
    NOW,
    assert_matches_sql,
    make_df,
    make_landing_df,
    sale,
    make_target_df,
    values,
)


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> Snapshot:
    return Snapshot(
        spark,
        write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
        ),
    )


def replay_with_batch_failure(df, input_dir, table_name, start_query):
    """Replay ``df`` in three random batches. The second batch fails just after writing to ``table_name``."""
    first_batch, second_batch, third_batch = df.randomSplit([1.0, 1.0, 1.0], seed=4)
    replay([first_batch], input_dir, start_query)
    with crash_after_write(table_name), pytest.raises(Exception, match="Crash"):
        replay([second_batch], input_dir, start_query)
    replay([third_batch], input_dir, start_query)


def test_time_batches_contain_each_row_once(snapshot):
    batches = split_into_time_batches(snapshot.history, "last_load_time")
    assert len(batches) == 3
    assert values(batches[0].union(batches[1]).union(batches[2])) == values(
        snapshot.history
    )


@pytest.mark.parametrize(
    "monitor, source, sql",
    [
        (STORE_DELTAS, "changes", streams_sql.STREAM_STORE_DELTAS),
        (LOAD_HEALTH, "history", streams_sql.STREAM_LOAD_HEALTH),
        (FAILURE_BURSTS, "history", streams_sql.STREAM_FAILURE_BURSTS),
    ],
    ids=["store_deltas", "load_health", "failure_bursts"],
)
def test_monitors_count_each_row_once(
    snapshot, warehouse, tmp_path, monitor, source, sql
):
    source_df = getattr(snapshot, source)
    input_dir = str(tmp_path / "inbox")
    replay_with_batch_failure(
        source_df,
        input_dir,
        monitor.name,
        lambda stream: monitor.start(stream, warehouse),
    )
    assert_matches_sql(monitor.read(warehouse), sql, snapshot.folder)


@pytest.mark.parametrize("table", ["live_revenue_ledger", "live_revenue"])
def test_live_revenue_counts_each_first_delivery_once(
    snapshot, warehouse, tmp_path, table
):
    input_dir = str(tmp_path / "inbox")
    replay_with_batch_failure(
        snapshot.landing,
        input_dir,
        table,
        lambda stream: start_live_revenue(stream, warehouse),
    )
    totals_df = (
        live_revenue(warehouse)
        .read()
        .select(*REVENUE_GROUP_KEYS, "line_count", "sales")
    )
    assert_matches_sql(totals_df, streams_sql.STREAM_ANNUAL_REVENUE, snapshot.folder)


def test_delivery_with_earlier_timestamp_replaces_counted_delivery(
    spark, warehouse, tmp_path
):
    def replay_sale(city, days_ago, amount):
        row = sale(
            "A",
            city=city,
            loaded_at=NOW - timedelta(days=days_ago),
            sale_dollars=amount,
        )
        replay(
            [make_landing_df(spark, row)],
            str(tmp_path / "inbox"),
            lambda stream: start_live_revenue(stream, warehouse),
        )
        return values(live_revenue(warehouse).read(), "city", "line_count", "sales")

    assert replay_sale("X", 1, 5.0) == [("X", 1, 5.0)]
    assert replay_sale("Y", 2, 7.0) == [("Y", 1, 7.0)]
    assert replay_sale("Y", 3, None) == [("Y", 1, None)]
    assert replay_sale("Y", 3, 2.0) == [("Y", 2, 2.0)]
    assert replay_sale("X", 1, 5.0) == [("Y", 2, 2.0)]


def test_live_revenue_counts_only_first_delivery_of_hot_key(spark, warehouse, tmp_path):
    hot_key_rows = [
        sale("A", loaded_at=NOW + timedelta(seconds=i), sale_dollars=5.0)
        for i in range(HOT_KEY_ROWS)
    ]
    other_rows = [sale("B", sale_dollars=1.0), sale(None, sale_dollars=0.5)]
    redelivered_row = sale("A", loaded_at=NOW + timedelta(days=1), sale_dollars=100.0)
    batches = [
        make_landing_df(spark, redelivered_row),
        make_landing_df(spark, *hot_key_rows, *other_rows),
    ]
    replay(
        batches,
        str(tmp_path / "inbox"),
        lambda stream: start_live_revenue(stream, warehouse),
    )
    assert values(live_revenue(warehouse).read(), "line_count", "sales") == [(3, 6.5)]


def test_late_arriving_failure_merges_two_bursts(spark, warehouse, tmp_path):
    year_start = NOW.replace(day=1)

    def replay_failures(*minute_offsets):
        loads = [
            {
                "file_name": "a.csv",
                "status": LOAD_FAILED,
                "last_load_time": year_start + timedelta(minutes=offset),
            }
            for offset in minute_offsets
        ]
        batches = [make_df(spark, LOAD_HISTORY_SCHEMA, loads)]
        replay(
            batches,
            str(tmp_path / "inbox"),
            lambda stream: FAILURE_BURSTS.start(stream, warehouse),
        )
        return values(FAILURE_BURSTS.read(warehouse), "failures", "files")

    assert replay_failures(-50, -29, 31, 32, 63) == [(2, 1), (2, 1)]
    assert replay_failures(1) == [(5, 1)]

    FAILURE_BURSTS.compact(warehouse)
    assert replay_failures(900, 901) == [(2, 1), (5, 1)]
    burst_log = warehouse.table(FAILURE_BURSTS.name, BURST_LOG_SCHEMA)
    assert values(burst_log.appended(), "failures", "sign") == [(2, 1)]


def test_monitor_processes_new_changes_from_table_stream(
    spark, tmp_path, tmp_path_factory
):
    initial_change = sale(
        "A", change_id=1, row_id=1, change_action="INSERT", sale_dollars=2.0
    )
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("source"), {"landing_changes": [initial_change]}
    )
    warehouse = Warehouse.adopt(spark, str(tmp_path), snapshot_dir)

    def refresh_net_sales():
        STORE_DELTAS.start(warehouse.changes.stream(), warehouse).awaitTermination()
        return values(STORE_DELTAS.table(warehouse).read(), "net_sales")

    assert refresh_net_sales() == [2.0]
    edits.insert_rows(
        warehouse,
        make_target_df(spark, sale("B", sale_dollars=3.0), sale("C", sale_dollars=4.0)),
    )
    edits.delete_lines(warehouse, "B")
    assert refresh_net_sales() == [6.0]
