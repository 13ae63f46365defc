"""End-to-end pipeline runs, each returning metrics read back from the tables it wrote."""

from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from caskline.analytics.revenue import sort_by_year_and_sales
from caskline.functions import money
from caskline.operators.status import last_day
from caskline.plans import cycle, edits, pipeline
from caskline.queries.workspace import (
    AS_OF,
    DASHBOARD_URL,
    scalar_aggregate,
    create_scratch_stage,
    create_empty_warehouse,
    restore_stage,
    create_working_copy,
)
from caskline.schema import KEY, LOAD_FAILED, LOADED, PARTIALLY_LOADED
from caskline.session import new_scratch_path
from caskline.sources.restore import restore_files
from caskline.sources.snapshot import Snapshot
from caskline.sources.warehouse import Warehouse
from caskline.streaming.cycles import CycleReplay, TaskReplay
from caskline.streaming.ingest import catch_up
from caskline.streaming.runner import (
    split_into_time_batches,
    replay,
    split_at_boundaries,
)


class _SimulatedInterruption(Exception):
    """Raised to interrupt a cycle deliberately and test its recovery."""


def elt_initial_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Create the tables, load every staged file, run one cycle, and return the published revenue."""
    warehouse = create_empty_warehouse(spark)
    pipeline.initial_load(
        restore_stage(spark, data_dir), warehouse, as_of, DASHBOARD_URL
    )
    return sort_by_year_and_sales(warehouse.revenue.read())


def elt_incremental_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load new files into the existing tables, run one cycle, and return the published revenue."""
    warehouse = create_working_copy(spark, data_dir)
    pipeline.incremental_run(
        restore_stage(spark, data_dir), warehouse, as_of, DASHBOARD_URL
    )
    return sort_by_year_and_sales(warehouse.revenue.read())


def elt_cycle(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run one cycle and return a single-row summary of its table metrics and file load statuses."""
    warehouse = create_working_copy(spark, data_dir)
    cycle.run_cycle(warehouse, as_of, DASHBOARD_URL)
    revenue = warehouse.revenue.read()
    recent_loads = last_day(warehouse.history.read(), as_of)
    return warehouse.run_log.appended().select(
        "run_id",
        "run_time",
        "rows_inserted",
        "target_rows",
        scalar_aggregate(revenue).alias("revenue_rows"),
        scalar_aggregate(revenue, money.total("sales")).alias("total_sales"),
        "changes_archived",
        scalar_aggregate(warehouse.archive.read()).alias("archive_rows"),
        scalar_aggregate(recent_loads, count_if(col("status") == LOADED)).alias(
            "files_loaded"
        ),
        scalar_aggregate(
            recent_loads, count_if(col("status") == PARTIALLY_LOADED)
        ).alias("files_partially_loaded"),
        scalar_aggregate(recent_loads, count_if(col("status") == LOAD_FAILED)).alias(
            "files_failed"
        ),
    )


def cycle_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    stop_after: str = "archive",
) -> DataFrame:
    """Simulate a failure after the ``stop_after`` step, restart the cycle, and summarize the final tables."""

    def interrupt(step: str) -> None:
        if step == stop_after:
            raise _SimulatedInterruption(step)

    root = create_working_copy(spark, data_dir).root
    with suppress(_SimulatedInterruption):
        cycle.run_cycle(Warehouse(spark, root), as_of, DASHBOARD_URL, on_step=interrupt)
    warehouse = Warehouse(spark, root)
    cycle.run_cycle(warehouse, as_of, DASHBOARD_URL)

    target = warehouse.target.read()
    return warehouse.run_log.appended().select(
        "run_id",
        "rows_inserted",
        scalar_aggregate(target).alias("target_rows"),
        scalar_aggregate(target, count_if(col(KEY).isNull())).alias("null_key_rows"),
        scalar_aggregate(warehouse.revenue.read(), money.total("sales")).alias(
            "total_sales"
        ),
        scalar_aggregate(warehouse.archive.read()).alias("archive_rows"),
        scalar_aggregate(warehouse.feed.pending()).alias("pending_changes"),
        scalar_aggregate(warehouse.outbox.read()).alias("outbox_rows"),
        scalar_aggregate(warehouse.run_log.read()).alias("log_rows"),
    )


def triggered_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log through the three-minute trigger, and return the run log of the triggered cycles."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir, without=("landing_changes",))
    cycle_replay = CycleReplay(
        warehouse, snapshot.landing, snapshot.changes, DASHBOARD_URL
    )
    replay(
        split_into_time_batches(snapshot.changes, "changed_at"),
        new_scratch_path(spark, "inbox"),
        cycle_replay.start,
    )
    cycle_replay.finish()
    return warehouse.run_log.appended().select(
        "run_time", "rows_inserted", "changes_archived", "target_rows"
    )


def scheduled_tasks(
    spark: SparkSession,
    data_dir: str,
    first_tick: datetime = AS_OF - timedelta(minutes=6),
    last_tick: datetime = AS_OF,
) -> DataFrame:
    """Stream the change log through the one-minute task graph and three-minute cycle; return one row per run."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir, without=("landing_changes",))
    task_replay = TaskReplay(
        warehouse,
        snapshot.landing,
        snapshot.changes,
        first_tick,
        last_tick,
        DASHBOARD_URL,
    )
    replay(
        split_into_time_batches(snapshot.changes, "changed_at"),
        new_scratch_path(spark, "inbox"),
        task_replay.start,
    )
    task_replay.finish()

    runs = warehouse.run_log.labelled(*warehouse.run_log.appends_since(0))
    revenue_by_label = warehouse.revenue.labelled(*warehouse.revenue.writes()).groupBy(
        "label"
    )
    runs = runs.join(
        revenue_by_label.agg(money.total("sales").alias("total_sales")), "label", "left"
    )
    runs = runs.join(
        warehouse.outbox.read().groupBy("run_id").count(), "run_id", "left"
    )
    # An unpartitioned window is safe here: there are at most two runs per tick.
    cumulative_window = Window.orderBy("run_id")
    return runs.select(
        "run_id",
        "run_time",
        "task",
        "rows_inserted",
        "target_rows",
        (
            scalar_aggregate(snapshot.archive)
            + F.sum("changes_archived").over(cumulative_window)
        ).alias("archive_rows"),
        zeroifnull(F.sum("count").over(cumulative_window)).alias("outbox_rows"),
        "total_sales",
    )


def suspend_resume(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    pause: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Run ingestion and the cycle before a pause, after it, and again with no new files; return one row per session."""
    snapshot = Snapshot(spark, data_dir)
    stage = create_scratch_stage(spark)
    root = create_empty_warehouse(spark).root

    def run_session(session_no: int, run_time: datetime) -> DataFrame:
        warehouse = Warehouse(spark, root)
        history_offset = warehouse.history.position()
        run_log_offset = warehouse.run_log.position()
        catch_up(stage, warehouse, run_time, DASHBOARD_URL)
        loads = warehouse.history.appended(history_offset)
        runs = warehouse.run_log.appended(run_log_offset)
        return loads.agg(
            count("*").alias("files_read"), F.sum("rows_loaded").alias("rows_loaded")
        ).select(
            lit(session_no).alias("session_no"),
            "*",
            scalar_aggregate(runs, F.sum("rows_inserted")).alias("rows_inserted"),
            scalar_aggregate(warehouse.landing.read()).alias("landing_rows"),
            scalar_aggregate(warehouse.target.read()).alias("target_rows"),
            scalar_aggregate(warehouse.archive.read()).alias("archive_rows"),
        )

    files_before_pause, files_during_pause = split_at_boundaries(
        snapshot.staged_files, "modified_at", [as_of - pause]
    )
    restore_files(stage, files_before_pause, snapshot.staged_lines)
    first_summary = run_session(1, as_of - pause)
    restore_files(stage, files_during_pause, snapshot.staged_lines)
    return (
        first_summary.union(run_session(2, as_of))
        .union(run_session(3, as_of))
        .fillna(0)
    )


def fan_out_sinks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge, then refresh revenue and archive changes in parallel; return each sink's row count and dollar total."""
    warehouse = create_working_copy(spark, data_dir)
    cycle.run_fan_out(warehouse, as_of)
    sinks = {
        "target": (warehouse.target, "sale_dollars"),
        "revenue": (warehouse.revenue, "sales"),
        "archive": (warehouse.archive, "sale_dollars"),
    }
    totals = (
        table.read().agg(
            lit(sink).alias("sink"),
            count("*").alias("row_count"),
            money.total(amount_col).alias("total_dollars"),
        )
        for sink, (table, amount_col) in sinks.items()
    )
    return reduce(DataFrame.union, totals)


def run_log(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, runs: int = 3
) -> DataFrame:
    """Run the unconditional merge once a minute after ``as_of``, and return the full run log."""
    warehouse = create_working_copy(spark, data_dir)
    for minute in range(1, runs + 1):
        cycle.run_merge(warehouse, as_of + timedelta(minutes=minute))
    return warehouse.run_log.read().select("run_id", "run_time", "rows_inserted")


def cycle_after_edits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply the manual entries and delete requests, run the cycle they trigger, and return its run log."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir)
    edits.insert_entries(warehouse, snapshot.manual_entries, as_of)
    edits.delete_lines(warehouse, snapshot.delete_requests, as_of)
    cycle.run_if_changed(warehouse, as_of, DASHBOARD_URL)
    return warehouse.run_log.appended().drop("task")
