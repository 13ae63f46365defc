"""Streaming jobs backfilled from a snapshot in batches, with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from caskline.analytics.revenue import REVENUE_GROUP_KEYS
from caskline.queries.workspace import create_empty_warehouse
from caskline.session import new_scratch_path
from caskline.sources.snapshot import Snapshot
from caskline.streaming.bursts import FAILURE_BURSTS, BurstMonitor
from caskline.streaming.monitors import LOAD_HEALTH, STORE_DELTAS, Monitor
from caskline.streaming.revenue import LANDED_COLUMNS, live_revenue, start_live_revenue
from caskline.streaming.runner import split_into_time_batches, replay


def stream_annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual revenue as rows arrive, counting only the first delivery of each invoice line."""
    warehouse = create_empty_warehouse(spark)
    batches = split_into_time_batches(
        Snapshot(spark, data_dir).landing.select(*LANDED_COLUMNS), "loaded_at"
    )
    replay(
        batches,
        new_scratch_path(spark, "inbox"),
        lambda stream: start_live_revenue(stream, warehouse),
    )
    return (
        live_revenue(warehouse)
        .read()
        .select(*REVENUE_GROUP_KEYS, "line_count", "sales")
    )


def stream_store_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net changes to each store's yearly totals from the change feed, subtracting deletes."""
    required_columns = (
        "changed_at",
        "change_action",
        "date",
        "store_name",
        "sale_dollars",
        "bottles_sold",
    )
    return _backfill(
        STORE_DELTAS,
        Snapshot(spark, data_dir).changes.select(*required_columns),
        "changed_at",
    )


def stream_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load counts by status and the row rejection rate."""
    return _backfill(LOAD_HEALTH, Snapshot(spark, data_dir).history, "last_load_time")


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed loads, grouping failures that occur close together into incidents."""
    return _backfill(
        FAILURE_BURSTS, Snapshot(spark, data_dir).history, "last_load_time"
    )


def _backfill(monitor: Monitor | BurstMonitor, rows: DataFrame, time: str) -> DataFrame:
    warehouse = create_empty_warehouse(rows.sparkSession)
    input_dir = new_scratch_path(rows.sparkSession, "inbox")
    replay(
        split_into_time_batches(rows, time),
        input_dir,
        lambda stream: monitor.start(stream, warehouse),
    )
    return monitor.read(warehouse)
