"""Merge and load status reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from caskline.audit import loads
from caskline.functions import clock
from caskline.operators import merge, status
from caskline.plans import cycle
from caskline.queries.workspace import (
    AS_OF,
    DASHBOARD_URL,
    scalar_aggregate,
    create_working_copy,
)
from caskline.schema import LOAD_FAILED, LOADED, PARTIALLY_LOADED
from caskline.sources.snapshot import Snapshot


def status_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the status report rows: the merge count, then the last day's loaded, partial and failed files."""
    snapshot = Snapshot(spark, data_dir)
    insert_count = merge.count_rows_to_insert(snapshot.landing, snapshot.target)
    return status.build_status_digest(insert_count, snapshot.history, as_of).orderBy(
        "section", "file_name", "last_load_time"
    )


def files_loaded(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return files fully loaded in the last day."""
    return status.get_recent_loads(Snapshot(spark, data_dir).history, LOADED, as_of)


def files_partially_loaded(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return files partially loaded in the last day, with their first error."""
    return status.get_recent_loads(
        Snapshot(spark, data_dir).history, PARTIALLY_LOADED, as_of
    )


def files_failed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return files that failed to load in the last day, with their first error."""
    return status.get_recent_loads(
        Snapshot(spark, data_dir).history, LOAD_FAILED, as_of
    )


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    dashboard_url: str = DASHBOARD_URL,
) -> DataFrame:
    """Enqueue the HTML status message for the next run and return the outbox."""
    warehouse = create_working_copy(spark, data_dir)
    insert_count = merge.count_rows_to_insert(
        warehouse.landing.read(), warehouse.target.read()
    )
    cycle.enqueue_status_message(
        warehouse, cycle.get_next_run_id(warehouse), insert_count, as_of, dashboard_url
    )
    return warehouse.outbox.read()


def merge_count_message(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the merge, enqueue plain-text and Markdown messages, and return the insert count with both bodies."""
    warehouse = create_working_copy(spark, data_dir)
    cycle.run_merge(warehouse, as_of, notify=True)
    outbox = warehouse.outbox.read()
    return warehouse.run_log.appended().select(
        "rows_inserted",
        scalar_aggregate(
            outbox.filter("mime_type = 'text/plain'"), F.max("body")
        ).alias("plain_body"),
        scalar_aggregate(
            outbox.filter("mime_type = 'text/markdown'"), F.max("body")
        ).alias("markdown_body"),
    )


def file_merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a message for each file telling its sender how many of its rows the next merge will insert."""
    snapshot = Snapshot(spark, data_dir)
    inserts_by_file = merge.get_rows_to_insert(
        snapshot.landing, snapshot.target
    ).groupBy("file_name")
    return inserts_by_file.agg(status.format_count_message(count("*")).alias("message"))


def load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load with its timestamp in the status report format."""
    history = Snapshot(spark, data_dir).history
    return history.select(
        "file_name",
        "status",
        clock.format_time(col("last_load_time")).alias("last_load_time"),
    )


def report_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load with the time it leaves the status report's one-day lookback window."""
    history = Snapshot(spark, data_dir).history
    return history.select(
        "file_name",
        "last_load_time",
        clock.add_days(col("last_load_time"), 1).alias("reported_until"),
    )


def load_ages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Return the whole seconds from each file's latest load to ``as_of`` (the current time if ``None``)."""
    latest_loads = (
        Snapshot(spark, data_dir)
        .history.groupBy("file_name")
        .agg(F.max("last_load_time").alias("last_load_time"))
    )
    latest_loads = latest_loads.withColumn("as_of", clock.at(as_of))
    return latest_loads.withColumn(
        "age_seconds", (col("as_of") - col("last_load_time")).cast("long")
    )


def unresolved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose latest load failed or was partial, so they can be resent."""
    return loads.find_unresolved_files(Snapshot(spark, data_dir).history)


def load_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed and partial loads by the cause of their first error."""
    return loads.summarize_load_errors(Snapshot(spark, data_dir).history)


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose row counts differ between the load history and landing."""
    snapshot = Snapshot(spark, data_dir)
    return loads.find_count_mismatches(snapshot.history, snapshot.landing)


def load_to_cycle_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency between loading rows into landing and the next cycle, by load date."""
    snapshot = Snapshot(spark, data_dir)
    return loads.compute_cycle_latency(snapshot.landing, snapshot.run_log)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving sales in landing to show how long each year's revenue keeps changing."""
    return loads.summarize_late_arrivals(Snapshot(spark, data_dir).landing)
