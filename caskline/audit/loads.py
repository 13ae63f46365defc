"""Load monitoring: backlog, failures and ingestion latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    to_date,
    trim,
    when,
    zeroifnull,
)

from caskline.functions import money
from caskline.functions.clock import sale_year
from caskline.operators.asof import with_next_timestamp
from caskline.operators.joins import get_distinct_keys
from caskline.schema import LOAD_FAILED, LOAD_STATUSES, LOADED, PARTIALLY_LOADED
from caskline.session import materialize


def summarize_backlog(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with counts of staged files that are in the load history, empty or pending."""
    known_files = get_distinct_keys(history, "file_name").withColumn("known", lit(True))
    is_new = col("known").isNull()
    is_pending = is_new & (col("size_bytes") > 0)
    counts = listing.join(known_files, "file_name", "left").agg(
        count("*").alias("files_staged"),
        count("known").alias("files_known"),
        count_if(is_new & ~is_pending).alias("files_empty"),
        count_if(is_pending).alias("files_pending"),
        zeroifnull(F.sum(when(is_pending, col("size_bytes")))).alias("pending_bytes"),
        F.min(when(is_pending, col("modified_at"))).alias("oldest_pending"),
    )
    return counts.withColumn(
        "last_load_time", history.agg(F.max("last_load_time")).scalar()
    )


def find_unresolved_files(history: DataFrame) -> DataFrame:
    """Return files whose latest completed load was partial or failed. Ties use the least severe status."""
    completed_loads = history.filter(
        col("last_load_time").isNotNull() & col("status").isin(*LOAD_STATUSES)
    )
    attempts = completed_loads.select(
        "file_name", "last_load_time", "status"
    ).distinct()
    severity = array_position(lit(list(LOAD_STATUSES)), col("status"))
    files = attempts.groupBy("file_name").agg(
        max_by("status", struct("last_load_time", -severity)).alias("status"),
        F.max("last_load_time").alias("last_load_time"),
        count("*").alias("attempts"),
        F.min("last_load_time").alias("first_attempt"),
    )
    return files.filter(col("status") != LOADED)


def summarize_load_errors(history: DataFrame) -> DataFrame:
    """Group partial and failed loads by first error, truncated at its quoted value and with numbers masked."""
    cause = trim(
        regexp_replace(substring_index("first_error_message", "'", 1), "[0-9]+", "#")
    )
    return (
        history.filter(col("status").isin(PARTIALLY_LOADED, LOAD_FAILED))
        .groupBy("status", cause.alias("cause"))
        .agg(
            count("*").alias("loads"),
            count_distinct("file_name").alias("files"),
            F.max("last_load_time").alias("last_seen"),
        )
    )


def find_count_mismatches(history: DataFrame, landing: DataFrame) -> DataFrame:
    """Return files whose landing row count differs from the count in the deduplicated load history."""
    reported = (
        history.distinct()
        .groupBy("file_name")
        .agg(zeroifnull(F.sum("rows_loaded")).alias("reported_rows"))
    )
    landed = (
        landing.filter(col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(count("*").alias("landed_rows"))
    )
    file_counts = reported.join(landed, "file_name", "full").select(
        "file_name",
        col("reported_rows").isNotNull().alias("in_history"),
        "reported_rows",
        "landed_rows",
    )
    return file_counts.fillna(0).filter("reported_rows <> landed_rows")


def compute_cycle_latency(landing: DataFrame, run_log: DataFrame) -> DataFrame:
    """Summarize latency from landing to the next run, measured in whole seconds, and pending rows per load date."""
    loads = materialize(
        landing.groupBy("loaded_at").agg(count("*").alias("rows")), "load-times"
    )
    row_count = col("rows")
    is_processed = col("run_time").isNotNull()
    wait_seconds = (col("run_time") - col("loaded_at")).cast("long")
    return (
        with_next_timestamp(loads, "loaded_at", run_log, "run_time")
        .groupBy(to_date("loaded_at").alias("load_day"))
        .agg(
            F.sum(row_count).alias("landed_rows"),
            F.sum(when(is_processed, 0).otherwise(row_count)).alias("waiting_rows"),
            (
                F.sum(wait_seconds * row_count.cast("double"))
                / F.sum(when(is_processed, row_count))
            ).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def summarize_late_arrivals(landing: DataFrame) -> DataFrame:
    """Return line counts and revenue per sale year, bucketed by days between sale and load."""
    delay_days = datediff(to_date("loaded_at"), "date")
    delay_band = (
        when(delay_days.isNull(), "unknown")
        .when(delay_days < 0, "future")
        .when(delay_days <= 7, "0-7")
        .when(delay_days <= 30, "8-30")
        .when(delay_days <= 365, "31-365")
        .otherwise("over 365")
    )
    return landing.groupBy(sale_year(), delay_band.alias("delay_band")).agg(
        count("*").alias("line_count"),
        money.rounded_total("sale_dollars").alias("sales"),
        F.max(delay_days).alias("max_delay_days"),
    )


def summarize_file_loads(
    listing: DataFrame, history: DataFrame, landing: DataFrame
) -> DataFrame:
    """Return the load count, latest status and landing statistics for each staged file."""
    load_stats = history.groupBy("file_name").agg(
        count("*").alias("loads"),
        F.max(struct("last_load_time", "status"))["status"].alias("status"),
    )
    landing_stats = landing.groupBy("file_name").agg(
        count("*").alias("landed_rows"),
        F.min("date").alias("first_sale"),
        money.rounded_total("sale_dollars").alias("sales"),
    )
    files = (
        listing.select("file_name")
        .join(load_stats, "file_name", "left")
        .join(landing_stats, "file_name", "left")
    )
    return files.fillna(0, ["loads", "landed_rows"])
