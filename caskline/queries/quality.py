"""Data quality checks for the sales tables."""

from pyspark.sql import DataFrame, SparkSession

from caskline.audit import tables, values
from caskline.sources.snapshot import Snapshot


def landing_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing and target totals by year, with a breakdown of the differences."""
    snapshot = Snapshot(spark, data_dir)
    return tables.reconcile(snapshot.landing, snapshot.target)


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate invoice lines in landing and the amount by which they overstate revenue."""
    return tables.find_redelivered_lines(Snapshot(spark, data_dir).landing)


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections in landing that the insert-only merge did not apply to the target."""
    snapshot = Snapshot(spark, data_dir)
    return tables.find_missed_corrections(snapshot.landing, snapshot.target)


def archive_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived sales that are no longer in landing."""
    snapshot = Snapshot(spark, data_dir)
    return tables.find_removed_rows(snapshot.archive, snapshot.landing)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sale column in landing by year to detect missing values and format drift."""
    return values.profile_columns(Snapshot(spark, data_dir).landing)


def sale_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landing rows for missing required values and inconsistencies, returning one row per failure."""
    return values.find_failed_checks(Snapshot(spark, data_dir).landing)


def invoice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target invoices whose revenue is understated because of missing lines."""
    return tables.find_invoice_gaps(Snapshot(spark, data_dir).target)


def delete_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each delete request would remove, and those it would miss due to key case or padding."""
    snapshot = Snapshot(spark, data_dir)
    return tables.preview_deletes(
        snapshot.delete_requests, snapshot.landing, snapshot.target
    )
