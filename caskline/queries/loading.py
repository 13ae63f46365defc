"""Jobs that load staged files into tables and validate the files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caskline.audit import files, loads
from caskline.operators import parsing
from caskline.operators.parsing import CsvFormat
from caskline.plans.ingest import Loader, recover_quarantined_rows, read_staged_rows
from caskline.queries.workspace import (
    AS_OF,
    create_scratch_stage,
    create_empty_warehouse,
    restore_stage,
    create_working_copy,
)
from caskline.schema import SALE_COLUMNS
from caskline.sources.restore import restore_files
from caskline.sources.snapshot import Snapshot
from caskline.sources.table import Table
from caskline.sources.warehouse import Warehouse
from caskline.streaming.ingest import start_ingest
from caskline.streaming.runner import split_into_time_batches


def copy_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staged file into an empty landing table, skipping invalid rows, and return that table."""
    return (
        _load_stage(spark, data_dir, CsvFormat())
        .landing.read()
        .select("file_name", *SALE_COLUMNS)
    )


def copy_into_quoted(spark: SparkSession, data_dir: str, quote: str = '"') -> DataFrame:
    """Load every staged file with ``quote`` as the quote character, so fields containing commas parse correctly."""
    return (
        _load_stage(spark, data_dir, CsvFormat(quote=quote))
        .landing.read()
        .select("file_name", *SALE_COLUMNS)
    )


def load_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load every staged file and return the load history: status, row counts and first error per file."""
    return _load_stage(spark, data_dir, CsvFormat(), as_of).history.read()


def auto_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream incoming files into landing, skipping file names in the load history, and return the appended rows."""
    warehouse = create_working_copy(spark, data_dir)
    _ingest_arrivals(Snapshot(spark, data_dir), warehouse, warehouse.landing, as_of)
    return warehouse.landing.appended().select("file_name", *SALE_COLUMNS)


def auto_ingest_to_target(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream incoming files directly into the target without checking for duplicate keys, and return the target."""
    warehouse = create_working_copy(spark, data_dir)
    _ingest_arrivals(Snapshot(spark, data_dir), warehouse, warehouse.target, as_of)
    return warehouse.target.read()


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their sizes and upload times.

    The times come from the snapshot, since not every file system preserves a restored file's modification time.
    """
    listing = restore_stage(spark, data_dir).listing().drop("modified_at")
    return listing.join(Snapshot(spark, data_dir).staged_files, "file_name")


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion backlog: processed, empty and pending file counts, and the oldest pending upload."""
    snapshot = Snapshot(spark, data_dir)
    return loads.summarize_backlog(snapshot.stage_listing, snapshot.history)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line that a load would reject to the quarantine table, and return that table."""
    quarantine = create_empty_warehouse(spark).quarantine
    lines = parsing.data_lines(Snapshot(spark, data_dir).staged_lines)
    quarantine.append(parsing.rejected_lines(parsing.parse_lines(lines)))
    return quarantine.read()


def recover_rejected_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load every staged file, retry rejected rows with quoting and month-first dates, and return the recovered rows."""
    warehouse = _load_stage(spark, data_dir, CsvFormat(), as_of)
    recovered = recover_quarantined_rows(
        warehouse, CsvFormat(quote='"', month_first=True), as_of
    )
    return recovered.select("file_name", "line_no", *SALE_COLUMNS)


def staged_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged row as 24 raw string fields, before any casting."""
    fields = parsing.split_fields(read_staged_rows(restore_stage(spark, data_dir)))
    return fields.select("file_name", "line_no", *SALE_COLUMNS)


def ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that load despite having too few or too many fields, as they would be stored."""
    valid_rows = parsing.filter_valid_rows(
        parsing.parse_lines(read_staged_rows(restore_stage(spark, data_dir)))
    )
    ragged = valid_rows.filter(f"field_count <> {len(SALE_COLUMNS)}")
    return ragged.select("file_name", "line_no", "field_count", *SALE_COLUMNS)


def file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged file's header and field counts against the schema."""
    return files.validate_file_layout(Snapshot(spark, data_dir).staged_lines)


def file_format_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each staged file's delimiter and count rows with quotes or month-first dates, to guide load options."""
    return files.infer_format_hints(Snapshot(spark, data_dir).staged_lines)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under another name, which would load twice because loads deduplicate by file name."""
    snapshot = Snapshot(spark, data_dir)
    return files.find_duplicate_files(snapshot.staged_files, snapshot.staged_lines)


def _load_stage(
    spark: SparkSession, data_dir: str, csv_format: CsvFormat, as_of: datetime = AS_OF
) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    Loader(warehouse).load(restore_stage(spark, data_dir, csv_format), as_of=as_of)
    return warehouse


def _ingest_arrivals(
    snapshot: Snapshot, warehouse: Warehouse, destination: Table, as_of: datetime
) -> None:
    """Stage the files in batches by upload time, restarting the ingest stream after each batch."""
    stage = create_scratch_stage(snapshot.spark)
    for batch in split_into_time_batches(snapshot.staged_files, "modified_at"):
        restore_files(stage, batch, snapshot.staged_lines)
        start_ingest(stage, warehouse, destination, as_of=as_of).awaitTermination()
