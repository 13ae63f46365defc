"""Jobs that modify the landing, target or archive table and return the written data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from caskline.functions import money
from caskline.functions.clock import sale_year
from caskline.operators import merge, parsing
from caskline.plans import cycle, edits, merging, publish
from caskline.queries.workspace import AS_OF, create_working_copy
from caskline.schema import KEY, SALE_COLUMNS
from caskline.sources.snapshot import Snapshot


def merge_insert_only(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert the landing rows whose key is not in the target, log the row count, and return the inserted rows."""
    warehouse = create_working_copy(spark, data_dir)
    cycle.run_merge(warehouse, as_of)
    return warehouse.target.appended().select(*SALE_COLUMNS)


def merge_insert_audited(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert unmatched landing rows with audit timestamps set to ``as_of``, and return the full target."""
    warehouse = create_working_copy(spark, data_dir)
    merging.merge_landing(warehouse, as_of)
    return warehouse.target.read()


def merge_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the next merge will insert, using only the key columns and without writing anything."""
    snapshot = Snapshot(spark, data_dir)
    return merge.count_rows_to_insert(snapshot.landing, snapshot.target)


def merge_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Update the store name of matched rows, insert unmatched rows, and return the full target."""
    warehouse = create_working_copy(spark, data_dir)
    merging.upsert(warehouse.landing.read(), warehouse.target, as_of, strict)
    return warehouse.target.read()


def upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target keys whose update is ambiguous because multiple landing rows match."""
    snapshot = Snapshot(spark, data_dir)
    return merge.find_upsert_conflicts(snapshot.landing, snapshot.target)


def invoice_lookup(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return the target rows for ``key`` or, by default, for all keys pending deletion."""
    snapshot = Snapshot(spark, data_dir)
    return merge.filter_by_keys(
        snapshot.target, snapshot.delete_requests if key is None else key
    )


def delete_by_key(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Delete the requested invoice lines from landing and the target, and return the remaining rows of both."""
    warehouse = create_working_copy(spark, data_dir)
    edits.delete_lines(warehouse, Snapshot(spark, data_dir).delete_requests, as_of)
    landing = warehouse.landing.read().select(
        lit("landing").alias("table_name"), *SALE_COLUMNS
    )
    return landing.union(warehouse.target.read().select(lit("target"), *SALE_COLUMNS))


def insert_values(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the manual entries to landing, and return the accepted ones as typed rows."""
    return edits.insert_entries(
        create_working_copy(spark, data_dir),
        Snapshot(spark, data_dir).manual_entries,
        as_of,
    ).accepted


def converted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manual entries as a dry run, returning the cast values and any validation ``error`` per entry."""
    return parsing.parse_entries(Snapshot(spark, data_dir).manual_entries).select(
        "entry_id", *SALE_COLUMNS, "error"
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending net inserts and deletes on landing without consuming them."""
    return (
        create_working_copy(spark, data_dir)
        .feed.pending()
        .select("row_id", "change_action", *SALE_COLUMNS)
    )


def has_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row indicating whether any net changes are pending, and how many."""
    feed = create_working_copy(spark, data_dir).feed
    return feed.pending().agg(
        lit(feed.has_changes()).alias("has_changes"), count("*").alias("net_changes")
    )


def consume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the pending changes into the archive, and return the full archive."""
    warehouse = create_working_copy(spark, data_dir)
    warehouse.feed.consume(warehouse.archive)
    return warehouse.archive.read()


def recreate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the archive as an empty table, consume the pending changes into it, and return it."""
    warehouse = create_working_copy(spark, data_dir)
    warehouse.archive.create()
    warehouse.feed.consume(warehouse.archive)
    return warehouse.archive.read()


def archive_requested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the target rows pending deletion to the archive by column position, and return the archive.

    Deletes from the target are not logged, so the rows must be archived explicitly to retain a copy.
    """
    warehouse = create_working_copy(spark, data_dir)
    rows_to_archive = merge.filter_by_keys(
        warehouse.target.read(), Snapshot(spark, data_dir).delete_requests
    )
    warehouse.archive.append_by_position(rows_to_archive.select(*SALE_COLUMNS))
    return warehouse.archive.read()


def sync_target_from_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply pending corrections and deletes to the target, and return its sale columns."""
    warehouse = create_working_copy(spark, data_dir)
    merging.sync_target(warehouse, as_of)
    return warehouse.target.read().select(*SALE_COLUMNS)


def landing_rollback(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF - timedelta(minutes=15)
) -> DataFrame:
    """Restore the landing table as of ``moment``, and return the restored table."""
    return (
        publish.restore_landing(create_working_copy(spark, data_dir), moment)
        .read()
        .select("row_id", *SALE_COLUMNS)
    )


def target_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates introduced by the merge, and return the deduplicated target."""
    target = create_working_copy(spark, data_dir).target
    merging.remove_repeats(target)
    return target.read()


def reload_year(
    spark: SparkSession, data_dir: str, year: int = 2022, as_of: datetime = AS_OF
) -> DataFrame:
    """Overwrite one year of the target from landing, and return the full target."""
    warehouse = create_working_copy(spark, data_dir)
    merging.backfill_year(
        warehouse.landing.read_years(year, year), warehouse.target, year, as_of
    )
    return warehouse.target.read()


def compact_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the target's files by sale year; return total sales and row, distinct key and file counts per year."""
    target = create_working_copy(spark, data_dir).target
    compacted = target.scan(target.compact(by_year=True))
    return compacted.groupBy(sale_year()).agg(
        count("*").alias("row_count"),
        count_distinct(KEY).alias("key_count"),
        money.rounded_total("sale_dollars").alias("sales"),
        count_if(col("_metadata.row_index") == 0).alias("file_count"),
    )
