"""Default parameters and scratch warehouse and stage helpers shared by the built-in queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from caskline.operators.parsing import CsvFormat
from caskline.session import new_scratch_path
from caskline.sources.restore import create_empty_stage, restore_files
from caskline.sources.snapshot import Snapshot
from caskline.sources.stage import Stage
from caskline.sources.warehouse import Warehouse

# Default as-of timestamp for a snapshot, used unless a run overrides it.
AS_OF = datetime(2024, 1, 31)
DASHBOARD_URL = "https://dashboard.example/liquor"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_working_copy(
    spark: SparkSession, data_dir: str, without: tuple[str, ...] = ()
) -> Warehouse:
    """Create a scratch warehouse from the snapshot's tables that is safe to modify."""
    return Warehouse.adopt(
        spark, new_scratch_path(spark, "warehouse"), data_dir, without
    )


def create_scratch_stage(
    spark: SparkSession, csv_format: CsvFormat = CsvFormat()
) -> Stage:
    """Create an empty stage in a scratch directory."""
    return create_empty_stage(spark, new_scratch_path(spark, "stage"), csv_format)


def restore_stage(
    spark: SparkSession, data_dir: str, csv_format: CsvFormat = CsvFormat()
) -> Stage:
    """Create a scratch stage and restore all of the snapshot's staged files to it."""
    stage = create_scratch_stage(spark, csv_format)
    snapshot = Snapshot(spark, data_dir)
    restore_files(stage, snapshot.staged_files, snapshot.staged_lines)
    return stage


def scalar_aggregate(df: DataFrame, agg_expr: Column | None = None) -> Column:
    """Return an aggregate of ``df`` (row count by default) as a scalar subquery for use in a summary row."""
    return df.agg(count("*") if agg_expr is None else agg_expr).scalar()
