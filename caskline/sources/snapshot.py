"""A read-only pipeline export: a directory with one ``<table>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from caskline import schema
from caskline.sources.folder import escape_glob


@dataclass(frozen=True)
class Snapshot:
    """Reads exported tables with explicit schemas to avoid schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of an exported table."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(table_schema)
            .parquet(escape_glob(self.path(table_name)))
            .select(*table_schema.names)
        )

    @property
    def landing(self) -> DataFrame:
        return self._read("liquor_landing", schema.LANDING_SCHEMA)

    @property
    def changes(self) -> DataFrame:
        return self._read("landing_changes", schema.CHANGES_SCHEMA)

    @property
    def target(self) -> DataFrame:
        return self._read("liquor_target", schema.TARGET_SCHEMA)

    @property
    def archive(self) -> DataFrame:
        return self._read("liquor_archive", schema.SALE_SCHEMA)

    @property
    def history(self) -> DataFrame:
        return self._read("copy_history", schema.LOAD_HISTORY_SCHEMA)

    @property
    def run_log(self) -> DataFrame:
        return self._read("cycle_runs", schema.RUN_LOG_SCHEMA)

    @property
    def staged_files(self) -> DataFrame:
        return self._read("staged_files", schema.STAGED_FILES_SCHEMA)

    @property
    def staged_lines(self) -> DataFrame:
        return self._read("staged_lines", schema.STAGED_LINES_SCHEMA)

    @property
    def stage_listing(self) -> DataFrame:
        """The stage's file listing, with file sizes computed from the staged lines."""
        line_size_col = octet_length("line_text") + 1
        sizes_df = self.staged_lines.groupBy("file_name").agg(
            F.sum(line_size_col).alias("size_bytes")
        )
        listing_df = self.staged_files.join(sizes_df, "file_name", "left").fillna(
            {"size_bytes": 0}
        )
        return listing_df.select("file_name", "size_bytes", "modified_at")

    @property
    def manual_entries(self) -> DataFrame:
        return self._read("manual_entries", schema.MANUAL_ENTRIES_SCHEMA)

    @property
    def delete_requests(self) -> DataFrame:
        return self._read("delete_requests", schema.DELETE_REQUESTS_SCHEMA)
