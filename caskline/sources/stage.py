"""The stage: the directory where source CSV files are uploaded."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from caskline.operators.parsing import CsvFormat
from caskline.session import overridden, new_scratch_path
from caskline.sources.folder import Folder, escape_glob

# File extensions that Spark treats as compressed.
_COMPRESSED_EXTENSION_PATTERN = "(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)"
_COMPRESSED_READ_ERROR_PATTERN = re.compile(
    rf"\[FAILED_READ_FILE.*? file \S+\.{_COMPRESSED_EXTENSION_PATTERN}\.\s"
)
# One row per listing entry. A null size indicates a directory.
_LISTING_SCHEMA = "path string, size_bytes long, millis long"
_FILES_PER_PAGE = 10_000
_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def make_name_escaper() -> Callable[[str], str]:
    """Return a function that percent-encodes characters that are invalid in file names or special to Spark.

    The function is a closure, so executors can use it without importing this package.
    """
    unsafe_pattern = re.compile(
        rf"^[._]|[%/:\\\x00-\x1f]|_$|\.(?={_COMPRESSED_EXTENSION_PATTERN}$)",
        re.IGNORECASE,
    )
    return lambda file_name: unsafe_pattern.sub(
        lambda match: f"%{ord(match[0]):02X}", file_name
    )


def is_compressed(path: str) -> bool:
    """Return whether ``path`` has an extension that Spark decompresses on read."""
    return bool(re.search(rf"\.{_COMPRESSED_EXTENSION_PATTERN}$", path))


def is_corrupt_file_error(error: Exception) -> bool:
    """Return whether ``error`` is a read failure on a compressed file.

    Any byte sequence can be read as plain text, so failures on uncompressed files are storage errors, not corruption.
    """
    return bool(_COMPRESSED_READ_ERROR_PATTERN.search(str(error)))


def _unescape(name_col: Column) -> Column:
    return url_decode(replace(name_col, lit("+"), lit("%2B")))


@dataclass(frozen=True)
class Stage:
    """A directory tree of files in a single format. Each file is identified by its relative path.

    Files and directories starting with ``.`` or ``_`` are ignored as in-progress uploads. Directories named
    like ``day=1`` are not treated as partitions. With ``escaped_names``, stored paths are percent-encoded
    versions of the original file names, which may then contain any character.
    """

    spark: SparkSession
    path: str
    csv_format: CsvFormat = CsvFormat()
    escaped_names: bool = False

    def listing(self) -> DataFrame:
        """Return ``file_name``, ``size_bytes`` and ``modified_at`` for every file, without opening any.

        Spark's file sources skip zero-byte files, so the executors query the file system directly.
        """
        folder = Folder(self.spark, self.path)
        if arrow_uri := folder.arrow_uri():
            listing_df = self.spark.range(0, 1, 1, 1).selectExpr(
                "'' AS path", "CAST(NULL AS long) AS size_bytes", "id"
            )
            listing_df = listing_df.mapInArrow(
                _make_folder_lister(arrow_uri, levels=2), _LISTING_SCHEMA
            ).hint("rebalance")
            listing_df = listing_df.mapInArrow(
                _make_folder_lister(arrow_uri), _LISTING_SCHEMA
            )
        else:
            listing_df = self._listed_in_pages(folder)
        modified_at_col = expr(
            "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01') AS modified_at"
        )
        return _exclude_hidden_files(listing_df).select(
            self._sender_name(col("path")), "size_bytes", modified_at_col
        )

    def files(self) -> DataFrame:
        """Return the ``file_name``, stored ``path`` and ``uploaded`` timestamp of every non-empty file."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        path_col = self._scanned_path()
        columns = (
            self._sender_name(path_col),
            path_col.alias("path"),
            col("modificationTime").alias("uploaded"),
        )
        return _exclude_hidden_files(
            reader.load(escape_glob(self.path)).select(*columns)
        )

    def lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read ``line_text`` from the given stored paths (default: all files), without listing any other files.

        Large files are read in parallel splits. ``split_start`` orders the splits of a file, and
        ``position`` increments by one within a split.
        """
        input_paths = (
            [self.path] if paths is None else [f"{self.path}/{path}" for path in paths]
        )
        # Cap the listing parallelism; otherwise Spark would launch one task per path.
        discovery_conf = (
            {
                _DISCOVERY_PARALLELISM_KEY: str(
                    self.spark.sparkContext.defaultParallelism
                )
            }
            if len(input_paths) > 1
            else {}
        )
        with overridden(self.spark, discovery_conf):
            reader = self.spark.read.option("recursiveFileLookup", "true")
            lines_df = reader.text(
                list(map(escape_glob, input_paths)), lineSep=self.csv_format.line_end
            )
        lines_df = lines_df.withColumn("path", self._scanned_path())
        return (_exclude_hidden_files(lines_df) if paths is None else lines_df).select(
            self._sender_name(col("path")),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )

    def name_of(self, path: str) -> str:
        """Return the original name of the file stored at ``path``."""
        return unquote(path) if self.escaped_names else path

    def path_of(self, file_name: str) -> str:
        """Return the stored path for ``file_name``, assuming it was not assigned a subdirectory."""
        return make_name_escaper()(file_name) if self.escaped_names else file_name

    def _scanned_path(self) -> Column:
        root_prefix_pattern = (
            rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{Folder(self.spark, self.path).depth}}}/"
        )
        return _unescape(regexp_replace("_metadata.file_path", root_prefix_pattern, ""))

    def _sender_name(self, path: Column) -> Column:
        return (_unescape(path) if self.escaped_names else path).alias("file_name")

    def _listed_in_pages(self, folder: Folder) -> DataFrame:
        """List files on the driver, holding one page in memory at a time. Fallback for storage only Hadoop can access."""
        scratch_path = new_scratch_path(self.spark, "listing")
        Folder(self.spark, scratch_path).create()
        for page in batched(folder.files(), _FILES_PER_PAGE):
            self.spark.createDataFrame(page, _LISTING_SCHEMA).write.mode(
                "append"
            ).parquet(scratch_path)
        return self.spark.read.schema(_LISTING_SCHEMA).parquet(
            escape_glob(scratch_path)
        )


def _exclude_hidden_files(df: DataFrame) -> DataFrame:
    return df.filter(~col("path").rlike("(^|/)[._]"))


def _make_folder_lister(
    uri: str, levels: int | None = None
) -> Callable[[Iterator], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that expands each directory up to ``levels`` deep (default: unlimited).

    The top levels are listed first so that their subdirectories can be distributed across executors.
    """
    arrow_schema = pa.schema(
        {"path": pa.string(), "size_bytes": pa.int64(), "millis": pa.int64()}
    )

    def expand_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        prefix = f"{root.rstrip('/')}/"

        def list_entries(directory: str, depth: int) -> Iterator[tuple]:
            selector = FileSelector(
                prefix + directory,
                allow_not_found=directory != "",
                recursive=levels is None,
            )
            for file_info in fs.get_file_info(selector):
                path = file_info.path.removeprefix(prefix)
                if file_info.is_file:
                    yield path, file_info.size, file_info.mtime_ns // 1_000_000
                elif depth == levels:
                    yield path, None, None
                elif levels:
                    yield from list_entries(path, depth + 1)

        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid()).rename_columns(
                arrow_schema.names
            ).cast(arrow_schema)
            for directory in (
                batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                for page in batched(list_entries(directory, 1), _FILES_PER_PAGE):
                    yield pa.record_batch(list(map(list, zip(*page))), arrow_schema)

    return expand_directories
