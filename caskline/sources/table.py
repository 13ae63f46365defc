"""A Parquet table that jobs can modify without overwriting existing files.

Each write is a standard Spark write to a new directory, ``<number>.<mode>.<label>``, and is committed once
Spark creates its ``_SUCCESS`` marker. Writes are therefore atomic for readers, a failed job leaves the
table unchanged, and a job can replace the table it is reading. A write whose label is already committed
is skipped, which makes retries idempotent. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from caskline.functions.clock import sale_year, sold_in_years
from caskline.session import overridden
from caskline.sources.folder import Folder, escape_glob

APPEND = "append"
REPLACE = "replace"
REPLACE_YEAR = "year"
_UNDATED_PARTITION = "none"

YEAR_PARTITION = "sale_year"
ROWS_PER_FILE = 8_000_000
# Sales data is about five times larger in a shuffle than in Parquet, so this yields files of roughly 200 MB.
_SHUFFLE_SIZE_PER_FILE = "1g"
# Sorting holds rows uncompressed, which increases their size by roughly another factor of five.
_SHUFFLE_SIZE_PER_SORT = "128m"
_ROWS_PER_RUN = 500_000
_ROW_INDEX_MASK = (1 << 33) - 1
_ATTEMPT_GLOB = "[0-9]*"
_SUCCESS_MARKER_GLOB = f"{_ATTEMPT_GLOB}/_SUCCESS"


def new_label(prefix: str) -> str:
    """Generate a unique write label with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Write:
    """A committed write to a table."""

    number: int
    mode: str
    label: str
    path: str

    @property
    def is_adopted(self) -> bool:
        """Whether this write represents the existing data the table was initialized from."""
        return self.number == 0


class Table:
    """A versioned Parquet table stored at ``path``.

    ``adopted`` is the path of existing Parquet data to initialize the table from. It is read in place and
    never modified, so adopting a large table requires no copy. A ``pinned`` table caches its directory
    listing, after which it only picks up its own writes, and records row counts while appending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        adopted: str | None = None,
        pinned: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path, pinned)
        self.path = self._folder.uri
        self.name = self.path.rsplit("/", 1)[-1]
        self._adopted = [Write(0, REPLACE, "adopted", adopted)] if adopted else []
        self._pinned = pinned
        self._counted: dict[Write, Observation] = {}

    def writes(self) -> list[Write]:
        """Return all committed writes, oldest first."""
        return self._adopted + self._finished()

    def current(self, through: int | None = None) -> list[Write]:
        """Return the last full replacement and all later writes, optionally as of version ``through``."""
        writes = [
            write
            for write in self.writes()
            if through is None or write.number <= through
        ]
        start = max(
            (index for index, write in enumerate(writes) if write.mode == REPLACE),
            default=0,
        )
        return writes[start:]

    def find(self, label: str) -> Write | None:
        """Return the committed write with this label, or None."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        return next((write for write in self._finished() if write.label == label), None)

    def position(self) -> int:
        """Return the table version: the number of the latest committed write, or -1 if there is none."""
        return max((write.number for write in self.writes()), default=-1)

    def superseded(self) -> list[str]:
        """Return the directories of replaced and failed writes, which a retention job can delete."""
        current_writes = self.current()
        active_numbers = {write.number for write in current_writes}
        return [
            f"{self.path}/{name}"
            for number, name in self._attempts()
            if number not in active_numbers and number < max(active_numbers, default=0)
        ]

    def appends_since(self, version: int | None) -> list[Write] | None:
        """Return the writes after ``version``, or None if any is not an append or ``version`` is None."""
        if version is None:
            return None
        later_writes = [write for write in self.writes() if write.number > version]
        return (
            later_writes
            if all(write.mode == APPEND for write in later_writes)
            else None
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one at version ``through``. Later writes do not affect the result."""
        return self._assemble(self.current(through))

    def read_years(self, first_year: int, last_year: int) -> DataFrame:
        """Read sales in an inclusive year range. After :meth:`compact` by year, other years' files are not listed."""
        year_partitions = {
            f"{YEAR_PARTITION}={year}" for year in range(first_year, last_year + 1)
        }
        writes = self.current()
        base = next((write for write in writes[:1] if not write.is_adopted), None)
        if base and (
            partitions := Folder(self.spark, base.path).glob(f"{YEAR_PARTITION}=*")
        ):
            writes[:1] = [
                replace(base, path=f"{base.path}/{name}")
                for name in partitions
                if name in year_partitions
            ]
        return self._assemble(writes).filter(sold_in_years(first_year, last_year))

    def appended(self, after_version: int = -1) -> DataFrame:
        """Read rows appended after ``after_version`` and since the table was last replaced or adopted."""
        return self.scan(
            *(
                write
                for write in self.current()
                if write.mode == APPEND and write.number > after_version
            )
        )

    def scan(self, *writes: Write) -> DataFrame:
        """Read the rows stored by the given writes."""
        if not writes:
            return self._conform(self.spark.range(1).select().limit(0))
        dfs = [
            self._reader(self.spark.read, adopted=True)
            .parquet(escape_glob(write.path))
            .select(*self.schema.names)
            for write in writes
            if write.is_adopted
        ]
        if managed_paths := [
            escape_glob(write.path) for write in writes if not write.is_adopted
        ]:
            dfs.append(self._reader(self.spark.read).parquet(*managed_paths))
        return reduce(DataFrame.union, dfs)

    def row_count(self, *writes: Write) -> Column:
        """Return the total row count of ``writes`` as a column, scanning only those without an observed count."""
        count = lit(
            sum(
                self._counted[write].get["rows"]
                for write in writes
                if write in self._counted
            )
        ).cast("long")
        uncounted = [write for write in writes if write not in self._counted]
        return (
            count + self.scan(*uncounted).agg(F.count("*")).scalar()
            if uncounted
            else count
        )

    def labelled(self, *writes: Write) -> DataFrame:
        """Read the given unpartitioned writes, adding a ``label`` column that identifies each row's write."""
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        return self.scan(*writes).withColumn("label", substring_index(folder, ".", -1))

    def stream(self) -> DataFrame:
        """Return a stream of the adopted rows and all appends. Replacements are not included.

        Spark's file source ignores success markers, so it also reads writes that failed during commit.
        """
        stream_df = self._reader(self.spark.readStream).parquet(
            f"{escape_glob(self.path)}/*.{APPEND}.*"
        )
        for write in self._adopted:
            folder, name = write.path.rsplit("/", 1)
            # The streaming file source can only read a single file through a glob pattern.
            pattern = (
                escape_glob(name)
                if self._adopted_is_partitioned
                else f"{{{escape_glob(name)}}}"
            )
            reader = self._reader(self.spark.readStream, adopted=True)
            stream_df = stream_df.unionByName(
                reader.parquet(f"{escape_glob(folder)}/{pattern}")
            )
        return stream_df

    def create(self) -> Write:
        """Create an empty table with the declared schema, replacing any existing contents."""
        return self.replace(self.scan())

    def append(self, df: DataFrame, label: str | None = None) -> Write:
        """Append rows, matching columns by name. Missing columns are set to null and extra ones are ignored."""
        return self._write(self._conform(df), APPEND, label)

    def append_by_position(self, df: DataFrame, label: str | None = None) -> Write:
        """Append rows, matching columns by position like ``INSERT INTO ... SELECT``."""
        return self.append(df.toDF(*self.schema.names), label)

    def replace(self, df: DataFrame, label: str | None = None) -> Write:
        """Replace the table contents with ``df``. The old rows stay readable until the write commits."""
        return self._write(self._conform(df), REPLACE, label)

    def replace_year(self, year: int, df: DataFrame, label: str | None = None) -> Write:
        """Replace the sales dated in ``year`` with those in ``df``, without rewriting other years."""
        return self.replace_years([year], df, label)

    def replace_years(
        self, years: Collection[int | None], df: DataFrame, label: str | None = None
    ) -> Write:
        """Apply :meth:`replace_year` to a few years in one write. None selects sales with a null date."""
        mode = REPLACE_YEAR + "_".join(
            sorted(
                _UNDATED_PARTITION if year is None else f"{year:d}" for year in years
            )
        )
        return self._write(
            self._conform(df).filter(_is_in_replaced_years(mode)), mode, label
        )

    def compact(
        self,
        by_year: bool = False,
        rows_per_file: int = ROWS_PER_FILE,
        order_by: str | None = None,
        label: str | None = None,
    ) -> Write:
        """Compact the table into well-sized files, optionally partitioned by sale year or sorted by a column.

        Rebalancing coalesces small partitions and splits large ones, so a skewed year is written by many
        tasks. Sorting by date lets later date filters skip row groups. Sorts use a smaller advisory
        partition size so that per-task memory does not grow with the table.
        """
        df = self.read()
        if by_year:
            # Rebalancing cannot split a single shuffle block, so divide each scan task's output into chunks.
            chunk = floor(
                monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
                / _ROWS_PER_RUN
            ).alias("_run")
            df = df.select("*", sale_year(YEAR_PARTITION), chunk).hint(
                "rebalance", YEAR_PARTITION, "_run"
            )
            df = df.drop("_run").sortWithinPartitions(YEAR_PARTITION, "date")
        else:
            df = df.orderBy(order_by) if order_by else df.hint("rebalance")
        partition_size = (
            _SHUFFLE_SIZE_PER_SORT if by_year or order_by else _SHUFFLE_SIZE_PER_FILE
        )
        with overridden(
            self.spark,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size},
        ):
            return self._write(
                df, REPLACE, label, [YEAR_PARTITION] if by_year else [], rows_per_file
            )

    def _assemble(self, writes: list[Write]) -> DataFrame:
        """Union the rows of ``writes``, excluding from each write any years replaced by a later one."""
        dfs, group, row_filter = [], [], lit(True)
        for write in reversed(writes):
            group.append(write)
            if write.mode.startswith(REPLACE_YEAR):
                dfs.append(self.scan(*group).filter(row_filter))
                keep_null_date = col("date").isNull() & lit(
                    _UNDATED_PARTITION not in write.mode
                )
                group = []
                row_filter = row_filter & (
                    ~_is_in_replaced_years(write.mode) | keep_null_date
                )
        return reduce(DataFrame.union, dfs, self.scan(*group).filter(row_filter))

    def _reader[Reader: (DataFrameReader, DataStreamReader)](
        self, reader: Reader, adopted: bool = False
    ) -> Reader:
        """Configure a reader, disabling recursive lookup where it would read adopted partition columns as null."""
        discover_partitions = adopted and self._adopted_is_partitioned
        return reader.schema(self.schema).option(
            "recursiveFileLookup", not discover_partitions
        )

    @cached_property
    def _adopted_is_partitioned(self) -> bool:
        return any(
            Folder(self.spark, write.path).glob("*=*") for write in self._adopted
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        missing_columns = {
            field.name: lit(None)
            for field in self.schema
            if field.name not in input_columns
        }
        return (df.withColumns(missing_columns) if missing_columns else df).to(
            self.schema
        )

    def _finished(self) -> list[Write]:
        committed_writes = []
        for marker in self._folder.glob(_SUCCESS_MARKER_GLOB):
            name = marker.split("/")[0]
            number, mode, label = name.split(".")
            committed_writes.append(
                Write(int(number), mode, label, f"{self.path}/{name}")
            )
        return committed_writes

    def _attempts(self) -> list[tuple[int, str]]:
        return [
            (int(name.split(".")[0]), name) for name in self._folder.glob(_ATTEMPT_GLOB)
        ]

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        partition_by: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ) -> Write:
        if label is None:
            label = new_label("write")
        elif existing_write := self.find(label):
            return existing_write
        number = max((number for number, _ in self._attempts()), default=0) + 1
        name = f"{number:010d}.{mode}.{label}"
        write = Write(number, mode, label, f"{self.path}/{name}")
        self._folder.note(_ATTEMPT_GLOB, name)
        if self._pinned and mode == APPEND:
            self._counted[write] = Observation()
            df = df.observe(self._counted[write], F.count("*").alias("rows"))
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(write.path)
        self._folder.note(_SUCCESS_MARKER_GLOB, f"{name}/_SUCCESS")
        return write


def _is_in_replaced_years(mode: str) -> Column:
    """Return a predicate matching sales in the years replaced by a write with this mode."""
    years = mode.removeprefix(REPLACE_YEAR).split("_")
    return reduce(
        or_,
        (
            (
                col("date").isNull()
                if year == _UNDATED_PARTITION
                else sold_in_years(int(year))
            )
            for year in years
        ),
    )
