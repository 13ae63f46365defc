"""Incremental ingestion of staged CSV files. Each path is loaded only once."""

import itertools
import logging
import math
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, explode, lit, when

from caskline.functions import clock
from caskline.operators import parsing
from caskline.operators.joins import get_distinct_keys, fits_broadcast
from caskline.operators.parsing import CsvFormat
from caskline.plans.edits import insert_rows
from caskline.schema import LOAD_FAILED, LOAD_HISTORY_SCHEMA, QUARANTINE_SCHEMA
from caskline.session import cached, materialize, overridden
from caskline.sources.bookmark import Bookmark
from caskline.sources.folder import Folder
from caskline.sources.stage import Stage, is_compressed, is_corrupt_file_error
from caskline.sources.table import Table, new_label
from caskline.sources.warehouse import Warehouse

FILES_PER_LOAD = 10_000
_PARALLEL_PROBES = 32
# Spark's default file open cost is 4 MB. Most uploads are far smaller, so every few files would get their own task
# in each load step and their own output file in each table. The setting takes effect when a scan first runs.
_SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": "64k"}

log = logging.getLogger(__name__)


class Loader:
    """Loads staged files into ``destination`` (default: landing).

    Valid rows are appended, invalid rows are quarantined, and each file gets a load history row. Landing inserts
    are also written to the change log. Any other destination has its own history and quarantine tables.
    """

    def __init__(self, warehouse: Warehouse, destination: Table | None = None):
        self.warehouse = warehouse
        self.destination = destination or warehouse.landing
        name = self.destination.name
        self._to_landing = self.destination.path == warehouse.landing.path
        self.history = (
            warehouse.history
            if self._to_landing
            else warehouse.table(f"{name}_history", LOAD_HISTORY_SCHEMA)
        )
        self.quarantine = (
            warehouse.quarantine
            if self._to_landing
            else warehouse.table(f"{name}_rejects", QUARANTINE_SCHEMA)
        )
        self._open_load = warehouse.bookmark(f"load-{name}")

    def load(
        self,
        stage: Stage,
        files_df: DataFrame | None = None,
        as_of: datetime | None = None,
        files_per_load: int = FILES_PER_LOAD,
    ) -> int:
        """Load the new files in ``files_df`` (default: the whole stage) and return the number processed.

        A file name in the load history is skipped regardless of status, even if its content has changed. The stage
        is listed once and loaded oldest first, in batches of ``files_per_load``. Each batch's paths are checkpointed
        before any write, so an interrupted load resumes with the same files even if new ones have arrived.
        """
        file_count = self._finish_open_load(stage)
        staged_df = stage.files()
        if files_df is not None:
            staged_df = (
                files_df.select("file_name")
                .distinct()
                .join(staged_df, "file_name", "left")
            )
        with cached(
            staged_df.join(
                get_distinct_keys(self.history.read(), "file_name"),
                "file_name",
                "left_anti",
            )
        ) as new_files_df:
            for batch in _iter_file_batches(new_files_df, files_per_load):
                paths = [file.path or stage.path_of(file.file_name) for file in batch]
                self._open_load.save(
                    label=new_label("load"),
                    time=clock.resolve_as_of(as_of).isoformat(),
                    files=paths,
                )
                file_count += self._finish_open_load(stage)
        return file_count

    def forget(self) -> None:
        """Discard any interrupted load and truncate the history and quarantine so that all files are reloaded."""
        self._open_load.clear()
        for table in (self.history, self.quarantine):
            if table.writes():
                table.create()

    def _finish_open_load(self, stage: Stage) -> int:
        state = self._open_load.load()
        if not state:
            return 0
        label = state["label"]
        paths = state["files"]
        as_of = datetime.fromisoformat(state["time"])
        with parsed_files(stage, paths) as (lines_df, unreadable_files):
            records_df = lines_df.filter("is_row")
            if self._to_landing:
                insert_rows(
                    self.warehouse, parsing.filter_valid_rows(records_df), as_of, label
                )
            else:
                self.destination.append(parsing.filter_valid_rows(records_df), label)
            self.quarantine.append(parsing.rejected_lines(records_df), label)
            history_df = parsing.build_load_history(lines_df, as_of)
            if unreadable_files:
                history_df = history_df.unionByName(
                    self._unread_outcomes(unreadable_files, as_of),
                    allowMissingColumns=True,
                )
            self.history.append(history_df, label)
        self._open_load.clear()
        log.info("loaded %d files into %s", len(paths), self.destination.name)
        return len(paths)

    def _unread_outcomes(self, file_names: list[str], as_of: datetime) -> DataFrame:
        return self.warehouse.spark.range(1).select(
            explode(lit(file_names)).alias("file_name"),
            clock.at(as_of).alias("last_load_time"),
            lit(LOAD_FAILED).alias("status"),
            lit(0).alias("rows_parsed"),
            lit(0).alias("rows_loaded"),
            lit("the file is gone or cannot be decompressed").alias(
                "first_error_message"
            ),
        )


def recover_quarantined_rows(
    warehouse: Warehouse, csv_format: CsvFormat, as_of: datetime | None = None
) -> DataFrame:
    """Move quarantined lines that parse with ``csv_format`` into landing and return the stored rows.

    This avoids a re-upload, which would duplicate the file's valid rows. Only lines with exactly one field
    per column are accepted, since with the wrong delimiter any line would parse as a single text field.
    An interrupted recovery is resumed first, using its original format.
    """
    bookmark = warehouse.bookmark("recovery")
    if bookmark.load():
        _finish_recovery(warehouse, bookmark, as_of)
    bookmark.save(
        label=new_label("recovery"), format=asdict(csv_format) | {"allow_ragged": False}
    )
    return _finish_recovery(warehouse, bookmark, as_of)


def _finish_recovery(
    warehouse: Warehouse, bookmark: Bookmark, as_of: datetime | None
) -> DataFrame:
    state = bookmark.load()
    quarantine = warehouse.quarantine
    join_keys = ["file_name", "line_no"]
    parsed_df = parsing.parse_lines(
        quarantine.read().select(*join_keys, "line_text"), CsvFormat(**state["format"])
    )
    inserted_df = insert_rows(
        warehouse, parsing.filter_valid_rows(parsed_df), as_of, state["label"]
    )
    quarantine.replace(
        quarantine.read().join(inserted_df, join_keys, "left_anti"), state["label"]
    )
    bookmark.clear()
    return inserted_df


def _iter_file_batches(
    files_df: DataFrame, batch_size: int
) -> Iterator[tuple[Row, ...]]:
    """Yield batches of files in upload order. Each partition holds about one batch and is fetched lazily."""
    with overridden(files_df.sparkSession, _SMALL_FILE_CONF):
        num_batches = math.ceil(files_df.count() / batch_size)
    if num_batches:
        sort_columns = ["uploaded", "file_name"]
        sorted_df = files_df.repartitionByRange(
            num_batches, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        yield from itertools.batched(
            sorted_df.drop("uploaded").toLocalIterator(), batch_size
        )


def read_staged_rows(stage: Stage) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for every data row in the stage, without loading it."""
    lines_df = materialize(stage.lines(), "staged-lines").withColumn(
        "is_blank", parsing.is_blank()
    )
    numbered_df = _add_line_numbers(
        lines_df, parsing.compute_line_offsets(lines_df), stage.csv_format.header_lines
    )
    return numbered_df.filter("is_row").select("file_name", "line_no", "line_text")


@contextmanager
def parsed_files(
    stage: Stage, paths: Sequence[str]
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Parse the files at ``paths`` once and yield their numbered lines and the names of unreadable files.

    ``is_row`` flags data rows. Line numbers are derived from per-split counts to avoid shuffling the lines.
    Corrupt compressed files are skipped entirely rather than partially loaded. The first one aborts the scan,
    which is retried once all corrupt files have been identified.
    """
    readable_paths = set(paths)
    while True:
        try:
            raw_df = stage.lines(sorted(readable_paths))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            readable_paths = set(
                filter(Folder(stage.spark, stage.path).holds, readable_paths)
            )
            raw_df = stage.lines(sorted(readable_paths))
        with cached(_parse_lines(raw_df, stage.csv_format)) as lines_df, cached(
            parsing.compute_line_offsets(lines_df)
        ) as offsets_df:
            try:
                with overridden(stage.spark, _SMALL_FILE_CONF):
                    scanned_files = {
                        row.file_name
                        for row in offsets_df.filter("split_start = 0").collect()
                    }
            except Exception as error:
                if not (
                    is_corrupt_file_error(error)
                    and (corrupt_paths := _find_corrupt_files(stage, readable_paths))
                ):
                    raise
                log.warning(
                    "skipping %d files that cannot be decompressed", len(corrupt_paths)
                )
                readable_paths -= corrupt_paths
                continue
            unreadable_files = sorted(set(map(stage.name_of, paths)) - scanned_files)
            yield _add_line_numbers(
                lines_df, offsets_df, stage.csv_format.header_lines
            ), unreadable_files
            return


def _find_corrupt_files(stage: Stage, paths: Collection[str]) -> set[str]:
    """Find corrupt compressed files by scanning groups in concurrent jobs, since a failed task aborts its whole job.

    Only failing groups are split and rescanned, so thousands of valid files need just a few dozen jobs.
    """

    def has_corrupt_file(group: Sequence[str]) -> bool:
        try:
            with conf_lock:  # Opening files temporarily overrides a session config.
                lines_df = stage.lines(group)
            lines_df.select("line_text").write.format("noop").mode("append").save()
        except Exception as error:
            if not is_corrupt_file_error(error):
                raise
            return True
        return False

    candidates = sorted(filter(is_compressed, paths))
    conf_lock = Lock()
    group_size = len(candidates)
    with ThreadPoolExecutor(_PARALLEL_PROBES) as pool:
        while candidates:
            group_size = math.ceil(group_size / _PARALLEL_PROBES)
            groups = list(itertools.batched(candidates, group_size))
            candidates = [
                path
                for group in itertools.compress(
                    groups, pool.map(has_corrupt_file, groups)
                )
                for path in group
            ]
            if group_size == 1:
                break
    return set(candidates)


def _add_line_numbers(
    lines_df: DataFrame, offsets_df: DataFrame, header_lines: int
) -> DataFrame:
    split_offsets_df = (
        broadcast(offsets_df)
        if offsets_df.agg(fits_broadcast(offsets_df)).first()[0]
        else offsets_df
    )
    line_no = col("position") + col("line_offset")
    is_row = (line_no > header_lines) & ~col("is_blank")
    return lines_df.join(split_offsets_df, ["file_name", "split_start"]).withColumns(
        {"line_no": line_no, "is_row": is_row}
    )


def _parse_lines(lines_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    invalid_line_text = when(col("error").isNotNull(), col("line_text"))
    parsed_df = parsing.parse_lines(lines_df, csv_format)
    return parsed_df.withColumns(
        {"is_blank": parsing.is_blank(), "line_text": invalid_line_text}
    )
