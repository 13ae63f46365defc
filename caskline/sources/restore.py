"""Restore archived uploads to a stage by rebuilding them from the file and line tables."""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import UTC
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from caskline.operators.joins import KeySet
from caskline.operators.parsing import CsvFormat
from caskline.sources.folder import Folder
from caskline.sources.stage import Stage, make_name_escaper

BLOCK_LINES = 2_000


def create_empty_stage(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> Stage:
    """Create a stage directory for :func:`restore_files` to populate."""
    Folder(spark, path).create()
    return Stage(spark, path, replace(csv_format, line_end="\n"), escaped_names=True)


def restore_files(
    stage: Stage,
    files_df: DataFrame,
    lines_df: DataFrame,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write each file in ``files_df`` to ``stage`` from the executors, with its lines ordered and LF-terminated.

    An optional ``folder`` column sets each file's subdirectory. Lines are sorted in blocks, using multiple
    tasks per file. Files may be incomplete until the call returns, so do not load from the stage concurrently.
    """
    if not stage.escaped_names:
        raise ValueError("files can only be restored into a stage with escaped names")
    files_df = (
        files_df
        if "folder" in files_df.columns
        else files_df.withColumn("folder", lit(""))
    )
    blocks_df = _build_blocks_with_offsets(
        files_df, KeySet(files_df.select("file_name")).matching(lines_df), block_lines
    )
    folder = Folder(stage.spark, stage.path)
    if folder.uri.startswith("file:"):
        _run(blocks_df, _make_offset_writer(folder.uri.removeprefix("file:")))
    elif arrow_uri := folder.arrow_uri():
        sorted_df = blocks_df.repartition("folder", "file_name").sortWithinPartitions(
            "folder", "file_name", "offset"
        )
        _run(sorted_df, _make_stream_writer(arrow_uri))
    else:
        _write_and_rename(folder, files_df, blocks_df)


def _build_blocks_with_offsets(
    files_df: DataFrame, lines_df: DataFrame, block_lines: int
) -> DataFrame:
    """Return the content and byte offset of each file block. A file with no lines gets one empty block."""
    line_col = concat("line_text", lit("\n")).alias("line")
    lines_by_block = lines_df.groupBy(
        "file_name", floor(col("line_no") / block_lines).alias("block")
    )
    sorted_lines_col = sort_array(collect_list(struct("line_no", line_col)))
    content_df = lines_by_block.agg(
        array_join(sorted_lines_col["line"], "").cast("binary").alias("content")
    )
    sizes_df = lines_by_block.agg(F.sum(octet_length(line_col)).alias("size"))
    offset_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = files_df.join(
        sizes_df.withColumn("offset", F.sum("size").over(offset_window)),
        "file_name",
        "left",
    )
    return offsets_df.join(content_df, ["file_name", "block"], "left").select(
        "folder",
        "file_name",
        "modified_at",
        zeroifnull("offset").alias("offset"),
        coalesce("content", lit(b"")).alias("content"),
    )


def _run(
    blocks_df: DataFrame, write_blocks: Callable[[str, Iterator[dict]], None]
) -> None:
    """Call ``write_blocks(path, blocks)`` on the executors, using closures so they need not import this package."""
    escape_name = make_name_escaper()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for path, file_blocks in groupby(
            blocks,
            lambda block: posixpath.join(
                block["folder"], escape_name(block["file_name"])
            ),
        ):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"{path} lies outside the stage")
            write_blocks(path, file_blocks)
        return iter(())

    blocks_df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _make_offset_writer(mount_dir: str) -> Callable[[str, Iterator[dict]], None]:
    """Return a writer that writes each block at its byte offset on a shared mount. Task retries are idempotent."""

    def write_blocks(relative_path: str, blocks: Iterator[dict]) -> None:
        if not os.path.isdir(mount_dir):
            raise FileNotFoundError(f"{mount_dir} is not mounted on every executor")
        path = os.path.join(mount_dir, relative_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        for block in blocks:
            with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                file.seek(block["offset"])
                file.write(block["content"])
            mtime_ns = (
                round(block["modified_at"].replace(tzinfo=UTC).timestamp() * 1e6) * 1000
            )
            os.utime(path, ns=(mtime_ns, mtime_ns))

    return write_blocks


def _make_stream_writer(uri: str) -> Callable[[str, Iterator[dict]], None]:
    """Return a writer that streams blocks to the final path, as HDFS and object stores allow one writer per file."""

    def write_blocks(relative_path: str, blocks: Iterator[dict]) -> None:
        fs, root = FileSystem.from_uri(uri)
        path = posixpath.join(root, relative_path)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(path, compression=None) as file:
            for block in blocks:
                file.write(block["content"])

    return write_blocks


def _write_and_rename(
    folder: Folder, files_df: DataFrame, blocks_df: DataFrame
) -> None:
    """Write each file to a temporary path with Spark, then rename it. Fallback for storage only Hadoop can access."""
    temp_dir = f"_drafts-{uuid.uuid4().hex}"
    escape_name = make_name_escaper()
    path_hash_col = sha2(concat_ws("//", "folder", "file_name"), 256).alias("draft")
    text_col = expr("string(substring(content, 1, length(content) - 1))")
    partitioned_df = (
        blocks_df.filter("length(content) > 0")
        .select(path_hash_col, "offset", text_col)
        .repartition("draft")
    )
    writer = (
        partitioned_df.sortWithinPartitions("draft", "offset")
        .drop("offset")
        .write.partitionBy("draft")
    )
    writer.option("maxRecordsPerFile", 0).text(
        f"{folder.uri}/{temp_dir}", compression="none", lineSep="\n"
    )
    for file_row in files_df.select(
        "folder", "file_name", path_hash_col
    ).toLocalIterator():
        path = posixpath.join(file_row.folder, escape_name(file_row.file_name))
        if part_files := folder.glob(f"{temp_dir}/draft={file_row.draft}/part-*"):
            (part_file,) = part_files
            folder.rename(part_file, path)
        else:
            folder.write_text(path, "")
