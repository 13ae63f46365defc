"""Vectorized text processing inside Spark tasks, in Arrow slices of a few megabytes."""

import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

type Columns = Mapping[str, pa.Array | np.ndarray | list]


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes. Null becomes empty, and invalid sequences become the replacement character."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's contiguous data buffer and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary Arrow array without copying ``data``; the inverse of :func:`buffers`."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element within its run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def slices(values: pa.Array) -> Iterator[slice]:
    """Split rows into slices of about ``SLICE_BYTES`` without splitting or dropping any value."""
    slice_ids = buffers(values)[1][:-1] // SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``func`` to slices of a binary column as an Arrow UDF, returning one result per value."""
    ship_package(SparkSession.active().sparkContext)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch[row_slice]) for row_slice in slices(batch)])

    return arrow_udf(process_batch, result_type)(values)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and build a DataFrame from the name-to-column mappings it yields."""
    ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, passing the ``text`` column as UTF-8 bytes."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (func(batch[row_slice]) for row_slice in slices(batch["text"]))

    return map_batches(df.withColumn("text", encode_utf8()), process_batch, schema)


@lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors so it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which --py-files has already distributed.
    staging_dir = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
    staging_dir.mkdir()
    with zipfile.ZipFile(
        staging_dir / f"{package_dir.name}-{staging_dir.name}.zip", "w"
    ) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    context.addPyFile(archive.filename)
