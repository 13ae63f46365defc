"""Fault injection helpers for testing jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from caskline.sources.table import Write


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def around_write(
    table: str, wrapper: Callable[[Callable[[], None]], None]
) -> Iterator[None]:
    """Intercept each Parquet write to ``table`` and delegate it to ``wrapper(write)``."""
    original_parquet = DataFrameWriter.parquet

    def patched_parquet(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/" in path:
            wrapper(lambda: original_parquet(writer, path))
        else:
            original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", patched_parquet):
        yield


def crash_before_write(table: str):
    def crash(write: Callable[[], None]) -> None:
        raise Crash(table)

    return around_write(table, crash)


def crash_after_write(table: str):
    def crash(write: Callable[[], None]) -> None:
        write()
        raise Crash(table)

    return around_write(table, crash)


@contextmanager
def unreadable(write: Write) -> Iterator[None]:
    """Temporarily corrupt the Parquet files of ``write`` to verify that a job does not read them."""
    original_contents = {
        path: path.read_bytes()
        for path in Path(write.path.removeprefix("file:")).glob("*.parquet")
    }
    try:
        for path in original_contents:
            path.write_bytes(b"spoiled")
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
