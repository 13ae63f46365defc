"""Helpers for building small test DataFrames and comparing results."""

import math
import os
import shutil
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caskline import Stage, Warehouse
from caskline.schema import KEY, LANDING_SCHEMA, SALE_COLUMNS, TARGET_SCHEMA

NOW = datetime(2024, 1, 31)
HEADER = ",".join(SALE_COLUMNS)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sale(key: str | None = "K", **values) -> dict:
    """Build a sale record, dated 2021 by default. Other columns are null unless specified."""
    return {KEY: key, "date": date(2021, 6, 1), **values}


def make_csv_line(key: str = "K", **fields: str) -> str:
    """Build a valid CSV line for a staged file, inserting ``fields`` without quoting or escaping."""
    record = {KEY: key, "date": "2021-06-01", **fields}
    return ",".join(record.get(name, "") for name in SALE_COLUMNS)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_target_df(spark: SparkSession, *sales: dict) -> DataFrame:
    return make_df(spark, TARGET_SCHEMA, sales)


def make_landing_df(spark: SparkSession, *sales: dict) -> DataFrame:
    """Build a landing DataFrame, defaulting ``row_id`` to the 1-based position and ``loaded_at`` to ``NOW``."""
    return make_df(
        spark,
        LANDING_SCHEMA,
        (
            {"row_id": row_id, "loaded_at": NOW, **row}
            for row_id, row in enumerate(sales, 1)
        ),
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        round(value, 4) for value in row if isinstance(value, float)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values. Nulls sort first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each snapshot table registered as a view."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query, ignoring row order and float rounding error."""
    with connect_duckdb(snapshot_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = sorted(expected.fetchall(), key=_sort_key)
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or all(map(_is_close, got, want)), f"{got} != {want}"


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-7)
    return got == want


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def upload_to_stage(
    stage: Stage, file_name: str, *lines: str, header: str | None = HEADER
) -> None:
    """Write the lines and an optional header to a file in the stage."""
    content = lines if header is None else (header, *lines)
    Path(stage.path, file_name).parent.mkdir(parents=True, exist_ok=True)
    Path(stage.path, file_name).write_bytes(
        "".join(f"{line}\n" for line in content).encode()
    )


def list_table_files(warehouse: Warehouse) -> set[Path]:
    """List the files of all tables, excluding bookmarks and streaming checkpoints."""
    return set(Path(warehouse.root).glob("[!_]*/**/*"))


def remove_superseded_files(warehouse: Warehouse) -> None:
    """Delete superseded files and directories to simulate a retention job."""
    for uri in warehouse.superseded():
        path = Path(uri.removeprefix("file:"))
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()
