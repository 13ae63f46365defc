from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caskline import Stage, Warehouse, build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session that retries each failed task once."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stage(spark: SparkSession, tmp_path: Path) -> Stage:
    (tmp_path / "stage").mkdir()
    return Stage(spark, str(tmp_path / "stage"))
