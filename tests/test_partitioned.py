"""Tests for adopted tables that use Hive-style partitioning."""

from pathlib import Path

import pytest

from caskline import Warehouse
from caskline.queries import editing, editing_sql, revenue, revenue_sql
from tests.awkward import generate_edge_case_tables, write_snapshot
from tests.support import assert_matches_sql, values


@pytest.fixture(scope="module")
def flat(tmp_path_factory) -> str:
    tables = generate_edge_case_tables(seed=4)
    for name in ("liquor_landing", "liquor_target", "landing_changes"):
        # Partition directory names cannot distinguish an empty string from null.
        tables[name] = [
            row | {"city": row["city"] and f"City {len(row['city'])}" or None}
            for row in tables[name]
        ]
    return write_snapshot(tmp_path_factory.mktemp("flat"), tables)


@pytest.fixture(scope="module", params=["city", "date"])
def partitioned(request, spark, flat, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp(request.param)
    for path in Path(flat).glob("*.parquet"):
        df = spark.read.parquet(str(path))
        df.write.partitionBy(*{request.param} & set(df.columns)).parquet(
            str(output_dir / path.name)
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (revenue.annual_revenue, revenue_sql.ANNUAL_REVENUE),
        (revenue.target_rows, revenue_sql.TARGET_ROWS),
        (editing.merge_upsert, editing_sql.MERGE_UPSERT),
        (editing.delete_by_key, editing_sql.DELETE_BY_KEY),
    ],
    ids=["annual_revenue", "target_rows", "merge_upsert", "delete_by_key"],
)
def test_job_results_match_for_partitioned_and_unpartitioned_tables(
    spark, flat, partitioned, query, sql
):
    assert_matches_sql(query(spark, partitioned), sql, flat)


def test_stream_preserves_partition_column(spark, flat, partitioned, tmp_path):
    actual = []
    stream = (
        Warehouse.adopt(spark, str(tmp_path), partitioned).changes.stream().writeStream
    )
    stream.trigger(availableNow=True).foreachBatch(
        lambda df, _: actual.extend(values(df))
    ).start().awaitTermination()
    assert actual == values(spark.read.parquet(f"{flat}/landing_changes.parquet"))
