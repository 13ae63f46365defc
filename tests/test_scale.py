"""Performance and fault-tolerance tests for large, skewed data: physical plans, hot keys and task retries."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from caskline.analytics import products, revenue
from caskline.operators import joins, merge, parsing
from caskline.plans import edits
from caskline.plans.ingest import parsed_files
from caskline.queries import revenue as revenue_queries
from caskline.schema import KEY
from caskline.session import overridden
from caskline.sources.snapshot import Snapshot
from tests.support import (
    make_csv_line,
    get_data_dir,
    get_physical_plan,
    upload_to_stage,
    values,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def snapshot(spark):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Snapshot(spark, get_data_dir("sf0.001"))


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third with one hot key, a third with null keys and a third with unique keys."""
    key_col = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    return spark.range(0, 30_000, 1, 12).withColumn(KEY, key_col)


def test_year_and_key_filters_are_pushed_down(spark, snapshot):
    year_filters = (
        "GreaterThanOrEqual(date,2021-01-01), LessThanOrEqual(date,2021-12-31)"
    )
    assert year_filters in get_physical_plan(
        revenue.compute_store_totals(snapshot.landing, 2021)
    )
    assert year_filters in get_physical_plan(
        revenue_queries.year_results(spark, snapshot.folder, 2021)
    )
    assert "EqualTo(store_name,X)" in get_physical_plan(
        revenue.get_store_sales(snapshot.landing, "X")
    )
    assert f"EqualTo({KEY},X)" in get_physical_plan(
        merge.filter_by_keys(snapshot.target, "X")
    )


def test_merge_shuffles_only_keys(snapshot):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_physical_plan(merge.unseen_keys(snapshot.landing, snapshot.target)),
    )
    assert read_schemas == [f"struct<{KEY}:string>"] * 2
    assert "Exchange hashpartitioning" not in get_physical_plan(
        merge.get_rows_to_insert(snapshot.landing, snapshot.target)
    )


def test_rankings_apply_window_group_limit_before_shuffle(snapshot):
    for ranking_df in (
        revenue.get_top_stores(snapshot.target),
        products.get_top_items(snapshot.target),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(ranking_df))


@pytest.mark.parametrize("quote", [None, '"'])
def test_parsing_codegen_stays_below_jit_limit(snapshot, capsys, quote):
    parsed_df = parsing.parse_lines(
        snapshot.staged_lines, parsing.CsvFormat(quote=quote)
    )
    for df in (
        parsed_df,
        parsing.filter_valid_rows(parsed_df),
        parsing.rejected_lines(parsed_df),
    ):
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


@pytest.mark.parametrize(
    "max_bytes, shuffled", [(joins.BROADCAST_BYTES, False), (1_000, True)]
)
def test_key_set_is_broadcast_only_within_size_limit(
    spark, skewed, max_bytes, shuffled
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        key_set = joins.KeySet(
            joins.get_distinct_keys(skewed.filter("id < 300"), KEY), max_bytes
        )
        assert (
            "SortMergeJoin" in get_physical_plan(key_set.matching(skewed))
        ) == shuffled
        assert (key_set.matching(skewed).count(), key_set.others(skewed).count()) == (
            10_100,
            19_900,
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_matches", [False, True])
def test_hot_key_join_avoids_partition_skew(spark, skewed, how, null_matches):
    per_key_df = (
        skewed.filter("id < 9000").groupBy(KEY).agg(F.min("id").alias("first_id"))
    )
    with overridden(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_hot_keys_apart(
            skewed, per_key_df, KEY, how, null_matches
        )
        expected_df = (
            joins.join_per_key(skewed, per_key_df, KEY, how)
            if null_matches
            else skewed.join(per_key_df, KEY, how)
        )
        assert values(joined_df) == values(expected_df)
        assert max(joined_df.rdd.glom().map(len).collect()) < 3_000


def test_aqe_splits_skewed_join_with_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with overridden(spark, NO_BROADCAST | skew_join_conf):
        joined_df = joins.join_per_key(skewed, skewed.groupBy(KEY).count(), KEY)
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_task_retries_do_not_lose_rows_or_duplicate_ids(spark, warehouse, tmp_path):
    marker_dir = str(tmp_path)

    def fail_once_after_all_rows(batches):
        task_context = TaskContext.get()
        yield from batches
        if task_context.attemptNumber() == 0:
            Path(marker_dir, f"failed-{task_context.partitionId()}").touch()
            raise OSError("a lost executor, made up for the test")

    sales_df = spark.range(0, 400, 1, 4).select(col("id").cast("string").alias(KEY))
    edits.insert_rows(
        warehouse, sales_df.mapInArrow(fail_once_after_all_rows, sales_df.schema)
    )
    landing_rows = values(warehouse.landing.read(), "row_id", KEY)
    assert len(list(tmp_path.glob("failed-*"))) == 4
    assert (
        len(landing_rows)
        == len(dict(landing_rows))
        == len({key for _, key in landing_rows})
        == 400
    )
    assert values(warehouse.feed.pending(), "row_id", KEY) == landing_rows


def test_line_numbers_are_stable_after_cache_eviction(spark, stage):
    for file_name in "abcde":
        upload_to_stage(
            stage,
            file_name,
            *(make_csv_line(str(line_no)) for line_no in range(2, 300)),
        )
    with parsed_files(stage, list("abcde")) as (lines_df, _):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            numbered_rows = values(lines_df.filter("is_row"), "line_no", KEY)
    assert numbered_rows == sorted(
        (line_no, str(line_no)) for line_no in range(2, 300) for _ in range(5)
    )


def test_small_files_share_partitions(spark, stage):
    file_names = [f"{i}.csv" for i in range(60)]
    for file_name in file_names:
        upload_to_stage(stage, file_name, make_csv_line(file_name))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "8m"}), parsed_files(
        stage, file_names
    ) as (lines_df, _):
        assert values(lines_df.filter("is_row"), KEY, "line_no") == [
            (file_name, 2) for file_name in sorted(file_names)
        ]
        assert (
            lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
        )


def test_clustered_key_lookup_pushes_down_narrow_range_filters(spark, tmp_path):
    key_col = format_string(
        "%s-%06d", when(col("id") % 100 == 0, "inv").otherwise("INV"), "id"
    ).alias(KEY)
    spark.range(0, 400_000, 1, 1).select(key_col).sort(KEY).write.parquet(
        str(tmp_path / "history")
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    lookup_keys = joins.KeySet(
        spark.range(399_000, 400_000).union(spark.range(7, 9)).select(key_col)
    )
    in_range_df = lookup_keys.within_ranges(history_df)
    assert re.search(r"PushedFilters: \[Or\(", get_physical_plan(in_range_df))
    assert (
        lookup_keys.matching(in_range_df).count() == 1_002
        and in_range_df.count() < 2_000
    )
