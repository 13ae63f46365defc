"""Tests that sync, archive and merge jobs shuffle only the data they need to compare."""

import pytest
from pyspark.sql.functions import col, expr, when

from caskline.operators import changes, joins, merge, repair
from caskline.queries.catalog import discover_queries
from caskline.schema import DELETE, INSERT, KEY
from caskline.session import overridden
from caskline.sources.table import Table
from tests.awkward import write_snapshot
from tests.support import (
    NOW,
    make_landing_df,
    get_physical_plan,
    sale,
    make_target_df,
    values,
)
from tests.test_key_sets import HINTED_BROADCAST_ONLY
from tests.test_large_merges import TABLES


@pytest.mark.parametrize("large", [False, True])
def test_sync_compares_only_redelivered_lines(spark, monkeypatch, large):
    compared_keys = []
    original_latest_deliveries = repair.latest_deliveries

    def spy_latest_deliveries(df):
        compared_keys.extend(values(df, KEY))
        return original_latest_deliveries(df)

    monkeypatch.setattr(repair, "latest_deliveries", spy_latest_deliveries)
    if large:
        monkeypatch.setattr(joins, "_BYTES_PER_ROW", joins.BROADCAST_BYTES)
    deliveries = [("A", 1), ("B", 2), ("B", 3), ("C", 4), ("C", 5), (None, 6)]
    landing_df = make_landing_df(
        spark,
        *(sale(key, pack=pack) for key, pack in deliveries),
        *[sale("E", pack=7, row_id=9)] * 2,
    )
    target_df = make_target_df(spark, *(sale(key, pack=0) for key in [*"AACD", None]))
    changed_keys = joins.KeySet(make_target_df(spark, *map(sale, "ABDE")).select(KEY))
    synced_df = repair.resync_keys(target_df, landing_df, changed_keys, NOW)
    assert values(synced_df, KEY, "pack") == [
        (None, 0),
        ("A", 1),
        ("B", 3),
        ("C", 0),
        ("E", 7),
    ]
    assert compared_keys == ["B", "B", "E", "E"]


def test_net_changes_keeps_rows_with_null_row_id(spark):
    changes_df = spark.range(5).withColumn(
        "row_id", expr("get(array(1L, 1L, 2L), int(id))")
    )
    assert values(changes.net_changes(changes_df), "id") == [2, 3, 4]


ARCHIVING_JOBS = {
    "cycle_restart": ["C"],
    "elt_cycle": ["C"],
    "fan_out_sinks": ["C"],
    "elt_incremental_run": ["C", "E"],
    "cycle_after_edits": ["C"],
}


@pytest.mark.parametrize("job", ARCHIVING_JOBS)
def test_changes_are_archived_without_shuffle_join(spark, tmp_path, monkeypatch, job):
    archive_writes, original_write = [], Table._write

    def intercept_archive_write(table, df, *args):
        if table.name != "liquor_archive":
            return original_write(table, df, *args)
        archive_writes.append(
            ("SortMergeJoin" in get_physical_plan(df), values(df, KEY))
        )
        raise InterruptedError("reached the archive")

    insert_delete_pair = [
        sale("X", change_id=change_id, row_id=9, change_action=action, changed_at=NOW)
        for change_id, action in enumerate([INSERT, DELETE], 2)
    ]
    tables = TABLES | {
        "landing_changes": TABLES["landing_changes"] + insert_delete_pair
    }
    monkeypatch.setattr(Table, "_write", intercept_archive_write)
    with overridden(spark, HINTED_BROADCAST_ONLY), pytest.raises(
        InterruptedError, match="reached the archive"
    ):
        discover_queries()[job](spark, write_snapshot(tmp_path, tables))
    assert archive_writes == [(False, ARCHIVING_JOBS[job])]


@pytest.mark.parametrize(
    "max_bytes, known_ids, shuffled",
    [(50_000, 20_000, False), (50_000, 2_000_000, False), (4_000, 20_000, True)],
)
def test_known_keys_remove_filter_false_positives_at_any_cardinality(
    spark, max_bytes, known_ids, shuffled
):
    key_col = when(col("id") > 0, col("id").cast("string"))
    df = spark.range(20_000).withColumn(KEY, key_col)
    known_df = spark.range(known_ids).withColumn(KEY, key_col)
    with overridden(spark, HINTED_BROADCAST_ONLY):
        key_set = joins.KeySet(df.filter("id % 10 = 0").select(KEY), max_bytes)
        matched_df = key_set.matching(df, outside=known_df.filter("id % 10 > 0"))
        assert ("SortMergeJoin" in get_physical_plan(matched_df)) == shuffled
        assert values(matched_df, "id") == list(range(0, 20_000, 10))


def test_large_merge_matches_target_keys_of_narrower_type(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BYTES_PER_ROW", 100_000)
    target_df = spark.range(20_000).filter("id % 10 > 0").selectExpr("int(id) AS id")
    assert values(
        merge.get_rows_to_insert(spark.range(20_000), target_df, "id"), "id"
    ) == list(range(0, 20_000, 10))


MERGING_JOBS = [
    "annual_revenue_incremental",
    "revenue_after_merge",
    "run_log",
    "merge_count_message",
    "merge_insert_audited",
    "sales_star_schema",
]


@pytest.mark.parametrize("job", MERGING_JOBS)
def test_large_merge_scans_only_target_for_false_positives(
    spark, tmp_path, monkeypatch, job
):
    scanned_tables = []

    def intercept_materialize(df, name):
        scanned_tables.append(
            {
                table
                for table in TABLES
                for path in df.inputFiles()
                if f"/{table}.parquet" in path
            }
        )
        raise InterruptedError(name)

    monkeypatch.setattr(joins, "_BYTES_PER_ROW", joins.BROADCAST_BYTES)
    monkeypatch.setattr(joins, "materialize", intercept_materialize)
    with pytest.raises(InterruptedError, match="stray-keys"):
        discover_queries()[job](spark, write_snapshot(tmp_path, TABLES))
    assert scanned_tables == [{"liquor_target"}]
