"""Test that key sets too large to broadcast give exact results and avoid shuffling the rows they filter."""

import itertools

import pytest
from pyspark.sql.functions import col, expr, when

from caskline.operators import joins, merge
from caskline.operators.bloom import BYTES_PER_KEY, BloomFilter
from caskline.schema import KEY
from caskline.session import overridden
from tests.support import (
    NOW,
    make_landing_df,
    get_physical_plan,
    sale,
    make_target_df,
    values,
)

HINTED_BROADCAST_ONLY = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(10_000), 10_000 * BYTES_PER_KEY)
    matched_ids = values(
        bloom_filter.marked(spark.range(110_000), "passes").filter("passes"), "id"
    )
    assert (
        matched_ids[:10_000] == list(range(10_000))
        and 10_000 < len(matched_ids) < 10_500
    )


@pytest.mark.parametrize(
    "max_bytes, has_null, shuffled",
    [
        (50_000, False, False),
        (50_000, True, False),
        (4_000, True, True),
        (100, False, True),
    ],
)
def test_large_key_set_is_exact_and_shuffles_only_as_fallback(
    spark, max_bytes, has_null, shuffled
):
    df = spark.range(20_000).withColumn(
        KEY, when(col("id") > 1, expr("string(id DIV 2)"))
    )
    expected_matches = [i // 2 % 5 == 1 or (has_null and i < 2) for i in range(20_000)]
    with overridden(spark, HINTED_BROADCAST_ONLY):
        keys = joins.KeySet(
            df.filter(f"id % 10 = 2 OR ({has_null} AND id = 0)").select(KEY), max_bytes
        )
        matched_df = keys.matching(df)
        unmatched_df = keys.others(df)
        flagged_df = keys.marked(df, "inside")
        assert not keys.is_small
        assert [
            "SortMergeJoin" in get_physical_plan(result)
            for result in (matched_df, unmatched_df, flagged_df)
        ] == [shuffled] * 3
        assert (
            matched_df.columns
            == unmatched_df.columns
            == flagged_df.columns[:-1]
            == df.columns
        )
        assert values(matched_df, "id") == [
            i for i, is_match in enumerate(expected_matches) if is_match
        ]
        assert values(unmatched_df, "id") == [
            i for i, is_match in enumerate(expected_matches) if not is_match
        ]
        assert values(flagged_df, "id", "inside") == list(enumerate(expected_matches))


def test_key_set_matches_int_keys_against_long_column(spark):
    keys = joins.KeySet(spark.range(500).selectExpr("int(id) AS id"), 10_000)
    assert values(keys.matching(spark.range(2_000)), "id") == list(range(500))


@pytest.mark.parametrize("large, undelivered", [(False, 0), (True, 0), (True, 40)])
def test_upsert_updates_store_name_for_all_source_and_target_combinations(
    spark, monkeypatch, large, undelivered
):
    if large:
        monkeypatch.setattr(joins, "_BYTES_PER_ROW", joins.BROADCAST_BYTES)
    names_by_key = {
        f"K{i}": names
        for i, names in enumerate(itertools.product(["a", "b", None], repeat=3))
    }
    unmatched_keys = [None, *(f"U{i}" for i in range(undelivered))]
    target_rows = [
        (key, name) for key, names in names_by_key.items() for name in names[:2]
    ] + [(key, "u") for key in unmatched_keys]
    source_rows = [
        *((key, names[2]) for key, names in names_by_key.items()),
        (None, "n"),
        ("N", "n"),
    ]
    landing_df = make_landing_df(
        spark, *(sale(key, store_name=name) for key, name in source_rows)
    )
    target_df = make_target_df(
        spark, *(sale(key, store_name=name) for key, name in target_rows)
    )
    expected = [(*row, NOW) for row in source_rows + source_rows[:-2]] + [
        (key, "u", None) for key in unmatched_keys
    ]
    result = values(
        merge.upsert_rows(landing_df, target_df, NOW), KEY, "store_name", "updated_time"
    )
    assert sorted(result, key=repr) == sorted(expected, key=repr)


def test_upsert_does_not_shuffle_rows_with_unchanged_store_name(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BYTES_PER_ROW", joins.BROADCAST_BYTES)
    with overridden(spark, HINTED_BROADCAST_ONLY):
        result = merge.upsert_rows(
            make_landing_df(spark, *map(sale, "AB")),
            make_target_df(spark, *map(sale, "BC")),
            NOW,
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(result)
        assert values(result, KEY, "updated_time") == [
            ("A", NOW),
            ("B", NOW),
            ("C", None),
        ]
