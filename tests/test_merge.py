from datetime import date, timedelta

import pytest

from caskline.analytics.revenue import annual_revenue
from caskline.functions import clock
from caskline.operators import merge
from caskline.plans import edits, merging, publish
from caskline.schema import KEY
from tests.faults import unreadable
from tests.support import NOW, make_landing_df, sale, make_target_df, values

EARLIER = NOW - timedelta(days=1)


@pytest.fixture
def landing(spark):
    rows = [("A", "new"), ("B", "x"), ("B", "y"), (None, "n")]
    return make_landing_df(
        spark, *(sale(key, store_name=name, city="NEW") for key, name in rows)
    )


@pytest.fixture
def target(spark, warehouse):
    rows = [sale("A", store_name="old", city="OLD"), sale(None, store_name="n")]
    warehouse.target.append(make_target_df(spark, *rows))
    return warehouse.target


def test_merge_inserts_duplicate_and_null_keys_without_updating_matches(
    landing, target
):
    inserted_df = target.scan(merging.merge_unseen(landing, target, NOW))
    assert values(inserted_df, KEY, "created_time", "updated_time") == [
        (key, NOW, NOW) for key in (None, "B", "B")
    ]
    assert values(
        merge.filter_by_keys(target.read(), "A"), "store_name", "updated_time"
    ) == [("old", None)]


def test_second_merge_inserts_only_null_key_rows(landing, target):
    merging.merge_unseen(landing, target)
    assert values(target.scan(merging.merge_unseen(landing, target)), KEY) == [None]


def test_created_time_defaults_to_current_time(landing, target):
    (created_time,) = set(
        values(target.scan(merging.merge_unseen(landing, target)), "created_time")
    )
    assert abs(created_time - clock.resolve_as_of()) < timedelta(minutes=5)


def test_keys_are_compared_without_normalization(spark):
    keys = ["É", "é", "É ", "É", "", None]
    unmatched_df = merge.get_rows_to_insert(
        make_landing_df(spark, *map(sale, keys)),
        make_target_df(spark, sale("É"), sale("")),
    )
    assert set(values(unmatched_df, KEY)) == {"é", "É ", "É", None}


def test_merge_includes_invalid_utf8_keys(spark):
    source_df = spark.sql(
        f"SELECT string(col) AS {KEY} FROM explode(array(x'41', x'ff'))"
    )
    assert merge.get_rows_to_insert(source_df, make_target_df(spark)).count() == 2


def test_insert_count_is_zero_when_all_keys_match(spark):
    assert values(
        merge.count_rows_to_insert(
            make_landing_df(spark, sale("A")), make_target_df(spark, sale("A"))
        )
    ) == [(0,)]


def test_upsert_updates_only_store_name_and_updated_time(landing, target):
    merging.upsert(landing, target, NOW, strict=True)
    cols = ("store_name", "city", "created_time", "updated_time")
    assert values(merge.filter_by_keys(target.read(), "A"), *cols) == [
        ("new", "OLD", None, NOW)
    ]
    assert values(target.read(), KEY) == [None, None, "A", "B", "B"]


def test_ambiguous_upsert_raises_if_strict_and_otherwise_uses_latest_row(
    landing, target
):
    merging.upsert(landing, target, NOW)
    writes_before = target.writes()
    with pytest.raises(merging.AmbiguousUpsertError, match="'B'"):
        merging.upsert(landing, target, NOW, strict=True)
    assert target.writes() == writes_before
    merging.upsert(landing, target, NOW)
    assert values(merge.filter_by_keys(target.read(), "B"), "store_name") == ["y", "y"]


@pytest.mark.parametrize(
    "repair",
    [
        lambda landing, target: merging.remove_repeats(target),
        lambda landing, target: merging.backfill_year(landing, target, 2021, NOW),
        lambda landing, target: merging.apply_changes(landing, landing, target, NOW),
    ],
    ids=["remove_repeats", "backfill_year", "apply_changes"],
)
def test_repair_deduplicates_by_key_and_is_idempotent(landing, target, repair):
    merging.merge_unseen(landing, target, EARLIER)
    repair(landing, target)
    repaired = values(target.read())
    assert [row[0] for row in repaired if row[0]] == ["A", "B"]
    repair(landing, target)
    assert values(target.read()) == repaired


def test_incremental_revenue_matches_full_rebuild(spark, warehouse):
    old = [
        sale("A", sale_dollars=0.1),
        sale("B", city="KEPT", sale_dollars=5.0),
        sale("C", city="NO AMOUNT"),
    ]
    new = [
        sale("D", sale_dollars=0.2),
        sale("E", date=date(2019, 1, 1), sale_dollars=1.0),
        sale("F", city="NO AMOUNT"),
    ]
    warehouse.target.append(make_target_df(spark, *old))
    publish.rebuild_revenue(warehouse)
    merging.merge_unseen(make_landing_df(spark, *new), warehouse.target)
    with unreadable(warehouse.target.current()[0]):
        publish.refresh_revenue(warehouse)
    incremental_revenue = values(warehouse.revenue.read())
    publish.rebuild_revenue(warehouse)
    assert incremental_revenue == values(warehouse.revenue.read())
    assert (None, None, 0.3, 2021) in incremental_revenue


def test_incremental_merge_does_not_read_old_landing_rows(spark, warehouse):
    edits.insert_rows(warehouse, make_target_df(spark, sale("A"), sale(None)))
    merging.merge_landing(warehouse)
    edits.insert_rows(warehouse, make_target_df(spark, sale("A"), sale("B")))
    with unreadable(warehouse.landing.current()[0]):
        assert values(warehouse.target.scan(merging.merge_landing(warehouse)), KEY) == [
            None,
            "B",
        ]


def test_incremental_results_match_full_recompute_after_each_change_type(
    spark, warehouse
):
    target = warehouse.target

    def insert_landing_rows(*keys):
        edits.insert_rows(
            warehouse,
            make_target_df(spark, *(sale(key, sale_dollars=0.1) for key in keys)),
        )

    changes = [
        lambda: None,
        lambda: insert_landing_rows("A", "B", None),
        lambda: None,
        lambda: insert_landing_rows("B", "C", "C", None),
        lambda: target.replace(target.read().filter(f"{KEY} <> 'A'")),
        lambda: edits.delete_lines(warehouse, "C"),
        lambda: (
            target.append(make_target_df(spark, sale("D"), sale(None))),
            insert_landing_rows("C", "D"),
        ),
        lambda: target.replace_year(2021, target.read().limit(0)),
        lambda: (
            insert_landing_rows("E"),
            warehouse.landing.compact(),
            warehouse.revenue.create(),
        ),
        lambda: (
            insert_landing_rows("F"),
            warehouse.landing.replace_year(2021, make_landing_df(spark, sale("G"))),
        ),
    ]
    for change in changes:
        change()
        expected = values(
            merge.get_rows_to_insert(warehouse.landing.read(), target.read()), KEY
        )
        assert values(target.scan(merging.merge_landing(warehouse)), KEY) == expected
        publish.refresh_revenue(warehouse)
        assert values(warehouse.revenue.read()) == values(annual_revenue(target.read()))
