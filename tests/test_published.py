"""Tests for cleaning, the star schema, the revenue bridge, nearest stores and value checks on hand-written data."""

import random
from datetime import date

import pytest

from caskline.analytics.bridge import compute_revenue_bridge
from caskline.audit.values import find_failed_checks
from caskline.operators.cleaning import clean_sales
from caskline.plans import star
from caskline.queries import insights, insights_sql
from tests.awkward import write_snapshot
from tests.faults import Crash, crash_after_write, unreadable
from tests.support import (
    NOW,
    assert_matches_sql,
    make_landing_df,
    sale,
    make_target_df,
    values,
)


def test_cleaning_normalizes_codes_and_fills_county_numbers_idempotently(spark):
    sales_df = make_target_df(
        spark,
        sale(
            county=" groß  see ",
            county_number="7.0",
            zip_code="306.0",
            category=" 1.0.0",
        ),
        sale(county="GROSS SEE", county_number="10", zip_code="12\n", category="5.0\n"),
        sale(county="Gross See", county_number=" ", zip_code="123456.0", category=".0"),
        sale(county=" ", county_number="3"),
        sale(),
    )
    cleaned_df = clean_sales(sales_df)
    assert values(cleaned_df, "county", "zip_code", "county_number", "category") == [
        (None, None, None, None),
        (None, None, "3", None),
        ("GROSS SEE", "00306", "7", "1.0.0"),
        ("GROSS SEE", "12\n", "10", "5.0\n"),
        ("GROSS SEE", "123456", "10", ".0"),
    ]
    assert values(clean_sales(cleaned_df)) == values(cleaned_df)


def test_star_refresh_preserves_surrogate_keys_and_reads_only_new_rows(
    spark, warehouse
):
    def read_stores():
        facts = star.read_star_schema(warehouse).collect()
        return {
            fact.store_number: (fact.store_key, fact.store_name, fact.city)
            for fact in facts
        }

    initial_rows = (
        sale(store_number="1", store_name="old", city="KEPT"),
        sale(store_name="nameless"),
        sale(store_number="9"),
    )
    initial_write = warehouse.target.append(make_target_df(spark, *initial_rows))
    star.refresh_star_schema(warehouse, NOW)
    initial_stores = read_stores()
    renamed_row = sale(store_number="1", store_name="new", date=date(2022, 1, 1))
    future_dated_row = sale(store_number="1", city="FUTURE", date=date(2030, 1, 1))
    warehouse.target.append(
        make_target_df(spark, renamed_row, future_dated_row, sale(store_number="0"))
    )
    with unreadable(initial_write):
        with crash_after_write("dim_store"), pytest.raises(Crash):
            star.refresh_star_schema(warehouse, NOW)
        star.refresh_star_schema(warehouse, NOW)
    assert read_stores() == initial_stores | {
        "1": (initial_stores["1"][0], "new", "KEPT"),
        "0": (4, None, None),
    }
    assert (
        initial_stores[None][1:] == (None, None)
        and star.get_fact_table(warehouse).read().count() == 6
    )

    warehouse.target.replace(make_target_df(spark, initial_rows[0]))
    star.refresh_star_schema(warehouse, NOW)
    assert read_stores() == {"1": initial_stores["1"]}


def test_revenue_bridge_splits_change_into_price_volume_and_range_effects(spark):
    item_sales = [
        ("kept", 2020, 10, 100.0),
        ("kept", 2021, 12, 150.0),
        ("dropped", 2020, 1, 7.0),
        ("kept", 2023, 1, 1.0),
    ]
    sales = (
        sale(
            item_number=item,
            date=date(year, 1, 1),
            bottles_sold=bottles,
            sale_dollars=dollars,
        )
        for item, year, bottles, dollars in item_sales
    )
    assert values(compute_revenue_bridge(make_target_df(spark, *sales))) == [
        (2021, None, 107.0, 150.0, 30.0, 20.0, -7.0)
    ]


def test_nearest_stores_match_brute_force_for_clusters_poles_and_antimeridian(
    spark, tmp_path
):
    rng = random.Random(5)
    points = [
        (rng.gauss(-93, stddev), rng.gauss(42, stddev))
        for stddev in (1e-5, 0.01, 3)
        for _ in range(40)
    ]
    points += [(-93, 42)] * 9 + [
        (180, 0),
        (-179.9999, 0),
        (179, 0.5),
        (0, 90),
        (120, 90),
        (10, -90),
        (87, -42),
    ]
    wkt_points = [
        f"POINT({longitude:.6f} {latitude:.6f})" for longitude, latitude in points
    ]
    wkt_points += ["POINT(181 0)", "POINT(1 2", "POINT(1. 2)", "POINT(1 2)\n", None]
    rng.shuffle(wkt_points)
    sales = [
        sale(store_number=str(i), store_location=wkt, sale_dollars=i / 4)
        for i, wkt in enumerate(wkt_points)
    ]
    sparse_years = [
        (2019, "a", "POINT(0 0)"),
        (2019, "b", "POINT(180 0)"),
        (2018, "alone", "POINT(0 0)"),
    ]
    sales += [
        sale(date=date(year, 1, 1), store_number=store, store_location=wkt)
        for year, store, wkt in sparse_years
    ]
    snapshot_dir = write_snapshot(tmp_path, {"liquor_target": sales})
    assert_matches_sql(
        insights.nearest_stores(spark, snapshot_dir),
        insights_sql.NEAREST_STORES,
        snapshot_dir,
    )


def test_value_checks_pass_at_tolerance_boundary(spark):
    def make_bottle_sale(dollars, liters):
        base_fields = {
            "bottles_sold": 1,
            "state_bottle_retail": 10.0,
            "bottle_volume_ml": 750,
        }
        return sale(**base_fields, sale_dollars=dollars, volume_sold_liters=liters)

    landing_df = make_landing_df(
        spark,
        make_bottle_sale(10.005, 0.76),
        make_bottle_sale(9.995, 0.74),
        make_bottle_sale(10.0051, 0.7601),
    )
    assert values(find_failed_checks(landing_df), "row_id", "check_name") == [
        (3, "amount_mismatch"),
        (3, "liters_mismatch"),
    ]
