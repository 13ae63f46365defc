"""Test approximate aggregations and ML models against exact values and held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from caskline.analytics import estimates
from caskline.analytics.categories import predict_categories
from caskline.analytics.forecast import forecast_year
from caskline.analytics.segments import store_segments
from caskline.queries import insights, insights_sql
from caskline.schema import KEY
from caskline.sources.snapshot import Snapshot
from tests.awkward import generate_edge_case_tables, write_snapshot
from tests.support import get_data_dir, connect_duckdb, sale, make_target_df, values

SCALE_FACTORS = ["sf0.01", "sf0.1"]


@pytest.fixture(scope="module", params=[*SCALE_FACTORS, "awkward"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        )
    return get_data_dir(request.param)


def query_by_group(data_dir: str, sql: str) -> dict:
    with connect_duckdb(data_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact = query_by_group(folder, insights_sql.EXACT_DISTINCT_COUNTS)
    estimated = {
        row[:2]: row[2:]
        for row in insights.approx_distinct_counts(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (line_count, *counts) in exact.items():
        assert estimated[group][0] == line_count
        for estimate, count in zip(estimated[group][1:], counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    null_cols = {
        name: lit(None).cast("string")
        for name in ("category_name", "store_number", "item_number")
    }
    sales_df = spark.range(0, 60_000, 1, 1).withColumns(
        {KEY: F.hex("id"), "date": lit(date(2021, 1, 1)), **null_cols}
    )
    baseline = estimates.estimate_distinct_counts(sales_df).first()
    with_duplicates = estimates.estimate_distinct_counts(
        sales_df.union(sales_df).repartition(7)
    ).first()
    assert baseline[3:] == with_duplicates[3:]
    assert baseline[3:] == (pytest.approx(60_000, rel=0.05), 0, 0)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    exact = query_by_group(folder, insights_sql.SORTED_AMOUNTS)
    estimated = {
        row[:2]: row[2:]
        for row in insights.approx_sale_quantiles(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (amounts,) in exact.items():
        count, *quantiles = estimated[group]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_beats_naive_forecasts(forecast_df) -> None:
    monthly_sales = forecast_df.toPandas()
    assert (
        np.isfinite(monthly_sales.forecast_sales).all()
        and (monthly_sales.forecast_sales >= 0).all()
    )
    squared_error = (
        (monthly_sales.forecast_sales - monthly_sales.actual_sales) ** 2
    ).sum()
    assert (
        squared_error
        < ((monthly_sales.sales_year_before - monthly_sales.actual_sales) ** 2).sum()
    )
    assert squared_error < (monthly_sales.actual_sales**2).sum()


@pytest.mark.parametrize("scale", SCALE_FACTORS)
@pytest.mark.parametrize("year", [2021, 2022, 2023])
def test_forecast_beats_naive_baselines_on_held_out_year(spark, scale, year):
    assert_beats_naive_forecasts(
        insights.store_revenue_forecast(spark, get_data_dir(scale), year)
    )


@pytest.mark.parametrize("store", ["1000", "never seen before"])
def test_forecast_is_robust_to_outlier_sale(spark, store):
    outlier_df = make_target_df(
        spark, sale(store_number=store, date=date(2022, 12, 1), sale_dollars=1e9)
    )
    assert_beats_naive_forecasts(
        forecast_year(
            Snapshot(spark, get_data_dir("sf0.01")).target.union(outlier_df), 2023
        )
    )


def test_forecast_has_no_data_leakage_from_forecast_year(spark):
    target_df = Snapshot(spark, get_data_dir("sf0.01")).target
    cols = ("store_number", "sale_month", "forecast_sales")
    history_only_forecast_df = forecast_year(
        target_df.where("date < '2023-01-01'"), 2023
    )
    assert values(forecast_year(target_df, 2023), *cols) == values(
        history_only_forecast_df, *cols
    )


def test_forecast_is_zero_for_store_with_only_returns(spark):
    returns_df = make_target_df(
        spark, sale(store_number="1", date=date(2022, 5, 1), sale_dollars=-9.0)
    )
    assert values(forecast_year(returns_df, 2023), "forecast_sales") == [0.0] * 12


def test_segments_are_a_converged_k_means_solution(spark, folder):
    with connect_duckdb(folder) as connection:
        category_totals = connection.sql(insights_sql.STORE_CATEGORY_BOTTLES).df()
    bottles = category_totals.pivot(
        index="store_number", columns="category_name", values="bottles"
    ).fillna(0)
    stores = (
        insights.store_segments(spark, folder)
        .toPandas()
        .set_index("store_number")
        .sort_index()
    )
    assert list(stores.index) == list(bottles.index)
    assert list(stores.bottles) == list(bottles.sum(axis=1))
    assert list(stores.top_category) == list(bottles.idxmax(axis=1))
    assert set(stores.segment) == set(range(5))

    profiles = bottles.div(bottles.sum(axis=1), axis=0)
    centroids = profiles.groupby(stores.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        stores.distance, distances[np.arange(len(stores)), stores.segment]
    )
    assert (stores.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95


@pytest.mark.parametrize("profiles", [0, 1, 3, 5])
def test_each_distinct_profile_maps_to_its_own_segment(spark, profiles):
    categories = [0] * 40 * bool(profiles) + list(range(profiles))
    sales = [
        sale(
            store_number=str(store), category_name=str(category), bottles_sold=store + 1
        )
        for store, category in enumerate(categories)
    ]
    assignments = set(
        values(
            store_segments(make_target_df(spark, *sales)),
            "top_category",
            "segment",
            "distance",
        )
    )
    assert (
        len(assignments) == len({segment for _, segment, _ in assignments}) == profiles
    )
    assert all(
        math.isclose(distance, 0, abs_tol=1e-12) for _, _, distance in assignments
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_category_predictions_meet_minimum_accuracy_on_held_out_products(spark, scale):
    products = insights.fill_missing_category(spark, get_data_dir(scale)).toPandas()
    held_out = products[products.item_role == "test"]
    assert len(held_out) >= 50
    assert (held_out.predicted_category == held_out.known_category).mean() >= 0.5
    assert set(products.predicted_category) <= set(
        products.known_category[products.item_role == "train"]
    )


def get_predicted_categories(spark, *products) -> dict:
    cols = ("item_number", "item_description", "category_name")
    result = predict_categories(
        make_target_df(
            spark, *(sale(**dict(zip(cols, product))) for product in products)
        )
    )
    return dict(values(result, "item_number", "predicted_category"))


def test_classifier_ignores_case_and_excludes_held_out_products_from_training(spark):
    predictions = get_predicted_categories(
        spark,
        ("1", "DRY GIN", "GIN"),
        ("2", "OLD GIN", "GIN"),
        ("3", "SÜSSE CRÈME", "LIQUEUR"),
        ("4", "süße crème", None),
        ("5", "Dry Gin", "HELD OUT"),
        ("6", "", None),
    )
    assert predictions == {
        "1": "GIN",
        "2": "GIN",
        "3": "LIQUEUR",
        "4": "LIQUEUR",
        "5": "GIN",
        "6": "GIN",
    }


def test_predictions_with_one_or_zero_training_products(spark):
    assert get_predicted_categories(spark, ("1", "", "RUM"), ("2", "GIN", None)) == {
        "1": "RUM",
        "2": "RUM",
    }
    assert get_predicted_categories(
        spark, ("10", "RUM", "RUM"), ("2", "GIN", None)
    ) == {"10": None, "2": None}


def test_forecast_uses_full_history_and_is_robust_to_placeholder_dates(spark):
    def get_forecasts(*extra_sales):
        months = [(year, month) for year in range(2019, 2023) for month in range(1, 13)]
        old_store_sales = [
            sale(
                store_number="old", date=date(*month, 1), sale_dollars=100.0 * month[1]
            )
            for month in months
        ]
        new_store_sales = [
            sale(store_number="young", date=date(*month, 1), sale_dollars=100.0)
            for month in months[-4:]
        ]
        result = forecast_year(
            make_target_df(spark, *old_store_sales, *new_store_sales, *extra_sales),
            2023,
        )
        return [
            row[-1]
            for row in values(result, "store_number", "sale_month", "forecast_sales")
        ]

    baseline = get_forecasts()
    early_sales = [
        sale(store_number="old", date=date(2018, month, 1), sale_dollars=500.0)
        for month in range(1, 13)
    ]
    assert get_forecasts(*early_sales) != pytest.approx(baseline, rel=0.01)
    placeholder = sale(store_number="young", date=date(2000, 1, 1), sale_dollars=100.0)
    assert get_forecasts(placeholder) == pytest.approx(baseline, rel=0.001)


def test_segments_handle_high_cardinality_categories(spark):
    sales_df = spark.range(20_001).selectExpr(
        "string(id % 7) store_number", "string(id) category_name", "1 bottles_sold"
    )
    stores = store_segments(sales_df).collect()
    assert {store.segment for store in stores} == set(range(5))
    for store in stores:
        sizes = [other.bottles for other in stores if other.segment == store.segment]
        squared_distance = (
            sum(1 / size for size in sizes) / len(sizes) ** 2
            + (1 - 2 / len(sizes)) / store.bottles
        )
        assert store.distance == pytest.approx(
            math.sqrt(max(squared_distance, 0)), abs=1e-7
        )


def test_classifier_uses_rare_word_when_vocabulary_exceeds_feature_count(spark):
    common_description = " ".join(map(str, range(80)))
    products = [(f"{i}1", common_description, "GIN") for i in range(3)] + [
        ("2", "QUINCE", "RUM"),
        ("3", "SLOE", "GIN"),
    ]
    sales = (
        sale(item_number=item, item_description=text, category_name=category)
        for item, text, category in products
    )
    predictions_df = predict_categories(make_target_df(spark, *sales), word_buckets=64)
    assert values(
        predictions_df.where("predicted_category = 'RUM'"), "item_number"
    ) == ["2"]
