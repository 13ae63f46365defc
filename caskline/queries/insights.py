"""Product and store analytics, approximate aggregates and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caskline.analytics import (
    categories,
    estimates,
    forecast,
    nearby,
    products,
    segments,
    stores,
)
from caskline.queries.workspace import AS_OF
from caskline.sources.snapshot import Snapshot


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and volume per category, with its monthly revenue share and prior-year revenue."""
    return products.compute_category_monthly_share(Snapshot(spark, data_dir).target)


def top_items_per_county(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` products by bottles sold for each county and year."""
    return products.get_top_items(Snapshot(spark, data_dir).target, places)


def vendor_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost of goods and gross margin per vendor and year."""
    return products.vendor_margin(Snapshot(spark, data_dir).target)


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each product's bottle price changed, inferred from its sales."""
    return products.detect_price_changes(Snapshot(spark, data_dir).target)


def items_bought_together(
    spark: SparkSession, data_dir: str, min_invoices: int = 3
) -> DataFrame:
    """Return the product pairs ordered on the same invoice, with their lift."""
    return products.find_frequent_item_pairs(
        Snapshot(spark, data_dir).target, min_invoices
    )


def store_order_rhythm(
    spark: SparkSession, data_dir: str, today: date = AS_OF.date()
) -> DataFrame:
    """Compute each store's order frequency and flag stores that have been inactive for unusually long."""
    return stores.compute_order_frequency(Snapshot(spark, data_dir).target, today)


def store_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's name history, since revenue is grouped by store name, which can change."""
    return stores.build_name_history(Snapshot(spark, data_dir).target)


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group store numbers by business across relocations and ownership changes, with total revenue per group."""
    return stores.resolve_store_entities(Snapshot(spark, data_dir).target)


def nearest_stores(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Compare each store's annual revenue with that of its nearest competitors, based on its WKT location."""
    return nearby.find_nearest_stores(Snapshot(spark, data_dir).target, places)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of invoice lines, stores and products per year and category."""
    return estimates.estimate_distinct_counts(Snapshot(spark, data_dir).landing)


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per year and category."""
    return estimates.estimate_sale_quantiles(Snapshot(spark, data_dir).target)


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast each store's monthly revenue in ``year`` from earlier years, and return it with the actuals."""
    return forecast.forecast_year(Snapshot(spark, data_dir).target, year)


def store_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster stores into ``count`` segments by the mix of product categories they buy."""
    return segments.store_segments(Snapshot(spark, data_dir).target, count)


def fill_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its description, including for unlabelled products."""
    return categories.predict_categories(Snapshot(spark, data_dir).target)
