"""Queries for revenue tables and the underlying sales data."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from caskline.analytics import bridge, revenue
from caskline.functions.clock import sale_year, sold_in_years
from caskline.operators.changes import get_landing_as_of
from caskline.plans import merging, publish, star
from caskline.queries.workspace import AS_OF, create_working_copy
from caskline.schema import SALE_COLUMNS
from caskline.sources.snapshot import Snapshot
from caskline.sources.warehouse import Warehouse


def annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of revenue per year, store name and city, and return it by year and descending sales."""
    warehouse = create_working_copy(spark, data_dir)
    publish.rebuild_revenue(warehouse)
    return revenue.sort_by_year_and_sales(warehouse.revenue.read())


def ranked_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual revenue from the target, sorted by year and descending sales, without materializing it."""
    return revenue.sort_by_year_and_sales(
        revenue.annual_revenue(Snapshot(spark, data_dir).target)
    )


def revenue_after_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the merge, then fully rebuild and return the annual revenue table."""
    warehouse = create_working_copy(spark, data_dir)
    merging.merge_landing(warehouse, as_of)
    publish.rebuild_revenue(warehouse)
    return warehouse.revenue.read()


def annual_revenue_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Incrementally refresh the annual revenue table from newly merged rows and return the updated totals."""
    warehouse = create_working_copy(spark, data_dir)
    publish.rebuild_revenue(warehouse)
    revenue_before = warehouse.revenue.read()
    inserted_rows = warehouse.target.scan(merging.merge_landing(warehouse, as_of))
    publish.refresh_revenue(warehouse)
    return revenue.get_revenue_changes(
        revenue_before, warehouse.revenue.read(), inserted_rows
    )


def year_tables(
    spark: SparkSession, data_dir: str, years: Sequence[int] = publish.REPORTED_YEARS
) -> DataFrame:
    """Write landing totals by store name to one new table per year and return their union."""
    tables = publish.write_year_tables(create_working_copy(spark, data_dir), years)
    yearly_totals = (
        table.read().select(lit(year).alias("sale_year"), "*")
        for year, table in tables.items()
    )
    return revenue.sort_by_total_sales(
        reduce(DataFrame.union, yearly_totals), "sale_year"
    )


def year_tables_by_name(
    spark: SparkSession, data_dir: str, years: Sequence[int] = publish.REPORTED_YEARS
) -> DataFrame:
    """Write the year tables without the pending changes, then query them by name and flag stale totals."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir)
    publish.write_year_tables(
        warehouse,
        years,
        get_landing_as_of(snapshot.landing, snapshot.changes, datetime.min),
    )
    return publish.check_year_tables(Warehouse(spark, warehouse.root), years)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's year-over-year revenue change into price, volume and product range effects."""
    return bridge.compute_revenue_bridge(Snapshot(spark, data_dir).target)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a copy of the target with normalized names and codes and imputed county numbers."""
    return publish.publish_clean_sales(create_working_copy(spark, data_dir)).read()


def sales_star_schema(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the star schema, refresh it after a merge, and join the facts to the store and product dimensions."""
    warehouse = create_working_copy(spark, data_dir)
    star.refresh_star_schema(warehouse, as_of)
    merging.merge_landing(warehouse, as_of)
    star.refresh_star_schema(warehouse, as_of)
    return star.read_star_schema(warehouse)


def year_results(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Return one year's store totals via the SQL table function ``year_results``, sorted by descending sales."""
    revenue.register_year_results(Snapshot(spark, data_dir).landing)
    return revenue.sort_by_total_sales(
        spark.sql(f"SELECT * FROM year_results({year:d})")
    )


def store_totals(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Aggregate revenue and bottles sold in landing by store name for the given year."""
    return revenue.compute_store_totals(Snapshot(spark, data_dir).landing, year)


def distinct_store_totals(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Return one year's distinct store totals. Rows are already unique, so Spark optimizes away ``distinct``."""
    return store_totals(spark, data_dir, year).distinct()


def ranked_store_totals(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Return one year's store totals, sorted by descending sales."""
    return revenue.sort_by_total_sales(store_totals(spark, data_dir, year))


def store_detail(
    spark: SparkSession, data_dir: str, store_name: str = "GRAND QUILLOVAR DEPOT"
) -> DataFrame:
    """Return the amount, date and bottle count of each sale in landing for the given store name."""
    return revenue.get_store_sales(Snapshot(spark, data_dir).landing, store_name)


def target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full target table."""
    return Snapshot(spark, data_dir).target


def sales_of_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Return landing rows with a sale date in the given calendar year."""
    return (
        Snapshot(spark, data_dir)
        .landing.filter(sold_in_years(year))
        .select("row_id", *SALE_COLUMNS)
    )


def sale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and the first and last sale date for each calendar year in landing."""
    sales_by_year = Snapshot(spark, data_dir).landing.groupBy(sale_year())
    return sales_by_year.agg(
        count("*").alias("line_count"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def top_stores_per_year(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each year's top stores by sales, with their share of annual revenue."""
    return revenue.get_top_stores(Snapshot(spark, data_dir).target, places)


def store_growth(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2023
) -> DataFrame:
    """Compare each store's revenue and bottles sold year over year, including stores that stopped buying."""
    return revenue.compute_store_growth(
        Snapshot(spark, data_dir).landing, first_year, last_year
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, bottles sold and store counts by year, county and city, including a grand total."""
    return revenue.compute_revenue_rollup(Snapshot(spark, data_dir).target)


def daily_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 1, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Return gap-filled daily revenue per county, with trailing four-week and year-to-date totals."""
    return revenue.compute_daily_trend(
        Snapshot(spark, data_dir).target, first_day, last_day
    )


def analytics_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the materialized sales dashboard tiles."""
    return publish.refresh_dashboard(create_working_copy(spark, data_dir)).read()
