"""Revenue aggregations by store, location and time.

Stores are grouped by name, not number. Strings are compared exactly, nulls form their own group, and duplicate
rows and returns are all included.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    grouping_id,
    inline,
    lit,
    rank,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from caskline.functions import money
from caskline.functions.clock import sale_year, sold_in_years
from caskline.operators.joins import join_per_key
from caskline.schema import REVENUE_SCHEMA

REVENUE_GROUP_KEYS = ("store_name", "city", "yearly")


def annual_revenue(sales: DataFrame) -> DataFrame:
    """Compute unrounded ``sales`` per store name, city and calendar year."""
    totals = sales.groupBy("store_name", "city", sale_year()).agg(
        money.total("sale_dollars").alias("sales")
    )
    return totals.select(*REVENUE_SCHEMA.names)


def sort_by_year_and_sales(revenue: DataFrame) -> DataFrame:
    """Sort annual revenue by year, then by sales descending. Null sorts as the largest value."""
    return revenue.orderBy(
        asc_nulls_last("yearly"), desc_nulls_first("sales"), "store_name", "city"
    )


def update_annual_revenue(revenue: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Incrementally add ``new_sales`` to annual ``revenue``. The result matches a full rebuild."""
    totals = revenue.unionByName(annual_revenue(new_sales)).groupBy(*REVENUE_GROUP_KEYS)
    return totals.agg(money.total("sales").alias("sales")).select(*REVENUE_SCHEMA.names)


def get_revenue_changes(
    before: DataFrame, after: DataFrame, new_sales: DataFrame
) -> DataFrame:
    """Return the annual revenue groups affected by ``new_sales``, with their totals before and after."""
    affected = new_sales.groupBy("store_name", "city", sale_year()).agg(
        count("*").alias("rows_added")
    )
    old = before.select(
        *REVENUE_GROUP_KEYS,
        lit(False).alias("is_new"),
        money.rounded("sales").alias("sales_before"),
    )
    new = after.select(*REVENUE_GROUP_KEYS, money.rounded("sales").alias("sales_after"))
    joined = join_per_key(
        join_per_key(affected, old, REVENUE_GROUP_KEYS, "left"), new, REVENUE_GROUP_KEYS
    )
    return joined.fillna({"is_new": True}).select(
        *REVENUE_GROUP_KEYS, "is_new", "rows_added", "sales_before", "sales_after"
    )


def compute_store_totals_by_year(
    sales: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute unrounded revenue and bottles per ``sale_year`` and store name."""
    return _aggregate_store_totals(
        sales.filter(sold_in_years(first_year, last_year)).withColumn(
            "sale_year", sale_year()
        ),
        "sale_year",
    )


def compute_store_totals(sales: DataFrame, year: int) -> DataFrame:
    """Compute unrounded revenue and bottles per store name for one year."""
    return _aggregate_store_totals(sales.filter(sold_in_years(year)))


def _aggregate_store_totals(sales: DataFrame, *group_cols: str) -> DataFrame:
    return sales.groupBy(*group_cols, "store_name").agg(
        money.total("sale_dollars").alias("total_sales"),
        F.sum(col("bottles_sold").cast("decimal(28,0)")).alias("total_bottles_sold"),
    )


def sort_by_total_sales(totals: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort store totals by ``leading_cols``, then by sales descending. Null sales sort as the largest value."""
    return totals.orderBy(*leading_cols, desc_nulls_first("total_sales"), "store_name")


def register_year_results(sales: DataFrame, name: str = "year_results") -> None:
    """Offer :func:`store_totals` over ``sales`` to SQL, as in ``SELECT * FROM year_results(2021)``.

    It is a SQL table function, so Spark inlines it and the year's date range reaches the scan.
    """
    if not name.isidentifier():
        raise ValueError(f"not a usable function name: {name!r}")
    amounts = sales.select(
        "date", "store_name", "bottles_sold", money.units("sale_dollars").alias("units")
    )
    amounts.createOrReplaceTempView(f"{name}_sales")
    sales.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(sale_year INT)
        RETURNS TABLE(store_name STRING, total_sales DOUBLE, total_bottles_sold DECIMAL(38, 0))
        RETURN
            SELECT store_name, sum(units) / {money.UNITS_PER_DOLLAR}D AS total_sales,
                   sum(CAST(bottles_sold AS DECIMAL(28, 0)))
            FROM {name}_sales
            WHERE date >= make_date(sale_year, 1, 1) AND date <= make_date(sale_year, 12, 31)
            GROUP BY store_name
            ORDER BY total_sales DESC NULLS FIRST
    """)


def compare_store_totals(stored: DataFrame, live: DataFrame) -> DataFrame:
    """Compare stored and live totals per ``sale_year`` and store name. ``state`` is same, stale, new or gone."""

    def pack_metrics(totals: DataFrame, side: str) -> DataFrame:
        metrics = struct(
            money.rounded("total_sales").alias("sales"),
            col("total_bottles_sold").alias("bottles"),
        )
        return totals.select("sale_year", "store_name", metrics.alias(side))

    combined = pack_metrics(stored, "stored").unionByName(
        pack_metrics(live, "live"), allowMissingColumns=True
    )
    paired = combined.groupBy("sale_year", "store_name").agg(
        F.max("stored").alias("stored"), F.max("live").alias("live")
    )
    return paired.selectExpr(
        "sale_year",
        "store_name",
        *(
            f"{side}.{metric} AS {side}_{metric}"
            for side in ("stored", "live")
            for metric in ("sales", "bottles")
        ),
        """CASE WHEN stored IS NULL THEN 'new' WHEN live IS NULL THEN 'gone'
                WHEN stored <=> live THEN 'same' ELSE 'stale' END AS state""",
    )


def get_store_sales(sales: DataFrame, store_name: str) -> DataFrame:
    """Return the amount, date and bottles of every sale that matches ``store_name`` exactly."""
    return sales.filter(col("store_name") == store_name).select(
        "store_name", "sale_dollars", "date", "bottles_sold"
    )


def get_top_stores(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top stores by sales, with their share of annual revenue. Ties share a rank.

    Spark applies the rank limit within each partition before the window's shuffle, so no single task has to
    process all of a year's stores.
    """
    revenue = annual_revenue(sales.dropna(subset=["date", "sale_dollars"])).withColumn(
        "sales", money.rounded("sales")
    )
    ranked = revenue.withColumn(
        "sales_rank", rank().over(Window.partitionBy("yearly").orderBy(desc("sales")))
    )
    annual_totals = revenue.groupBy("yearly").agg(
        money.total("sales").alias("year_sales")
    )
    return join_per_key(
        ranked.filter(col("sales_rank") <= top_n), annual_totals, "yearly"
    ).select(
        "yearly",
        "store_name",
        "city",
        "sales",
        "sales_rank",
        try_divide("sales", "year_sales").alias("share"),
    )


def compute_store_growth(
    sales: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compare revenue and bottles year over year for each store name with a row in either year."""
    totals = compute_store_totals_by_year(sales, first_year - 1, last_year)
    is_current_year = col("years_later") == 0
    dollars = col("total_sales")
    bottles = col("total_bottles_sold").cast("long")
    year_over_year = (
        totals.withColumn("years_later", explode(lit([0, 1])))
        .groupBy(
            "store_name", (col("sale_year") + col("years_later")).alias("sale_year")
        )
        .agg(
            money.rounded_total_or_zero(when(is_current_year, dollars)).alias(
                "total_sales"
            ),
            money.rounded_total_or_zero(when(~is_current_year, dollars)).alias(
                "previous_sales"
            ),
            zeroifnull(F.sum(when(is_current_year, bottles))).alias("total_bottles"),
            zeroifnull(F.sum(when(~is_current_year, bottles))).alias(
                "previous_bottles"
            ),
        )
    )
    ratio = when(col("previous_sales") > 0, col("total_sales") / col("previous_sales"))
    return year_over_year.filter(
        col("sale_year").between(first_year, last_year)
    ).select(
        "store_name",
        "sale_year",
        "total_sales",
        "previous_sales",
        ratio.alias("sales_ratio"),
        "total_bottles",
        "previous_bottles",
    )


def compute_revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up lines, revenue, bottles and stores overall (``depth`` 0) and by year (1), county (2) and city (3).

    Sales are pre-aggregated to one row per store, location and year, so the rollup expands only those rows.
    """
    store_totals = sales.groupBy(sale_year(), "county", "city", "store_number").agg(
        count("*").alias("lines"),
        money.total("sale_dollars").alias("dollars"),
        F.sum("bottles_sold").alias("sold"),
    )
    # Spark's rollup emits no grand total for empty input, so add a placeholder row that does not affect totals.
    placeholder = sales.sparkSession.range(1).select(lit(0).alias("lines"))
    rollup = (
        store_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("yearly", "county", "city")
        .agg(
            (3 - bit_count(grouping_id())).alias("depth"),
            F.sum("lines").alias("line_count"),
            money.rounded_total("dollars").alias("sales"),
            F.sum("sold").alias("bottles"),
            count_distinct("store_number").alias("stores"),
        )
    )
    rollup = rollup.filter("line_count > 0 OR depth = 0")
    return rollup.select(
        "depth", "yearly", "county", "city", "line_count", "sales", "bottles", "stores"
    )


def compute_daily_trend(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute revenue per county for every day in a date range, with trailing 28-day and year-to-date totals.

    Counties with no sales in the range are excluded. Sales are pre-aggregated by day, so each county's
    collected list and window partitions hold at most one row per calendar day.
    """
    lookback_start = min(
        first_day - timedelta(days=27), first_day.replace(month=1, day=1)
    )
    daily_sales = (
        sales.filter(col("date").between(lookback_start, last_day))
        .groupBy("county", col("date").alias("sale_day"))
        .agg(F.sum(money.units("sale_dollars")).alias("units"))
    )
    counties = daily_sales.groupBy("county").agg(
        F.max("sale_day").alias("last_sale"),
        collect_list(struct("sale_day", "units")).alias("sold"),
    )
    date_spine = transform(
        sequence(lit(lookback_start), lit(last_day)),
        lambda day: struct(day.alias("sale_day"), lit(0.0).alias("units")),
    )
    gap_filled = (
        counties.filter(col("last_sale") >= first_day)
        .select("county", inline(concat("sold", date_spine)))
        .groupBy("county", "sale_day")
        .agg(F.sum("units").alias("units"))
    )
    trailing_window = (
        Window.partitionBy("county").orderBy("sale_day").rowsBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("county", F.year("sale_day")).orderBy("sale_day")
    return gap_filled.select(
        "county",
        "sale_day",
        money.rounded(money.dollars(col("units"))).alias("sales"),
        money.rounded(money.dollars(F.sum("units").over(trailing_window))).alias(
            "sales_28_days"
        ),
        money.rounded(money.dollars(F.sum("units").over(ytd_window))).alias(
            "sales_year_to_date"
        ),
    ).filter(col("sale_day") >= first_day)
