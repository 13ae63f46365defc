"""Monthly revenue forecasts per store.

A single store's monthly sales are noisy, but the market (all stores combined) has a clear level and
seasonality. The forecast is therefore top-down: market level * seasonal index * store market share. All three
are aggregated from one row per store and month, and use medians or clipping so that an outlier order or month
does not carry into the next year. The market totals have only one row per historical month, so they and the
twelve seasonal indices are broadcast.

All prior years are read, with exponentially decaying weights for older months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_date,
    median,
    month,
    nth_value,
    sequence,
    when,
    zeroifnull,
)

from caskline.functions import money
from caskline.session import materialize

HALF_LIFE_MONTHS = 18
# Observations needed for a credibility weight of 0.5: years for a seasonal index, months for a market share.
_SEASONALITY_SHRINKAGE = 2
_SHARE_SHRINKAGE = 4


def forecast_year(sales: DataFrame, year: int) -> DataFrame:
    """Return monthly forecast, actual and prior-year sales for ``year``, per store with a row in the prior year.

    The forecast uses only rows dated before ``year``, so a past year can serve as a holdout for backtesting.
    """
    monthly = (
        sales.filter(
            col("store_number").isNotNull() & (col("date") <= date(year, 12, 31))
        )
        .groupBy(
            "store_number", F.year("date").alias("year"), month("date").alias("month")
        )
        .agg(money.rounded_total_or_zero("sale_dollars").alias("sales"))
    )
    monthly = materialize(monthly, "store-months")
    history = monthly.filter(col("year") < year)
    market = (
        history.groupBy("year", "month")
        .agg(money.total("sales").alias("market"))
        .filter("market > 0")
    )
    market = market.withColumn("is_stray", _is_stray(year))

    store_shares = _compute_store_shares(history, market, year).withColumn(
        "month", explode(sequence(lit(1), lit(12)))
    )
    actuals = monthly.groupBy("store_number", "month").agg(
        F.max(when(col("year") == year, col("sales"))).alias("actual"),
        F.max(when(col("year") == year - 1, col("sales"))).alias("year_before"),
    )
    market_level = market.filter(col("year") == year - 1).agg(median("market")).scalar()
    forecast = market_level * coalesce("season", lit(1.0)) * col("share")
    return (
        store_shares.join(broadcast(_compute_seasonal_indices(market)), "month", "left")
        .join(actuals, ["store_number", "month"], "left")
        .select(
            "store_number",
            make_date(lit(year), "month", lit(1)).alias("sale_month"),
            money.rounded(greatest(forecast, lit(0.0))).alias("forecast_sales"),
            zeroifnull("actual").alias("actual_sales"),
            zeroifnull("year_before").alias("sales_year_before"),
        )
    )


def _is_stray(year: int) -> Column:
    """Flag market months before ``year - 1`` that are the only month in their year, as with placeholder dates.

    Their sales still count, but they are not evidence of seasonality or of when a store opened.
    """
    return (count("*").over(Window.partitionBy("year")) == 1) & (col("year") < year - 1)


def _credibility_weight(shrinkage: int) -> Column:
    """Return an aggregate expression for a weight that grows from 0 towards 1 with the months observed."""
    num_months = expr("count_if(is_stray IS NOT TRUE)")
    return num_months / (num_months + shrinkage)


def _compute_seasonal_indices(market: DataFrame) -> DataFrame:
    """Compute each calendar month's ratio to its year's median month, shrunk towards 1 for short histories."""
    year_median = median("market").over(Window.partitionBy("year"))
    ratios = market.filter("NOT is_stray").withColumn(
        "ratio", col("market") / year_median
    )
    return ratios.groupBy("month").agg(
        (1 + (median("ratio") - 1) * _credibility_weight(_SEASONALITY_SHRINKAGE)).alias(
            "season"
        )
    )


def _compute_store_shares(
    history: DataFrame, market: DataFrame, year: int
) -> DataFrame:
    """Compute each active store's exponentially weighted mean market share since its first sale.

    A store's highest monthly share is clipped to its second highest, and short histories are shrunk towards 0.
    """
    decay = 0.5 ** (1 / HALF_LIFE_MONTHS)
    monthly_shares = history.join(
        broadcast(market), ["year", "month"], "left"
    ).withColumns(
        {
            "share": zeroifnull(col("sales") / col("market")),
            "age": (year - col("year")) * 12 - col("month"),
        }
    )
    share_window = Window.partitionBy("store_number").orderBy(
        expr("is_stray IS TRUE"), desc("share")
    )
    second_highest = nth_value("share", 2).over(
        share_window.rowsBetween(Window.unboundedPreceding, 1)
    )
    monthly_shares = monthly_shares.withColumn(
        "share", least("share", zeroifnull(second_highest))
    )
    first_sale_age = coalesce(F.max(when(~col("is_stray"), col("age"))), F.max("age"))
    weight_since_first_sale = (1 - F.pow(decay, first_sale_age + 1)) / (1 - decay)
    share = (
        F.sum(col("share") * F.pow(decay, "age"))
        / weight_since_first_sale
        * _credibility_weight(_SHARE_SHRINKAGE)
    )
    store_shares = monthly_shares.groupBy("store_number").agg(
        share.alias("share"), F.max("year").alias("last_year")
    )
    return store_shares.filter(col("last_year") == year - 1).drop("last_year")
