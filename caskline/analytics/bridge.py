"""Year-over-year revenue bridge: price, volume and product range effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, zeroifnull

from caskline.functions import money
from caskline.functions.clock import sale_year
from caskline.session import materialize


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Return prior and current sales per year and category, with the change decomposed into three effects.

    For products with positive net bottles sold in both years, ``volume_effect`` is the change in bottles at the
    prior year's average price and ``price_effect`` is the remainder. All other products contribute to
    ``range_effect``. A year is included only if both it and the prior year have sales.
    """
    item_totals = (
        sales.dropna(subset=["date", "item_number", "bottles_sold", "sale_dollars"])
        .groupBy(sale_year(), "category_name", "item_number")
        .agg(
            money.total("sale_dollars").alias("dollars"),
            F.sum(col("bottles_sold").cast("double")).alias("bottles"),
        )
    )
    item_totals = materialize(item_totals, "item-years")
    # Emit each total twice, for its own year and as the next year's baseline, to avoid an outer join.
    stack_expr = "stack(2, yearly, 0D, 0D, dollars, bottles, yearly + 1, dollars, bottles, 0D, 0D)"
    metric_cols = ("old_dollars", "old_bottles", "dollars", "bottles")
    year_over_year = (
        item_totals.selectExpr(
            "category_name",
            "item_number",
            f"{stack_expr} AS (yearly, {', '.join(metric_cols)})",
        )
        .groupBy("yearly", "category_name", "item_number")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    old_dollars, old_bottles, dollars, bottles = map(col, metric_cols)
    sold_in_both_years = (old_bottles > 0) & (bottles > 0)

    def sum_effect(condition: Column, amount: Column) -> Column:
        return F.round(zeroifnull(F.sum(when(condition, amount))), 6)

    # Safe to broadcast: one row per calendar year.
    comparable_years = broadcast(
        item_totals.select("yearly").intersect(item_totals.select(col("yearly") + 1))
    )
    return (
        year_over_year.join(comparable_years, "yearly")
        .groupBy("yearly", "category_name")
        .agg(
            money.rounded_total(old_dollars).alias("previous_sales"),
            money.rounded_total(dollars).alias("sales"),
            sum_effect(
                sold_in_both_years, dollars - bottles * old_dollars / old_bottles
            ).alias("price_effect"),
            sum_effect(
                sold_in_both_years, (bottles - old_bottles) * old_dollars / old_bottles
            ).alias("volume_effect"),
            sum_effect(~sold_in_both_years, dollars - old_dollars).alias(
                "range_effect"
            ),
        )
    )
