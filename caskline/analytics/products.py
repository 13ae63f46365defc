"""Product analytics: category share, top items, price changes, vendor margins and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lag,
    month,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from caskline.functions import keys, money
from caskline.functions.clock import sale_year
from caskline.operators.cooccurrence import count_cooccurrences
from caskline.operators.picking import value_at_max_weight, get_mode_per_key
from caskline.session import materialize


def compute_category_monthly_share(sales: DataFrame) -> DataFrame:
    """Compute revenue, liters, share of monthly revenue and prior-year revenue per month and category.

    The windows run over monthly totals, so a partition has one row per category or one row per year.
    """
    monthly = (
        sales.filter(col("date").isNotNull())
        .groupBy(trunc("date", "month").alias("sale_month"), "category_name")
        .agg(
            money.rounded_total_or_zero("sale_dollars").alias("sales"),
            money.rounded_total_or_zero("volume_sold_liters").alias("liters"),
        )
    )
    month_sales = money.dollars(
        F.sum(money.units("sales")).over(Window.partitionBy("sale_month"))
    )
    prior_year_window = (
        Window.partitionBy("category_name", month("sale_month"))
        .orderBy(year("sale_month"))
        .rangeBetween(-1, -1)
    )
    return monthly.select(
        "*",
        try_divide("sales", month_sales).alias("share"),
        F.max("sales").over(prior_year_window).alias("sales_year_before"),
    )


def get_top_items(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by bottles sold per county and year, with their most frequent description."""
    totals_by_description = (
        sales.dropna(subset=["date", "item_number", "bottles_sold"])
        .groupBy(sale_year(), "county", "item_number", "item_description")
        .agg(F.sum("bottles_sold").alias("bottles"), count("*").alias("lines"))
    )
    items = totals_by_description.groupBy("yearly", "county", "item_number").agg(
        value_at_max_weight("item_description", "lines").alias("item_description"),
        F.sum("bottles").alias("bottles"),
    )
    window = Window.partitionBy("yearly", "county").orderBy(
        desc("bottles"), "item_number"
    )
    return items.select(
        "yearly",
        "county",
        row_number().over(window).alias("item_rank"),
        "item_number",
        "item_description",
        "bottles",
    ).filter(col("item_rank") <= top_n)


def vendor_margin(sales: DataFrame) -> DataFrame:
    """Compute revenue, cost of goods and gross margin per year and vendor, using the vendor's latest name."""
    totals_by_name = (
        sales.dropna(
            subset=["date", "sale_dollars", "bottles_sold", "state_bottle_cost"]
        )
        .groupBy(sale_year(), "vendor_number", "vendor_name")
        .agg(
            F.max("date").alias("last_sale"),
            F.sum(money.units("sale_dollars")).alias("sales_units"),
            F.sum(money.units("state_bottle_cost") * col("bottles_sold")).alias(
                "cost_units"
            ),
        )
    )
    sales_units = F.sum("sales_units")
    cost_units = F.sum("cost_units")
    vendors = totals_by_name.groupBy("yearly", "vendor_number").agg(
        value_at_max_weight("vendor_name", unix_date("last_sale")).alias("vendor_name"),
        money.rounded(money.dollars(sales_units)).alias("sales"),
        money.rounded(money.dollars(cost_units)).alias("cost"),
        money.rounded(money.dollars(sales_units - cost_units)).alias("margin"),
    )
    return vendors.withColumn(
        "margin_rate", when(col("sales") > 0, col("margin") / col("sales"))
    )


def detect_price_changes(sales: DataFrame) -> DataFrame:
    """Return the days on which a product's most frequent bottle price changed from its previous sale day."""
    priced_sales = sales.dropna(subset=["item_number", "date", "state_bottle_retail"])
    daily_prices = get_mode_per_key(
        priced_sales, ["item_number", "date"], "state_bottle_retail"
    )
    item_window = Window.partitionBy("item_number").orderBy("date")
    return daily_prices.select(
        "item_number",
        col("date").alias("changed_on"),
        lag("date").over(item_window).alias("previous_day"),
        lag("state_bottle_retail").over(item_window).alias("old_price"),
        col("state_bottle_retail").alias("new_price"),
    ).filter("old_price <> new_price")


def find_frequent_item_pairs(sales: DataFrame, min_invoices: int = 3) -> DataFrame:
    """Return the product pairs ordered together on at least ``min_invoices`` invoices.

    ``lift`` is the ratio of observed co-occurrences to those expected if the two were ordered independently.
    """
    order_lines = sales.filter("bottles_sold > 0").select(keys.invoice(), "item_number")
    basket_items = order_lines.toDF("basket", "item").dropna().distinct()
    basket_items = materialize(basket_items, "invoice-items")
    num_invoices = basket_items.agg(count_distinct("basket")).scalar()
    pairs = count_cooccurrences(basket_items, min_invoices).toDF(
        "item_a", "item_b", "invoices_both", "invoices_a", "invoices_b"
    )
    support_product = col("invoices_a").cast("double") * col("invoices_b")
    return pairs.withColumn(
        "lift", col("invoices_both").cast("double") * num_invoices / support_product
    )
