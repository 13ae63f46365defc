"""Store analytics: order frequency, name history and entity resolution.

Sales are reduced to one row per store and day before any window function, so window partitions are bounded
by the number of calendar days, however many rows a store has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    median,
    row_number,
    struct,
    trim,
    upper,
)

from caskline.functions import money
from caskline.operators.components import find_component_roots
from caskline.operators.joins import join_hot_keys_apart
from caskline.operators.picking import get_mode_per_key
from caskline.session import materialize


def compute_order_frequency(
    sales: DataFrame, today: date, lapse_factor: float = 3
) -> DataFrame:
    """Compute each store's order frequency as of ``today``.

    A store has ``lapsed`` if the time since its last order exceeds ``lapse_factor`` times its median order gap.
    """
    orders = sales.filter(
        col("store_number").isNotNull()
        & (col("date") <= today)
        & (col("bottles_sold") > 0)
    )
    previous_order = lag("date").over(
        Window.partitionBy("store_number").orderBy("date")
    )
    order_days = (
        orders.select("store_number", "date")
        .distinct()
        .withColumn("gap", datediff("date", previous_order))
    )
    store_stats = order_days.groupBy("store_number").agg(
        count("*").alias("order_days"),
        F.min("date").alias("first_order"),
        F.max("date").alias("last_order"),
        median("gap").alias("median_gap_days"),
        datediff(lit(today), F.max("date")).alias("silent_days"),
    )
    is_lapsed = col("silent_days") > col("median_gap_days") * lapse_factor
    return store_stats.withColumn("lapsed", coalesce(is_lapsed, lit(False)))


def build_name_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of store names. ``valid_to`` is exclusive, and null for the current name."""
    valid_sales = sales.dropna(subset=["store_number", "store_name", "date"])
    store_window = Window.partitionBy("store_number")
    date_window = store_window.orderBy("date")
    daily_names = get_mode_per_key(
        valid_sales, ["store_number", "date"], "store_name"
    ).withColumns(
        {
            "days_left": count("*").over(store_window)
            - row_number().over(date_window)
            + 1,
            "renamed": ~col("store_name").eqNullSafe(
                lag("store_name").over(date_window)
            ),
        }
    )
    return daily_names.filter("renamed").select(
        "store_number",
        col("date").alias("valid_from"),
        lead("date").over(date_window).alias("valid_to"),
        "store_name",
        (col("days_left") - lead("days_left", default=0).over(date_window)).alias(
            "sale_days"
        ),
    )


def resolve_store_entities(sales: DataFrame) -> DataFrame:
    """Map each store number to its business: the connected component of stores linked by shared sites.

    A site is an address and city, ignoring case and leading or trailing spaces. Each store is linked only to
    the lowest store number at its site, so a site shared by many stores adds just one edge per store.
    """
    site_cols = ["address", "city"]
    store_sites = (
        sales.filter(col("store_number").isNotNull())
        .groupBy("store_number", *site_cols)
        .agg(money.total("sale_dollars").alias("sales"))
        .withColumns({col_name: upper(trim(col_name)) for col_name in site_cols})
    )
    store_sites = materialize(store_sites, "store-sites")
    valid_sites = store_sites.filter("address <> '' AND city <> ''").select(
        "store_number", struct(*site_cols).alias("site")
    )
    min_store_per_site = valid_sites.groupBy("site").agg(
        F.min("store_number").alias("first_store")
    )
    edges = join_hot_keys_apart(valid_sites, min_store_per_site, "site").select(
        "store_number", "first_store"
    )

    store_totals = store_sites.groupBy("store_number").agg(
        money.total("sales").alias("sales")
    )
    members = store_totals.join(
        find_component_roots(edges).toDF("store_number", "root"), "store_number", "left"
    )
    members = members.withColumn("group_id", coalesce("root", "store_number"))
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        money.rounded_total_or_zero("sales").alias("group_sales"),
    )
    return join_hot_keys_apart(
        members.select("store_number", "group_id"),
        groups,
        "group_id",
        null_matches=True,
    )
