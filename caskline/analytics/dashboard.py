"""Sales dashboard metrics, in a single long-format table that charts can filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    grouping,
    lit,
    lpad,
    month,
    try_divide,
    when,
    zeroifnull,
)

from caskline.functions import money
from caskline.functions.clock import sale_year
from caskline.operators.joins import join_per_key
from caskline.operators.merge import get_rows_to_insert
from caskline.session import materialize

# Each tile breaks down annual sales by one dimension. The "year" tile holds the annual totals.
TILE_DIMENSIONS = {
    "month": "sale_month",
    "store": "store_name",
    "county": "county",
    "category": "category_name",
    "vendor": "vendor_name",
}


def build_dashboard_tiles(target: DataFrame, landing: DataFrame) -> DataFrame:
    """Aggregate the target's line count, bottles, liters and revenue per ``tile``, year and ``label``.

    ``share`` is the fraction of annual revenue. ``pending_lines`` and ``pending_sales`` cover the landing rows
    that the next merge will insert, showing which metrics are about to change. All tiles are computed in a
    single aggregation.
    """
    is_merged = col("merged")
    sales = (
        target.withColumn("merged", lit(True))
        .unionByName(
            get_rows_to_insert(landing, target).withColumn("merged", lit(False)),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "yearly": sale_year(),
                "sale_month": lpad(month("date").cast("string"), 2, "0"),
            }
        )
    )
    grouping_sets = [
        ["yearly"],
        *(["yearly", column] for column in TILE_DIMENSIONS.values()),
    ]
    tile = coalesce(
        *(
            when(grouping(column) == 0, name)
            for name, column in TILE_DIMENSIONS.items()
        ),
        lit("year")
    )
    metrics = sales.groupingSets(
        grouping_sets, "yearly", *TILE_DIMENSIONS.values()
    ).agg(
        tile.alias("tile"),
        count_if(is_merged).alias("line_count"),
        zeroifnull(F.sum(when(is_merged, col("bottles_sold")))).alias("bottles"),
        money.rounded_total_or_zero(when(is_merged, col("volume_sold_liters"))).alias(
            "liters"
        ),
        money.rounded_total_or_zero(when(is_merged, col("sale_dollars"))).alias(
            "sales"
        ),
        count_if(~is_merged).alias("pending_lines"),
        money.rounded_total_or_zero(when(~is_merged, col("sale_dollars"))).alias(
            "pending_sales"
        ),
    )
    metrics = materialize(metrics, "dashboard-figures")
    annual_totals = metrics.filter("tile = 'year'").select(
        "yearly", col("sales").alias("year_sales")
    )
    return join_per_key(metrics, annual_totals, "yearly", "left").select(
        "tile",
        "yearly",
        coalesce(*TILE_DIMENSIONS.values()).alias("label"),
        "line_count",
        "bottles",
        "liters",
        "sales",
        try_divide("sales", "year_sales").alias("share"),
        "pending_lines",
        "pending_sales",
    )
