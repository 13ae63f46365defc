"""Approximate aggregates per year and category. Each runs in a single pass and shuffles only sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
    when,
    xxhash64,
)

from caskline.functions.clock import sale_year

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The rank error is at most 1/2,000 of the group size.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct counts of invoice lines, stores and products."""
    return sales.groupBy(sale_year(), "category_name").agg(
        count("*").alias("line_count"),
        _estimate_distinct("invoice_and_item_number").alias("approx_keys"),
        _estimate_distinct("store_number").alias("approx_stores"),
        _estimate_distinct("item_number").alias("approx_items"),
    )


def _estimate_distinct(col_name: str) -> Column:
    """Return a HyperLogLog distinct count that depends only on the set of non-null values.

    Values are hashed first because the sketch ignores empty strings. An unmerged sketch uses an estimator
    that depends on row order, so the sketch is always merged with itself.
    """
    sketch = hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_PRECISION_BITS
    )
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_sale_quantiles(sales: DataFrame) -> DataFrame:
    """Return the count of non-null sale amounts and their approximate 50th, 90th and 99th percentiles."""
    group_stats = (
        sales.filter(col("sale_dollars").isNotNull())
        .groupBy(sale_year(), "category_name")
        .agg(
            count("*").alias("line_count"),
            percentile_approx(
                "sale_dollars", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("amounts"),
        )
    )
    quantiles = {
        name: col("amounts")[index] for index, name in enumerate(["p50", "p90", "p99"])
    }
    return group_stats.withColumns(quantiles).drop("amounts")
