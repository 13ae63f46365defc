"""Store segmentation using k-means clustering on product category mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from caskline.operators.joins import join_hot_keys_apart, join_adaptive
from caskline.operators.numbering import with_hash_rank
from caskline.operators.picking import value_at_max_weight
from caskline.schema import columns
from caskline.session import materialize

_MAX_INIT_ATTEMPTS = 20


def store_segments(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each store's bottles, top category, k-means ``segment`` and ``distance`` to the segment centroid.

    A store's profile is a sparse vector of each category's share of its bottles, so any number of categories is
    supported. Identical profiles get the same segment, and no segment is empty given enough distinct profiles.
    """
    category_totals = (
        sales.dropna(subset=["store_number", "category_name"])
        .filter("bottles_sold > 0")
        .groupBy("store_number", "category_name")
        .agg(F.sum("bottles_sold").alias("sold"))
    )
    category_totals = materialize(category_totals, "store-categories")
    category_index = materialize(
        with_hash_rank(
            category_totals.select("category_name").distinct(), "axis", "category_name"
        ),
        "axes",
    )
    stores = materialize(
        _build_store_profiles(
            join_adaptive(category_totals, category_index, "category_name"),
            category_index.count(),
        ),
        "store-profiles",
    )
    return _with_centroid_distances(_assign_segments(stores, num_segments))


def _build_store_profiles(category_totals: DataFrame, num_features: int) -> DataFrame:
    stores = category_totals.groupBy("store_number").agg(
        F.sum("sold").alias("bottles"),
        value_at_max_weight("category_name", "sold").alias("top_category"),
        sort_array(collect_list(struct("axis", "sold"))).alias("mix"),
    )
    profile = expr(
        "transform(mix, part -> struct(int(part.axis) AS axis, part.sold / bottles AS share))"
    )
    return stores.withColumns(
        {"profile": profile, "features": _to_sparse_vector(profile, num_features)}
    ).drop("mix")


def _to_sparse_vector(profile: Column, num_features: int) -> Column:
    """Build a sparse vector by parsing its storage fields from JSON, since no SQL function constructs one."""
    fields = {
        "type": lit(0),
        "size": lit(num_features),
        "indices": profile["axis"],
        "values": profile["share"],
    }
    vector_struct = struct(
        struct(*(value.alias(name) for name, value in fields.items())).alias("vector")
    )
    return from_json(to_json(vector_struct), columns(vector=VectorUDT()))["vector"]


def _with_centroid_distances(stores: DataFrame) -> DataFrame:
    """Add ``distance``, computed from the centroid's squared norm corrected for the store's non-zero features."""
    output_cols = ["store_number", "bottles", "top_category", "segment"]
    shares = stores.select(*output_cols, inline("profile")).withColumn(
        "cell", struct("segment", "axis")
    )
    # Both broadcast DataFrames are small: one row per segment.
    share_sums = shares.groupBy("cell", "segment").agg(F.sum("share").alias("total"))
    centroids = share_sums.join(broadcast(stores.groupBy("segment").count()), "segment")
    centroids = materialize(
        centroids.selectExpr("cell", "segment", "total / count AS mean"), "centres"
    )
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean * mean) AS squared_length")
    )
    joined = join_hot_keys_apart(shares, centroids.drop("segment"), "cell")
    corrections = joined.groupBy(*output_cols).agg(
        expr("sum(share * (share - 2 * mean)) AS correction")
    )
    distance_expr = (
        "sqrt(greatest(round(squared_length + correction, 15), 0)) AS distance"
    )
    return corrections.join(broadcast(squared_norms), "segment").selectExpr(
        *output_cols, distance_expr
    )


def _assign_segments(stores: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment`` using k-means, retrying with a new seed if the initialization leaves a cluster empty."""
    num_clusters = stores.select("profile").distinct().limit(num_segments).count()
    if num_clusters < 2:
        return stores.withColumn("segment", lit(0))
    for seed in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=1e-6,
            predictionCol="segment",
        )
        model = kmeans.fit(stores)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(stores)
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_INIT_ATTEMPTS} starts"
    )
