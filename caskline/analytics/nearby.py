"""Exact k-nearest-neighbour search over stores, with no distance limit and no cross join.

Sites are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special handling,
and indexed in a hierarchical grid of cubic cells. The smallest cell containing a site and enough stores bounds
the search radius. Each site then probes only the few cells of about that size within its radius.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    posexplode,
    radians,
    regexp_extract,
    row_number,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    when,
)

from caskline.functions import money
from caskline.functions.clock import sale_year
from caskline.operators.joins import join_hot_keys_apart
from caskline.operators.picking import value_at_max_weight
from caskline.session import materialize

EARTH_RADIUS_M = 6_371_000

_NUMBER_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"
_POINT_PATTERN = rf"\APOINT\({_NUMBER_PATTERN} {_NUMBER_PATTERN}\)\z"
# Cells at level n have sides of 2^n metres; a single top-level cell contains the whole earth.
_MAX_GRID_LEVEL = 24
# Distances are rounded to metres, so a slightly more distant store may still tie.
_TIE_MARGIN_M = 1.5
_AXES = "xyz"


def find_nearest_stores(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest neighbours per year and geolocated store, with the distance and both stores' sales.

    Distances are rounded to whole metres, and ties are broken by the lowest store number.
    """
    stores = materialize(located_stores(sales), "located-stores")
    # Only the first k + 1 stores at a site can be neighbours; the extra one allows for the query store itself.
    rank_in_site = row_number().over(Window.partitionBy("site").orderBy("store_number"))
    candidates = (
        stores.withColumn("turn", rank_in_site)
        .filter(col("turn") <= k + 1)
        .withColumns(_to_cartesian("site"))
    )
    candidates = materialize(candidates, "rival-stores")
    nearest = _find_nearest_per_site(candidates, k + 1)
    neighbours = F.slice(
        F.filter("closest", lambda other: other["store_number"] != col("store_number")),
        1,
        k,
    )
    ranked = join_hot_keys_apart(stores, nearest, "site").select(
        "*", posexplode(neighbours).alias("place", "other")
    )
    return ranked.selectExpr(
        "site.yearly",
        "store_number",
        "place + 1 AS neighbour_rank",
        "site.longitude",
        "site.latitude",
        "other.store_number AS neighbour_number",
        "other.distance_m",
        "sales",
        "other.sales AS neighbour_sales",
    )


def located_stores(sales: DataFrame) -> DataFrame:
    """Return each store's annual sales with a ``site`` struct of the year and its most frequent valid location."""

    def parse_coordinate(group: int) -> Column:
        return regexp_extract("store_location", _POINT_PATTERN, group).try_cast(
            "double"
        )

    is_valid_location = (F.abs(parse_coordinate(1)) <= 180) & (
        F.abs(parse_coordinate(2)) <= 90
    )
    stores = (
        sales.dropna(subset=["store_number", "date"])
        .groupBy(sale_year(), "store_number", "store_location")
        .agg(count("*").alias("lines"), money.total("sale_dollars").alias("sales"))
        .withColumn("store_location", when(is_valid_location, col("store_location")))
        .groupBy("yearly", "store_number")
        .agg(
            value_at_max_weight("store_location", "lines"),
            money.rounded_total_or_zero("sales"),
        )
        .toDF("yearly", "store_number", "store_location", "sales")
    )
    site = struct(
        "yearly",
        parse_coordinate(1).alias("longitude"),
        parse_coordinate(2).alias("latitude"),
    )
    return stores.filter("store_location IS NOT NULL").select(
        "store_number", "sales", site.alias("site")
    )


def _find_nearest_per_site(candidates: DataFrame, k: int) -> DataFrame:
    """Return each ``site`` with its ``closest`` stores sorted by distance, including those at the site itself."""
    levels = candidates.withColumn(
        "level", explode(sequence(lit(0), lit(_MAX_GRID_LEVEL)))
    )
    indexed = levels.withColumn(
        "cube", _grid_cell_key(*(_grid_index(col(axis)) for axis in _AXES))
    )
    bbox_diagonal = sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in _AXES))
    cell_stats = indexed.groupBy("cube").agg(
        count("*").alias("stores"), bbox_diagonal.alias("spread")
    )
    bounding_cells = cell_stats.filter(
        (col("stores") >= k) | (col("cube.level") == _MAX_GRID_LEVEL)
    )
    sites = join_hot_keys_apart(
        indexed.filter("turn = 1"), bounding_cells, "cube"
    ).groupBy("site", *_AXES)
    probes = sites.agg((F.min("spread") + _TIE_MARGIN_M).alias("reach"))
    probes = probes.withColumn(
        "level", least(ceil(log2("reach")), lit(_MAX_GRID_LEVEL)).cast("int")
    )
    for axis in _AXES:
        index_range = sequence(
            _grid_index(col(axis) - col("reach")), _grid_index(col(axis) + col("reach"))
        )
        probes = probes.withColumn(axis, explode(index_range))
    # The list per cell is bounded: sites probing at this level have few stores nearby, so few fit around one cell.
    query_sites = probes.groupBy(_grid_cell_key(*map(col, _AXES)).alias("cube")).agg(
        collect_list("site").alias("askers")
    )
    pairs = join_hot_keys_apart(
        indexed, materialize(query_sites, "askers"), "cube"
    ).withColumn("asker", explode("askers"))
    distances = pairs.select(
        "asker",
        _haversine_distance(col("asker"), col("site")).alias("distance_m"),
        "store_number",
        "sales",
    )
    rank = row_number().over(
        Window.partitionBy("asker").orderBy("distance_m", "store_number")
    )
    nearest = (
        distances.withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy(col("asker").alias("site"))
    )
    return nearest.agg(
        sort_array(collect_list(struct("distance_m", "store_number", "sales"))).alias(
            "closest"
        )
    )


def _to_cartesian(site_col: str) -> dict[str, Column]:
    """Return Cartesian coordinates in metres, with the origin at a corner of the earth's bounding cube."""
    longitude = radians(f"{site_col}.longitude")
    latitude = radians(f"{site_col}.latitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return {
        axis: (value + 1) * EARTH_RADIUS_M for axis, value in zip(_AXES, unit_vector)
    }


def _grid_index(coordinate_m: Column) -> Column:
    return floor(coordinate_m / F.pow(2, "level"))


def _grid_cell_key(*indices: Column) -> Column:
    axis_cols = (index.alias(axis) for index, axis in zip(indices, _AXES))
    return struct(col("site.yearly").alias("yearly"), "level", *axis_cols)


def _haversine_distance(site_a: Column, site_b: Column) -> Column:
    """Return the great-circle distance between two sites in whole metres, using the haversine formula."""
    hav_lon, hav_lat = (
        sin(radians(site_a[name] - site_b[name]) / 2) ** 2
        for name in ("longitude", "latitude")
    )
    hav_angle = (
        hav_lat
        + cos(radians(site_a["latitude"])) * cos(radians(site_b["latitude"])) * hav_lon
    )
    return F.round(2 * EARTH_RADIUS_M * asin(sqrt(least(hav_angle, lit(1.0))))).cast(
        "long"
    )
