"""Exact item co-occurrence counts, without exploding each basket into one row per pair.

The co-occurrence matrix is partitioned into square tiles. Items are hashed into blocks and each basket is split
into one short segment per block, so no row holds a whole basket. A task streams the segments of one tile into a
fixed-size counter array and returns only the cells that can reach the threshold. Skewed tiles, such as those
containing a best seller, are salted into slices whose partial counts are summed afterwards.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from caskline.operators.joins import fits_broadcast, join_hot_keys_apart, join_per_key
from caskline.session import materialize

ITEMS_PER_BLOCK = 2_048
BASKETS_PER_SLICE = 1_000_000
_MIN_BLOCKS = 4
_MAX_BROADCAST_TILES = 1_000_000
_PAIRS_PER_STEP = 1_000_000
_SAMPLES_PER_SLICE = 1_000
_TILE_KEYS = ["block_a", "block_b"]


def count_cooccurrences(
    basket_items: DataFrame,
    min_shared: int,
    items_per_block: int = ITEMS_PER_BLOCK,
    baskets_per_slice: int = BASKETS_PER_SLICE,
) -> DataFrame:
    """Count the item pairs that co-occur in at least ``min_shared`` baskets, given distinct ``basket, item`` rows.

    Returns ``item_a`` < ``item_b``, ``baskets_both``, and the per-item counts ``baskets_a`` and ``baskets_b``.
    """
    counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_shared)
    )
    counts = materialize(counts, "frequent-items")
    num_blocks = max(_MIN_BLOCKS, math.ceil(counts.count() / items_per_block))
    items = counts.withColumn("block", pmod(xxhash64("item"), lit(num_blocks)))
    items = items.withColumn(
        "slot", row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    )
    width, is_small = items.agg(
        zeroifnull(F.max("slot")) + 1, fits_broadcast(items)
    ).first()
    indexed = (
        basket_items.join(broadcast(items), "item")
        if is_small
        else join_hot_keys_apart(basket_items, items, "item")
    )

    slices = _assign_tile_slices(indexed, num_blocks, baskets_per_slice).groupBy(
        *_TILE_KEYS, "slices", "slice"
    )
    pairs = (
        slices.applyInArrow(
            _make_tile_counter(width, min_shared),
            "block_a long, block_b long, cell long, shared long",
        )
        .groupBy(*_TILE_KEYS, "cell")
        .agg(F.sum("shared").alias("baskets_both"))
        .filter(col("baskets_both") >= min_shared)
        .withColumns(
            {"slot_a": floor(col("cell") / width), "slot_b": col("cell") % width}
        )
    )
    for side in "ab":
        join_keys = [f"block_{side}", f"slot_{side}"]
        item_lookup = items.select("block", "slot", struct("item", "baskets")).toDF(
            *join_keys, side
        )
        pairs = join_per_key(pairs, item_lookup, join_keys)
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "baskets_both",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )


def _assign_tile_slices(
    indexed: DataFrame, num_blocks: int, baskets_per_slice: int
) -> DataFrame:
    """Return one row per basket and tile it contributes to, with its slots on both axes and its assigned slice.

    The number of slices per tile is estimated from a sample of the baskets, so the full self-join runs only
    once. The estimate affects only how the work is partitioned: every basket is still counted.
    """
    segments = materialize(
        indexed.groupBy("basket", "block").agg(collect_list("slot").alias("slots")),
        "pieces",
    )
    stride = math.ceil(baskets_per_slice / _SAMPLES_PER_SLICE)
    sampled = _get_basket_tiles(
        segments.filter(F.hash("basket") % stride == 0)
    ).groupBy(*_TILE_KEYS)
    skewed_tiles = sampled.agg(
        ceil(count("*") * stride / baskets_per_slice).alias("slices")
    ).filter("slices > 1")
    if num_blocks * num_blocks <= _MAX_BROADCAST_TILES:
        skewed_tiles = broadcast(skewed_tiles)
    basket_tiles = join_per_key(
        _get_basket_tiles(segments), skewed_tiles, _TILE_KEYS, "left"
    ).fillna(1, "slices")
    return basket_tiles.withColumn("slice", pmod(xxhash64("basket"), "slices")).drop(
        "basket"
    )


def _get_basket_tiles(segments: DataFrame) -> DataFrame:
    pairs = segments.toDF("basket", "block_a", "slots_a").join(
        segments.toDF("basket", "block_b", "slots_b"), "basket"
    )
    return pairs.filter(
        "block_a < block_b OR (block_a = block_b AND size(slots_a) > 1)"
    )


def _make_tile_counter(width: int, min_shared: int) -> Callable:
    """Build the Arrow UDF that counts one slice. It is a closure so that executors need not import this package."""

    def get_cell_indices(baskets: pa.RecordBatch) -> np.ndarray:
        slots_a = baskets["slots_a"]
        slots_b = baskets["slots_b"]
        lengths_a = slots_a.value_lengths().to_numpy()
        lengths_b = slots_b.value_lengths().to_numpy()
        run_lengths = np.repeat(lengths_b, lengths_a)
        source_offsets = np.repeat(np.cumsum(lengths_b) - lengths_b, lengths_a)
        offsets = np.repeat(
            source_offsets - (np.cumsum(run_lengths) - run_lengths), run_lengths
        )
        column_indices = slots_b.flatten().to_numpy()[offsets + np.arange(len(offsets))]
        return (
            np.repeat(slots_a.flatten().to_numpy() * width, run_lengths)
            + column_indices
        )

    def count_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_a, block_b, num_slices, _ = (scalar.as_py() for scalar in key)
        tile_counts = np.zeros(width * width, np.int64)
        for batch in batches:
            num_pairs = (
                batch["slots_a"].value_lengths().to_numpy()
                * batch["slots_b"].value_lengths().to_numpy()
            )
            _, starts, sizes = np.unique(
                np.cumsum(num_pairs) // _PAIRS_PER_STEP,
                return_index=True,
                return_counts=True,
            )
            for start, size in zip(starts, sizes):
                np.add.at(tile_counts, get_cell_indices(batch.slice(start, size)), 1)
        if block_a == block_b:
            tile_counts = np.triu(tile_counts.reshape(width, width), 1).ravel()
        cells = np.flatnonzero(
            tile_counts >= (max(min_shared, 1) if num_slices == 1 else 1)
        )
        key_columns = {
            "block_a": np.full(len(cells), block_a),
            "block_b": np.full(len(cells), block_b),
        }
        yield pa.record_batch(
            {**key_columns, "cell": cells, "shared": tile_counts[cells]}
        )

    return count_slice
