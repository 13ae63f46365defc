"""Size-bounded bucketing of 64-bit fingerprints, such that every pair within a Hamming radius shares a bucket."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from caskline.llm.batches import positions_within_runs
from caskline.operators.joins import BROADCAST_BYTES
from caskline.session import materialize

MAX_BUCKET_SIZE = 1024
_BUCKET_KEYS = ["table", "key", "passed"]


def build_segment_masks(n_segments: int) -> list[int]:
    """Return signed 64-bit masks for ``n_segments`` contiguous bit ranges of near-equal width."""
    boundaries = [64 * segment // n_segments for segment in range(n_segments + 1)]
    return (
        np.array(
            [(1 << end) - (1 << start) for start, end in pairwise(boundaries)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def popcount(values: np.ndarray) -> np.ndarray:
    """Count the set bits in each signed 64-bit integer."""
    return np.bitwise_count(values.view(np.uint64))


def build_bounded_buckets(
    distinct_fingerprints: DataFrame,
    masks: Sequence[int],
    radius: int,
    bucket_size: int,
) -> DataFrame:
    """Group distinct fingerprints by their bits under each mask, returning ``table``, ``passed`` and ``members``.

    A bucket larger than ``bucket_size`` is never collected. Instead, its varying bits are split into
    ``radius + 1`` submasks and it is regrouped by each one, until all buckets fit. No pair is lost, because a
    pair within the radius must match on at least one submask. ``passed`` lists the submasks preceding the
    selected ones: a pair that matches on any of those also appears in another bucket of the same table.
    """
    # A bucket with at most ``radius`` varying bits cannot be split, and holds at most 2 ** radius fingerprints.
    bucket_size = max(bucket_size, 1 << radius)
    fingerprint = col("member.fingerprint")
    keys = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    rows = distinct_fingerprints.select(
        struct("*").alias("member"), posexplode(keys).alias("table", "key")
    )
    rows = rows.withColumn("passed", array().cast("array<long>"))
    levels = []
    while True:
        varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint))
        bucket_stats = rows.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(col("size") > bucket_size).withColumn(
            "parts", _split_bits_round_robin(col("varying"), radius + 1)
        )
        oversized = materialize(oversized, "crowded-buckets")
        oversized_bytes = oversized.agg(
            F.sum(96 + 8 * (size("passed") + size("parts")))
        ).first()[0]
        if not oversized_bytes:
            return reduce(DataFrame.union, map(_collect_buckets, [*levels, rows]))
        if oversized_bytes <= BROADCAST_BYTES:
            oversized = broadcast(oversized)
        levels.append(rows.join(oversized, _BUCKET_KEYS, "left_anti"))
        rows = materialize(
            _split_buckets(rows.join(oversized, _BUCKET_KEYS)), "split-buckets"
        )


def _split_bits_round_robin(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits round-robin across ``n_masks`` masks."""
    set_bits = F.filter(
        lit(build_segment_masks(64)).cast("array<long>"),
        lambda bit: bits.bitwiseAND(bit) != 0,
    )

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return aggregate(
            assigned_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_masks))), build_mask)


def _split_buckets(rows: DataFrame) -> DataFrame:
    exploded = rows.select("*", posexplode("parts").alias("turn", "part"))
    key = col("member.fingerprint").bitwiseAND(
        bitwise_not("varying").bitwiseOR(col("part"))
    )
    preceding_masks = concat("passed", F.slice("parts", 1, col("turn")))
    return exploded.select(
        "member", "table", key.alias("key"), preceding_masks.alias("passed")
    )


def _collect_buckets(rows: DataFrame) -> DataFrame:
    buckets = rows.groupBy(*_BUCKET_KEYS).agg(collect_list("member").alias("members"))
    return buckets.filter(size("members") > 1).drop("key")


class BucketBatch:
    """An Arrow batch of :func:`build_bounded_buckets` output, with the members of all buckets flattened."""

    def __init__(self, batch: pa.RecordBatch):
        self._sizes = batch["members"].value_lengths().to_numpy()
        self._bucket = np.repeat(np.arange(batch.num_rows), self._sizes)
        mask_counts = batch["passed"].value_lengths().to_numpy()
        self._passed = np.full((batch.num_rows, mask_counts.max(initial=0)), -1)
        self._passed[
            np.repeat(np.arange(batch.num_rows), mask_counts),
            positions_within_runs(mask_counts),
        ] = batch["passed"].flatten()
        self.members = batch["members"].flatten()
        self.fingerprints = self.members.field("fingerprint").to_numpy()
        self.tables = batch["table"].to_numpy()[self._bucket]

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the member indices and fingerprint XOR of each pair that shares a bucket, once per table.

        Each iteration yields at most one candidate pair per member.
        """
        n_following = (
            np.repeat(self._sizes, self._sizes) - positions_within_runs(self._sizes) - 1
        )
        active = np.arange(len(n_following))
        for offset in range(1, self._sizes.max(initial=0)):
            active = active[n_following[active] >= offset]
            diff_bits = self.fingerprints[active] ^ self.fingerprints[active + offset]
            is_first_match = (
                self._passed[self._bucket[active]] & diff_bits[:, None]
            ).all(axis=1)
            left = active[is_first_match]
            yield left, left + offset, diff_bits[is_first_match]
