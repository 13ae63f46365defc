"""Deterministic shuffling into equal-sized shards using a Feistel permutation of the row numbers.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). The permutation needs no lookup table, so
a data loader can map rows to slots, and slots back to rows, from just the row count and the seed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64
from xxhash import xxh64_intdigest

from caskline.llm.batches import ship_package
from caskline.llm.scramble import hash_uint64
from caskline.llm.spread import id_range_bucket
from caskline.operators.numbering import get_shuffle_partitions, with_rank

_STEPS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of ``range(size)``. Position ``p`` is slot ``p // n`` of shard ``p % n``, for n shards."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._encipher)

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their original row numbers."""
        return self._walk(positions, self._decipher)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk until all values are in range, since the cipher's domain is up to four times ``size``."""
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie between 0 and {self.size - 1}")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = cipher(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_index in range(_STEPS):
            left, right = right, left ^ self._noise(right, round_index)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_index in reversed(range(_STEPS)):
            left, right = right ^ self._noise(left, round_index), left
        return left << self._half_bits | right

    def _noise(self, half: np.ndarray, round_index: int) -> np.ndarray:
        return hash_uint64(
            half ^ np.uint64(xxh64_intdigest(f"{self.seed}:{round_index}".encode())),
            self._half_bits,
        )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows are numbered from 0 in ``doc_id`` order, with nulls first and ties broken by text hash, so the result is
    independent of input partitioning. Duplicate rows each get their own slot. Shard sizes differ by at most one
    row and slots are contiguous. All other columns, including null or long texts, pass through unchanged.
    Rows with a skewed id, including null, are numbered across multiple tasks.
    """
    return _with_shard_slots(docs, num_shards, Permutation(docs.count(), seed))


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Within a shard, file name order matches slot order.

    Each task writes an equal-sized range of slots, so a shard can span multiple tasks. Slots are contiguous, so
    partition ids are computed directly, without a sampling pass.
    """
    permutation = Permutation(docs.count(), seed)
    num_partitions = get_shuffle_partitions(docs)
    sharded = _with_shard_slots(docs, num_shards, permutation)
    shard_size = max(1, math.ceil(permutation.size / num_shards))
    partition_id = expr(
        f"int((shard * {shard_size}L + slot) div {math.ceil(num_shards * shard_size / num_partitions)})"
    )
    sharded.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _with_shard_slots(
    docs: DataFrame, num_shards: int, permutation: Permutation
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("shards must be positive")
    ship_package(docs.sparkSession.sparkContext)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    tiebreaker = xxhash64("text")
    numbered = with_rank(
        docs, "row_number", id_range_bucket(docs, tiebreaker), ["doc_id", tiebreaker]
    )
    permuted = numbered.withColumn("slot", permute("row_number"))
    return permuted.withColumns(
        {
            "shard": (col("slot") % num_shards).cast("int"),
            "slot": expr(f"slot div {num_shards}"),
        }
    )
