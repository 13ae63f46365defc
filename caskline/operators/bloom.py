"""A blocked Bloom filter stored as a small DataFrame, built by aggregation and probed with a broadcast join.

All bits for a key are in a single 64-bit word, and each row stores one block of words.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, get, xxhash64

from caskline.session import materialize

_WORDS_PER_BLOCK = 16
_BYTES_PER_BLOCK = 192
_HASHES_PER_KEY = 6
# This size keeps the false positive rate below 0.5%.
BYTES_PER_KEY = 3


class BloomFilter:
    """A Bloom filter of about ``size_bytes`` over one key column, with few false positives and no false negatives."""

    def __init__(self, keys: DataFrame, size_bytes: int):
        (self._key,) = keys.columns
        self._block_count = max(math.ceil(size_bytes / _BYTES_PER_BLOCK), 1)
        block_index, word_offset, bitmask = self._address()
        hashes = (
            keys.select(xxhash64(self._key).alias("_hash"))
            .withColumn("_block", block_index)
            .repartition("_block")
        )
        key_masks = hashes.select(
            "_block", word_offset.alias("slot"), bitmask.alias("marks")
        )
        words = (
            expr(f"bit_or(IF(slot = {i}, marks, 0L))") for i in range(_WORDS_PER_BLOCK)
        )
        self._blocks = materialize(
            key_masks.groupBy("_block").agg(array(*words).alias("_words")),
            "bloom-filter",
        )

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, true if the filter may contain the row's key. The key type must match the filter's."""
        block_index, word_offset, bitmask = self._address()
        hashed = df.withColumn("_hash", xxhash64(self._key))
        probed = hashed.join(
            broadcast(self._blocks), block_index == col("_block"), "left"
        )
        might_contain = (
            get("_words", word_offset).bitwiseAND(bitmask).eqNullSafe(bitmask)
        )
        return probed.withColumn(output_col, might_contain).drop(
            "_hash", "_block", "_words"
        )

    def _address(self) -> tuple[Column, Column, Column]:
        """Return the block index, word offset and bitmask, each derived from different bits of ``_hash``."""
        word_index = f"shiftrightunsigned(_hash, {6 * _HASHES_PER_KEY})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i in range(_HASHES_PER_KEY)
        )
        block_index = f"({word_index} DIV {_WORDS_PER_BLOCK}) % {self._block_count}"
        return (
            expr(block_index),
            expr(f"int({word_index} % {_WORDS_PER_BLOCK})"),
            expr(bitmask),
        )
