"""Weighted SimHash fingerprints and near-duplicate search within a Hamming radius.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). The 64 bits are split into
blocks. Fingerprints within radius ``r`` differ in at most ``r`` blocks, so one table is built for each way of
moving ``r`` blocks to the end, and every near-duplicate pair shares a prefix in at least one table. That
prefix is the shuffle key; a bitmask selects it without actually permuting the bits.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, struct

from caskline.llm.batches import Columns, apply_in_slices, map_batches, encode_utf8
from caskline.llm.hamming import (
    MAX_BUCKET_SIZE,
    BucketBatch,
    build_bounded_buckets,
    popcount,
    build_segment_masks,
)
from caskline.llm.shingles import hash_shingles, compute_weighted_simhash
from caskline.llm.spread import salted_left_join
from caskline.session import materialize

TERM_WORDS = 2
HAMMING_RADIUS = 3


def fingerprint(text: Column | str, term_words: int = TERM_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text, or 0 if the text is null or has no words.

    Terms are shingles of ``term_words`` words, weighted by ``1 + floor(log2(count))`` so that repeated filler
    cannot dominate. No corpus statistics are used, so identical texts hash the same across tables and runs.
    """
    if term_words < 1:
        raise ValueError("term_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        term_counts = (
            np.unique(hash_shingles(text, term_words), return_counts=True)
            for text in texts.to_pylist()
        )
        return pa.array(
            [
                compute_weighted_simhash(terms, 1 + np.floor(np.log2(counts)))
                for terms, counts in term_counts
            ],
            pa.int64(),
        )

    return apply_in_slices(compute_fingerprints, encode_utf8(text), "long")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / 64


class PermutedTableIndex:
    """Permuted-table index over the ``fingerprint`` column of stored documents.

    Duplicate fingerprints are indexed once with their count, and nulls are skipped. Increasing ``leading_blocks``
    gives longer keys but more tables. It and ``bucket_size`` affect only the execution plan, not the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        radius: int = HAMMING_RADIUS,
        leading_blocks: int = 2,
        bucket_size: int = MAX_BUCKET_SIZE,
    ):
        if not (0 <= radius <= 15 and 1 <= leading_blocks <= 64 - radius):
            raise ValueError(
                "radius must lie between 0 and 15, and at least one block must lead"
            )
        self._docs = docs
        self._radius = radius
        self._masks = [
            sum(blocks)
            for blocks in combinations(
                build_segment_masks(radius + leading_blocks), leading_blocks
            )
        ]
        non_null_docs = docs.filter(col("fingerprint").isNotNull())
        self._distinct = materialize(
            non_null_docs.groupBy("fingerprint").agg(count("*").alias("copies")),
            "distinct",
        )
        self._buckets = build_bounded_buckets(
            self._distinct, self._masks, radius, bucket_size
        )

    def pairs(self) -> DataFrame:
        """Return each pair of distinct fingerprints within the radius once (``fingerprint < other``), with its ``distance``."""
        masks, radius = self._masks, self._radius

        def emit_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
            buckets = BucketBatch(batch)
            for left, right in _find_close_pairs(buckets, masks, radius):
                low, high = np.sort(
                    [buckets.fingerprints[left], buckets.fingerprints[right]], axis=0
                )
                yield {
                    "fingerprint": low,
                    "other": high,
                    "distance": popcount(low ^ high),
                }

        return map_batches(
            self._buckets, emit_pairs, "fingerprint long, other long, distance int"
        )

    def with_neighbour_counts(self) -> DataFrame:
        """Add ``n_near``, the number of other rows within the radius, or null if the fingerprint is null.

        Pairs are counted within each bucket and never materialized as rows. An existing ``n_near`` is replaced.
        """
        masks, radius = self._masks, self._radius

        def count_neighbours(batch: pa.RecordBatch) -> Iterator[Columns]:
            buckets = BucketBatch(batch)
            doc_counts = buckets.members.field("copies").to_numpy()
            neighbour_counts = np.zeros_like(doc_counts)
            for left, right in _find_close_pairs(buckets, masks, radius):
                neighbour_counts[left] += doc_counts[right]
                neighbour_counts[right] += doc_counts[left]
            yield {
                "fingerprint": buckets.fingerprints[neighbour_counts > 0],
                "n_near": neighbour_counts[neighbour_counts > 0],
            }

        partial_counts = map_batches(
            self._buckets, count_neighbours, "fingerprint long, n_near long"
        )
        counts = partial_counts.union(
            self._distinct.select("fingerprint", col("copies") - 1)
        )
        counts = counts.groupBy("fingerprint").agg(F.sum("n_near").alias("n_near"))
        docs = self._docs.drop("n_near").select(
            "doc_id", "fingerprint", struct("*").alias("doc")
        )
        return salted_left_join(docs, counts, ["fingerprint"]).select("doc.*", "n_near")


def _find_close_pairs(
    buckets: BucketBatch, masks: list[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within the radius, deduplicated to the first table where their prefixes match."""
    for left, right, diff_bits in buckets.candidates():
        within_radius = np.flatnonzero(popcount(diff_bits) <= radius)
        first_table = (diff_bits[within_radius, None] & np.array(masks) == 0).argmax(
            axis=1
        )
        unique_pairs = within_radius[first_table == buckets.tables[left[within_radius]]]
        if len(unique_pairs):
            yield left[unique_pairs], right[unique_pairs]
