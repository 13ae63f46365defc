"""Near-duplicate detection using SimHash fingerprints and the pigeonring filter.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). Fingerprints are
split into a ring of ``m`` segments. If two are within Hamming distance ``d``, there is a start segment from
which every chain of ``l`` segments differs in at most ``l * d / m`` bits. The shortest chains must match
exactly, so their bits serve as a shuffle key. Longer chains prune the candidate pairs within each bucket.
"""

from collections.abc import Iterator
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    min_by,
    struct,
    xxhash64,
)

from caskline.llm.batches import Columns, apply_in_slices, map_batches, encode_utf8
from caskline.llm.hamming import (
    MAX_BUCKET_SIZE,
    BucketBatch,
    build_bounded_buckets,
    popcount,
    build_segment_masks,
)
from caskline.llm.shingles import hash_shingles, compute_weighted_simhash
from caskline.llm.spread import wrap_in_struct, build_id_set, salted_left_join
from caskline.operators.components import find_component_roots
from caskline.operators.joins import join_per_key
from caskline.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


class PigeonringFilter:
    """Candidate filter holding the chain masks for each start segment and a distance threshold per chain length."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= 15:
            raise ValueError("max_distance must lie between 0 and 15")
        segments = build_segment_masks(2 * max_distance + 1)
        num_segments = len(segments)
        self.max_distance = max_distance
        self._chains = np.array(
            [
                list(accumulate(segments[i:] + segments[:i], or_))
                for i in range(num_segments)
            ]
        )
        self._budgets = [
            length * max_distance // num_segments
            for length in range(1, num_segments + 1)
        ]
        self._exact = self._budgets.count(0)

    def keys(self) -> list[int]:
        """Return the mask of the longest exact-match chain for each start segment."""
        return self._chains[:, self._exact - 1].tolist()

    def viable(self, starts: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
        """Return the indices of the same-key pairs whose longer chains are all within their thresholds."""
        candidates = np.arange(len(diff_bits))
        for chain in range(self._exact, len(self._budgets) - 1):
            distances = popcount(
                diff_bits[candidates] & self._chains[starts[candidates], chain]
            )
            candidates = candidates[distances <= self._budgets[chain]]
        return candidates


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes, or 0 if it has no words."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        doc_hashes = (hash_shingles(text, shingle_words) for text in texts.to_pylist())
        return pa.array(
            [
                compute_weighted_simhash(hashes, np.ones(len(hashes)))
                for hashes in doc_hashes
            ],
            pa.int64(),
        )

    return apply_in_slices(fingerprint_batch, encode_utf8(text), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id`` and ``leads``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest id in the connected component, and ``leads`` flags that document as its representative.
    Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved, and
    sharing an id does not by itself connect documents. A null id represents a group only if the group has no
    other id. Extra columns are ignored.
    """
    fingerprinted = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprinted, "simhashes"), max_distance)


def group_fingerprints(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Like :func:`find_near_duplicate_groups`, but for stored ``doc_id`` and non-null ``fingerprint`` columns.

    Fingerprints are deduplicated before the search. ``bucket_size`` affects only the execution plan.
    """
    ring_filter = PigeonringFilter(max_distance)
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct",
    )
    buckets = build_bounded_buckets(
        distinct.select("fingerprint"), ring_filter.keys(), max_distance, bucket_size
    )
    edges = map_batches(
        buckets,
        lambda batch: _find_spanning_edges(BucketBatch(batch), ring_filter),
        "a long, b long",
    )
    components = distinct.join(
        find_component_roots(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    components = components.withColumn("root", coalesce("root", "fingerprint"))
    sort_key = struct(isnull("doc_id"), "doc_id", "fingerprint")
    representatives = components.groupBy("root").agg(F.min(sort_key).alias("leader"))
    lookup = salted_left_join(components, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    is_representative = expr(
        "doc_id <=> leader.doc_id AND fingerprint = leader.fingerprint"
    )
    return salted_left_join(
        fingerprinted.select("doc_id", "fingerprint"), lookup, ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        is_representative.alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, the one with the smallest id, even if ids repeat."""
    groups = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance), "groups"
    )
    ids = groups.groupBy("doc_id").agg(
        bool_or("leads").alias("leads"), (count("*") > 1).alias("repeated")
    )
    ids = materialize(ids.filter("repeated OR NOT leads"), "contested")
    result = build_id_set(ids).others(wrap_in_struct(docs)).select("doc")
    if not ids.filter("leads").isEmpty():
        # These rows share an id, so recompute their fingerprints to distinguish them.
        ties = build_id_set(ids.filter("leads")).matching(wrap_in_struct(docs))
        ties = ties.withColumn("fingerprint", simhash("doc.text", shingle_words))
        ties = ties.groupBy("doc_id", "fingerprint").agg(
            min_by("doc", xxhash64("doc.text")).alias("doc")
        )
        representatives = (
            groups.filter("leads").select("doc_id", "fingerprint").distinct()
        )
        result = result.union(
            join_per_key(
                ties, representatives, ["doc_id", "fingerprint"], "left_semi"
            ).select("doc")
        )
    return result.select("doc.*")


def _find_spanning_edges(
    buckets: BucketBatch, ring_filter: PigeonringFilter
) -> Iterator[Columns]:
    """Yield a spanning forest of the near-duplicate pairs in these buckets, with at most one edge per fingerprint."""
    nodes, node_indices = np.unique(buckets.fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right, diff_bits in buckets.candidates():
        candidates = ring_filter.viable(buckets.tables[left], diff_bits)
        matches = candidates[
            popcount(diff_bits[candidates]) <= ring_filter.max_distance
        ]
        roots = _union_roots(
            roots, node_indices[left[matches]], node_indices[right[matches]]
        )
    has_parent = nodes != nodes[roots]
    yield {"a": nodes[has_parent], "b": nodes[roots[has_parent]]}


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find, attaching each pair's larger root to the smaller until every pair shares a root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
