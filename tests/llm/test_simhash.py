import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, size

from caskline.llm import shingles
from caskline.llm.fingerprints import (
    PermutedTableIndex,
    fingerprint,
    hamming_similarity,
)
from caskline.llm.hamming import build_bounded_buckets
from caskline.llm.near_duplicates import (
    PigeonringFilter,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(
    text: str | None, shingle_size: int, weight_fn=lambda count: count
) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    term_counts = Counter(
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), weight_fn(count))
        for term, count in term_counts.items()
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
        )
    )


def reference_connected_components(fingerprints: list[int], radius: int) -> list[int]:
    roots = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            roots[i] != roots[j]
            and distance(fingerprints[i], fingerprints[j]) <= radius
        ):
            new_root, old_root = sorted((roots[i], roots[j]))
            roots = [new_root if root == old_root else root for root in roots]
    return roots


def generate_clustered_fingerprints() -> list[int]:
    """Generate random fingerprints, a chain of neighbours, a dense cluster and exact duplicates."""
    rng = random.Random(1)
    fingerprints = [0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(80):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(40, 63), 13)]
    fingerprints += [
        centre ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
        for _ in range(200)
    ]
    return [to_signed_int64(bits) for bits in fingerprints + fingerprints[-5:] * 3]


def stored(spark, fingerprints):
    return spark.createDataFrame(
        list(enumerate(fingerprints)), "doc_id long, fingerprint long"
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_pigeonring_filter_accepts_all_pairs_within_radius(radius):
    ring_filter = PigeonringFilter(radius)
    bit_flips = [
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    ]
    xor_masks = np.array(
        [to_signed_int64(sum(1 << bit for bit in bits)) for bits in bit_flips]
    )
    accepted = np.zeros(len(bit_flips), bool)
    for start, key in enumerate(ring_filter.keys()):
        candidates = np.flatnonzero(xor_masks & key == 0)
        accepted[
            candidates[
                ring_filter.viable(
                    np.full(len(candidates), start), xor_masks[candidates]
                )
            ]
        ] = True
    assert accepted.all()


def test_pigeonring_filter_prunes_pairs_matching_only_on_key():
    ring_filter = PigeonringFilter(2)
    xor_masks = (
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
        & ~ring_filter.keys()[0]
    )
    assert len(ring_filter.viable(np.zeros(len(xor_masks), int), xor_masks)) < 5


@pytest.mark.parametrize("bucket_size", [60, 1024])
def test_groups_match_brute_force(spark, bucket_size):
    fingerprints = generate_clustered_fingerprints()
    groups = (
        group_fingerprints(stored(spark, fingerprints), 2, bucket_size)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == reference_connected_components(
        fingerprints, 2
    )
    assert all(row.leads == (row.doc_id == row.component_id) for row in groups)


def test_oversized_buckets_are_split(spark):
    distinct_df = (
        stored(spark, generate_clustered_fingerprints())
        .select("fingerprint")
        .distinct()
    )
    assert (
        build_bounded_buckets(distinct_df, PigeonringFilter(2).keys(), 2, 10)
        .agg(F.max(size("members")))
        .first()[0]
        <= 10
    )


@pytest.mark.parametrize("bucket_size", [20, 1024])
def test_permuted_index_finds_each_pair_within_radius_once(spark, bucket_size):
    fingerprints = generate_clustered_fingerprints()
    index = PermutedTableIndex(
        stored(spark, [*fingerprints, None]), radius=3, bucket_size=bucket_size
    )
    expected_pairs = [
        (*pair, distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
        if distance(*pair) <= 3
    ]
    assert sort_rows(index.pairs().collect()) == sort_rows(expected_pairs)
    expected_counts = [
        sum(distance(left, right) <= 3 for right in fingerprints) - 1
        for left in fingerprints
    ]
    assert [
        row.n_near for row in index.with_neighbour_counts().orderBy("doc_id").collect()
    ] == [*expected_counts, None]


def test_edge_case_rows_are_fingerprinted_and_grouped(spark):
    groups = (
        find_near_duplicate_groups(table(spark, EDGE_CASE_ROWS)).drop("leads").collect()
    )
    expected = [
        (doc_id, reference_simhash(text, 3), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(groups) == sort_rows(expected)


def test_weighted_fingerprints_of_edge_case_rows(spark):
    fingerprinted_df = table(spark, EDGE_CASE_ROWS).withColumn(
        "fingerprint", fingerprint("text")
    )
    actual = (
        PermutedTableIndex(fingerprinted_df)
        .with_neighbour_counts()
        .select("doc_id", "fingerprint", "n_near")
        .collect()
    )
    expected_counts = {1: 2, 2: 2, 3: 2, 6: 1}
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            reference_simhash(text, 2, int.bit_length),
            expected_counts.get(doc_id, 0),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_hamming_similarity_increases_with_text_overlap(spark):
    rows = [
        (
            generate_text(i, 400),
            generate_text(i, 200) + " " + generate_text(100 + i, 200),
            generate_text(200 + i, 400),
        )
        for i in range(40)
    ]
    texts_df = spark.createDataFrame(rows, ["whole", "half", "other"])
    mean_similarities = (
        avg(hamming_similarity(fingerprint("whole"), fingerprint(name)))
        for name in texts_df.columns
    )
    full_overlap, half_overlap, no_overlap = texts_df.agg(*mean_similarities).first()
    assert full_overlap == 1 and 0.62 < half_overlap < 0.72 and 0.45 < no_overlap < 0.56


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(20, 6_000)
    docs_df = table(
        spark,
        [
            *EDGE_CASE_ROWS,
            (21, long_text),
            (20, long_text + " end"),
            (22, long_text.replace(" ", "\n ")),
            (23, generate_text(70)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 7, None, -9, 2**62, 20]
    )


def test_long_texts_are_split_on_word_boundaries(monkeypatch):
    text = generate_text(1, 500).encode()
    expected = shingles.hash_shingles(text, 3)
    monkeypatch.setattr(shingles, "_SPLIT_BYTES", 7)
    assert (shingles.hash_shingles(text, 3) == expected).all()


def test_empty_corpus(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()
    assert PermutedTableIndex(stored(spark, [])).with_neighbour_counts().isEmpty()
