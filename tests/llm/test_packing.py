import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count, spark_partition_id
from tokenizers import Tokenizer

from caskline.llm.chunks import TOKEN_ID_DTYPE, get_vocabulary_path
from caskline.llm.packing import (
    build_sequences,
    split_documents,
    pack_documents,
    assign_sequences,
    shortest_pack_first,
)
from caskline.session import overridden
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table

PATH = get_vocabulary_path("byte_bpe_50k.json")


def reference_packing(lengths: list[int], capacity: int) -> list[int]:
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= capacity:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    return sorted(packs)


@pytest.mark.parametrize("seed", range(10))
def test_patterns_match_reference_packing(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 64) for _ in range(300)] + [rng.randint(1, 20)] * 400
    patterns = shortest_pack_first(Counter(lengths), 64)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.packs)
    ) == reference_packing(lengths, 64)
    packed_lengths = [
        length
        for p in patterns
        for length, repeats in p.runs
        for _ in range(repeats * p.packs)
    ]
    assert Counter(packed_lengths) == Counter(lengths)


def test_pattern_count_is_bounded_for_large_corpus():
    patterns = shortest_pack_first(
        {length: 10**12 // (length + 50) for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 2 * 1024
    assert sum(p.filled * p.packs for p in patterns) > 0.99 * 1024 * sum(
        p.packs for p in patterns
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_split_documents_matches_reference_tokenizer_on_edge_cases(spark, name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    rows = [*EDGE_CASE_ROWS, (40, "a <|endoftext|> b"), (41, " a" * 63)]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        segments = (
            (start, ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
        expected += [
            (doc_id, start, len(segment), len(ids), segment.tobytes())
            for start, segment in segments
        ]
    assert sort_rows(
        split_documents(table(spark, rows), get_vocabulary_path(name), 64).collect()
    ) == sort_rows(expected)


def test_sequences_contain_each_segment_once_without_gaps(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i, i % 30)) for i in range(100, 300)),
        *((i, "hot") for i in range(300, 500)),
    ]
    segments_df = split_documents(table(spark, rows), PATH, 64)
    assigned_df = assign_sequences(
        segments_df.withColumns(
            {"rank": segments_df.start, "offset": segments_df.start}
        ),
        64,
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(assigned_df, 64, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert sort_rows(assigned_df.select(*segments_df.columns).collect()) == sort_rows(
        segments_df.collect()
    )
    token_counts = Counter()
    for segment in assigned_df.orderBy("sequence_id", "offset").collect():
        assert segment.offset == token_counts[segment.sequence_id]
        assert (
            sequences[segment.sequence_id]
            .ids[4 * segment.offset :]
            .startswith(segment.ids)
        )
        token_counts[segment.sequence_id] += segment.length
    for sequence_id, sequence in sequences.items():
        padding = (
            0
            if token_counts[sequence_id].bit_count() == 1
            else 64 - token_counts[sequence_id]
        )
        assert (
            np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)[
                sum(sequence.lengths) :
            ].tolist()
            == [7] * padding
        )
    assert max(token_counts.values()) == 64 and token_counts.total() > 0.99 * 64 * len(
        sequences
    )


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    packs = [[1], [3], [5, 3], [5, 4], [8, 4], [9, 7], [16]]
    rows = [
        (
            sequence_id,
            0,
            length,
            np.ones(length, TOKEN_ID_DTYPE).tobytes(),
            sequence_id,
            sum(lengths[:i]),
        )
        for sequence_id, lengths in enumerate(packs)
        for i, length in enumerate(lengths)
    ]
    assigned_df = spark.createDataFrame(
        rows, ["doc_id", "start", "length", "ids", "sequence_id", "offset"]
    )
    sequences = build_sequences(assigned_df, 16).orderBy("sequence_id").collect()
    assert [len(np.frombuffer(row.ids, TOKEN_ID_DTYPE)) for row in sequences] == [
        1,
        16,
        8,
        16,
        16,
        16,
        16,
    ]


def test_sequence_assignment_does_not_depend_on_partitioning(spark):
    segments_df = spark.range(400).selectExpr(
        "id % 7 doc_id", "0 start", "map(id, id) lot", "nullif(id % 9, 8) length"
    )
    expected, actual = (
        sort_rows(assign_sequences(segments_df.repartition(n), 16).collect())
        for n in (1, 5)
    )
    assert (
        expected == actual and len(expected) == segments_df.filter("length > 0").count()
    )
    with pytest.raises(ValueError, match="lengths"):
        assign_sequences(segments_df, 4)


def test_segments_with_null_doc_id_are_ranked_across_multiple_partitions(spark):
    segments_df = spark.range(4000).selectExpr(
        "bigint(NULL) doc_id", "0 start", "16 length", "id ids_crc32"
    )
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, large_input_conf):
        partition_sizes = dict(
            assign_sequences(segments_df, 16)
            .groupBy(spark_partition_id())
            .agg(count("sequence_id"))
            .collect()
        )
    assert (
        sum(partition_sizes.values()) == 4000 and max(partition_sizes.values()) < 2500
    )


def test_handles_empty_input(spark):
    assert pack_documents(table(spark, []), PATH).collect() == []
