import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from caskline.llm.bpe import Codec, decode_documents, encode_documents
from caskline.llm.chunks import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    ChunkEncoder,
    get_vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, table

PATH = get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
CODEC = Codec.from_file(PATH)
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, Path(PATH).read_bytes().splitlines())
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
EDGE_CASE_CHARS = "as'tlre0 .!\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u205f\u3000\ufeffé\u0301×²漢\U0001f600"


def encode_texts(texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in CODEC.encode(pa.array(texts, pa.string())).to_pylist()
    ]


def reference_bpe(data: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(ranks[part] for part in parts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30)
        | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    assert encode_texts(texts) == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert CODEC.decode(CODEC.encode(pa.array(texts, pa.string()))).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize(
    "unit", ["a", "ab", " ", "0", "=-", "漢字語", "thequickbrownfox"]
)
def test_single_long_chunk_matches_tiktoken(unit):
    assert encode_texts([unit * 20_001]) == [
        REFERENCE_ENCODING.encode_ordinary(unit * 20_001)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_join_is_associative_and_matches_reference_for_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    codec = Codec(ranks)
    for _ in range(30):
        parts = [bytes(rng.choices(b"ab", k=rng.randint(0, 25))) for _ in range(3)]
        a, b, c = map(codec.encode_bytes, parts)
        assert (
            codec.join(codec.join(a, b), c)
            == codec.join(a, codec.join(b, c))
            == reference_bpe(b"".join(parts), ranks)
        )


@pytest.mark.parametrize(
    "memo_bytes, asked",
    [(1000, ["a", " b", "!", " c"]), (10, ["a", " b", "!", "a", " c"])],
)
def test_chunks_are_cached_up_to_size_limit(memo_bytes, asked):
    misses = []
    encoder = ChunkEncoder(
        lambda chunks: misses.extend(chunks) or pa.array(chunks).cast(pa.binary()),
        memo_bytes,
    )
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in ("a b b!", "a c")
    ] == [b"a b b!", b"a c"]
    assert misses == asked


def test_edge_case_rows_round_trip_on_spark(spark):
    encoded_df = encode_documents(
        table(spark, EDGE_CASE_ROWS), CODEC, decode_again=True
    )
    expected_ids = [
        np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), TOKEN_ID_DTYPE)
        for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(ids), ids.tobytes(), (text or "").encode())
        for (doc_id, text), ids in zip(EDGE_CASE_ROWS, expected_ids)
    ]
    assert (
        sort_rows(encoded_df.collect())
        == sort_rows(decode_documents(encoded_df, CODEC).collect())
        == sort_rows(expected)
    )


def test_decode_rejects_unknown_token_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        CODEC.decode(pa.array([np.array([60_000], TOKEN_ID_DTYPE).tobytes()]))


def test_handles_empty_input(spark):
    assert (
        decode_documents(encode_documents(table(spark, []), CODEC), CODEC).collect()
        == []
    )
