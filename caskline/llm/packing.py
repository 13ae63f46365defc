"""Packs tokenised documents into sequences of one length, by shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is made from the
number of pieces of each length alone, so its size depends on the capacity and not on the corpus. Each piece
then finds its place by its rank among the pieces of its length.
"""

import heapq
import json
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from caskline.llm.batches import (
    Columns,
    from_buffers,
    buffers,
    map_texts,
    sizes_to_offsets,
    positions_within_runs,
)
from caskline.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from caskline.llm.spread import hash_range_bucket
from caskline.operators.numbering import get_shuffle_partitions, with_rank
from caskline.session import materialize

SEQUENCE_LENGTH = 1024
_CHUNK_BATCH_SIZE = 256
_BUCKETS_PER_PARTITION = 4
_PLACEMENT_COLUMNS = (
    "seat_length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """``packs`` sequences that each hold ``filled`` tokens, as ``runs`` of a length and how often it repeats."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, repeats: int, packs: int) -> "Pattern":
        """``packs`` of these sequences with more pieces of a length no greater than any they hold."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.filled + length * repeats, tuple(runs.items()), packs)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Place the lengths, longest first, each into the emptiest packs; open new packs when those are too full.

    A length adds at most two patterns, however many pieces have it.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    patterns: list[Pattern] = []
    for length, waiting in sorted(histogram.items(), reverse=True):
        while waiting and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            served = min(waiting, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, 1, served))
            if served < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - served)
                )
            waiting -= served
        # A new pack is the only one with room, so it fills up before the next is opened.
        full, rest = divmod(waiting, capacity // length)
        for repeats, packs in ((capacity // length, full), (rest, 1)):
            if repeats and packs:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).extended(length, repeats, packs)
                )
    return sorted(patterns, reverse=True)


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each whole text, add ``end_id``, and cut after every ``capacity`` ids.

    A piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, as little-endian unsigned 32-bit
    integers. A null or empty text is the end id alone, and the name of a special token is ordinary text. Rows
    with a null or repeated id are cut like any other; further columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    shared = docs.sparkSession.sparkContext.broadcast(
        _TokenizerAdapter(Path(tokenizer_path).read_text("utf-8"))
    )

    def compute(batch: pa.RecordBatch) -> Columns:
        data, offsets = buffers(shared.value.encode(batch["text"]))
        ids = np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_DTYPE.itemsize, end_id
        )
        doc_tokens = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
        pieces = -(-doc_tokens // capacity)
        row = np.repeat(np.arange(batch.num_rows), pieces)
        start = positions_within_runs(pieces) * capacity
        length = np.minimum(doc_tokens[row] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row],
            "ids": from_buffers(
                ids, sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
            ),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(docs.select("doc_id", "text"), compute, schema)


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there, which replace columns of those names.

    Only ``length`` decides the plan, and a piece whose length is null or 0 needs no place and is left out.
    Pieces of one length are ranked by a hash of all their columns, whatever the partitioning, so a shared or null
    ``doc_id`` crowds no task. Repeated pieces get a place each. Sequence ids and offsets run from 0 without gaps.
    """
    rows = (
        pieces.drop("sequence_id", "offset")
        .filter("length <> 0")
        .select("length", struct("*").alias("piece"))
    )
    stored = materialize(rows.withColumn("lot", xxhash64(to_json("piece"))), "pieces")
    # All lengths that are out of range count as one, which the plan refuses.
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(stored.groupBy(length).count().collect())
    seats = _create_plan_df(
        stored,
        list(_iter_placements(shortest_pack_first(histogram, capacity))),
        _PLACEMENT_COLUMNS,
    )
    # A length is ranked in as many parts as its share calls for. A part is a range of the hash.
    part_size = sum(histogram.values()) / (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(stored)
    )
    parts = [
        (length, math.ceil(count / part_size)) for length, count in histogram.items()
    ]

    rows = stored.join(_create_plan_df(stored, parts, ("length", "parts")), "length")
    part = hash_range_bucket(col("lot"), col("parts"))
    ranked = with_rank(
        rows, "rank", part, ["lot", "piece.doc_id", "piece.start"], within=["length"]
    )
    seated = ranked.join(
        seats, expr("length = seat_length AND rank >= first_rank AND rank < end_rank")
    )
    # With the window's own length column in the result, a later filter on it can go ahead of the shuffle.
    return seated.withColumn(
        "piece", col("piece").withField("length", col("length"))
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def build_sequences(
    placed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """One row per sequence: its ``ids``, and the ``doc_ids``, ``starts`` and ``lengths`` of its pieces.

    The ids are padded to ``capacity`` unless their number is a power of two, which a trainer can batch as it is.
    A piece that fills its sequence is not shuffled again.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    fills = col("length") == capacity
    shared = (
        placed.filter(~fills)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
    )
    sequences = shared.union(placed.filter(fills).select("sequence_id", array(piece)))
    ids = aggregate("pieces.ids", lit(b""), lambda before, more: concat(before, more))
    last = element_at("pieces", -1)
    filled = (last["offset"] + last["length"]).cast("int")
    size = when(bit_count(filled) == 1, filled).otherwise(capacity)
    padded = rpad(
        ids,
        size * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    origins = (
        col(f"pieces.{name}").alias(f"{name}s")
        for name in ("doc_id", "start", "length")
    )
    return sequences.select("sequence_id", padded.alias("ids"), *origins)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Cut, place and build: the training sequences of a corpus, padded with ``end_id``."""
    pieces = split_documents(docs, tokenizer_path, capacity, end_id)
    return build_sequences(assign_sequences(pieces, capacity), capacity, end_id)


def _create_plan_df(
    beside: DataFrame, rows: list[tuple[int, ...]], names: tuple[str, ...]
) -> DataFrame:
    """Rows of the plan, to broadcast. The capacity bounds their number."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return broadcast(
        beside.sparkSession.createDataFrame(pa.table(list(columns), names))
    )


def _iter_placements(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """The ranks that each run of each pattern takes. A pattern has under ``sqrt(2 * capacity)`` runs."""
    seated, sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = seated[length]
            seated[length] += repeats * pattern.packs
            yield length, first_rank, seated[length], repeats, sequence, offset
            offset += length * repeats
        sequence += pattern.packs


class _TokenizerAdapter:
    """A ``tokenizers`` definition. One that splits by the byte-level pattern encodes each distinct chunk once."""

    def __init__(self, definition: str):
        self._definition = definition
        settings = json.loads(definition)
        splitting = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self._by_chunks = (
            not settings["normalizer"]
            and splitting.items() <= (settings["pre_tokenizer"] or {}).items()
            and all(token["special"] for token in settings["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._encoder.encode(texts)
            if self._by_chunks
            else self._encode(texts.cast(pa.string()).to_pylist())
        )

    def _encode(self, texts: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for some in batched(texts, _CHUNK_BATCH_SIZE):
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return from_buffers(
            np.array(ids, TOKEN_ID_DTYPE), np.array(offsets) * TOKEN_ID_DTYPE.itemsize
        )

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        return ChunkEncoder(self._encode)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer
