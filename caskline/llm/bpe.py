"""Byte-level BPE as a monoid: encodings of adjacent byte ranges combine into the encoding of their concatenation.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its own bytes,
because the first merge across any token boundary would also occur in that pair alone. After re-encoding a
window of tokens around a join boundary, only the two pairs at the window's edges need checking, and the
window expands until both are valid. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import base64
import heapq
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from caskline.llm.batches import (
    Columns,
    apply_in_slices,
    from_buffers,
    buffers,
    map_texts,
    sizes_to_offsets,
    positions_within_runs,
)
from caskline.llm.chunks import TOKEN_ID_DTYPE, SPLIT_PATTERN, ChunkEncoder

LEAF_BYTES = 6
_MAX_CACHE_ENTRY_BYTES = 64
_MAX_CACHED_WINDOWS = 1 << 18

type Ids = tuple[int, ...]


class Codec:
    """Byte-level BPE encoder and decoder. ``ranks`` must include all 256 bytes; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        self._ranks = ranks
        self._tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self):
        """Pickle only the ranks, so each process builds its own caches."""
        return type(self), (self._ranks,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each match of the split pattern independently."""
        return self._encoder.encode(texts)

    def encode_bytes(self, data: bytes, cache: dict[bytes, Ids] | None = None) -> Ids:
        """Recursively encode both halves of ``data`` and join the results.

        In a long periodic run, every join may shift all subsequent tokens, so repeated segments are memoized.
        """
        if len(data) <= LEAF_BYTES:
            return self._merge_cached(data)
        cache = {} if cache is None else cache
        middle = len(data) // 2
        if data in cache:
            return cache[data]
        ids = self.join(
            self.encode_bytes(data[:middle], cache),
            self.encode_bytes(data[middle:], cache),
        )
        is_periodic = (
            len(data) > _MAX_CACHE_ENTRY_BYTES and data.find(data[:middle], 1) > 0
        )
        if is_periodic:
            cache[data] = ids
        return ids

    def join(self, left: Ids, right: Ids) -> Ids:
        """Combine two encodings into the encoding of their concatenated bytes.

        The operation is associative, with the empty encoding as its identity.
        """
        if not left or not right or self._stay_apart(left[-1], right[0]):
            return left + right
        lookbehind = lookahead = 1
        while True:
            data = b"".join(
                map(self._tokens.__getitem__, left[-lookbehind:] + right[:lookahead])
            )
            window = (
                self._merge_cached(data)
                if len(data) <= _MAX_CACHE_ENTRY_BYTES
                else self._merge(data)
            )
            if lookbehind < len(left) and not self._stay_apart(
                left[-lookbehind - 1], window[0]
            ):
                lookbehind *= 2
            elif lookahead < len(right) and not self._stay_apart(
                window[-1], right[lookahead]
            ):
                lookahead *= 2
            else:
                return left[:-lookbehind] + window + right[lookahead:]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes. Raise ``ValueError`` for an out-of-vocabulary id.

        Decoding is a tree reduction. The leaf bytes are contiguous, so concatenating two children only requires
        dropping the offset between them. This repeats level by level until each row has one node.
        """
        data, offsets = buffers(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(f"packed ids take {TOKEN_ID_DTYPE.itemsize} bytes each")
        leaves = self._token_array.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens))
        )
        if leaves.null_count:
            raise ValueError("an id is not in the vocabulary")
        text, node_offsets = buffers(leaves)
        node_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        while node_counts.max(initial=0) > 1:
            parent_counts = (node_counts + 1) // 2
            left_children = np.repeat(
                sizes_to_offsets(node_counts)[:-1], parent_counts
            ) + 2 * positions_within_runs(parent_counts)
            node_offsets = np.append(node_offsets[left_children], len(text))
            node_counts = parent_counts
        return from_buffers(text, node_offsets[sizes_to_offsets(node_counts)])

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        return self._merge_cached(self._tokens[left_id] + self._tokens[right_id]) == (
            left_id,
            right_id,
        )

    def _merge(self, data: bytes) -> Ids:
        """Encode a leaf or window by repeatedly merging the lowest-ranked pair, leftmost first on ties."""
        ranks, size = self._ranks, len(data)
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := ranks.get(data[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := ranks.get(data[previous[start] : end])) is not None:
                heapq.heappush(heap, (rank, previous[start], end))
            if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return tuple(
            [ranks[data[start : ends[start]]] for start in range(size) if ends[start]]
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        ids, offsets = [], [0]
        for chunk in chunks:
            for piece in map(str.encode, pretokenize(chunk)):
                ids += (
                    (self._ranks[piece],)
                    if piece in self._ranks
                    else self.encode_bytes(piece)
                )
            offsets.append(len(ids))
        return from_buffers(
            np.array(ids, TOKEN_ID_DTYPE), np.array(offsets) * TOKEN_ID_DTYPE.itemsize
        )

    @cached_property
    def _merge_cached(self) -> Callable[[bytes], Ids]:
        return lru_cache(_MAX_CACHED_WINDOWS)(self._merge)

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        return ChunkEncoder(self._encode_chunks)

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array([*self._tokens, None], pa.binary())


def encode_documents(
    docs: DataFrame, codec: Codec, decode_again: bool = False
) -> DataFrame:
    """Tokenize each input row into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    No special tokens are added. Null or empty texts produce no tokens, and long texts are not truncated.
    ``doc_id`` may be null or duplicated; extra columns are ignored. ``decode_again`` adds a ``decoded`` column
    of round-tripped bytes in the same pass. There is no shuffle, and only the vocabulary is broadcast.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_codec.value.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(buffers(ids)[1]) // TOKEN_ID_DTYPE.itemsize,
            "ids": ids,
        }
        return columns | (
            {"decoded": broadcast_codec.value.decode(ids)} if decode_again else {}
        )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return map_texts(docs.select("doc_id", "text"), encode_batch, schema)


def decode_documents(encoded_docs: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing any existing one. Null ``ids`` decode to empty bytes.

    The result stays binary because a slice of a token sequence may end in the middle of a character.
    """
    broadcast_codec = encoded_docs.sparkSession.sparkContext.broadcast(codec)
    ids = coalesce("ids", lit(b""))
    return encoded_docs.withColumn(
        "decoded",
        apply_in_slices(
            lambda packed_ids: broadcast_codec.value.decode(packed_ids), ids, "binary"
        ),
    )
