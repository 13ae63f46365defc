"""Cached tokenization that encodes each distinct text chunk once.

Texts are split only where a match of the split pattern is guaranteed to end, so chunks can be encoded
independently. Most chunks repeat, so nearly all of a corpus is tokenized by array lookups.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caskline.llm.batches import from_buffers, buffers

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are packed contiguously in a binary column, the format that training data loaders read.
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 48 << 20

_SPACE, _SIGN, _WORD, _OTHER = range(4)
_ASCII_CLASSES = {
    _SPACE: string.whitespace,
    _SIGN: string.punctuation,
    _WORD: string.ascii_letters + string.digits,
}
_BYTE_CLASSES = bytes(
    next(
        (
            byte_class
            for byte_class, chars in _ASCII_CLASSES.items()
            if chr(byte) in chars
        ),
        _OTHER,
    )
    for byte in range(256)
)
_MULTIBYTE_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]


def get_vocabulary_path(filename: str) -> str:
    """Return the path to ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class ChunkEncoder:
    """Text encoder that caches token ids per chunk and calls ``encode_chunks`` only for cache misses."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], pa.Array],
        memo_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._memo_bytes = memo_bytes
        self._chunks = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each UTF-8 text."""
        if self._chunks.nbytes + self._ids.nbytes > self._memo_bytes:
            self._chunks = self._ids = pa.array([], pa.binary())
        data, offsets = buffers(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = from_buffers(data, boundaries).dictionary_encode()
        ids, id_offsets = buffers(self._lookup(chunks.dictionary).take(chunks.indices))
        return from_buffers(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _lookup(self, distinct_chunks: pa.Array) -> pa.Array:
        match_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = distinct_chunks.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode_chunks(cache_misses.cast(pa.string()).to_pylist()),
                ]
            )
            self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        return self._ids.take(cache_indices)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which texts can be split without breaking a match of the split pattern.

    No match continues from a letter or digit into punctuation, or from non-whitespace into whitespace.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] < byte_classes[:-1]) & (
        byte_classes[:-1] != _OTHER
    )
    spaces_after_multibyte = (
        np.flatnonzero((byte_classes[1:] == _SPACE) & (data[:-1] >= 0x80)) + 1
    )
    is_boundary[spaces_after_multibyte] = ~np.isin(
        data[spaces_after_multibyte - 2], [space[-2] for space in _MULTIBYTE_SPACES]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
