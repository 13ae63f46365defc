"""Word shingle hashing and SimHash fingerprinting."""

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad
from xxhash import xxh64_intdigest

SEED = 42
_SPLIT_BYTES = 1 << 20
_VOTES_AT_ONCE = 1 << 14
_WORD_END = re.compile(rb"\s|\Z")


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_size`` words, space-joined and ASCII-lowercased.

    Words are split on ASCII whitespace. A text with fewer words yields one shingle, or none if it has no words.
    """
    words = chain.from_iterable(_iter_word_batches(text))
    first_words = list(islice(words, shingle_size))
    if len(first_words) < shingle_size:
        shingles = [b" ".join(first_words)] if first_words else []
    else:
        offset_iters = (
            islice(it, offset, None)
            for offset, it in enumerate(tee(chain(first_words, words), shingle_size))
        )
        shingles = map(b" ".join, zip(*offset_iters))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")


def compute_weighted_simhash(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Compute a SimHash by taking the weighted majority of each bit across ``hashes``. Ties resolve to 0.

    The result is a signed 64-bit integer. Integer weights keep the sums exact.
    """
    set_bit_weights = np.zeros(64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        batch = slice(start, start + _VOTES_AT_ONCE)
        bits = np.unpackbits(hashes[batch].view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        set_bit_weights += weights[batch].astype(np.float32) @ bits.astype(np.float32)
    return int(
        np.packbits(2 * set_bit_weights > weights.sum(), bitorder="little").view("<i8")[
            0
        ]
    )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def _iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + _SPLIT_BYTES).end()
        yield text[start:end].lower().split()
        start = end
