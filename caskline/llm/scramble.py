"""Vectorised hashing of integer arrays."""

import numpy as np

# The shifts and multipliers of the SplitMix64 finaliser.
_SPLITMIX64_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def hash_uint64(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash unsigned 64-bit integers to ``bits`` bits."""
    for shift, multiplier in _SPLITMIX64_ROUNDS:
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return (values ^ values >> 31) >> (64 - bits)
