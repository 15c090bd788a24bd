"""Executor-side NumPy helpers for hashing, index ranges and serializing arrays for shuffles."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import zstandard

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(earlier * GOLDEN_GAMMA + later)


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class SubstringHasher:
    """Polynomial rolling hash that gives the 64-bit hash of any substring in constant time."""

    def __init__(self, symbols: np.ndarray):
        capacity = max(1 << 20, len(symbols))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * _powers(int(GOLDEN_GAMMA), capacity)[: len(symbols)],
            out=self._sums[1:],
        )
        self._unshift = _powers(pow(int(GOLDEN_GAMMA), -1, 1 << 64), capacity)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the ``sizes`` of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every start and size pair."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    )


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted ``keys`` and return the query indices and key indices of the matches."""
    positions = np.searchsorted(keys, queries)
    in_bounds = np.flatnonzero(positions < len(keys))
    matched = in_bounds[keys[positions[in_bounds]] == queries[in_bounds]]
    return matched, positions[matched]


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, so unused high bytes take almost no space."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_numbers(packet: bytes, dtype=np.int64) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<u8").ravel().astype(dtype, copy=False)
