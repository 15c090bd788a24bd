"""Vectorized text processing on numpy arrays of code points and word hashes."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from darkhours.llm.arrays import SubstringHasher, group_indices, iter_run_slices

CHUNK_BYTES = 1 << 18
_MAX_LETTER_CODE_POINT = 0x33FFF


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    return iter_run_slices(np.cumsum(sizes + 1, dtype=np.int64) // chunk_bytes)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values, substituting the replacement character for malformed bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts, joined and padded with newlines, and their offsets.

    The offsets hold the start of each text, followed by the total length.
    """
    code_points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, np.cumsum([1, *(len(text) + 1 for text in texts)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True. ``mask`` must begin and end with False."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters, marks and digits and maps the rest to 0."""
    folded = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(_MAX_LETTER_CODE_POINT + 1))
    ]
    return np.array([*folded, 0], np.uint32)


class Words:
    """Case-insensitive words (runs of letters and digits) in a batch of texts.

    Attributes:
        codes, text_starts: See ``to_code_points``.
        starts, ends: The offsets of each word in ``codes``.
        hashes: A 64-bit hash of each word.
        bounds: The words of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes, self.text_starts = to_code_points(texts)
        folded = _case_folding_table().take(self.codes, mode="clip")
        self.starts, self.ends = find_true_runs(folded != 0)
        self._hasher = SubstringHasher(folded)
        self.hashes = self._hasher(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return group_indices(np.diff(self.bounds))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``length``-character prefix hashes of words longer than that."""
        word_idx = np.flatnonzero(self.ends - self.starts > length)
        return word_idx, self._hasher(
            self.starts[word_idx], self.starts[word_idx] + length
        )
