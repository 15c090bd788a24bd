"""Per-task suffix extraction, sorting and comparison for a sparse suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
position whose next eight bytes have the lowest hash, so identical windows have the same anchor
offset. Only suffixes that start at an anchor are sorted. Each suffix represents the run of windows
sharing that anchor and stores only their bytes, zero-padded, in ``before`` and ``after``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from darkhours.llm.arrays import GOLDEN_GAMMA, chain, group_indices, concat_ranges

TOKEN_BYTES = 8

_POSITION_BITS = 24
_COMPARE_BATCH_SIZE = 1 << 13


def _round_up_to_token(size: int) -> int:
    return -(-size // TOKEN_BYTES) * TOKEN_BYTES


@dataclass(frozen=True)
class SuffixLayout:
    """Record layout for ``window``-byte windows with at least ``lead`` bytes from the anchor on."""

    window: int
    lead: int

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions per window. If 1, every suffix is selected."""
        return self.window - self.lead + 1

    @property
    def dtype(self) -> np.dtype:
        """Suffix dtype: ``count`` windows from ``first``, repeating to cover ``reach`` windows."""
        fields = [(name, "<i8") for name in ("doc_no", "row_hash")]
        fields += [(name, "<i4") for name in ("first", "count", "reach", "to_anchor")]
        before = _round_up_to_token(self.choices)
        after = _round_up_to_token(self.window)
        return np.dtype(
            [*fields, ("before", "u1", (before,)), ("after", "u1", (after,))]
        )

    def sort_keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Return each prefix plus a salt, so range partitioning can split a skewed prefix."""
        salts = self.draws(suffixes) * np.uint64(self.choices > 1)
        parts = [suffixes["after"][:, : self.lead], salts.view(np.uint8).reshape(-1, 8)]
        return np.hstack(parts).view(f"S{self.lead + 8}").ravel()

    @staticmethod
    def draws(suffixes: np.ndarray) -> np.ndarray:
        """Return a pseudorandom value per suffix, determined by its row hash and offset."""
        return chain(
            suffixes["row_hash"].astype(np.uint64), suffixes["first"].astype(np.uint64)
        )


def _find_anchors(content: np.ndarray, n_candidates: int) -> np.ndarray:
    """For each position, find the leftmost minimum hash in the next ``n_candidates`` positions."""
    tokens = np.ndarray(len(content) - TOKEN_BYTES + 1, "<u8", content, strides=(1,))
    minima = (tokens + GOLDEN_GAMMA) * GOLDEN_GAMMA >> _POSITION_BITS << _POSITION_BITS
    minima |= np.arange(len(minima), dtype=np.uint64)
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & np.uint64((1 << _POSITION_BITS) - 1)).view(np.int64)


class _SuffixExtractor:
    """Extracts suffix bytes from a zero-padded buffer of concatenated fragments."""

    def __init__(self, fragments: list[bytes], layout: SuffixLayout):
        self.margin = layout.dtype["before"].shape[0]
        width = self.margin + layout.dtype["after"].shape[0]
        padded = b"".join([bytes(self.margin), *fragments, bytes(width)])
        self.content = np.frombuffer(padded, np.uint8)[self.margin :]
        self._rows = sliding_window_view(np.frombuffer(padded, np.uint8), width)
        self._first_bytes = np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)
        self._window = layout.window

    def __call__(
        self, first: np.ndarray, count: np.ndarray, to_anchor: np.ndarray
    ) -> np.ndarray:
        start = self.margin - to_anchor
        mask = (
            self._first_bytes[start + count + self._window - 1]
            ^ self._first_bytes[start]
        )
        return self._rows[first + to_anchor] & mask


def extract_anchored_suffixes(
    fragments: pa.RecordBatch, layout: SuffixLayout
) -> np.ndarray:
    """Extract suffixes covering every window of ``fragments``, which must total under 16 MB.

    Periodic text produces an identical suffix in every period. These consecutive duplicates are
    dropped, and their windows are added to the ``reach`` of the first occurrence.
    """
    texts = fragments["content"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    extract = _SuffixExtractor(texts, layout)
    anchors = _find_anchors(extract.content, layout.choices)[: ends[-1]]
    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    is_run_start[ends - sizes] = True
    first = np.flatnonzero(is_run_start)
    frag_idx = np.searchsorted(ends, first, "right")
    count = (
        np.minimum(np.append(first[1:], ends[-1]), ends[frag_idx] - layout.window + 1)
        - first
    )
    first = first[count > 0]
    frag_idx = frag_idx[count > 0]
    count = count[count > 0]
    runs = np.stack([first, count, anchors[first] - first])

    is_duplicate = np.zeros(len(first), bool)
    candidates = np.flatnonzero(
        (runs[1:, 1:] == runs[1:, :-1]).all(axis=0) & (np.diff(frag_idx) == 0)
    )
    for offset in range(0, len(candidates), _COMPARE_BATCH_SIZE):
        batch = candidates[offset : offset + _COMPARE_BATCH_SIZE]
        is_duplicate[batch + 1] = (
            extract(*runs[:, batch]) == extract(*runs[:, batch + 1])
        ).all(axis=1)
    unique_idx = np.flatnonzero(~is_duplicate)

    suffixes = np.empty(len(unique_idx), layout.dtype)
    frag_idx = frag_idx[unique_idx]
    for name in ("doc_no", "row_hash"):
        suffixes[name] = fragments[name].to_numpy()[frag_idx]
    suffixes["first"] = (
        first[unique_idx] + (fragments["start"].to_numpy() - ends + sizes)[frag_idx]
    )
    suffixes["count"], suffixes["to_anchor"] = runs[1:, unique_idx]
    suffixes["reach"] = np.add.reduceat(count, unique_idx)
    suffixes["before"], suffixes["after"] = np.hsplit(
        extract(*runs[:, unique_idx]), [extract.margin]
    )
    return suffixes


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Argsort the rows of a byte matrix using Bentley and Sedgewick's three-way partitioning.

    Rows are compared eight bytes at a time, and all unsorted ranges are partitioned in one step.
    """
    tokens = np.ascontiguousarray(strings).view(">u8")
    rng = np.random.default_rng(0)
    order = np.arange(len(tokens))
    start, size, depth = np.array([[0], [len(tokens)], [0]])
    while (is_unsorted := (size > 1) & (depth < tokens.shape[1])).any():
        start = start[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]
        partition = group_indices(size)
        positions = concat_ranges(start, size)
        rows = order[positions]
        token = tokens[rows, depth[partition]].astype(np.uint64)
        pivot = token[np.cumsum(size) - 1 - rng.integers(size)][partition]
        subpartition = 3 * partition + (token >= pivot) + (token > pivot)
        order[positions] = rows[np.argsort(subpartition, kind="stable")]
        size = np.bincount(subpartition, minlength=3 * len(start))
        start = positions.take(np.cumsum(size) - size, mode="clip")
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


def _compute_lcp_array(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with its predecessor in ``order`` (-1 if none)."""
    lcp = np.full(len(order), -1, np.int32)
    for offset in range(1, len(order), _COMPARE_BATCH_SIZE):
        rows = strings[order[offset - 1 : offset + _COMPARE_BATCH_SIZE]]
        mismatch = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatch[:, :-1])
        lcp[offset : offset + _COMPARE_BATCH_SIZE] = mismatch.argmax(axis=1)
    return lcp


def _find_window_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix, max distance and length of each run in ``mask[suffix, anchor distance]``."""
    edges = np.diff(mask, axis=1, prepend=False, append=False)
    suffix_idx, distance = np.nonzero(edges)
    return suffix_idx[::2], distance[1::2] - 1, distance[1::2] - distance[::2]


def _build_match_batch(
    suffixes: np.ndarray, start: np.ndarray, size: np.ndarray, content=None
):
    return pa.record_batch(
        {
            "doc_no": suffixes["doc_no"],
            "row_hash": suffixes["row_hash"],
            "start": start.astype(np.int64),
            "end": start.astype(np.int64) + size,
            "content": pa.array(content or [None] * len(start), pa.binary()),
        }
    )


def compare_bucket(
    suffixes: np.ndarray, boundaries: list[bytes], layout: SuffixLayout
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield the spans of its duplicate windows, with null ``content``.

    Two windows are equal if their suffixes match far enough forward and backward from the anchor,
    as given by the LCP arrays of the two sort orders. A suffix whose prefix matches one of the
    bucket's ``boundaries`` may have duplicates in another bucket. Each distinct window of those
    suffixes is also yielded with its ``content`` for cross-bucket comparison.
    """
    order = multikey_quicksort(suffixes["after"])
    forward_lcp = _compute_lcp_array(suffixes["after"], order)
    prefixes = np.ascontiguousarray(suffixes["after"][:, : layout.lead]).view(
        f"S{layout.lead}"
    )
    at_boundary = np.isin(prefixes.ravel()[order], np.array(boundaries, prefixes.dtype))
    keys = suffixes[["doc_no", "row_hash"]].astype(
        [("doc_no", "<i8"), ("row_hash", "<i8")]
    )
    is_periodic = suffixes["reach"] > suffixes["count"]
    tail = layout.window - 1
    yield _build_match_batch(
        keys[is_periodic],
        suffixes["first"][is_periodic],
        suffixes["reach"][is_periodic] + tail,
    )

    # A suffix that shares its prefix with neither neighbour has no duplicate in this bucket.
    is_candidate = (
        (forward_lcp >= layout.lead)
        | np.append(forward_lcp[1:] >= layout.lead, False)
        | at_boundary
    )
    candidates = order[is_candidate]
    forward_lcp = forward_lcp[is_candidate]
    at_boundary = at_boundary[is_candidate]
    reversed_before = suffixes["before"][candidates][:, ::-1]
    backward_order = multikey_quicksort(reversed_before)
    backward_lcp = _compute_lcp_array(reversed_before, backward_order)
    backward_rank = np.argsort(backward_order)
    max_distance = suffixes["to_anchor"][candidates]
    min_distance = max_distance - suffixes["count"][candidates] + 1
    is_duplicate, is_unresolved = np.zeros((2, layout.choices, len(candidates)), bool)
    for distance in range(layout.choices):
        active_idx = np.flatnonzero(
            (min_distance <= distance) & (distance <= max_distance)
        )
        forward_group = np.cumsum(forward_lcp < layout.window - distance)[active_idx]
        backward_group = np.cumsum(backward_lcp < distance)[backward_rank[active_idx]]
        _, first_idx, inverse, group_sizes = np.unique(
            forward_group << 32 | backward_group, True, True, True
        )
        is_duplicate[distance, active_idx] = group_sizes[inverse] > 1
        is_unresolved[distance, active_idx[first_idx]] = at_boundary[
            active_idx[first_idx]
        ]

    anchors = suffixes["first"][candidates] + max_distance
    idx, distance, count = _find_window_runs(is_duplicate.T)
    yield _build_match_batch(
        keys[candidates[idx]], anchors[idx] - distance, count + tail
    )
    idx, distance, count = _find_window_runs(is_unresolved.T)
    rows = np.hstack(
        [suffixes[field][candidates[idx]] for field in ("before", "after")]
    )
    starts = reversed_before.shape[1] - distance
    content = [
        row[start : start + n].tobytes()
        for row, start, n in zip(rows, starts, count + tail)
    ]
    yield _build_match_batch(
        keys[candidates[idx]], anchors[idx] - distance, count + tail, content
    )
