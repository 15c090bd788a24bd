"""Lower levels of the fingerprint index, searched in memory within a single task.

Fingerprints adjacent in Gray code order differ in few leading bits, even across a carry. A run of
them therefore shares a bit pattern, stored once in the parent node. See Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", EDBT 2015.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from darkhours.llm.arrays import concat_ranges

_FANOUT = 4
_MAX_FRONTIER = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]


class GrayIndex:
    """A search tree over unsigned fingerprints sorted by Gray rank.

    Each node stores the bits shared by all fingerprints in its subtree, excluding those stored by
    an ancestor. The mismatches along a path therefore sum to the Hamming distance to its leaf.
    """

    def __init__(self, fingerprints: np.ndarray):
        and_levels = [fingerprints]
        or_levels = [fingerprints]
        while len(and_levels[-1]) > _FANOUT:
            group_starts = np.arange(0, len(and_levels[-1]), _FANOUT)
            and_levels.append(np.bitwise_and.reduceat(and_levels[-1], group_starts))
            or_levels.append(np.bitwise_or.reduceat(or_levels[-1], group_starts))
        self._levels = []
        shared_bits = np.zeros(1, np.uint64)
        for patterns, or_patterns in zip(reversed(and_levels), reversed(or_levels)):
            inherited_bits = np.repeat(shared_bits, _FANOUT)[: len(patterns)]
            shared_bits = ~(patterns ^ or_patterns)
            self._levels.append((shared_bits & ~inherited_bits, patterns))

    def search(
        self, queries: np.ndarray, max_distance: int, equal_bits: int
    ) -> Iterator[Pairs]:
        """Yield batches of matching (query, fingerprint) index pairs.

        A pair matches if it is within Hamming distance ``max_distance`` and agrees on every bit
        set in ``equal_bits``.
        """
        query_indices = np.arange(len(queries))
        stack = [
            (
                0,
                query_indices,
                np.zeros_like(query_indices),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER:
                stack.append((level, *(column[_MAX_FRONTIER:] for column in frontier)))
            query, node, distance = (column[:_MAX_FRONTIER] for column in frontier)
            if level == len(self._levels):
                yield query, node
                continue
            masks, patterns = self._levels[level]
            n_children = np.minimum(_FANOUT, len(masks) - node * _FANOUT)
            query = np.repeat(query, n_children)
            node = concat_ranges(node * _FANOUT, n_children)
            diff_bits = (queries[query] ^ patterns[node]) & masks[node]
            distance = np.repeat(distance, n_children) + np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (
                diff_bits & np.uint64(equal_bits) == 0
            )
            stack.append(
                (level + 1, query[is_match], node[is_match], distance[is_match])
            )


def find_connected_components(n_nodes: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, using union-find."""
    root = np.arange(n_nodes)
    for src, dst in edges:
        while (needs_merge := root[src] != root[dst]).any():
            src = root[src[needs_merge]]
            dst = root[dst[needs_merge]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(next_root := root[root], root):
                root = next_root
    return root
