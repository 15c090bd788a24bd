"""Train a class-balanced random forest on large datasets.

Spark ML stores a sample count and a node ID for every (row, tree) pair and processes each pair
individually. This module instead stores rows in blocks, using one byte per feature. At each tree
level, tasks build histograms of their blocks by node, bin and label. The histograms are then
shuffled by tree and merged to select the splits. Every tree is trained on a bootstrap sample of
the full dataset, following Spark ML's rules.

Counts are integers and sampling is determined by the seed and block ID, so the result does not
depend on the number of tasks or the order in which histograms are merged. This module is pickled
by value, so executors don't need the library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from math import ceil, e, factorial, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from darkhours.columns import LABEL
from darkhours.models.portable import NodeForest
from darkhours.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_NUM_BINS = 32
# Sample size per label. As in Spark ML, only the bin edges are estimated from this sample.
_EDGE_SAMPLE_ROWS = 10_000
# Sized so that a block's working arrays fit in one core's CPU cache.
_BLOCK_ROWS = 32_768
_MAX_ROWS_PER_TASK = 2_000_000
# Each task holds histograms for every possible node in a level: 100 MB for 150 trees at this depth.
_MAX_DEPTH = 10
# Splits are encoded as feature * _NUM_BINS + bin. Rows in higher bins go to the right child.
_NO_SPLIT = _NUM_BINS - 1
# The fastest np.take mode. Only use it for indices that are known to be in bounds.
_TAKE_MODE = "wrap"
_FEATURE_SUBSET_STRATEGIES = {"sqrt": lambda n: ceil(sqrt(n)), "all": lambda n: n}
_SUPPORTED_SETTINGS = {
    "numTrees",
    "maxDepth",
    "minInstancesPerNode",
    "featureSubsetStrategy",
    "bootstrap",
    "seed",
}


def supports_settings(settings: Mapping) -> bool:
    """Return whether ``grow_forest`` supports the given Spark ML random forest settings."""
    return (
        settings.keys() == _SUPPORTED_SETTINGS
        and settings["featureSubsetStrategy"] in _FEATURE_SUBSET_STRATEGIES
        and 1 <= settings["maxDepth"] <= _MAX_DEPTH
        and min(settings["numTrees"], settings["minInstancesPerNode"]) >= 1
    )


def grow_forest(
    df: DataFrame,
    features: Sequence[str],
    label_counts: Sequence[int],
    settings: Mapping,
) -> NodeForest:
    """Train a random forest on ``df``. ``label_counts`` holds the row counts for labels 0 and 1.

    Sampling depends on row position, so ``df`` must be materialized with fixed partitioning and
    row order.
    """
    feature_cols = [
        coalesce(col(name).cast("double"), lit(0.0)).alias(name) for name in features
    ]
    train_df = df.select(*feature_cols, LABEL)
    num_trees = settings["numTrees"]
    seed = settings["seed"] % 2**63
    weights = sum(label_counts) / 2 / np.array(label_counts)
    edges = _compute_bin_edges(train_df, label_counts, seed)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = parallelism * ceil(sum(label_counts) / parallelism / _MAX_ROWS_PER_TASK)
    pack_blocks = partial(_pack_binned_blocks, edges, df.rdd.getNumPartitions())
    blocks_df = materialize(
        train_df.mapInArrow(pack_blocks, "block int, cells binary").repartitionById(
            num_tasks, "block"
        )
    )

    rng = np.random.default_rng(seed)
    subset_size = _FEATURE_SUBSET_STRATEGIES[settings["featureSubsetStrategy"]](
        len(features)
    )
    levels = []
    active_mask = np.ones((num_trees, 1), bool)
    while len(levels) < settings["maxDepth"] and active_mask.any():
        feature_indices = np.tile(
            np.arange(len(features), dtype=np.int16), (*active_mask.shape, 1)
        )
        candidate_features = rng.permuted(feature_indices, axis=2)[
            ..., :subset_size
        ].copy()
        compute_histograms = partial(
            _compute_histograms,
            len(features),
            tuple(levels),
            candidate_features,
            seed if settings["bootstrap"] else None,
        )
        find_splits = partial(
            _find_best_splits,
            candidate_features,
            weights,
            settings["minInstancesPerNode"],
        )
        best_splits = (
            blocks_df.mapInArrow(compute_histograms, "tree int, counts binary")
            .repartitionById(min(parallelism, num_trees), "tree")
            .mapInArrow(
                find_splits, "tree int, splits array<bigint>, sizes array<bigint>"
            )
            .toArrow()
            .sort_by("tree")
        )
        splits, child_counts = (
            np.stack(best_splits[name].to_numpy()) for name in ("splits", "sizes")
        )
        levels.append(np.where(active_mask, splits, _NO_SPLIT))
        active_mask = np.tile(levels[-1] != _NO_SPLIT, 2)
    return NodeForest(
        _build_node_table(
            levels, child_counts.reshape(num_trees, -1, 2), weights, features, edges
        )
    )


def _compute_bin_edges(
    train_df: DataFrame, label_counts: Sequence[int], seed: int
) -> np.ndarray:
    """Return the upper edges of each feature's weighted quantile bins, padded with infinity."""
    fractions = {
        label: min(1.0, _EDGE_SAMPLE_ROWS / count)
        for label, count in enumerate(label_counts)
    }
    *columns, labels = map(
        np.asarray, train_df.sampleBy(LABEL, fractions, seed).toArrow().columns
    )
    weights = 0.5 / np.bincount(labels)[labels]
    edges = np.full((len(columns), _NUM_BINS), np.inf)
    steps = np.arange(1, _NUM_BINS)
    for feature_edges, column in zip(edges, columns):
        values, ranks = np.unique(column, return_inverse=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > _NUM_BINS:
            edge_indices = np.searchsorted(
                np.bincount(ranks, weights).cumsum(), steps / _NUM_BINS
            )
            # If one value spans several quantiles, reassign the extra bins to subsequent values.
            edge_indices = np.maximum.accumulate(edge_indices - steps) + steps
            midpoints = np.unique(midpoints.take(edge_indices, mode="clip"))
        feature_edges[: len(midpoints)] = midpoints
    return edges


def _to_record_batch(key_name: str, key_value: int, **fields) -> pa.RecordBatch:
    columns = {name: [value] for name, value in fields.items()}
    return pa.RecordBatch.from_pydict(
        {key_name: pa.array([key_value], pa.int32()), **columns}
    )


def _pack_binned_blocks(
    edges: np.ndarray, partitions: int, batches: Batches
) -> Batches:
    """Pack a partition into numbered blocks that store 2 * bin + label per feature and row."""
    encoded_batches = []
    for batch in batches:
        *columns, labels = map(np.asarray, batch.columns)
        if not (np.isfinite(columns).all() and np.isin(labels, (0, 1)).all()):
            raise ValueError("features must be finite, and labels 0 or 1")
        bins = np.array(list(map(np.searchsorted, edges, columns)))
        encoded_batches.append((2 * bins + labels).astype(np.uint8))
    if encoded_batches:
        cells = np.hstack(encoded_batches)
        partition_id = TaskContext.get().partitionId()
        blocks = np.array_split(cells, ceil(cells.shape[1] / _BLOCK_ROWS), axis=1)
        for index, block in enumerate(blocks):
            yield _to_record_batch(
                "block", index * partitions + partition_id, cells=block.tobytes()
            )


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table that maps a random 16-bit value to a Poisson(1) sample count."""
    cdf = np.cumsum([1 / e / factorial(k) for k in range(10)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _assign_rows_to_nodes(
    split_bitmaps: np.ndarray, levels: Sequence[np.ndarray], num_rows: int
) -> np.ndarray:
    """Return the node each row reaches after applying the splits in a tree's ``levels``.

    ``split_bitmaps`` has one bit per split and row, set if the row goes right. In a level with
    n nodes, the children of node i are i and n + i.
    """
    node_ids = np.zeros(num_rows, np.uint16)
    node_bitmaps = np.empty((2 ** len(levels), split_bitmaps.shape[1]), np.uint8)
    node_bitmaps[0] = 255
    for splits in levels:
        left = node_bitmaps[: len(splits)]
        right = node_bitmaps[len(splits) : 2 * len(splits)]
        split_bitmaps.take(splits, axis=0, out=right, mode=_TAKE_MODE)
        right &= left
        left ^= right
        goes_right = np.unpackbits(np.bitwise_or.reduce(right), count=num_rows)
        node_ids += np.multiply(goes_right, len(splits), dtype=np.uint16)
    return node_ids


def _compute_histograms(
    features: int,
    levels: Sequence[np.ndarray],
    tried: np.ndarray,
    seed: int | None,
    batches: Batches,
) -> Batches:
    """Count each tree's bootstrap samples by candidate feature, node, bin and label.

    ``tried`` holds the candidate features for each tree and node. If ``seed`` is None,
    bootstrapping is disabled and every row is counted once.
    """
    num_trees, num_nodes, subset_size = tried.shape
    histograms = np.zeros(
        (num_trees, subset_size, num_nodes * _NUM_BINS * 2), np.uint32
    )
    poisson_table = _build_poisson_table()
    bin_thresholds = np.arange(1, 2 * _NUM_BINS, 2, dtype=np.uint8)[:, None]
    for block_id, payload in (
        pair for batch in batches for pair in zip(*batch.columns)
    ):
        cells = np.frombuffer(payload.as_buffer(), np.uint8).reshape(features, -1)
        split_bitmaps = np.vstack(
            [np.packbits(column > bin_thresholds, axis=1) for column in cells]
        )
        num_rows = cells.shape[1]
        sample_counts = np.ones(num_rows, np.uint8)
        for tree_id in range(num_trees):
            if seed is not None:
                random_bits = np.random.PCG64(
                    [seed, tree_id + 1, block_id.as_py()]
                ).random_raw(ceil(num_rows / 4))
                sample_counts = poisson_table.take(
                    random_bits.view(np.uint16)[:num_rows], mode=_TAKE_MODE
                )
            sample_indices = np.flatnonzero(sample_counts > 0)
            sample_weights = sample_counts.take(sample_indices, mode=_TAKE_MODE).astype(
                np.uint32
            )
            node_ids = _assign_rows_to_nodes(
                split_bitmaps, [level[tree_id] for level in levels], num_rows
            )
            sample_node_ids = node_ids.take(sample_indices, mode=_TAKE_MODE).astype(
                np.intp
            )
            node_offsets = sample_node_ids * (2 * _NUM_BINS)
            for histogram, feature_offsets in zip(
                histograms[tree_id], tried[tree_id].T.astype(np.intp) * num_rows
            ):
                flat_indices = feature_offsets.take(sample_node_ids, mode=_TAKE_MODE)
                flat_indices += sample_indices
                np.add(
                    node_offsets,
                    cells.take(flat_indices, mode=_TAKE_MODE),
                    out=flat_indices,
                )
                np.add.at(histogram, flat_indices, sample_weights)
    for tree_id in range(num_trees):
        yield _to_record_batch("tree", tree_id, counts=histograms[tree_id].tobytes())


def _find_best_splits(
    tried: np.ndarray, weights: np.ndarray, min_rows: int, batches: Batches
) -> Batches:
    """For each tree, yield every node's best split by Gini gain and its children's label counts."""
    _, num_nodes, subset_size = tried.shape
    histograms, node_ids = {}, np.arange(num_nodes)
    for tree_id, payload in (pair for batch in batches for pair in zip(*batch.columns)):
        counts = np.frombuffer(payload.as_buffer(), np.uint32).astype(np.int64)
        histograms[tree_id.as_py()] = histograms.get(tree_id.as_py(), 0) + counts
    for tree_id, counts in histograms.items():
        left = counts.reshape(subset_size, num_nodes, _NUM_BINS, 2).cumsum(axis=2)
        left = left.swapaxes(0, 1).reshape(num_nodes, -1, 2)
        right = left[:, -1:] - left
        # For binary labels, a node's gains are proportional to determinant**2 divided by the
        # product of the child weights.
        determinant = (
            1.0 * left[..., 0] * right[..., 1] - 1.0 * left[..., 1] * right[..., 0]
        )
        gains = np.divide(
            determinant**2,
            (left * weights).sum(axis=2) * (right * weights).sum(axis=2),
            out=np.zeros_like(determinant),
            where=np.minimum(left.sum(axis=2), right.sum(axis=2)) >= min_rows,
        )
        best = gains.argmax(axis=1)
        splits = (
            tried[tree_id, node_ids, best // _NUM_BINS].astype(np.int64) * _NUM_BINS
            + best % _NUM_BINS
        )
        yield _to_record_batch(
            "tree",
            tree_id,
            splits=np.where(gains[node_ids, best] > 0, splits, _NO_SPLIT),
            sizes=np.vstack([left[node_ids, best], right[node_ids, best]]).ravel(),
        )


def _build_node_table(
    levels: Sequence[np.ndarray],
    label_counts: np.ndarray,
    weights: np.ndarray,
    features: Sequence[str],
    edges: np.ndarray,
) -> pd.DataFrame:
    """Build one row per node, bottom-up from the ``label_counts`` of the last level's children.

    As in Spark ML, sibling leaves that predict the same label are pruned into a single leaf.
    """

    def compute_probabilities(counts: np.ndarray) -> np.ndarray:
        neg_weight, pos_weight = np.moveaxis(counts * weights, 2, 0)
        return np.divide(
            pos_weight,
            neg_weight + pos_weight,
            out=np.full_like(pos_weight, 0.5),
            where=counts.any(axis=2),
        )

    def build_level_table(
        splits: np.ndarray, counts: np.ndarray, node_mask: np.ndarray
    ) -> pd.DataFrame:
        (tree_ids, node_ids), splits, num_nodes = (
            np.nonzero(node_mask),
            splits[node_mask],
            node_mask.shape[1],
        )
        return pd.DataFrame(
            {
                "tree_no": tree_ids,
                "node_no": num_nodes - 1 + node_ids,
                "feature": np.array(features, object)[splits // _NUM_BINS],
                "cut": edges.take(splits),
                "left_no": np.where(
                    splits == _NO_SPLIT, -1, 2 * num_nodes - 1 + node_ids
                ),
                "right_no": np.where(
                    splits == _NO_SPLIT, -1, 3 * num_nodes - 1 + node_ids
                ),
                "probability": compute_probabilities(counts)[node_mask],
            }
        )

    tables = []
    child_splits = np.full(label_counts.shape[:2], _NO_SPLIT)
    for splits in reversed(levels):
        has_split_child = np.logical_or(*np.hsplit(child_splits != _NO_SPLIT, 2))
        predictions_differ = np.not_equal(
            *np.hsplit(compute_probabilities(label_counts) > 0.5, 2)
        )
        keep_split = (splits != _NO_SPLIT) & (has_split_child | predictions_differ)
        tables.append(
            build_level_table(child_splits, label_counts, np.tile(keep_split, 2))
        )
        child_splits = np.where(keep_split, splits, _NO_SPLIT)
        label_counts = np.add(*np.hsplit(label_counts, 2))
    tables.append(
        build_level_table(child_splits, label_counts, np.ones(child_splits.shape, bool))
    )
    return pd.concat(tables).sort_values(["tree_no", "node_no"], ignore_index=True)
