"""Permutation importance: the drop in a model's ROC AUC when one feature is permuted.

Rows are arranged in a ring ordered by key hash, and permutation ``n`` (the ``shuffle`` column)
circularly shifts feature values by ``n`` positions. This gives a random permutation that no task
has to hold in memory. Permutation 0 is the unpermuted baseline. A variant is one combination of
model, feature and permutation.

Each model scores every row about a hundred times, so the ring is scored in blocks and the scores
are exchanged as sorted arrays, one per score range, rather than as rows. ROC AUC values are exact.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from darkhours.columns import COUNTY_DAY_KEY, FEATURES, LABEL
from darkhours.models.kinds import RiskModel
from darkhours.models.metrics import compute_ranking_metrics
from darkhours.models.portable import Swapper
from darkhours.models.scoring import labelled_scores
from darkhours.models.splits import SEED
from darkhours.operators.ordering import with_running_aggregates
from darkhours.session import materialize

NUM_PERMUTATIONS = 6

_BLOCK_ROWS = 16_000
# Approximate number of scores a task ranks at a time.
_RANGE_ROWS = 1_000_000
_VARIANT_KEY = ["model_uri", "feature", "shuffle"]
_VARIANT_SCHEMA = "model_uri string, feature string, shuffle int"


def _build_permutation_ring(test_df: DataFrame, seed: int) -> DataFrame:
    """Return each row's features, label and zero-based ring position (``place``)."""
    key_hash = xxhash64(lit(seed), *COUNTY_DAY_KEY).alias("draw")
    hashed_df = test_df.select(
        *COUNTY_DAY_KEY, *FEATURES, LABEL, key_hash, lit(1).alias("rows")
    )
    ring_df = with_running_aggregates(
        hashed_df, [], ["draw", *COUNTY_DAY_KEY], {"rows": F.sum}
    )
    position = coalesce("rows_before", lit(0)).alias("place")
    return materialize(ring_df.select(*FEATURES, LABEL, position))


def _assign_blocks(ring_df: DataFrame, size: int, shuffles: int) -> DataFrame:
    """Assign each row to its ``block`` and replicate it to other blocks that need its values."""
    target_positions = (
        pmod(col("place") - shift, lit(size)) for shift in range(shuffles + 1)
    )
    block_ids = array_distinct(
        array(*(floor(position / _BLOCK_ROWS) for position in target_positions))
    )
    return ring_df.withColumn("block", explode(block_ids))


def _make_block_scorer(
    spark: SparkSession, swappers: Mapping[str, Swapper], size: int, shuffles: int
) -> Callable[[pd.DataFrame], Iterator[tuple]]:
    """Return a function yielding (variant, labels, scores) for a block, excluding replicas."""
    scorers_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(dict(swappers)))

    def score_block(block_pdf: pd.DataFrame) -> Iterator[tuple]:
        indexed_pdf = block_pdf.set_index("place")
        primary_pdf = indexed_pdf[
            indexed_pdf.index // _BLOCK_ROWS == indexed_pdf["block"]
        ]
        labels = primary_pdf[LABEL].to_numpy()
        features_pdf = indexed_pdf[list(FEATURES)].astype(float)
        baseline_pdf, *shifted_pdfs = (
            features_pdf.loc[(primary_pdf.index + offset) % size]
            for offset in range(shuffles + 1)
        )
        for uri, scorer in cloudpickle.loads(scorers_broadcast.value).items():
            yield (uri, "", 0), labels, scorer.risks(baseline_pdf)
            for shift, shifted_pdf in enumerate(shifted_pdfs, start=1):
                for feature, scores in scorer.swapped_risks(
                    baseline_pdf, shifted_pdf
                ).items():
                    yield (uri, feature, shift), labels, scores

    return score_block


def _estimate_score_boundaries(
    blocks_df: DataFrame, score_block: Callable, size: int
) -> dict[tuple, np.ndarray]:
    """Estimate the score range boundaries for each variant. They only affect load balancing.

    The ring is randomly ordered, so its first block is a representative sample of the scores.
    """
    num_ranges = min(ceil(size / _RANGE_ROWS), _BLOCK_ROWS)
    if num_ranges == 1:
        return {}

    def compute_boundaries(block_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            (
                *variant,
                np.sort(scores)[
                    np.arange(1, num_ranges) * len(scores) // num_ranges
                ].tobytes(),
            )
            for variant, _, scores in score_block(block_pdf)
        )

    first_block = blocks_df.where(col("block") == 0).groupBy("block")
    boundary_rows = first_block.applyInPandas(
        compute_boundaries, f"{_VARIANT_SCHEMA}, starts binary"
    ).collect()
    return {
        tuple(variant): np.frombuffer(boundaries)
        for *variant, boundaries in boundary_rows
    }


def _compute_auc_by_block(
    ring_df: DataFrame, size: int, swappers: Mapping[str, Swapper], shuffles: int
) -> DataFrame:
    """Compute ``roc_auc`` per variant. Features that a model doesn't use produce no variant."""
    blocks_df = _assign_blocks(ring_df, size, shuffles)
    score_block = _make_block_scorer(ring_df.sparkSession, swappers, size, shuffles)
    boundaries = _estimate_score_boundaries(blocks_df, score_block, size)

    def pack_score_counts(block_pdf: pd.DataFrame) -> pd.DataFrame:
        records = []
        for variant, labels, scores in score_block(block_pdf):
            scores = np.where(np.isnan(scores), -np.inf, scores)
            for label in (0, 1):
                unique_scores, counts = np.unique(
                    scores[labels == label], return_counts=True
                )
                counts = counts.astype(np.int32)
                offsets = [
                    0,
                    *np.searchsorted(unique_scores, boundaries.get(variant, ())),
                    len(unique_scores),
                ]
                records += [
                    (
                        *variant,
                        range_id,
                        label,
                        unique_scores[start:end].tobytes(),
                        counts[start:end].tobytes(),
                    )
                    for range_id, (start, end) in enumerate(zip(offsets, offsets[1:]))
                    if start < end
                ]
        return pd.DataFrame(records)

    def count_concordant_pairs(key: tuple, packed_pdf: pd.DataFrame) -> pd.DataFrame:
        def unpack_sorted_scores(label: int) -> tuple[np.ndarray, np.ndarray]:
            label_pdf = packed_pdf[packed_pdf["label"] == label]
            scores = np.frombuffer(b"".join(label_pdf["levels"]))
            counts = np.frombuffer(b"".join(label_pdf["counts"]), np.int32).astype(
                float
            )
            order = np.argsort(scores)
            return scores[order], counts[order]

        (neg_scores, neg_counts), (pos_scores, pos_counts) = unpack_sorted_scores(
            0
        ), unpack_sorted_scores(1)
        cumulative_negatives = np.concatenate([[0], neg_counts.cumsum()])
        below, at_or_below = (
            cumulative_negatives[neg_scores.searchsorted(pos_scores, side)]
            for side in ("left", "right")
        )
        return pd.DataFrame(
            [
                (
                    *key,
                    pos_counts.sum(),
                    neg_counts.sum(),
                    (pos_counts * (below + at_or_below) / 2).sum(),
                )
            ]
        )

    packed_schema = (
        f"{_VARIANT_SCHEMA}, part int, label int, levels binary, counts binary"
    )
    pair_counts_schema = (
        f"{_VARIANT_SCHEMA}, part int, ones double, zeros double, pairs_won double"
    )
    lower_ranges_window = (
        Window.partitionBy(*_VARIANT_KEY)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = F.sum(col("pairs_won") + col("ones") * col("zeros_below"))
    return (
        blocks_df.repartition(ceil(size / _BLOCK_ROWS), "block")
        .groupBy("block")
        .applyInPandas(pack_score_counts, packed_schema)
        .groupBy(*_VARIANT_KEY, "part")
        .applyInPandas(count_concordant_pairs, pair_counts_schema)
        .withColumn(
            "zeros_below", coalesce(F.sum("zeros").over(lower_ranges_window), lit(0.0))
        )
        .groupBy(*_VARIANT_KEY)
        .agg(
            try_divide(concordant_pairs, F.sum("ones") * F.sum("zeros")).alias(
                "roc_auc"
            )
        )
    )


def _compute_auc_by_row(
    ring_df: DataFrame, size: int, models: Mapping[str, RiskModel], shuffles: int
) -> DataFrame:
    """Compute ``roc_auc`` per variant for models that can only score a Spark DataFrame."""
    features_to_permute = when(col("shuffle") > 0, lit(list(FEATURES))).otherwise(
        lit([""])
    )
    permuted_cols = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in FEATURES
    }
    variants_df = (
        ring_df.withColumn("shuffle", explode(lit(list(range(shuffles + 1)))))
        .withColumn("place", (col("place") + col("shuffle")) % size)
        .join(ring_df.select("place", struct(*FEATURES).alias("donor")), "place")
        .withColumn("feature", explode(features_to_permute))
        .withColumns(permuted_cols)
    )
    scores_df = labelled_scores(
        variants_df, models, "model_uri", ["feature", "shuffle"]
    )
    return compute_ranking_metrics(scores_df, _VARIANT_KEY).select(
        *_VARIANT_KEY, "roc_auc"
    )


def permutation_importance(
    test_df: DataFrame,
    models: Mapping[str, RiskModel],
    shuffles: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return baseline ``roc_auc`` and mean ``auc_drop`` over permutations, by model and feature."""
    ring_df = _build_permutation_ring(test_df, seed)
    size = max(ring_df.count(), 1)
    swap_scorers = {
        uri: scorer for uri, model in models.items() if (scorer := model.swapper())
    }
    fallback_models = {
        uri: model for uri, model in models.items() if uri not in swap_scorers
    }
    auc_dfs = (
        [_compute_auc_by_block(ring_df, size, swap_scorers, shuffles)]
        if swap_scorers
        else []
    )
    if fallback_models or not auc_dfs:
        auc_dfs.append(_compute_auc_by_row(ring_df, size, fallback_models, shuffles))
    auc_df = materialize(reduce(DataFrame.unionByName, auc_dfs))
    permuted_auc_df = auc_df.where(col("shuffle") > 0).withColumnRenamed(
        "roc_auc", "shuffled"
    )
    return (
        auc_df.where(col("shuffle") == 0)
        .select("model_uri", explode(lit(list(FEATURES))).alias("feature"), "roc_auc")
        .join(permuted_auc_df, ["model_uri", "feature"], "left")
        .groupBy("model_uri", "feature")
        .agg(
            F.max("roc_auc").alias("roc_auc"),
            avg(col("roc_auc") - coalesce("shuffled", "roc_auc")).alias("auc_drop"),
        )
    )
