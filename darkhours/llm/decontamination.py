"""Benchmark decontamination: find benchmark text in training data, allowing word substitutions.

An overlap is a window of ``WINDOW_WORDS`` words that matches a window of a benchmark item with at
most ``MAX_SUBSTITUTIONS`` substitutions. Both sides are hashed with spaced seeds (masks that skip
some words). For any placement of the substitutions, at least one mask avoids them all, so joining
on the hashes misses no overlap. Each hit carries its context words, which are used to verify it.
An item shorter than a window is compared in full, with up to ``MAX_SHORT_SUBSTITUTIONS``
substitutions, using a lower-weight mask that is only applied if the benchmark has such items.

A size-bounded Bloom filter of the benchmark hashes drops non-matching training hashes before the
shuffle. It has no false negatives.
"""

import operator
import warnings
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    isnotnull,
    length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from darkhours.llm.arrays import GOLDEN_GAMMA, mix64
from darkhours.llm.columns import ROW_KEY, doc_id, row_key, text_bytes
from darkhours.llm.decisions import without_rows
from darkhours.llm.runtime import prepare_workers, checkpoint_and_release
from darkhours.llm.text import Words, decode_utf8, iter_chunk_slices

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
SEED_MASKS = ("#######", "###-#-###", "###-#----###")
MIN_ITEM_WORDS = len(SEED_MASKS[0])
MAX_SHORT_SUBSTITUTIONS = 1
SHORT_SEED_MASK = "##-##"
MAX_FILTER_BITS = 1 << 28

# Word offsets that a window containing a seed can cover, relative to the seed's first word.
_CONTEXT_OFFSETS = np.arange(MIN_ITEM_WORDS - WINDOW_WORDS, WINDOW_WORDS)
_ALL_SEED_MASKS = (*SEED_MASKS, SHORT_SEED_MASK)
_PROBE_SHIFTS = (0, 12, 24, 36)
_SEED_SCHEMA = "seed bigint, at bigint, n_words bigint, context array<bigint>"


def _hash_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the words selected by ``mask`` at every position where the mask fits."""
    count = max(len(word_hashes) - len(mask) + 1, 0)
    hashes = np.full(count, _ALL_SEED_MASKS.index(mask) + 1, np.uint64)
    for offset in (offset for offset, char in enumerate(mask) if char == "#"):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    positions = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit = (seeds[positions] >> shift) & np.uint64(64 * len(bloom) - 1)
        positions = positions[(bloom[(bit >> 6).view(np.int64)] >> (bit & 63)) & 1 == 1]
    return positions


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    masks: Sequence[str],
    bloom: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed of each ``text``, with the other columns and a zero-padded ``context``.

    Without a ``bloom`` filter, the texts are treated as benchmark items. ``SHORT_SEED_MASK`` then
    applies only to short items, and only within their first ``MIN_ITEM_WORDS`` words.
    """
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        words = Words(decode_utf8(chunk["text"]))
        for mask in masks:
            seeds = _hash_seeds(words.hashes, mask)
            positions = (
                _probe_bloom_filter(seeds, bloom.value)
                if bloom
                else np.arange(len(seeds))
            )
            row_idx = np.searchsorted(words.bounds, positions, "right") - 1
            is_valid = positions + len(mask) <= words.bounds[row_idx + 1]
            if mask == SHORT_SEED_MASK and not bloom:
                word_counts = np.diff(words.bounds)[row_idx]
                is_valid &= (word_counts >= MIN_ITEM_WORDS) & (
                    word_counts < WINDOW_WORDS
                )
                is_valid &= (
                    positions + len(mask) <= words.bounds[row_idx] + MIN_ITEM_WORDS
                )
            positions = positions[is_valid]
            row_idx = row_idx[is_valid]
            if not len(positions):
                continue
            start = words.bounds[row_idx]
            end = words.bounds[row_idx + 1]
            context_idx = positions[:, None] + _CONTEXT_OFFSETS
            in_bounds = (context_idx >= start[:, None]) & (context_idx < end[:, None])
            context = (words.hashes.take(context_idx, mode="clip") * in_bounds).view(
                np.int64
            )
            offsets = np.arange(0, context.size + 1, len(_CONTEXT_OFFSETS))
            source_rows = chunk.drop_columns("text").take(row_idx)
            yield pa.record_batch(
                dict(zip(source_rows.column_names, source_rows.columns))
                | {"seed": seeds[positions].view(np.int64), "at": positions - start}
                | {"n_words": end - start}
                | {"context": pa.ListArray.from_arrays(offsets, context.ravel())}
            )


def _count_item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        n_words = np.diff(Words(decode_utf8(chunk["text"])).bounds)
        yield pa.record_batch({"item_id": chunk["item_id"], "n_words": n_words})


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(col("item_id").cast("bigint"), text_bytes().alias("text"))


def find_unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items with fewer than ``MIN_ITEM_WORDS`` words.

    Documents are not checked against these items. They include null items, and may include long
    items in scripts without spaces, where all letters between punctuation marks count as one word.
    """
    prepare_workers(benchmark.sparkSession)
    counts = _select_benchmark_items(benchmark).mapInArrow(
        _count_item_words, "item_id bigint, n_words bigint"
    )
    return counts.filter(col("n_words") < MIN_ITEM_WORDS)


def _warn_if_unsearchable(benchmark: DataFrame) -> None:
    if count := find_unsearchable_items(benchmark).count():
        warnings.warn(
            f"{count} benchmark item(s) of fewer than {MIN_ITEM_WORDS} words are not searched for; "
            "unsearchable_items lists them",
            stacklevel=4,
        )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter with about 64 bits per seed, capped at ``MAX_FILTER_BITS``.

    Reaching the cap only increases the false positive rate.
    """
    n_bits = min(64 << seeds.count().bit_length(), MAX_FILTER_BITS)
    probes = (
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    cells = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom.view(np.uint64)


def _to_bitmask(flags: list[Column]) -> Column:
    return reduce(
        operator.add, (when(flag, 1 << i).otherwise(0) for i, flag in enumerate(flags))
    )


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Keep hits that belong to an overlap and add ``matched``, a bitmask of its matching words."""
    pairs = [
        (col("context")[i], col("item_context")[i])
        for i in range(len(_CONTEXT_OFFSETS))
    ]
    compared = hits.withColumns(
        {
            "aligned": _to_bitmask(
                [(word != 0) & (item_word != 0) for word, item_word in pairs]
            ),
            "equal": _to_bitmask(
                [(word != 0) & (word == item_word) for word, item_word in pairs]
            ),
        }
    )
    item_length = col("item_words")
    is_short_match = (
        (item_length < WINDOW_WORDS)
        & (bit_count("aligned") == item_length)
        & (bit_count("equal") >= item_length - MAX_SHORT_SUBSTITUTIONS)
    )
    matched = when(is_short_match, col("equal")).otherwise(0)
    for offset in range(len(_CONTEXT_OFFSETS) - WINDOW_WORDS + 1):
        window_mask = ((1 << WINDOW_WORDS) - 1) << offset
        equal_mask = col("equal").bitwiseAND(window_mask)
        is_aligned = col("aligned").bitwiseAND(window_mask) == window_mask
        meets_threshold = bit_count(equal_mask) >= WINDOW_WORDS - MAX_SUBSTITUTIONS
        matched = matched.bitwiseOR(
            when(is_aligned & meets_threshold, equal_mask).otherwise(0)
        )
    # Use a generator: a filter would be pushed into the join with all its input expressions inlined.
    return compared.withColumn("matched", explode(array_remove(array(matched), 0)))


def _compute_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    prepare_workers(spark)
    _warn_if_unsearchable(benchmark)
    # Deduplicate by seed and context so that phrases shared by many items don't fan out the join.
    item_seeds = checkpoint_and_release(
        _select_benchmark_items(benchmark)
        .mapInArrow(
            partial(_extract_seeds, masks=_ALL_SEED_MASKS),
            f"item_id bigint, {_SEED_SCHEMA}",
        )
        .groupBy("seed", "context")
        .agg(F.min(struct("item_id", "at", "n_words")).alias("item"))
        .select("seed", "context", "item.*")
        .toDF("seed", "item_context", "item_id", "item_at", "item_words")
    )
    bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    masks = (
        SEED_MASKS
        if item_seeds.filter(col("item_words") < WINDOW_WORDS).isEmpty()
        else _ALL_SEED_MASKS
    )
    doc_seeds = documents.select(
        doc_id(), *row_key(), text_bytes().alias("text")
    ).mapInArrow(
        partial(_extract_seeds, masks=masks, bloom=bloom),
        f"doc_id bigint, doc_no bigint, row_hash bigint, {_SEED_SCHEMA}",
    )
    context_start = col("at") + int(_CONTEXT_OFFSETS[0])
    matched = col("matched")
    diagonal = (col("at") - col("item_at")).alias("diagonal")
    return (
        _verify_hits(doc_seeds.join(item_seeds, "seed"))
        .groupBy(*ROW_KEY, "doc_id", "item_id", diagonal)
        .agg(
            F.min(context_start + bit_count(matched.bitwiseAND(-matched) - 1)).alias(
                "start"
            ),
            F.max(context_start + length(F.bin(matched))).alias("end"),
        )
    )


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``end`` and ``item_start`` for each alignment.

    ``benchmark`` has columns ``item_id`` and ``text``. Offsets are in words, which are
    case-insensitive runs of letters and digits. An item shorter than a window must appear in full,
    with at most one substitution. Null items and items with fewer than ``MIN_ITEM_WORDS`` words
    never match: a warning reports their count, and ``find_unsearchable_items`` lists them. Text
    shared by several items is attributed to the lowest ``item_id``. Rows with the same id and text
    are reported once.
    """
    item_start = (col("start") - col("diagonal")).alias("item_start")
    return _compute_overlaps(documents, benchmark).select(
        "doc_id", "item_id", "start", "end", item_start
    )


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and ``longest_overlap`` for every row.

    See ``find_overlaps``. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Rows with null or duplicate ids are each evaluated on their own text.
    """
    overlap_stats = (
        _compute_overlaps(documents, benchmark)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("n_overlaps"),
            F.max(col("end") - col("start")).alias("longest_overlap"),
        )
    )
    metric_columns = ["n_overlaps", "longest_overlap"]
    return (
        documents.select(doc_id(), *row_key())
        .join(overlap_stats, ROW_KEY, "left")
        .select(
            "doc_id", isnotnull("n_overlaps").alias("contaminated"), *metric_columns
        )
        .fillna(0, metric_columns)
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    return without_rows(documents, _compute_overlaps(documents, benchmark))
