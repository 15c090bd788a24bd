"""Exact substring deduplication with a distributed suffix array.

Sampled splitters range-partition the suffixes by prefix into evenly sized buckets. Each bucket is
sorted with multikey quicksort, which makes duplicates adjacent. To handle skew, a splitter may fall
between suffixes with the same prefix, so a passage found in a third of all documents is spread over
many buckets instead of overflowing one. Each bucket's distinct windows for such a prefix are then
compared across bucket boundaries in a second, much smaller sort.

The first sort processes only about one suffix in 85 but still compares every window byte by byte;
see ``darkhours.llm.suffixes``. String equality is never decided by a hash.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from darkhours.llm.arrays import iter_run_slices
from darkhours.llm.columns import (
    ROW_KEY,
    doc_id,
    with_row_key,
    let,
    row_key,
    text_bytes,
)
from darkhours.llm.runtime import prepare_workers, checkpoint_and_release
from darkhours.llm.suffixes import (
    TOKEN_BYTES,
    SuffixLayout,
    extract_anchored_suffixes,
    compare_bucket,
)
from darkhours.llm.text import CHUNK_BYTES, iter_chunk_slices
from darkhours.operators.ordering import value_rank_ranges

MIN_BYTES = 200
SUFFIXES_PER_BUCKET = 100_000
MAX_SPLITTER_BYTES = 64 << 20

_LEAD_BYTES = 32
_MAX_WINDOW = 2048
_FRAGMENT_WINDOWS = 1 << 18
_SAMPLES_PER_BUCKET = 64
_BUFFERED_SUFFIXES = 100_000
_BATCH_SUFFIXES = 4096
_MATCH_SCHEMA = (
    "doc_no bigint, row_hash bigint, start bigint, end bigint, content binary"
)


def _split_into_fragments(documents: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into overlapping fragments of bounded size, with each window in exactly one."""
    last_start = length("content").cast("bigint") - window_bytes
    starts = sequence(lit(0).cast("bigint"), last_start, lit(_FRAGMENT_WINDOWS))

    def build_fragment(start: Column) -> Column:
        content = substring("content", start + 1, _FRAGMENT_WINDOWS + window_bytes - 1)
        return struct(start.alias("start"), content.alias("content"))

    texts = documents.select(*row_key(), text_bytes().alias("content"))
    return texts.select(
        *ROW_KEY, inline(when(last_start >= 0, transform(starts, build_fragment)))
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            batch["content"], min(CHUNK_BYTES, layout.choices << 15)
        ):
            yield extract_anchored_suffixes(batch[chunk], layout)


def _sample_sort_keys(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, one_in: int
) -> Iterator[pa.RecordBatch]:
    for suffixes in _iter_suffixes(batches, layout):
        keys = layout.sort_keys(
            suffixes[layout.draws(suffixes) % np.uint64(one_in) == 0]
        )
        yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})


def _compute_splitters(
    fragments: DataFrame, layout: SuffixLayout, bucket_size: int
) -> np.ndarray:
    """Select evenly spaced keys from a sample sorted in Spark, up to ``MAX_SPLITTER_BYTES`` in total."""
    one_in = max(bucket_size // _SAMPLES_PER_BUCKET, 1)
    key_bytes = layout.lead + 8
    sample_keys = partial(_sample_sort_keys, layout=layout, one_in=one_in)
    sample = checkpoint_and_release(fragments.mapInArrow(sample_keys, "key binary"))
    sample_size = sample.count()
    step = max(bucket_size // one_in, sample_size * key_bytes // MAX_SPLITTER_BYTES + 1)
    if sample_size < step:
        return np.zeros(0, f"S{key_bytes}")
    is_splitter = floor(col("last_position") / step) * step >= col("first_position")
    keys = (
        value_rank_ranges(sample, [], "key")
        .filter(is_splitter)
        .select("key")
        .toArrow()["key"]
    )
    return np.sort(np.array(keys.to_pylist(), f"S{key_bytes}"))


def _build_bucket_packets(
    buffer: bytearray, layout: SuffixLayout, splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed packet per bucket, in small batches because Arrow retains batch memory."""
    suffixes = np.frombuffer(buffer, layout.dtype)
    buckets = np.searchsorted(splitters, layout.sort_keys(suffixes))
    order = np.argsort(buckets, kind="stable")
    compress = zstandard.ZstdCompressor(1).compress
    for _, batch_runs in groupby(
        iter_run_slices(buckets[order]), lambda run: run.start // _BATCH_SUFFIXES
    ):
        indices_by_bucket = [order[run] for run in batch_runs]
        yield pa.record_batch(
            {
                "bucket": pa.array(
                    [buckets[indices[0]] for indices in indices_by_bucket], pa.int32()
                ),
                "packet": [
                    compress(suffixes.take(indices).tobytes())
                    for indices in indices_by_bucket
                ],
            }
        )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Buffer suffixes and group them by bucket into compressed packets for the shuffle."""
    buffer = bytearray()
    for suffixes in _iter_suffixes(batches, layout):
        buffer += suffixes.tobytes()
        if len(buffer) >= _BUFFERED_SUFFIXES * layout.dtype.itemsize:
            yield from _build_bucket_packets(buffer, layout, splitters.value)
            buffer = bytearray()
    if buffer:
        yield from _build_bucket_packets(buffer, layout, splitters.value)


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    buffer = bytearray()
    bucket = None
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        bucket = batch["bucket"][0].as_py()
        for packet in batch["packet"].to_pylist():
            buffer += decompress(packet)
    if bucket is not None:
        adjacent_splitters = splitters.value[max(bucket - 1, 0) : bucket + 1].tolist()
        boundaries = (
            [key[: layout.lead] for key in adjacent_splitters]
            if layout.choices > 1
            else []
        )
        yield from compare_bucket(
            np.frombuffer(buffer, layout.dtype), boundaries, layout
        )


def _sort_and_compare_suffixes(
    fragments: DataFrame, layout: SuffixLayout, bucket_size: int
) -> DataFrame:
    splitters = _compute_splitters(fragments, layout, bucket_size)
    broadcast_splitters = fragments.sparkSession.sparkContext.broadcast(splitters)
    kwargs = {"layout": layout, "splitters": broadcast_splitters}
    return checkpoint_and_release(
        fragments.mapInArrow(
            partial(_partition_suffixes, **kwargs), "bucket int, packet binary"
        )
        .repartitionById(len(splitters) + 1, "bucket")
        .mapInArrow(partial(_sort_bucket, **kwargs), _MATCH_SCHEMA)
    )


def _find_repeated_spans(
    documents: DataFrame, min_bytes: int, bucket_size: int
) -> DataFrame:
    """Return the sorted, maximal ``spans`` of repeated bytes for each ``ROW_KEY`` that has any."""
    if not TOKEN_BYTES <= min_bytes <= _MAX_WINDOW:
        raise ValueError(
            f"min_bytes must be from {TOKEN_BYTES} to {_MAX_WINDOW}, not {min_bytes}"
        )
    prepare_workers(documents.sparkSession)
    sparse_layout = SuffixLayout(
        min_bytes, min(_LEAD_BYTES, max(min_bytes // 2, TOKEN_BYTES))
    )
    matches = _sort_and_compare_suffixes(
        _split_into_fragments(documents, min_bytes), sparse_layout, bucket_size
    )
    spans = matches.filter("content IS NULL")
    unresolved = matches.filter("content IS NOT NULL")
    if not unresolved.isEmpty():
        dense_layout = SuffixLayout(min_bytes, min_bytes)
        cross_bucket_spans = _sort_and_compare_suffixes(
            unresolved.hint("rebalance"), dense_layout, bucket_size
        )
        spans = spans.unionByName(cross_bucket_spans)

    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", (col("start") > prev_max_end).cast("int"))
        .withColumn("run", coalesce(F.sum("after_gap").over(span_window), lit(0)))
        .groupBy(*ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the sorted byte ``spans`` from ``content``, returning a string not validated as UTF-8."""

    def concat_gaps(content: Column, spans: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(content).cast("bigint")),
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "")

    inputs = struct(content.alias("content"), spans.alias("spans"))
    return let(inputs, lambda bound: concat_gaps(bound["content"], bound["spans"]))


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_size: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for every row.

    ``spans`` are the maximal UTF-8 byte ranges (``start``, ``end``) covered by substrings of length
    ``min_bytes`` that also occur at another position, in the same row or a different one. Every
    occurrence is included. ``kept`` holds the remaining bytes and may contain partial characters.

    Null, empty and short texts have no spans. Rows with null or duplicate ids are treated as
    separate documents, so a long duplicated row has all of its text removed, like any other copy.
    """
    spans = _find_repeated_spans(documents, min_bytes, bucket_size)
    return (
        documents.select(doc_id(), *row_key(), text_bytes().alias("content"))
        .join(spans, ROW_KEY, "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            length("content").cast("bigint").alias("n_bytes"),
            "spans",
            _remove_spans(col("content"), col("spans")).cast("binary").alias("kept"),
        )
    )


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Shrink ``spans`` so that they don't split a UTF-8 character."""

    def find_boundary(offset: Column, step: int) -> Column:
        positions = [offset + step * distance for distance in range(4)]
        is_continuation = (
            substring(content, p + 1, 1).between(b"\x80", b"\xbf") for p in positions
        )
        return coalesce(
            *(when(~mid_char, p) for mid_char, p in zip(is_continuation, positions)),
            offset,
        )

    return transform(
        spans,
        lambda span: struct(
            find_boundary(span["start"], 1).alias("start"),
            find_boundary(span["end"], -1).alias("end"),
        ),
    )


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, leaving other columns unchanged.

    Characters only partly covered by a span are kept. Rows whose entire text is removed are
    dropped, while rows whose text was already null or empty pass through unchanged.
    """
    spans = _find_repeated_spans(documents, min_bytes, SUFFIXES_PER_BUCKET)
    deduplicated_text = let(
        col("row.text").cast("binary"),
        lambda content: _remove_spans(
            content, _align_to_char_boundaries(content, col("spans"))
        ),
    )
    first_span = get("spans", 0)
    is_fully_repeated = first_span["end"] - first_span["start"] == octet_length(
        "row.text"
    )
    text = when(isnull("spans"), col("row.text")).otherwise(deduplicated_text)
    return (
        with_row_key(documents)
        .join(spans, ROW_KEY, "left")
        .filter(isnull("spans") | ~is_fully_repeated)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
