"""Stupid-backoff language-model scoring, implemented as a join of n-grams with their counts.

See Brants et al., "Large Language Models in Machine Translation", 2007. For each order, n-grams are
exploded, counted per chunk of documents (the ``slab`` column), and hash-partitioned. Each shard
aggregates its part of the corpus into a count table and joins it to the n-grams being scored. The
counts are shuffled back to their chunks, converted to scores and summed per document.

One Spark row per n-gram would be ten times the size of the text, so the n-grams for each chunk and
shard pair are shuffled as a packet: a single row of compressed columns. Even the most frequent
n-gram appears only once per chunk, and no table is pruned, sampled or broadcast.

A multi-terabyte corpus has more shards than a chunk has n-grams, which would degrade to one n-gram
per row again. Fan-out is therefore capped at ``MAX_FANOUT`` per hop: a relay pre-aggregates a wide
hash range from several chunks, repartitions it into narrower ranges, and routes the counts back.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from darkhours.llm.arrays import (
    chain,
    lookup_sorted,
    group_indices,
    pack_numbers,
    concat_ranges,
    iter_run_slices,
    unpack_numbers,
)
from darkhours.llm.columns import doc_id, text_bytes
from darkhours.llm.runtime import prepare_workers, checkpoint_and_release
from darkhours.llm.text import Words, decode_utf8, iter_chunk_slices

ORDER = 3
BACKOFF = 0.4
GRAMS_PER_SHARD = 2_000_000
MAX_FANOUT = 4096

_CHUNK_BYTES = 4 << 20
_RELAY_KEY = ["relay", "shard"]
_ENCODED_SCHEMA = "doc_ids array<bigint>, n_words bigint, lengths binary, vocabulary binary, words binary"
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {"slab": pa.int64(), "shard": pa.int64(), "counts": pa.binary()}
)
_PACKET_SCHEMA = _LOOKUP_RESULT_SCHEMA.append(pa.field("gaps", pa.binary()))
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_unknown": pa.int64(),
        "n_backoffs": pa.int64(),
        "log10_score": pa.float64(),
    }
)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            texts = batch["text"][chunk_slice]
            parts = (
                Words(decode_utf8(texts[part])) for part in iter_chunk_slices(texts)
            )
            hashes, lengths = zip(
                *((words.hashes, np.diff(words.bounds)) for words in parts)
            )
            vocabulary, word_ids = np.unique(
                np.concatenate(hashes), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(texts)], batch["doc_id"][chunk_slice]
                    ),
                    "n_words": [len(word_ids)],
                    "lengths": [pack_numbers(np.concatenate(lengths))],
                    "vocabulary": [pack_numbers(vocabulary)],
                    "words": [pack_numbers(word_ids)],
                }
            )


def _encode_documents(documents: DataFrame) -> DataFrame:
    """Encode documents as chunks of hashed words, checkpointed to keep chunk assignment stable."""
    texts = documents.select(doc_id(), text_bytes().alias("text"))
    chunk_id = monotonically_increasing_id()
    return checkpoint_and_release(
        texts.mapInArrow(_encode, _ENCODED_SCHEMA).withColumn("slab", chunk_id)
    )


def _count_words(encoded_df: DataFrame) -> int:
    return encoded_df.agg(F.sum("n_words")).first()[0] or 0


class _EncodedChunk:
    """A chunk's word hashes, each with its ``document`` index and position in it (``place``)."""

    def __init__(self, row: dict):
        self.lengths = unpack_numbers(row["lengths"])
        self.document, self.place = group_indices(self.lengths), concat_ranges(
            0, self.lengths
        )
        self._words = unpack_numbers(row["vocabulary"], np.uint64)[
            unpack_numbers(row["words"])
        ]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word index and hash of each n-gram of this order within a document."""
        ends = np.flatnonzero(self.place >= order - 1)
        return ends, reduce(
            chain, (self._words[ends - offset] for offset in reversed(range(order)))
        )


def _build_shard_packets(
    chunk_id: int, ngrams: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Build one packet of delta-encoded hashes and counts per shard from sorted, unique ``ngrams``."""
    shards = ((ngrams >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    packets = [
        {
            "slab": chunk_id,
            "shard": shards[run.start],
            "counts": pack_numbers(counts[run]),
            "gaps": pack_numbers(np.diff(ngrams[run], prepend=np.uint64(0))),
        }
        for run in iter_run_slices(shards)
    ]
    return pa.Table.from_pylist(packets, _PACKET_SCHEMA)


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        ngrams, counts = np.unique(
            _EncodedChunk(row).grams(order)[1], return_counts=True
        )
        yield from _build_shard_packets(
            row["slab"], ngrams, counts, n_shards
        ).to_batches()


def _unpack_ngrams(packets: pa.Table) -> Iterator[np.ndarray]:
    return (
        np.cumsum(unpack_numbers(deltas.as_py(), np.uint64))
        for deltas in packets["gaps"]
    )


def _unpack_counts(packets: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, int), *map(unpack_numbers, packets["counts"].to_pylist())]
    )


def _build_count_table(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams in ``packets`` and their total counts."""
    ngrams = np.concatenate([np.zeros(0, np.uint64), *_unpack_ngrams(packets)])
    ngrams, ngram_ids = np.unique(ngrams, return_inverse=True)
    counts = np.zeros(len(ngrams), np.int64)
    np.add.at(counts, ngram_ids, _unpack_counts(packets))
    return ngrams, counts


def _lookup_counts(
    queries: pa.Table, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Look up the counts of each query packet's n-grams, in order. Unseen n-grams get 0."""
    results = []
    for query_ngrams in _unpack_ngrams(queries):
        query_idx, table_idx = lookup_sorted(ngrams, query_ngrams)
        query_counts = np.zeros(len(query_ngrams), np.int64)
        query_counts[query_idx] = counts[table_idx]
        results.append(pack_numbers(query_counts))
    return pa.table(
        [queries["slab"], queries["shard"], results], schema=_LOOKUP_RESULT_SCHEMA
    )


def shards_per_hop(n_shards: int, max_fanout: int = MAX_FANOUT) -> list[int]:
    """Return the shard count after each hop, using the fewest hops that reach ``n_shards``."""
    n_hops = 1
    while max_fanout**n_hops < n_shards:
        n_hops += 1
    fanout = min(math.ceil(n_shards ** (1 / n_hops)), max_fanout)
    return [fanout**hop for hop in range(1, n_hops + 1)]


def _lookup_corpus_counts(
    corpus_df: DataFrame, query_df: DataFrame, shard_counts: Sequence[int]
) -> DataFrame:
    """Look up corpus counts for the query packets. Both inputs must be sharded for the first hop."""
    result_schema, packet_schema = map(
        from_arrow_schema, (_LOOKUP_RESULT_SCHEMA, _PACKET_SCHEMA)
    )

    def join_counts(corpus: pa.Table, packets: pa.Table) -> pa.Table:
        return _lookup_counts(packets, *_build_count_table(corpus))

    def reshard(key: tuple, packets: pa.Table) -> pa.Table:
        return _build_shard_packets(
            key[0].as_py(), *_build_count_table(packets), shard_counts[1]
        )

    def route_results(packets: pa.Table, results: pa.Table) -> pa.Table:
        return _lookup_counts(
            packets,
            _build_count_table(packets)[0],
            _unpack_counts(results.sort_by("shard")),
        )

    def group_by(df: DataFrame, *keys: str) -> GroupedData:
        # Re-alias the columns: two uses of one plan share its shuffle but need distinct attributes.
        return df.toDF(*df.columns).groupBy(*keys)

    if len(shard_counts) == 1:
        cogrouped = group_by(corpus_df, "shard").cogroup(group_by(query_df, "shard"))
        return cogrouped.applyInArrow(join_counts, result_schema)

    # A relay receives as many n-grams as a shard, and acts as the source chunk for the next hop.
    relay_id = pmod(xxhash64("slab"), lit(shard_counts[-1] // shard_counts[0]))
    corpus_df, query_df = (
        df.withColumn("relay", relay_id) for df in (corpus_df, query_df)
    )
    resharded_dfs = (
        group_by(df, *_RELAY_KEY).applyInArrow(reshard, packet_schema)
        for df in (corpus_df, query_df)
    )
    results_df = _lookup_corpus_counts(*resharded_dfs, shard_counts[1:]).withColumn(
        "wide_shard", expr(f"shard DIV {shard_counts[1] // shard_counts[0]}")
    )
    cogrouped = group_by(query_df, *_RELAY_KEY).cogroup(
        group_by(results_df, "slab", "wide_shard")
    )
    return cogrouped.applyInArrow(route_results, result_schema)


def _score_chunk(
    encoded: pa.Table,
    lookups: pa.Table,
    order: int,
    backoff: float,
    total_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score one chunk's documents, iterating from unigrams up to the highest order."""
    (row,) = encoded.to_pylist()
    chunk = _EncodedChunk(row)
    lookups = lookups.sort_by("shard")
    context_counts = total_words - leave_one_out * chunk.lengths[chunk.document]
    ratio = 1 / (context_counts + 1)
    backoffs = np.zeros(len(context_counts), np.int64)
    for n in range(1, order + 1):
        ends, ngrams = chunk.grams(n)
        ngram_ids = np.unique(ngrams, return_inverse=True)[1]
        counts = np.zeros(len(context_counts), np.int64)
        counts[ends] = _unpack_counts(lookups.filter(lookups["order"].to_numpy() == n))[
            ngram_ids
        ]
        if leave_one_out:
            doc_ngram_keys = chunk.document[ends] << 32 | ngram_ids
            _, key_idx, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[ends] -= in_doc_counts[key_idx]
        seen = counts > 0
        if n == 1:
            unknown = ~seen
        backoffs[ends] += 1
        backoffs[seen], ratio[seen] = 0, counts[seen] / context_counts[seen]
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(chunk.document, values, len(chunk.lengths))

    score = np.log10(ratio) + backoffs * np.log10(backoff)
    sums = [sum_by_document(unknown), sum_by_document(backoffs), sum_by_document(score)]
    return pa.table([row["doc_ids"], chunk.lengths, *sums], schema=_SCORE_SCHEMA)


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    grams_per_shard: int = GRAMS_PER_SHARD,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Score each row using n-gram counts from ``corpus``, or leave-one-out if it is omitted.

    Words are case-insensitive runs of letters and digits. A word's score is the count of the longest
    known n-gram ending at it, divided by the count of that n-gram's context, times ``backoff`` for
    each longer unseen n-gram. N-grams do not cross document boundaries. For an out-of-vocabulary
    word, the ratio is replaced by ``1 / (N + 1)``, where ``N`` is the number of counted words.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, ``log10_score`` and
    ``perplexity``. A text that is null or has no words scores 0 and has a null perplexity. Rows with
    a null or duplicate id are separate documents, so duplicate rows match each other's n-grams.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    if max_fanout < 2:
        raise ValueError(f"max_fanout must be at least 2, not {max_fanout}")
    prepare_workers(documents.sparkSession)
    encoded_docs = _encode_documents(documents)
    encoded_corpus = encoded_docs if corpus is None else _encode_documents(corpus)
    total_words = _count_words(encoded_corpus)
    leave_one_out = corpus is None
    n_shards = (
        total_words if leave_one_out else max(total_words, _count_words(encoded_docs))
    ) // grams_per_shard + 1
    shard_counts = shards_per_hop(n_shards, max_fanout)

    lookups = []
    for n in range(1, order + 1):
        explode = partial(_explode_ngrams, order=n, n_shards=shard_counts[0])
        schema = from_arrow_schema(_PACKET_SCHEMA)
        query_df = encoded_docs.drop("doc_ids").mapInArrow(explode, schema)
        corpus_df = (
            query_df
            if leave_one_out
            else encoded_corpus.drop("doc_ids").mapInArrow(explode, schema)
        )
        lookups.append(
            checkpoint_and_release(
                _lookup_corpus_counts(corpus_df, query_df, shard_counts).withColumn(
                    "order", lit(n)
                )
            )
        )

    def score(encoded: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_chunk(encoded, counts, order, backoff, total_words, leave_one_out)

    counts_df = reduce(DataFrame.unionByName, lookups)
    cogrouped = encoded_docs.groupBy("slab").cogroup(counts_df.groupBy("slab"))
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return cogrouped.applyInArrow(score, from_arrow_schema(_SCORE_SCHEMA)).withColumn(
        "perplexity", perplexity
    )
