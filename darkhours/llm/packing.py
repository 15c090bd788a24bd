"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into
groups of bounded size, regardless of source, and each group is packed independently: longest piece
first, into the first sequence that fits it, which a tournament tree finds in logarithmic time.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from darkhours.llm.columns import doc_id, text_bytes
from darkhours.llm.runtime import prepare_workers, checkpoint_and_release
from darkhours.llm.text import iter_chunk_slices
from darkhours.llm.tokenization import WORD_CACHE_SIZE, pack_token_ids, worker_encoder
from darkhours.sources.files import Files

SEQUENCE_TOKENS = 4096
SEQUENCES_PER_GROUP = 1024
MAX_TOKENIZER_BYTES = 64 << 20

_ID_BYTES = 4
_BATCH_PIECES = 256
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Allocate ``size`` in the first bin that fits it and return the bin index and offset."""
        remaining, node = self._room, 1
        if not 0 < size <= remaining[node]:
            raise ValueError(
                f"a piece of {size} tokens fits no sequence of {self._capacity}"
            )
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack ``sizes`` in the given order and return the bin index and offset of each."""
    return list(map(CapacityTree(len(sizes), capacity).place, sizes))


def _cut(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    capacity: int,
    cached_words: int,
) -> Iterator[pa.RecordBatch]:
    encode = worker_encoder(definition.value, cached_words)
    eos_bytes = pack_token_ids([end_id])
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        pieces = []
        for row_idx, text in enumerate(chunk["text"].to_pylist()):
            ids = encode(text) + eos_bytes
            n_tokens = len(ids) // _ID_BYTES
            for start in range(0, n_tokens, capacity):
                piece = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
                pieces.append(
                    (row_idx, start, len(piece) // _ID_BYTES, n_tokens, piece)
                )
        rows, *columns = map(pa.array, zip(*pieces))
        column_names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        yield pa.record_batch([chunk["doc_id"].take(rows), *columns], column_names)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    cached_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    Null or empty text produces the single token ``end_id``. Rows with null or duplicate ids get
    their own pieces. The tokenizer file is read once and broadcast to the executors.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = Files(spark).read(tokenizer_path)
    if definition is None:
        raise FileNotFoundError(f"there is no tokenizer at {tokenizer_path}")
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"the tokenizer at {tokenizer_path} is too large to send to executors"
        )
    definition_bc = spark.sparkContext.broadcast(definition.decode())
    tokenize = partial(
        _cut,
        definition=definition_bc,
        end_id=end_id,
        capacity=capacity,
        cached_words=cached_words,
    )
    return documents.select(doc_id(), text_bytes().alias("text")).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    sequences_per_group: int = SEQUENCES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Offsets start at 0 and leave no gaps. Sequence ids are unique but not consecutive. Existing
    columns with those two names are replaced, and all others pass through. The row hash determines
    the group and breaks ties in length, so the result is independent of row order and partitioning.
    """
    prepare_workers(pieces.sparkSession)
    pieces = checkpoint_and_release(pieces.drop("sequence_id", "offset"))
    n_tokens = pieces.agg(F.sum("length")).first()[0] or 0
    n_groups = n_tokens // (capacity * sequences_per_group) + 1
    row_hash = xxhash64(lit(seed), struct("*"))
    bucketed = pieces.select(
        pmod(row_hash, lit(n_groups)).alias("group"),
        row_hash.alias("draw"),
        "length",
        struct("*").alias("piece"),
    )

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches))
        lengths = group["length"].to_numpy()
        order = np.lexsort((group["draw"].to_numpy(), -lengths))
        # Sort only the lengths to avoid copying the token data.
        bins, offsets = np.array(first_fit(lengths[order].tolist(), capacity))[
            order.argsort()
        ].T
        sequence_ids = bins * n_groups + key[0].as_py()
        result = pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )
        yield from result.to_batches(_BATCH_PIECES)

    schema = (
        StructType([bucketed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = bucketed.groupBy("group").applyInArrow(pack_group, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble the packed output of ``tokenize_into_pieces`` into one row per training sequence.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which can be batched
    as is. ``pieces`` records where each document starts, for masking cross-document attention.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    target_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        token_ids,
        (target_length * _ID_BYTES).cast("int"),
        lit(pack_token_ids([pad_id])),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn("ids", padded)
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )
