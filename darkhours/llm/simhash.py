"""SimHash near-duplicate detection using a hierarchical index over Gray-ordered fingerprints.

Distinct fingerprints are range-partitioned by Gray rank into leaves of bounded size. Each internal
node stores the bits common to all of its descendants. Joins traverse the tree top-down and prune a
pair of nodes as soon as their common bits differ by more than the maximum Hamming distance;
``GrayIndex`` then searches the remaining leaf pairs.

Two fingerprints within distance ``d`` match on at least one of ``d + 1`` bit blocks. The index is
built once per block, with that block rotated to the front, and searches require an exact match on
that prefix. No edges are lost, and each leaf is compared only with its neighbours instead of with
hundreds of other leaves.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)
from xxhash import xxh64_intdigest

from darkhours.functions.shaping import explode_records
from darkhours.llm.columns import ROW_KEY, doc_id, with_row_key, row_key, text_bytes
from darkhours.llm.decisions import only_rows, without_rows
from darkhours.llm.gray_index import GrayIndex, find_connected_components
from darkhours.llm.runtime import prepare_workers, checkpoint_and_release
from darkhours.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
LEAF_SIZE = 100_000

_SEED = 42
_FANOUT_BITS = 4
_VOTE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with too few words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "little")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = [fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(unsigned, np.uint64).view(np.int64))

    return documents.select(
        doc_id(), *row_key(), compute_fingerprints(text_bytes()).alias("fingerprint")
    )


def _rotate_left(col_name: str, shift: int) -> Column:
    return shiftleft(col_name, shift).bitwiseOR(
        shiftrightunsigned(col_name, -shift % 64)
    )


def _build_leaves(fingerprints: DataFrame, shifts: range, n_leaves: int) -> DataFrame:
    """Range-partition rotated fingerprints by Gray rank and compute each leaf's common bits."""
    rotations = explode_records(
        {"shift": shift, "bits": _rotate_left("fingerprint", shift)} for shift in shifts
    )
    entries = fingerprints.select(rotations).withColumn("rank", col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        entries = entries.withColumn("rank", prefix_xor)
    rank_prefix = shiftright("rank", 64 - shifts.step)
    return (
        entries.repartitionByRange(n_leaves, "shift", "rank")
        .withColumn("node", spark_partition_id())
        .groupBy("shift", "node")
        .agg(
            bit_and("bits").alias("in_all"),
            bit_or("bits").alias("in_any"),
            F.min(rank_prefix).alias("first_lead"),
            F.max(rank_prefix).alias("last_lead"),
            sort_array(collect_list("rank")).alias("ranks"),
        )
    )


def _build_nodes(leaves: DataFrame, height: int, side: str) -> DataFrame:
    """Return the nodes ``height`` levels above the leaves as ``<side>_node``, with parent id ``<side>``."""
    nodes = leaves.groupBy(
        "shift", shiftright("node", _FANOUT_BITS * height).alias("node")
    ).agg(
        bit_and("in_all").alias("in_all"),
        bit_or("in_any").alias("in_any"),
        F.min("first_lead").alias("first_lead"),
        F.max("last_lead").alias("last_lead"),
    )
    parent = shiftright("node", _FANOUT_BITS).alias(side)
    return nodes.select("shift", parent, struct(*nodes.columns).alias(f"{side}_node"))


def _find_candidate_leaf_pairs(
    leaves: DataFrame, n_leaves: int, max_distance: int
) -> DataFrame:
    """Return the leaf pairs (``low``, ``high``) that remain after pruning the tree top-down."""
    low, high = col("low_node"), col("high_node")
    low_only_bits = low["in_all"].bitwiseAND(bitwise_not(high["in_any"]))
    high_only_bits = high["in_all"].bitwiseAND(bitwise_not(low["in_any"]))
    is_candidate = (
        (low["node"] <= high["node"])
        & (low["last_lead"] >= high["first_lead"])
        & (bit_count(low_only_bits.bitwiseOR(high_only_bits)) <= max_distance)
    )
    pairs = leaves.select("shift", lit(0).alias("low"), lit(0).alias("high")).distinct()
    for height in reversed(range(math.ceil(n_leaves.bit_length() / _FANOUT_BITS))):
        for side in ("low", "high"):
            pairs = pairs.join(_build_nodes(leaves, height, side), ["shift", side])
        pairs = pairs.filter(is_candidate).select(
            "shift", low["node"].alias("low"), high["node"].alias("high")
        )
    return pairs


def _search_leaves(
    batches: Iterator[pa.RecordBatch], max_distance: int, block_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the near duplicates in each leaf pair, at most one per fingerprint."""
    prefix_mask = (1 << 64) - (1 << (64 - block_bits))
    for batch in batches:
        for shift, *leaf_pair in zip(
            batch["shift"].to_pylist(), batch["queries"], batch["indexed"]
        ):
            ranks = (leaf.values.to_numpy().view(np.uint64) for leaf in leaf_pair)
            queries, indexed = (rank ^ (rank >> 1) for rank in ranks)
            bits, node_ids = np.unique(
                np.concatenate([queries, indexed]), return_inverse=True
            )
            matches = GrayIndex(indexed).search(queries, max_distance, prefix_mask)
            roots = find_connected_components(
                len(bits),
                ((node_ids[q], node_ids[len(queries) + i]) for q, i in matches),
            )
            fingerprints = ((bits >> shift) | (bits << (-shift % 64))).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(bits)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    prepare_workers(fingerprints.sparkSession)
    block_bits = 64 // (max_distance + 1)
    shifts = range(0, block_bits * (max_distance + 1), block_bits)
    n_leaves = fingerprints.count() * len(shifts) // leaf_size + 1
    leaves = checkpoint_and_release(_build_leaves(fingerprints, shifts, n_leaves))
    leaf_ranks = leaves.select("shift", "node", "ranks")
    search = partial(_search_leaves, max_distance=max_distance, block_bits=block_bits)
    return (
        _find_candidate_leaf_pairs(leaves, n_leaves, max_distance)
        .join(leaf_ranks.toDF("shift", "low", "queries"), ["shift", "low"])
        .join(leaf_ranks.toDF("shift", "high", "indexed"), ["shift", "high"])
        .repartition(n_leaves, "shift", "low", "high")
        .mapInArrow(search, "a bigint, b bigint")
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows, and each distinct fingerprint's ``first`` row and ``group``."""
    prepare_workers(documents.sparkSession)
    rows = checkpoint_and_release(_fingerprint_documents(documents, shingle_words))
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *ROW_KEY, "doc_id")
    distinct_fingerprints = checkpoint_and_release(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, leaf_size
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    groups = distinct_fingerprints.join(components, "fingerprint", "left")
    return rows, checkpoint_and_release(
        groups.withColumn("group", coalesce("group", "fingerprint"))
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, where edges join
    fingerprints that differ by at most ``max_distance`` bits. Null and blank texts have fingerprint
    0 and are grouped normally, as are rows with null or duplicate ids. A group whose ids are all
    null gets a null ``component_id``. Duplicate fingerprints are indexed once, and adaptive query
    execution handles skewed fingerprints in the final join.
    """
    rows, groups = _group_by_fingerprint(
        documents, shingle_words, max_distance, leaf_size
    )
    component_ids = groups.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_lookup = groups.join(component_ids, "group").select(
        "fingerprint", "component_id"
    )
    return rows.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    rows, groups = _group_by_fingerprint(
        documents, shingle_words, max_distance, LEAF_SIZE
    )
    representatives = (
        groups.groupBy("group").agg(F.min("first").alias("first")).select("first.*")
    )
    duplicate_keys = checkpoint_and_release(
        rows.select(*ROW_KEY, lit(1).alias("present"), lit(0).alias("wanted"))
        .union(representatives.select(*ROW_KEY, lit(0), lit(1)))
        .groupBy(*ROW_KEY)
        .agg(F.sum("present").alias("present"), F.sum("wanted").alias("wanted"))
        .filter("present > wanted")
    )
    unique_rows = without_rows(documents, duplicate_keys)
    tied_keys = duplicate_keys.filter("wanted = 1")
    if tied_keys.isEmpty():
        return unique_rows
    deduplicated = with_row_key(only_rows(documents, tied_keys)).dropDuplicates(ROW_KEY)
    return unique_rows.union(deduplicated.select("row.*"))
