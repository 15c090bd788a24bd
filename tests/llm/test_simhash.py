import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from darkhours.llm import jobs, simhash
from darkhours.llm.gray_index import GrayIndex
from tests.llm.corpora import edge_case_rows, prose, table, row_multiset


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(seed, num_clusters, cluster_size):
    """Generate signed fingerprints by random walk, so clusters form chains, not Hamming balls."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(num_clusters):
        fp = rng.getrandbits(64)
        for _ in range(cluster_size):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fp)
    return [fp - 2**64 * (fp >= 2**63) for fp in fingerprints]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 3)
    )
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "two\x0bWords", "É a b", "a b c a b c a", "x y\x1cz w", prose(1)],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


def test_gray_index_matches_brute_force_on_dense_fingerprints():
    ranks = np.unique(
        np.random.default_rng(0).integers(0, 1 << 13, 1500, dtype=np.uint64)
    )
    codes = ranks ^ (ranks >> 1)
    pairs = [
        pair for batch in GrayIndex(codes).search(codes, 3, 0) for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 3))
    )


@pytest.mark.parametrize(
    ("distance", "leaf_size"), [(3, 100_000), (3, 40), (5, 300), (0, 300)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, leaf_size):
    dense_cluster = [
        7 << 50 ^ (1 << a | 1 << b | 1 << a * b % 64)
        for a in range(64)
        for b in (1, 9, 33)
    ]
    fingerprints = list(
        {
            *make_clustered_fingerprints(distance, 15, 25),
            *(fp % 2**63 for fp in dense_cluster),
        }
    )
    df = table(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash.find_fingerprint_edges(df, distance, leaf_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in expected_groups(rows)
    ]
    assert row_multiset(jobs.simhash_groups(spark, sample_dir)) == row_multiset(
        expected
    )


def test_edge_case_groups_match_brute_force(odd):
    rows = simhash.find_near_duplicate_groups(odd).collect()
    actual = [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in rows]
    assert row_multiset(actual) == row_multiset(expected_groups(edge_case_rows()))


def test_deduplication_keeps_one_unchanged_row_per_group(odd):
    deduplicated_df = simhash.drop_near_duplicates(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        set(edge_case_rows()) - {(2, ""), (3, " \t\n")}
    )


def test_empty_input_returns_no_groups(nothing):
    assert not row_multiset(simhash.find_near_duplicate_groups(nothing))
