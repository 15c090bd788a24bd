import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from darkhours.llm import jobs
from darkhours.llm.suffix_dedup import find_repeats, remove_repeats
from darkhours.llm.suffixes import multikey_quicksort
from tests.llm.corpora import make_documents, edge_case_rows, prose, row_multiset


def brute_force_dedup(rows, window):
    """Yield (doc ID, byte length, duplicate spans, remaining bytes) per row by counting all windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + window] for _, t in texts for i in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_dedup_results(repeats_df):
    return row_multiset(
        (*row[:2], tuple(map(tuple, row.spans)), row.kept)
        for row in repeats_df.collect()
    )


def make_overlapping_texts(seed, window):
    """Generate documents with periodic runs and shared substrings close to the window length."""
    rng = random.Random(seed)
    source_text = prose(seed, 400)
    texts = []
    for n in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            size = window + rng.randint(-4, 4)
            start = rng.randrange(len(source_text))
            pattern = "".join(rng.choices("ab\x00é", k=rng.choice([1, 2, 5, 30])))
            choices = [
                source_text[start : start + size],
                (pattern * size)[:size],
                prose(rng.random(), 9),
            ]
            parts.append(rng.choice(choices))
        if n % 3 == 0:
            parts.insert(1, source_text[: window + 20])
        texts.append("".join(parts))
    return list(enumerate(texts))


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_matches_builtin_sort(count):
    strings = (
        np.random.default_rng(count)
        .choice([0] * 20 + [1, 255], (count, 24))
        .astype(np.uint8)
    )
    assert strings[multikey_quicksort(strings)].tolist() == sorted(strings.tolist())


@pytest.mark.parametrize(
    ("window", "bucket_size"),
    [(200, 100_000), (200, 60), (41, 100), (13, 150), (8, 300)],
)
def test_spans_match_brute_force_regardless_of_bucket_boundaries(
    spark, window, bucket_size
):
    rows = make_overlapping_texts(bucket_size, window)
    repeats_df = find_repeats(
        make_documents(spark, rows).repartition(3), window, bucket_size
    )
    assert collect_dedup_results(repeats_df) == row_multiset(
        brute_force_dedup(rows, window)
    )


def test_handles_task_exceeding_suffix_buffer_and_comparison_batch_size(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcde", k=40_000)) for _ in range(3)]
    rows = list(enumerate([*texts, texts[0][:30_000]]))
    repeats_df = find_repeats(
        make_documents(spark, rows).coalesce(1), min_bytes=8, bucket_size=30_000
    )
    assert collect_dedup_results(repeats_df) == row_multiset(brute_force_dedup(rows, 8))


def test_matches_require_min_length_and_stay_within_document_boundaries(spark):
    shared_text = prose(1).encode("ascii", "ignore").decode()
    split_text = prose(2)
    texts = [
        shared_text[:200],
        f"<{shared_text[:200]}>",
        shared_text[:199],
        "z" * 201,
        "y" * 200,
    ]
    texts += [split_text[:150], split_text[150:300], split_text[:300]]
    repeats_df = find_repeats(
        make_documents(spark, enumerate(texts)).coalesce(1)
    ).orderBy("doc_id")
    spans = [[tuple(span) for span in row.spans] for row in repeats_df.collect()]
    assert spans == [[(0, 200)], [(1, 201)], [], [(0, 201)], [], [], [], []]


def test_sample_digests_match_brute_force(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(jobs.repeated_substrings(spark, sample_dir)) == row_multiset(
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_dedup(rows, 200)
    )


def test_handles_edge_cases_and_repeats_across_chunk_boundaries(spark, odd):
    boundary_text = (
        prose(4, 100_000).encode()[2**18 - 100 : 2**18 + 250].decode(errors="ignore")
    )
    extra_rows = [(20, boundary_text), (21, "a" * 600_000)]
    repeats_df = find_repeats(
        odd.unionByName(make_documents(spark, extra_rows), allowMissingColumns=True)
    )
    assert collect_dedup_results(repeats_df) == row_multiset(
        brute_force_dedup(edge_case_rows() + extra_rows, 200)
    )


def test_remove_repeats_preserves_multibyte_characters_and_drops_emptied_rows(
    spark, odd
):
    # The characters after the repeat share their first UTF-8 byte; those before it share their last.
    extra_df = make_documents(
        spark, [(20, f"one é{prose(9)}é two"), (21, f"three ĩ{prose(9)}è four")]
    )
    deduplicated_df = remove_repeats(
        odd.unionByName(extra_df, allowMissingColumns=True)
    )
    assert deduplicated_df.dtypes == odd.dtypes
    expected = [row for row in edge_case_rows() if row[0] != 5]
    expected += [(20, "one éé two"), (21, "three ĩè four")]
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        expected
    )


def test_empty_input_returns_no_rows(nothing):
    assert not row_multiset(find_repeats(nothing))
