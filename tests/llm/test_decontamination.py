import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from darkhours.llm import decontamination, jobs
from darkhours.llm.decontamination import SEED_MASKS, MAX_SUBSTITUTIONS, WINDOW_WORDS
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    table,
    row_multiset,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def overlaps_by_brute_force(document, item):
    if min(len(document), len(item)) < WINDOW_WORDS:
        return False
    doc_windows, item_windows = (
        sliding_window_view(np.array(words), WINDOW_WORDS) for words in (document, item)
    )
    return bool(
        ((doc_windows[:, None] != item_windows).sum(axis=2) <= MAX_SUBSTITUTIONS).any()
    )


def test_seed_masks_tolerate_substitutions_at_any_position():
    placements = [
        {start + i for i, char in enumerate(mask) if char == "#"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW_WORDS), MAX_SUBSTITUTIONS):
        assert any(placement.isdisjoint(substituted) for placement in placements)


def test_flags_match_brute_force_window_comparison(spark):
    rng = random.Random(5)
    items = [random_words(n, 13 + 3 * n) for n in range(4)]
    texts = []
    for n in range(400):
        # Take an excerpt of a benchmark item and deliberately corrupt it.
        excerpt = rng.choice(items)[rng.randint(0, 2) :][: rng.randint(11, 18)]
        for i in rng.sample(range(len(excerpt)), rng.randint(0, 4)):
            excerpt[i] = "changed"
        texts.append(
            random_words(100 + n, n % 4) + excerpt + random_words(900 + n, n % 3)
        )
    flags_df = decontamination.flag_contaminated(
        make_documents(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    expected = [
        any(overlaps_by_brute_force(text, item) for item in items) for text in texts
    ]
    assert 100 < sum(expected) < 300
    assert [
        row.contaminated for row in flags_df.orderBy("doc_id").collect()
    ] == expected


def test_find_overlaps_ignores_case_and_punctuation(spark):
    long = random_words(1, 30)
    short = random_words(2, 8)
    tiny = random_words(3, 6)
    items = [(7, long), (9, long), (None, short), (11, tiny), (12, [])]
    texts = [
        (1, "x y “" + ", ".join([*long[4:12], "other", *long[13:25]]).upper() + "” z"),
        (2, " ".join(["x", *short])),
        (3, " ".join([*short[:-1], "x", *tiny])),
        (4, " ".join(long[:8])),
        (5, " ".join(long[8:16])),
    ]
    benchmark_df = table(
        spark, [(n, " ".join(item) or None) for n, item in items], ITEMS_SCHEMA
    )
    overlaps_df = decontamination.find_overlaps(
        make_documents(spark, texts).coalesce(1), benchmark_df
    )
    assert row_multiset(overlaps_df) == row_multiset(
        [(1, 7, 2, 23, 4), (2, None, 1, 9, 0), (3, None, 0, 7, 0)]
    )


def test_short_items_match_with_one_substitution_at_any_position(spark):
    items, cases = [random_words(size, size) for size in range(7, WINDOW_WORDS)], []
    for item in items:
        # Build deliberately corrupted or truncated copies of the item.
        for substituted in (
            idx for n in range(3) for idx in combinations(range(len(item)), n)
        ):
            copy = [
                "changed" if i in substituted else word for i, word in enumerate(item)
            ]
            cases += [
                (text, len(substituted) <= 1)
                for text in (copy, ["x"] * 9 + copy + ["y"] * 9)
            ]
        cases += [(item[1:], False), (item[:-1], False)]
    flags_df = decontamination.flag_contaminated(
        make_documents(spark, enumerate(" ".join(text) for text, _ in cases)),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    actual = [row.contaminated for row in flags_df.orderBy("doc_id").collect()]
    assert actual == [expected for _, expected in cases]


def test_reports_items_too_short_to_search(spark, nothing):
    # Synthetic benchmark items.
    items = [prose(1, 7), prose(2, 6), None, "这是一个没有空格的很长的问题，答案是什么"]
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    with pytest.warns(UserWarning, match="3 benchmark item"):
        decontamination.flag_contaminated(nothing, benchmark_df)
    assert row_multiset(
        decontamination.find_unsearchable_items(benchmark_df)
    ) == row_multiset([(1, 6), (2, 0), (3, 2)])


def test_flags_all_verbatim_matches_in_sample_data(spark, sample_dir):
    def read_tokenized(table_name):
        rows = jobs.read_table(spark, sample_dir, table_name).collect()
        return {row[0]: re.findall(r"[^\W_]+", row.text.lower()) for row in rows}

    texts = read_tokenized("documents")
    items = read_tokenized("benchmark").values()
    rows = jobs.benchmark_contamination(spark, sample_dir).collect()
    flagged = {row.doc_id for row in rows if row.contaminated}
    verbatim = {
        d
        for d, text in texts.items()
        if any(" ".join(i) in " ".join(text) for i in items)
    }
    assert len(rows) == len(texts) and verbatim and verbatim <= flagged
    assert all(
        any(overlaps_by_brute_force(texts[d], item) for item in items) for d in flagged
    )


def test_edge_case_rows_are_flagged_independently(spark, odd):
    leaked = [prose(60), prose(7), prose(5), prose(4, 100_000)]
    benchmark_df = table(spark, enumerate(text[-300:] for text in leaked), ITEMS_SCHEMA)
    clean_df = decontamination.drop_contaminated(odd, benchmark_df)
    assert clean_df.dtypes == odd.dtypes
    expected = [row for row in edge_case_rows() if row[1] not in leaked]
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(expected)
    flags_df = decontamination.flag_contaminated(odd, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert row_multiset(flags_df) == row_multiset(
        (doc_id, text in leaked) for doc_id, text in edge_case_rows()
    )


def test_empty_tables(spark, odd, nothing):
    assert row_multiset(
        decontamination.drop_contaminated(odd, table(spark, [], ITEMS_SCHEMA))
    ) == row_multiset(odd)
    benchmark_df = table(spark, [(1, prose(1))], ITEMS_SCHEMA)
    assert not row_multiset(decontamination.flag_contaminated(nothing, benchmark_df))
