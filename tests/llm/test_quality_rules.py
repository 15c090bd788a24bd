import math

import pytest
from pyspark.sql.functions import isnull, lit

from darkhours.llm import jobs, quality_rules
from darkhours.llm.quality_rules import check_quality, jensen_shannon_distance
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    run_reference_sql,
    table,
    row_multiset,
    random_words,
)

LANGUAGE_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
GERMAN_STOP_WORDS = "der die und den von zu das mit".split()


@pytest.mark.parametrize(
    ("one", "other", "distance"),
    [
        ([0.2, 0.3], [0.2, 0.3], 0),
        ([1.0, 0.0], [0.0, 0.5], 1),
        ([1.0], [0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, one, other, distance):
    actual = (
        spark.range(1).select(jensen_shannon_distance(lit(one), lit(other))).first()[0]
    )
    assert actual == pytest.approx(distance)


def test_text_statistics_match_known_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "é|<😀 >\n \n \nx\nx\nx \nx",
        "a b c d b c d a b c",
        "a b",
    ]
    rows = (
        check_quality(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:6] for row in rows] == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (5, 10, 3, 2, 4),
        (10, 10, 0, 0, 10),
        (2, 2, 0, 0, 0),
    ]


def test_rejects_spam_and_keeps_prose_despite_many_spam_duplicates(spark):
    # Synthetic spam: all-caps text, a table, markup and a keyword list.
    words = random_words(99, 600)
    spam_texts = [
        "!! ".join(words).upper(),
        " | ".join(dict.fromkeys(words)),
        "$$$ ".join(words),
    ]
    spam_texts.append(
        prose(98, 2000, fillers=random_words(97, 5000, fillers=["bakori"]))
    )
    rows = [(n, prose(n, 50 + 10 * n), "en") for n in range(40)]
    rows += [(100 + n, prose(100 + n, 300, GERMAN_STOP_WORDS), "de") for n in range(20)]
    rows += [
        (200, prose(200, 900, GERMAN_STOP_WORDS), "en"),
        (201, prose(201, 900, GERMAN_STOP_WORDS), None),
    ]
    rows += [
        (300 + n, text, "en") for n, text in enumerate(spam_texts + spam_texts[:1] * 60)
    ]
    results = check_quality(table(spark, rows, LANGUAGE_DOCS_SCHEMA)).collect()
    assert not any(row.base_failed for row in results)
    accepted_langs = {row.doc_id: row.reference_lang for row in results if row.kept}
    assert accepted_langs == {
        doc_id: "en" if doc_id < 100 else "de" for doc_id, _, _ in rows if doc_id < 300
    }


def test_short_keyword_lists_without_symbols_are_rejected(spark):
    # Synthetic keyword lists have the character distribution of prose but no stop words.
    keywords = random_words(97, 5000, fillers=["bakori"])
    rows = [(n, prose(n, 100 + 5 * n), "en") for n in range(100)]
    rows += [(100 + n, prose(100 + n, 300, GERMAN_STOP_WORDS), "de") for n in range(20)]
    for word_count, lang in [(150, "en"), (200, "en"), (300, "en"), (250, "de")]:
        rows.append(
            (
                1000 + word_count,
                prose(1000 + word_count, word_count, sorted(set(keywords))),
                lang,
            )
        )
    results = check_quality(table(spark, rows, LANGUAGE_DOCS_SCHEMA)).collect()
    assert not any(row.base_failed for row in results)
    assert all(
        row.char_distance < quality_rules.QualityThresholds().max_char_distance
        for row in results
    )
    assert {row.doc_id for row in results if row.kept} == set(range(120))


@pytest.mark.parametrize("broadcast_bytes", [quality_rules.MAX_BROADCAST_BYTES, 0])
def test_non_fallback_language_uses_its_own_reference_distribution(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, prose(n, 900), "en") for n in range(20)]
    rows += [(100 + n, prose(100 + n, 900, GERMAN_STOP_WORDS), "de") for n in range(12)]
    # Add a document with the wrong language label and a synthetic all-caps document.
    rows += [
        (99, prose(99, 900), "de"),
        (300, "!! ".join(random_words(300, 600)).upper(), "de"),
    ]
    results = check_quality(
        table(spark, rows, LANGUAGE_DOCS_SCHEMA), fallback_languages=1
    ).collect()
    accepted_langs = {row.doc_id: row.reference_lang for row in results if row.kept}
    assert accepted_langs == {
        doc_id: "en" if doc_id < 100 else "de" for doc_id, _, _ in rows if doc_id < 300
    }


def test_sample_statistics_match_reference_sql_and_verdicts_match_labels(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    rows = sorted(jobs.quality_verdicts(spark, data_dir).collect())
    assert [row[:7] for row in rows] == run_reference_sql("text_statistics", data_dir)
    labels = dict(jobs.read_labels(spark, data_dir, "quality").collect())
    eligible_rows = [row for row in rows if row.n_words >= 50]
    for label in (0, 1):
        matches = [
            row.kept == label
            for row in eligible_rows
            if labels.get(row.doc_id) == label
        ]
        assert sum(matches) >= 0.95 * len(matches)


def test_check_quality_handles_edge_cases_and_empty_input(odd, nothing):
    results_df = check_quality(odd).select("doc_id", "kept", isnull("char_distance"))
    assert row_multiset(results_df) == row_multiset(
        (doc_id, doc_id not in (0, 1, 2, 3), doc_id in (1, 2, 3))
        for doc_id, _ in edge_case_rows()
    )
    assert not row_multiset(check_quality(nothing))
