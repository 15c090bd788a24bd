import pytest

from darkhours.llm import jobs, licenses
from darkhours.llm.license_texts import KEY_PHRASES, NOTICES, LicenseTemplate
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    prose,
    uses_python_worker,
    run_reference_sql,
    row_multiset,
    random_words,
)


def matches(spark, texts, *templates):
    scanned_df = licenses.scan_licenses(
        make_documents(spark, enumerate(texts)), *templates
    )
    rows = scanned_df.orderBy("doc_id").collect()
    return [
        [(m.label, m.start, m.end, round(m.similarity, 3)) for m in r.matches]
        for r in rows
    ]


def test_key_phrases_match_all_and_only_verbatim_occurrences(spark):
    texts = [
        "CC BY-NC cc_by_nc cc by nc",
        "x Under\nthe 'MIT' LICENSE; Apache License, Version 2.0",
        "under the mit x license, under the mit licenseé, apache license version 20, cc by",
    ]
    assert matches(spark, texts, KEY_PHRASES) == [
        [("cc-by-nc", 0, 3, 1), ("cc-by-nc", 3, 6, 1), ("cc-by-nc", 6, 9, 1)],
        [("mit", 1, 5, 1), ("apache-2", 5, 9, 1)],
        [],
    ]


def test_edits_that_shift_alignment_produce_one_span(spark):
    # A synthetic license and deliberately edited copies of it.
    terms = [f"term{n}" for n in range(30)]
    variants = [
        [*terms[:10], "very", "free", *terms[10:]],
        ["x", *terms[:10], *terms[11:20], "other", *terms[21:]],
        [*terms, *random_words(1, 20), *terms],
        terms[:15],
        [*terms[15:], *terms[:15]],
        [*terms[:15], *random_words(1, 20), *terms[15:]],
    ]
    assert matches(
        spark, map(" ".join, variants), [LicenseTemplate("own", " ".join(terms))]
    ) == [
        [("own", 0, 32, round(30 / 32, 3))],
        [("own", 1, 30, round(28 / 30, 3))],
        [("own", 0, 30, 1), ("own", 50, 80, 1)],
        [],
        [],
        [],
    ]


def test_trigram_between_two_edits_counts_toward_similarity(spark):
    isc = (
        "Permission to use, copy, modify, and distribute this software and its documentation for "
        "any purpose with or without fee is hereby granted"
    )
    assert matches(spark, [isc]) == [[("isc", 0, 22, round(19 / 22, 3))]]


def test_isolated_trigram_hits_accumulate_without_degrading_exact_matches(spark):
    # A synthetic license and copies that are deliberately split up or placed next to fragments.
    terms = [f"term{n}" for n in range(18)]
    fragments = [*terms[:3], "x"] * 5
    separator = [
        word for i in (14, 13, 12, 11) for word in terms[i : i + 3]
    ] + fragments[:12]
    variants = [
        [word for i in range(0, 18, 3) for word in (*terms[i : i + 3], "x")],
        [*fragments, *terms],
        [*terms, *separator, *terms],
        fragments * 3,
    ]
    assert matches(
        spark, map(" ".join, variants), [LicenseTemplate("own", " ".join(terms))]
    ) == [
        [("own", 0, 23, round(18 / 23, 3))],
        [("own", 20, 38, 1)],
        [("own", 0, 18, 1), ("own", 42, 60, 1)],
        [],
    ]


def test_detects_every_notice_embedded_in_prose(spark):
    actual = matches(
        spark, [f"{prose(1)} {notice.text} {prose(2)}" for notice in NOTICES]
    )
    for notice, spans in zip(NOTICES, actual):
        assert any(
            (span[0], span[1], span[3]) == (notice.label, 80, 1) for span in spans
        )


def test_sample_key_phrases_match_reference_sql(spark, sample_dir):
    labelled_df = jobs.license_labels(spark, sample_dir)
    rows = sorted(labelled_df.collect())
    assert [row[:6] for row in rows] == run_reference_sql(
        "license_key_phrases", sample_dir
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows)
    assert not uses_python_worker(labelled_df)


def test_scan_preserves_all_edge_case_rows(spark, odd, nothing):
    extra_rows = [(5, "gnu general public license, version 3")] * 2 + [
        (None, "cc by nc " * 30_000)
    ]
    rows = licenses.scan_licenses(
        odd.unionByName(make_documents(spark, extra_rows), True)
    ).collect()
    expected = [(doc_id, 0) for doc_id, _ in edge_case_rows()] + [
        (5, 1),
        (5, 1),
        (None, 30_000),
    ]
    assert row_multiset((row.doc_id, len(row.matches)) for row in rows) == row_multiset(
        expected
    )
    assert {row.doc_id for row in rows if row.n_words == 0} == {1, 2, 3}
    assert not row_multiset(licenses.scan_licenses(nothing))


def test_rejects_templates_too_large_to_broadcast(nothing):
    with pytest.raises(ValueError, match="at most"):
        licenses.scan_licenses(
            nothing, [LicenseTemplate("huge", "x" * (licenses.MAX_TEMPLATE_CHARS + 1))]
        )
