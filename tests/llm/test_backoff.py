import math
from collections import Counter

import pytest
import regex

from darkhours.llm import jobs
from darkhours.llm.backoff import compute_backoff_scores, shards_per_hop
from tests.llm.corpora import make_documents, edge_case_rows, prose, run_reference_sql


def split(text):
    return [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")]


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(split, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n))))
    return counts


def reference_score(text, counts, excluded_counts, order):
    def score(ngram):
        if not ngram:
            return 1 / (counts[()] - excluded_counts[()] + 1)
        if count := counts[ngram] - excluded_counts[ngram]:
            return count / (counts[ngram[:-1]] - excluded_counts[ngram[:-1]])
        return 0.4 * score(ngram[1:])

    words = split(text)
    ends = range(1, len(words) + 1)
    return sum(
        math.log10(score(tuple(words[max(end - order, 0) : end]))) for end in ends
    )


def test_scores_match_hand_computed_example(spark):
    corpus_df = make_documents(spark, [(1, "a b c. A b d"), (2, "b c")])
    (row,) = compute_backoff_scores(
        make_documents(spark, [(9, "a b c d z")]), corpus_df
    ).collect()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 1 / 8, 0.4**3 / 9]
    assert row[:4] == (9, 5, 1, 5)
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert row.perplexity == pytest.approx(math.prod(word_scores) ** (-1 / 5))


def test_sharding_and_partitioning_do_not_change_scores(spark, many_partitions):
    texts = [prose(seed % 25, 30 + seed) for seed in range(40)]
    counts = count_ngrams(texts, 4)
    df = make_documents(spark, enumerate(texts)).repartition(3)
    scores = (
        compute_backoff_scores(df, order=4, grams_per_shard=300)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        reference_score(text, counts, count_ngrams([text], 4), 4) for text in texts
    ]
    assert [row.log10_score for row in scores] == pytest.approx(expected)


def test_shards_per_hop_respects_max_fanout():
    assert [shards_per_hop(n) for n in (1, 40, 4096)] == [[1], [40], [4096]]
    assert shards_per_hop(4097) == [65, 4225]
    assert shards_per_hop(9_000_000) == [3000, 9_000_000]
    assert shards_per_hop(125, max_fanout=5) == [5, 25, 125]


@pytest.mark.parametrize(("own_corpus", "max_fanout"), [(False, 2), (True, 3)])
def test_multi_hop_shuffle_does_not_change_scores(spark, own_corpus, max_fanout):
    texts = [prose(seed % 25, 30 + seed) for seed in range(40)] + [None, "one"]
    corpus = texts[10:30] if own_corpus else texts
    df = make_documents(spark, enumerate(texts)).repartition(7)
    corpus_df = (
        make_documents(spark, enumerate(corpus)).repartition(2) if own_corpus else None
    )
    scores = compute_backoff_scores(
        df, corpus_df, order=2, grams_per_shard=300, max_fanout=max_fanout
    )
    counts = count_ngrams(corpus, 2)
    expected = [
        reference_score(text, counts, count_ngrams([] if own_corpus else [text], 2), 2)
        for text in texts
    ]
    assert [row.log10_score for row in sorted(scores.collect())] == pytest.approx(
        expected
    )


def test_sample_scores_match_reference_sql(spark, sample_dir):
    rows = sorted(jobs.language_model_scores(spark, sample_dir).collect())
    expected = run_reference_sql("language_model_scores", sample_dir)
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def test_edge_case_rows_get_leave_one_out_scores(odd):
    counts = count_ngrams([text for _, text in edge_case_rows()], 3)
    expected = sorted(
        (str(doc_id), reference_score(text, counts, count_ngrams([text], 3), 3))
        for doc_id, text in edge_case_rows()
    )
    rows = compute_backoff_scores(odd).collect()
    actual = sorted((str(row.doc_id), row.log10_score) for row in rows)
    assert actual == [(doc_id, pytest.approx(score)) for doc_id, score in expected]
    assert {row.doc_id for row in rows if row.perplexity is None} == {1, 2, 3}


def test_empty_tables(spark, nothing):
    assert compute_backoff_scores(nothing).collect() == []
    (row,) = compute_backoff_scores(
        make_documents(spark, [(1, "alone")]), nothing, order=1
    ).collect()
    assert (row.n_unknown, row.log10_score) == (1, pytest.approx(math.log10(0.4)))
