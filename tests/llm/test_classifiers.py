"""Tests for the text classifiers. The toxic and low-quality examples are synthetic."""

import zlib

import numpy as np
import pytest

from darkhours.llm import jobs, quality_model, toxicity
from darkhours.llm.labelled import LabelledExamples, sample_labelled_examples
from tests.llm.corpora import (
    INSULTS,
    make_documents,
    insulting,
    edge_case_rows,
    prose,
    table,
    row_multiset,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(seed):
    words = random_words(seed, 60)
    return ["!! ".join(words).upper(), " | ".join(words), " ".join([words[0]] * 60)][
        seed % 3
    ]


def examples(make_positive, make_negative, seeds, positive_interval):
    labels = np.array([seed % positive_interval == 0 for seed in seeds], int)
    return LabelledExamples(
        [(make_positive if y else make_negative)(s) for s, y in zip(seeds, labels)],
        labels,
    )


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.fit_examples(examples(insulting, prose, range(400), 5))


@pytest.fixture(scope="module")
def quality():
    return quality_model.fit_examples(
        examples(prose, junk, range(200), 2), updates=3000
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(toxicity_model):
    test_set = examples(insulting, prose, range(1000, 1200), 4)
    for text, label, prediction in zip(
        test_set.texts,
        test_set.labels,
        toxicity_model.judge(test_set.texts).to_pylist(),
    ):
        flagged = [
            text[span["start"] : span["end"]].split()
            for span in prediction["offending"]
        ]
        assert (prediction["score"] >= 0.5) == label
        assert [(len(words), words[1] in INSULTS) for words in flagged] == [
            (3, True)
        ] * label


def test_document_score_is_noisy_or_of_sentence_scores(toxicity_model):
    scaled_model = toxicity.ToxicityModel(
        toxicity_model.cues, toxicity_model.weights / 10, -2.0
    )
    sentences = [
        "You dimwit.",
        "The bakori is a sunetamo!",
        "A numbskull and a blockhead?",
    ]
    *sentence_scores, doc_score = (
        scaled_model.judge([*sentences, " ".join(sentences)]).field("score").to_pylist()
    )
    assert doc_score == pytest.approx(
        1 - np.prod([1 - score for score in sentence_scores])
    )


def test_toxicity_classifies_long_documents_correctly(toxicity_model):
    long_text = prose(5000, 50_000)
    clean_score, toxic_score = (
        toxicity_model.judge([long_text, f"{long_text} Dimwit"])
        .field("score")
        .to_pylist()
    )
    assert clean_score < 0.5 <= toxic_score


def test_toxicity_handles_edge_case_rows(spark, odd, nothing, toxicity_model):
    rows = toxicity.score_toxicity(odd, toxicity_model).collect()
    assert row_multiset(row[:1] for row in rows) == row_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert {row.doc_id for row in rows if row.score == 0} == {1, 2, 3}
    mixed_df = odd.unionByName(
        make_documents(spark, [(5, insulting(1)), (None, insulting(2))]), True
    )
    assert row_multiset(toxicity.drop_toxic(mixed_df, toxicity_model)) == row_multiset(
        odd
    )
    assert not row_multiset(toxicity.score_toxicity(nothing, toxicity_model))


def test_quality_model_generalizes_to_unseen_texts(quality):
    test_set = examples(prose, junk, range(1000, 1200), 2)
    scores = quality.probabilities(test_set.texts)
    assert ((scores >= 0.5) == test_set.labels).mean() >= 0.98
    assert quality.folded().probabilities(test_set.texts) == pytest.approx(
        scores, abs=1e-4
    )


def test_quality_scores_edge_case_rows_independently(odd, nothing, quality):
    expected = sorted(
        (str(doc_id), quality.probabilities([text or ""])[0])
        for doc_id, text in edge_case_rows()
    )
    rows = quality_model.score_quality(odd, quality).collect()
    actual = sorted((str(doc_id), score) for doc_id, score in rows)
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-4)) for doc_id, score in expected
    ]
    assert not row_multiset(quality_model.score_quality(nothing, quality))


def test_save_and_load_preserves_scores(spark, tmp_path, toxicity_model, quality):
    texts = [insulting(1), prose(2), junk(3), ""]
    path = str(tmp_path / "model.npz")
    with pytest.raises(FileNotFoundError, match="no model"):
        toxicity.ToxicityModel.load(spark, path)
    toxicity_model.save(spark, path)
    assert toxicity.ToxicityModel.load(spark, path).judge(
        texts
    ) == toxicity_model.judge(texts)
    quality.save(spark, path)
    reloaded = quality_model.QualityModel.load(spark, path)
    assert (
        reloaded.probabilities(texts).tolist() == quality.probabilities(texts).tolist()
    )


def test_empty_labels_give_no_toxic_rows_and_neutral_quality(spark, odd):
    labels_df = table(spark, [], LABELS_SCHEMA)
    assert toxicity.drop_toxic(
        odd, toxicity.fit_toxicity(odd, labels_df)
    ).count() == len(edge_case_rows())
    assert quality_model.fit_quality(odd, labels_df).probabilities(
        ["", "text"]
    ).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("label", [0, 1])
def test_fits_single_class_training_set(label):
    train_set = LabelledExamples([prose(1), prose(2), ""], np.full(3, label))
    assert (
        round(toxicity.fit_examples(train_set).judge([prose(1)])[0]["score"].as_py())
        == label
    )
    assert (
        round(quality_model.fit_examples(train_set, updates=300).probabilities([""])[0])
        == label
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents(spark, [(n, prose(n, 20)) for n in range(100)])
    labels_df = table(spark, [(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    assert len(sample_labelled_examples(docs_df, labels_df, 30, 1 << 20).texts) == 30
    sample = sample_labelled_examples(docs_df, labels_df, 1000, 2000)
    assert 1500 < sum(len(text.encode()) for text in sample.texts) <= 2000
    assert (
        sample_labelled_examples(docs_df.repartition(5), labels_df, 1000, 2000).texts
        == sample.texts
    )


def test_null_and_conflicting_labels(spark, odd):
    labels_df = table(
        spark, [(1, 0), (2, None), (None, 1), (5, 0), (5, 1)], LABELS_SCHEMA
    )
    sample = sample_labelled_examples(odd, labels_df, 100, 1 << 20)
    assert (sample.texts, sample.labels.tolist()) == (["", prose(5)], [0, 1])


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 5, 0), (jobs.quality_scores, "quality", 3, 1)],
)
def test_held_out_accuracy_on_sample_data(spark, data_root, job, label, folds, fold):
    data_dir = data_root / "sf0.1"
    rows = (
        job(spark, data_dir)
        .join(jobs.read_labels(spark, data_dir, label), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    for cls in (0, 1):
        assert (
            np.mean([r.predicted == cls for r in rows if r.held_out and r.label == cls])
            > 0.85
        )
    assert np.mean([row.predicted == row.label for row in rows if row.held_out]) > 0.97
