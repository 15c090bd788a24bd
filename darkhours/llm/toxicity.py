"""Multiple-instance toxicity classifier: a document is toxic if any of its sentences is.

Each sentence is scored by a logistic model over its words, stems and bigrams. The document score is
the noisy-or ``1 - prod(1 - p)`` of its sentence scores. Only documents are labelled, but training
attributes each toxic label across the sentences, so the model also identifies the toxic sentences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from darkhours.llm.arrays import chain, lookup_sorted, run_starts, iter_run_slices
from darkhours.llm.columns import doc_id, text_bytes
from darkhours.llm.labelled import (
    LabelledExamples,
    NpzSerializable,
    sample_labelled_examples,
)
from darkhours.llm.runtime import prepare_workers
from darkhours.llm.text import CHUNK_BYTES, Words, decode_utf8, iter_chunk_slices

THRESHOLD = 0.5
STEM_LENGTHS = (4, 5, 6, 7)
MAX_FEATURES = 200_000

# Full stop, exclamation and question marks, their full-width forms, and newline.
_SENTENCE_ENDS = [ord(char) for char in ".!?。！？\n"]
_SENTENCE_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("n_sentences", pa.int64()),
        ("offending", pa.list_(_SENTENCE_TYPE)),
    ]
)


class _Sentences:
    """Sentences in a batch of texts: runs of words delimited by sentence terminators."""

    def __init__(self, texts: Sequence[str]):
        self._words = words = Words(texts)
        terminators = np.flatnonzero(np.isin(words.codes, _SENTENCE_ENDS, kind="sort"))
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[np.searchsorted(words.starts, terminators)] = True
        bounds = np.flatnonzero(is_sentence_start)
        self._of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.text = words.texts()[bounds[:-1]]
        self.start = words.starts[bounds[:-1]] - words.text_starts[self.text]
        self.end = words.ends[bounds[1:] - 1] - words.text_starts[self.text]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every word, stem and bigram."""
        hashes = self._words.hashes
        bigram_starts = np.flatnonzero(self._of_word[1:] == self._of_word[:-1])
        word_idx, keys = zip(
            (np.arange(len(hashes)), hashes),
            (bigram_starts, chain(hashes[bigram_starts], hashes[bigram_starts + 1])),
            *map(self._words.stems, STEM_LENGTHS),
        )
        return self._of_word[np.concatenate(word_idx)], np.concatenate(keys)

    def features_per_text(self) -> np.ndarray:
        """Return the sorted feature hashes, deduplicated within each text."""
        sentence_idx, keys = self.features()
        order = np.argsort(keys)
        keys = keys[order]
        text_idx = self.text[sentence_idx[order]]
        starts = run_starts(keys)
        pairs = np.sort(
            np.repeat(starts, np.diff(starts, append=len(keys))) << 32 | text_idx
        )
        return keys[pairs[run_starts(pairs)] >> 32]


class _FeatureIndex:
    """Looks up sorted feature hashes, using a prefilter on the high bits to skip most misses."""

    def __init__(self, feature_hashes: np.ndarray):
        self._cues = feature_hashes
        self._sieve = np.zeros(1 << 20, bool)
        self._sieve[feature_hashes >> 44] = True

    def __call__(self, sentences: _Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of a known feature."""
        sentence_idx, keys = sentences.features()
        candidates = np.flatnonzero(self._sieve[(keys >> 44).view(np.int64)])
        found, feature_idx = lookup_sorted(self._cues, keys[candidates])
        return sentence_idx[candidates[found]], feature_idx


@dataclass(frozen=True)
class ToxicityModel(NpzSerializable):
    """Up to ``MAX_FEATURES`` sorted feature hashes, their weights, and the sentence-level bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the ``score``, ``n_sentences`` and ``offending`` sentences for each text."""
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = _FeatureIndex(self.cues)(sentences)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.text)
        )
        hazards = np.logaddexp(0, logits)
        sentence_scores = -np.expm1(-hazards)
        toxic_idx = np.flatnonzero(sentence_scores >= THRESHOLD)
        spans = [
            sentences.start[toxic_idx],
            sentences.end[toxic_idx],
            sentence_scores[toxic_idx],
        ]
        offending = pa.ListArray.from_arrays(
            np.searchsorted(sentences.text[toxic_idx], np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(spans, fields=list(_SENTENCE_TYPE)),
        )
        text_scores = 1 - np.exp(-np.bincount(sentences.text, hazards, len(texts)))
        counts = np.bincount(sentences.text, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [text_scores, counts, offending], fields=list(_PREDICTION_TYPE)
        )


def _iter_sentence_chunks(texts: Sequence[str]) -> Iterator[tuple[slice, _Sentences]]:
    for chunk in iter_run_slices(
        np.cumsum([len(text) + 1 for text in texts], dtype=int) // CHUNK_BYTES
    ):
        yield chunk, _Sentences(texts[chunk])


def _count_recurring_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in at least two texts, with their document frequencies."""
    hashes = [
        sentences.features_per_text() for _, sentences in _iter_sentence_chunks(texts)
    ]
    keys, counts = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True
    )
    return keys[counts > 1], counts[counts > 1]


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio that texts with a feature are toxic above ``base_rate``."""
    rate = np.maximum(n_toxic / (n_toxic + n_clean + 0.5), base_rate)
    return n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _select_features(
    examples: LabelledExamples, min_llr: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by log-likelihood ratio; return their sorted hashes and ratios."""
    toxic_texts, clean_texts = (
        [
            text
            for text, label in zip(examples.texts, examples.labels)
            if label == target_label
        ]
        for target_label in (1, 0)
    )
    base_rate = (len(toxic_texts) + 1) / (len(examples.texts) + 2)
    keys, n_toxic = _count_recurring_features(toxic_texts)
    n_clean = np.zeros(len(keys), int)
    for _, sentences in _iter_sentence_chunks(clean_texts):
        np.add.at(n_clean, lookup_sorted(keys, sentences.features_per_text())[1], 1)
    llr = _log_likelihood_ratio(n_toxic, n_clean, base_rate)
    top_idx = np.argsort(-llr, kind="stable")[:MAX_FEATURES]
    top_idx = np.sort(top_idx[llr[top_idx] >= min_llr])
    return keys[top_idx], llr[top_idx]


def _find_feature_occurrences(
    examples: LabelledExamples, feature_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each sentence's text index, then each occurrence's sentence and feature indices."""
    lookup = _FeatureIndex(feature_hashes)
    parts = [[np.zeros(0, int)] * 3]
    n_sentences = 0
    for chunk, sentences in _iter_sentence_chunks(examples.texts):
        sentence_idx, feature_idx = lookup(sentences)
        parts.append(
            [sentences.text + chunk.start, sentence_idx + n_sentences, feature_idx]
        )
        n_sentences += len(sentences.text)
    return tuple(map(np.concatenate, zip(*parts)))


def fit_examples(
    examples: LabelledExamples,
    min_llr: float = 4.0,
    penalty: float = 5.0,
    steps: int = 300,
) -> ToxicityModel:
    """Maximize the noisy-or likelihood of the labels using projected Adam.

    Weights are constrained to be non-negative so benign words cannot offset toxic ones. The ridge
    ``penalty`` is divided by each feature's squared log-likelihood ratio, so a rare word that
    happens to occur in two toxic documents gets a small weight. A weak prior on the bias favours
    non-toxic sentences, so a model trained without toxic examples flags nothing.
    """
    feature_hashes, llr = _select_features(examples, min_llr)
    ridge = penalty / llr**2
    text_idx, sentence_idx, feature_idx = _find_feature_occurrences(
        examples, feature_hashes
    )
    prior_bias = -14.0
    params = np.append(np.zeros(len(feature_hashes)), -6.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(steps):
        weights, bias = params[:-1], params[-1]
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_idx, weights[feature_idx], len(text_idx))
        )
        text_hazards = np.bincount(text_idx, hazards, len(examples.texts)).clip(
            1e-12, 50
        )
        # Allow for a little label noise so the model isn't forced to fit every label.
        likelihood = 0.002 + np.where(
            examples.labels, -np.expm1(-text_hazards), np.exp(-text_hazards)
        )
        text_grad = np.where(examples.labels, -np.exp(-text_hazards) / likelihood, 1.0)
        sentence_grad = text_grad[text_idx] * -np.expm1(-hazards)
        gradient = np.append(
            np.bincount(feature_idx, sentence_grad[sentence_idx], len(feature_hashes))
            + ridge * weights,
            sentence_grad.sum() + 0.1 * (bias - prior_bias),
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            0.2 * (1 - step / steps) * first_moment / np.sqrt(second_moment + 1e-12)
        )
        params[:-1] = params[:-1].clip(0)
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        feature_hashes[is_nonzero], params[:-1][is_nonzero], float(params[-1])
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a model on a labelled sample of at most ``max_rows`` ids and ``max_bytes`` of text."""
    return fit_examples(
        sample_labelled_examples(documents, labels, max_rows, max_bytes)
    )


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.judge(decode_utf8(texts[s]))
                for s in iter_chunk_slices(texts)
            ]
        )

    return predict(text_bytes())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_sentences`` and ``offending`` per row, without a shuffle.

    ``offending`` lists the sentences that individually reach ``THRESHOLD``, each with its ``score``
    and its ``start`` and ``end`` offsets in code points. Texts that are null or contain no words
    have no sentences and score 0. Rows with null or duplicate ids are scored like any other.
    """
    prediction = _predict_toxicity(documents.sparkSession, model).alias("verdict")
    return documents.select(doc_id(), prediction).select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Null and empty texts are kept."""
    return documents.where(
        _predict_toxicity(documents.sparkSession, model)["score"] < threshold
    )
