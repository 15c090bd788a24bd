"""A text quality classifier based on averaged subword embeddings.

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by the mean of its feature embeddings, which a softmax layer maps to class probabilities.
Both are trained jointly by stochastic gradient descent; see Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017. Case and punctuation are preserved because they are often the
only signal of low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from darkhours.llm.arrays import GOLDEN_GAMMA, SubstringHasher, chain
from darkhours.llm.columns import doc_id, text_bytes
from darkhours.llm.labelled import (
    LabelledExamples,
    NpzSerializable,
    sample_labelled_examples,
)
from darkhours.llm.runtime import prepare_workers
from darkhours.llm.text import (
    to_code_points,
    decode_utf8,
    iter_chunk_slices,
    find_true_runs,
)

BUCKET_BITS = 18
CHAR_NGRAM_LENGTHS = (2, 3, 4)


def _features(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bucket ids and per-text start and end offsets for each feature type."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - BUCKET_BITS)).view(np.int64)

    code_points, text_starts = to_code_points(texts)
    code_points = np.maximum(code_points, ord(" "))
    hasher = SubstringHasher(code_points)
    starts, ends = find_true_runs(code_points != ord(" "))
    word_hashes = hasher(starts - 1, ends + 1)
    offsets = np.searchsorted(starts, text_starts)
    # Any word that repeats the previous word gets the same sentinel hash.
    repeat_indices = np.setdiff1d(
        np.flatnonzero(word_hashes[1:] == word_hashes[:-1]) + 1, offsets
    )
    word_hashes[repeat_indices] = GOLDEN_GAMMA
    yield to_buckets(word_hashes), offsets[:-1], offsets[1:]
    yield to_buckets(chain(word_hashes[:-1], word_hashes[1:])), offsets[:-1], offsets[
        1:
    ] - 1
    for length in CHAR_NGRAM_LENGTHS:
        count = max(len(code_points) - length + 1, 0)
        ngram_hashes = hasher(slice(count), slice(length, length + count))
        yield to_buckets(ngram_hashes), text_starts[:-1] - 1, text_starts[
            1:
        ] - length + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _extract_hashed_features(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature buckets, including duplicates, and their weights in its mean.

    Each feature type gets the same total weight so that character n-grams don't dominate words.
    """
    feature_groups = list(_features(texts))
    for i in range(len(texts)):
        parts = [
            buckets[starts[i] : max(ends[i], 0)]
            for buckets, starts, ends in feature_groups
        ]
        sizes = np.array([len(part) for part in parts if len(part)])
        yield np.concatenate(parts), np.repeat(
            1 / (len(sizes) * sizes.astype(np.float32)), sizes
        )


@dataclass(frozen=True)
class QualityModel(NpzSerializable):
    """One embedding per bucket plus the softmax weights. Model size is independent of the data."""

    embeddings: np.ndarray
    output: np.ndarray

    def folded(self) -> QualityModel:
        """Return a model with the output layer premultiplied into the embedding table.

        The two models are equivalent because averaging is linear.
        """
        return QualityModel(self.embeddings @ self.output, np.eye(2, dtype=np.float32))

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        means = [
            weights @ self.embeddings.take(bag, axis=0)
            for bag, weights in _extract_hashed_features(texts)
        ]
        return _softmax(np.array(means, float) @ self.output)[:, 1]


def fit_examples(
    examples: LabelledExamples,
    dim: int = 8,
    updates: int = 12_000,
    learning_rate: float = 0.2,
    seed: int = 7,
) -> QualityModel:
    """Train for ``updates`` single-example SGD steps, reshuffling the examples every epoch.

    ``learning_rate`` decays linearly. Embedding updates are divided by the squared norm of the
    text's feature weights, so the mean embedding moves equally far for long and short texts. With
    no examples, the model scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, dim)).astype(np.float32) / dim
    output = np.zeros((dim, 2), np.float32)
    features = []
    for text in examples.texts:
        bag, weights = next(_extract_hashed_features([text]))
        buckets, inverse = np.unique(bag, return_inverse=True)
        features.append(
            (buckets.astype(np.int32), np.bincount(inverse, weights).astype(np.float32))
        )
    for step in range(updates if features else 0):
        if step % len(features) == 0:
            order = rng.permutation(len(features))
        example_index = order[step % len(features)]
        buckets, weights = features[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ output)
        error[examples.labels[example_index]] -= 1
        error *= learning_rate * (1 - step / updates)
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(mean, error)
    return QualityModel(embeddings, output)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Fit a model on a labelled sample of at most ``max_rows`` ids and ``max_bytes`` of text."""
    return fit_examples(
        sample_labelled_examples(documents, labels, max_rows, max_bytes)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for every row, without a shuffle.

    Null or empty text is scored on its only feature, the text boundary marker. Rows with null or
    duplicate ids are scored like any other row.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model.folded())

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.probabilities(decode_utf8(texts[chunk]))
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    return documents.select(doc_id(), score(text_bytes()).alias("score"))
