"""Shared classifier utilities: bounded sampling of labelled documents and model serialization."""

import io
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from darkhours.llm.columns import doc_id, text_bytes
from darkhours.llm.text import decode_utf8
from darkhours.sources.files import Files


class NpzSerializable:
    """Mixin that persists a fitted dataclass of arrays and scalars for reuse across sessions.

    The model is stored as one ``.npz`` file at any path Spark can write to. Loading runs no code.
    """

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        Files(spark).write(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        content = Files(spark).read(path)
        if content is None:
            raise FileNotFoundError(f"there is no model at {path}")
        with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
            return cls(**{name: array[()] for name, array in arrays.items()})


@dataclass(frozen=True)
class LabelledExamples:
    """Deduplicated texts with their 0/1 labels, in deterministic order."""

    texts: list[str]
    labels: np.ndarray


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledExamples:
    """Sample up to ``max_rows`` labelled ids whose full texts total at most ``max_bytes``.

    ``labels`` has columns ``doc_id`` and ``label``. Null ids and null labels are dropped, and an id
    with several labels gets the maximum. Ids are sampled in hash order, so the sample depends only
    on the data and not on its partitioning.
    """
    texts = documents.select(doc_id(), text_bytes().alias("text"))
    doc_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy(doc_id())
        .agg(F.max(col("label").cast("int") > 0).alias("label"))
    )
    candidates = (
        texts.select("doc_id", (length("text") + 1).alias("size"))
        .join(doc_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") <= max_bytes)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    sample = candidates[
        : np.searchsorted(np.cumsum(candidates["size"].to_numpy()), max_bytes, "right")
    ]
    sampled_labels = documents.sparkSession.createDataFrame(
        sample.select(["doc_id", "label"])
    )
    rows = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .toArrow()
    )
    examples = sorted(set(zip(decode_utf8(rows["text"]), rows["label"].to_pylist())))
    return LabelledExamples(
        [text for text, _ in examples], np.array([y for _, y in examples], int)
    )
