"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark``
tables. All stages except the last preserve the input columns, including any extra ones. Null texts
are treated as empty, rows with null or duplicate ids are treated as separate documents, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from darkhours.llm import decontamination, packing, simhash, suffix_dedup, toxicity
from darkhours.llm.jobs import read_labels, read_table, tokenize_documents
from darkhours.session import new_scratch_path
from darkhours.sources.tables import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop toxic ``docs``.

    Texts with no words are kept. If no document is labelled toxic, all rows are kept.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(training_docs, read_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes, drop rows left empty, and update ``n_chars``."""
    deduped_df = suffix_dedup.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(length, "n_chars"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the rows that overlap a benchmark item. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning each piece's ``ids`` with its ``sequence_id`` and ``offset``.

    A text with no words yields only the end-of-document token. The word cache is kept small because
    the workers still hold memory allocated by earlier stages.
    """
    return packing.pack_pieces(tokenize_documents(docs, cached_words=340_000))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as a Parquet table.

    Tables are written to ``folder``, or by default to a new shared scratch path. An interrupted run
    resumes after the last stage completed in that folder, so the input must not change between runs.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or new_scratch_path(spark, "corpus")
    source = str(sf_dir).rstrip("/")
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir), properties={"source": source})
        elif table.property("source") != source:
            raise ValueError(
                f"{table.path} was made from {table.property('source')}, not {source}"
            )
        docs = table.scan()
    return docs
