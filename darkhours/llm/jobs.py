"""Jobs that run the operators with production settings on the tables in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``doc_id``, ``quality`` and ``toxic``; ``benchmark`` has ``item_id`` and ``text``;
``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from darkhours.llm import chat, packing, quality_model, toxicity
from darkhours.llm.backoff import compute_backoff_scores
from darkhours.llm.columns import array_sum
from darkhours.llm.decontamination import flag_contaminated
from darkhours.llm.license_texts import KEY_PHRASES
from darkhours.llm.licenses import scan_licenses
from darkhours.llm.quality_rules import check_quality
from darkhours.llm.simhash import find_near_duplicate_groups
from darkhours.llm.suffix_dedup import find_repeats
from darkhours.session import configure_session

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, **options
) -> DataFrame:
    """Run ``tokenize_into_pieces`` with a local tokenizer, by default from ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).absolute()
    return packing.tokenize_into_pieces(
        documents, f"file://{path}", EOS_TOKEN_ID, **options
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: Column | str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a flat chat log, parse it back, and hash the turns and the text in the loss spans."""
    formatted = chat.format_log(turns)
    loss_texts = chat.extract_loss_span_texts(col("formatted"), col("loss_spans"))
    parsed = formatted.withColumns(
        {
            "turns": chat.parse_turns(col("formatted")),
            "masked": array_join(loss_texts, ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to every conversation and compute its loss spans."""
    return chat.format_log(read_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram language model."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate the toxic text, holding out a fifth of ids."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = toxicity.fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scores = toxicity.score_toxicity(documents, model)
    return _select_predictions(scores, held_out, "n_sentences", "offending")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of ids."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    model = quality_model.fit_quality(documents, labels)
    return _select_predictions(quality_model.score_quality(documents, model), held_out)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text, with overlap statistics."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes removed per document by 200-byte substring deduplication and hash the rest."""
    repeats = find_repeats(read_table(spark, data_dir, "documents"))
    return repeats.select(
        "doc_id",
        "n_bytes",
        array_sum(transform("spans", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licenses, and report which were matched by a key phrase."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    key_phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(KEY_PHRASES)
    )
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", key_phrase_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("bigint").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document's length, repetition and divergence from its language."""
    return check_quality(read_table(spark, data_dir, "documents"))
