"""License detection by diagonal voting, using only built-in Spark SQL functions.

Every n-gram of ``NGRAM_SIZE`` words is hashed and joined to the template n-grams. Each hit votes
for a diagonal: its document position minus its template position. A verbatim copy puts all its
votes on one diagonal, while each inserted or deleted word shifts the remaining votes by one, so
nearby diagonals are merged into a band. Each band is then aligned with the template to find the
best-matching spans. Texts are read once and never shuffled; only hits are.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from darkhours.llm.columns import ROW_KEY, doc_id, let, row_key, text_or_empty
from darkhours.llm.license_texts import KEY_PHRASES, NOTICES, LicenseTemplate
from darkhours.session import create_small_df

NGRAM_SIZE = 3
MAX_DRIFT = 4
MAX_TEMPLATE_CHARS = 4_000_000

_TEMPLATE_SCHEMA = "number int, label string, text string, min_similarity double"
_ROW_COLUMNS = ["doc_id", *ROW_KEY, "n_words"]


def _extract_ngrams(texts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per ``gram`` with its position ``at``, ``n_words`` and ``extra_cols``.

    Every text produces a row at position 0. N-grams that extend past the end are padded with nulls.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    shifted = (
        F.slice("words", i + 1, size("words")).alias(f"w{i}") for i in range(NGRAM_SIZE)
    )
    return (
        texts.select(*extra_cols, words.alias("words"))
        .withColumn("n_words", size("words").cast("bigint"))
        .select("*", posexplode_outer(arrays_zip(*shifted)).alias("at", "gram"))
        .withColumns({"at": coalesce("at", lit(0)), "hash": xxhash64("gram")})
        .drop("words")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at once"
        )
    records = (
        {"number": i, **template._asdict()} for i, template in enumerate(templates)
    )
    templates_df = create_small_df(spark, records, _TEMPLATE_SCHEMA)
    metadata = struct("number", "label", "min_similarity", col("n_words").alias("size"))
    return (
        _extract_ngrams(templates_df, "number", "label", "min_similarity")
        .filter(col("at") + NGRAM_SIZE <= col("n_words"))
        .select("hash", metadata.alias("template"), "at", "gram")
        .toDF("hash", "template", "template_at", "template_gram")
    )


def _collect_diagonal_votes(
    documents: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Collect the ``votes`` per diagonal, plus a null-template placeholder for each input row."""
    template_ngrams = _build_template_ngrams(documents.sparkSession, templates)
    hash_window = Window.partitionBy("hash").orderBy("template", "template_at")
    template_ngrams = template_ngrams.withColumn("twin", row_number().over(hash_window))
    is_hit = col("gram") == col("template_gram")
    needs_placeholder = (col("at") == 0) & (coalesce("twin", lit(1)) == 1)
    hit = struct("template", struct("at", "template_at").alias("vote"))
    entries = (
        when(is_hit & needs_placeholder, array(hit, lit(None)))
        .when(is_hit, array(hit))
        .otherwise(array(lit(None)))
    )
    diagonal = (col("hit.vote.at") - col("hit.vote.template_at")).alias("diagonal")
    return (
        _extract_ngrams(documents, doc_id(), *row_key())
        .join(broadcast(template_ngrams), "hash", "left")
        .filter(is_hit | needs_placeholder)
        .select(*_ROW_COLUMNS, explode(entries).alias("hit"))
        .groupBy(*_ROW_COLUMNS, "hit.template", diagonal)
        .agg(
            collect_set("hit.vote").alias("votes"),
            count_if(isnull("hit")).alias("copies"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``MAX_DRIFT`` apart into bands, except for exact-match templates.

    A vote covers at most ``NGRAM_SIZE`` words, so bands with too few votes to match are pruned.
    """
    is_verbatim = col("template.min_similarity") >= 1
    max_similarity = NGRAM_SIZE * size("votes") / col("template.size")
    window = Window.partitionBy(*_ROW_COLUMNS, "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.repartition(*ROW_KEY)
        .withColumn(
            "opens", coalesce(is_verbatim | (gap > MAX_DRIFT), lit(True)).cast("int")
        )
        .withColumn("band", F.sum("opens").over(window))
        .groupBy(*_ROW_COLUMNS, "template", "band")
        .agg(
            flatten(collect_list("votes")).alias("votes"),
            F.sum("copies").alias("copies"),
        )
        .filter(isnull("template") | (max_similarity >= col("template.min_similarity")))
    )


def _find_vote_runs(votes: Column) -> Column:
    """Return contiguous runs of votes on a diagonal as ``end``, ``template_end`` and ``words``."""

    def to_sort_key(vote: Column) -> Column:
        diagonal = vote["at"] - vote["template_at"]
        return struct(diagonal.alias("diagonal"), vote["at"].alias("at"))

    def find_bounds(ordered: Column, step: int) -> Column:
        def is_boundary(vote: Column, i: Column) -> Column:
            adjacent = struct(
                vote["diagonal"].alias("diagonal"), (vote["at"] + step).alias("at")
            )
            return ~adjacent.eqNullSafe(get(ordered, i + step))

        return F.filter(ordered, is_boundary)

    def to_run(first: Column, last: Column) -> Column:
        end = last["at"] + NGRAM_SIZE
        return struct(
            end.alias("end"),
            (end - last["diagonal"]).alias("template_end"),
            (end - first["at"]).alias("words"),
        )

    def build_runs(ordered: Column) -> Column:
        return sort_array(
            zip_with(find_bounds(ordered, -1), find_bounds(ordered, 1), to_run)
        )

    return let(sort_array(transform(votes, to_sort_key)), build_runs)


def _chain_runs(first_run: Column, later_runs: Column) -> Column:
    """Return ``first_run`` and the runs that can be chained after it.

    Each run's ``words`` becomes the maximum number of words matched in order up to its end.
    """

    def extend_chains(chains: Column, run: Column) -> Column:
        def score_extension(chain: Column) -> Column:
            deltas = (run[field] - chain[field] for field in ("end", "template_end"))
            added_words = least(*deltas, run["words"])
            return when(added_words > 0, chain["words"] + added_words)

        def append_run(best_score: Column) -> Column:
            extended = array_append(chains, run.withField("words", best_score))
            return when(isnull(best_score), chains).otherwise(extended)

        return let(array_max(transform(chains, score_extension)), append_run)

    return aggregate(later_runs, array(first_run), extend_chains)


def _select_matches(runs: Column) -> Column:
    """Select the non-overlapping spans of a band that meet the similarity threshold.

    Overlaps are resolved by most matched words, then highest similarity. Any run may start or end
    a span, so spurious hits next to a true match cannot lower its similarity.
    """
    template_size = col("template.size")
    threshold = col("template.min_similarity")
    # Upper bound on match length. At most ``template_size`` runs end at each word of a match.
    max_length = ceil(try_divide(template_size, threshold))
    max_runs = least(max_length * template_size, size(runs)).cast("int")

    def find_best_span(first_run: Column, i: Column) -> Column:
        start = first_run["end"] - first_run["words"]
        later_runs = F.filter(
            F.slice(runs, i + 2, max_runs),
            lambda run: template_size / (run["end"] - start) >= threshold,
        )

        def to_span(chain: Column) -> Column:
            return struct(
                chain["words"].alias("words"),
                (chain["words"] / greatest(template_size, chain["end"] - start)).alias(
                    "similarity"
                ),
                start.cast("bigint").alias("start"),
                chain["end"].cast("bigint").alias("end"),
            )

        spans = transform(_chain_runs(first_run, later_runs), to_span)
        return array_max(F.filter(spans, lambda span: span["similarity"] >= threshold))

    def add_if_disjoint(acc: Column, span: Column) -> Column:
        overlaps = exists(
            acc, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])
        )
        return when(overlaps, acc).otherwise(array_append(acc, span))

    def to_match(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            col("template.number").alias("template"),
            "template.label",
            span["similarity"].alias("similarity"),
        )

    ranked = sort_array(array_compact(transform(runs, find_best_span)), asc=False)
    empty = array().cast(
        "array<struct<words int, similarity double, start bigint, end bigint>>"
    )
    return transform(aggregate(ranked, empty, add_if_disjoint), to_match)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*KEY_PHRASES, *NOTICES),
) -> DataFrame:
    """Scan for licenses and return ``doc_id``, ``n_words`` and ``matches`` for every row.

    Text is split into words on ASCII punctuation, spaces and control characters, with A-Z
    lowercased. Each match has ``start`` and ``end`` word offsets, the ``template`` index, the
    ``label`` and the ``similarity``: the number of matched words divided by the greater of the
    template length and the span length. Templates with fewer than ``NGRAM_SIZE`` words never match.

    Null or empty text has no words and no matches. Rows with null or duplicate ids are scanned and
    returned individually.
    """
    matches = sort_array(flatten(collect_list("matches")))
    return (
        _merge_diagonals(_collect_diagonal_votes(documents, templates))
        .withColumn("matches", let(_find_vote_runs(col("votes")), _select_matches))
        .groupBy(*_ROW_COLUMNS)
        .agg(matches.alias("matches"), F.sum("copies").alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_words", "matches")
    )
