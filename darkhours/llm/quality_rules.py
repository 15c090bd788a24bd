"""Quality rules based on distribution divergence, using only Spark SQL functions.

Prose in a given language has a stable distribution of character classes and common words; all-caps
text, tables, markup and keyword lists don't. Each document's two histograms are compared with
per-language references by Jensen-Shannon distance (base 2, so from 0 to 1). Histograms of short
texts are noisy, so shorter texts get a higher threshold, and texts below a minimum length fail.

Each language's reference is computed over all of its documents. Every distinct text has equal
weight regardless of length, and character frequencies are medians, so neither low-quality nor
heavily duplicated text dominates the reference. The word distance allowed on top of sampling noise
is estimated from the spread of the language's own texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    map_from_entries,
    nullifzero,
    octet_length,
    percentile,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from darkhours.functions.shaping import with_pushdown_barrier, named
from darkhours.llm.columns import (
    doc_id,
    let,
    array_indices_where,
    array_sum,
    text_or_empty,
)
from darkhours.llm.runtime import checkpoint_and_release

COMMON_WORDS = 32
FALLBACK_LANGUAGES = 200
MIN_REFERENCE_DOCUMENTS = 3
MIN_SPREAD_DOCUMENTS = 50
ALLOWED_DEVIATIONS = 4
MAX_BROADCAST_BYTES = 16 << 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Character classes within words. Order matters: each counts only what earlier classes didn't match.
_CHARACTER_CLASSES = {
    "small_letters": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "capitals": r"\p{L}+",
    "digits": r"\p{N}+",
    "symbols": r"[#*$%&|<>]+",
    "punctuation": r"\p{P}+",
}
_CLASS_INDICES = {
    name: i for i, name in enumerate(["spaces", *_CHARACTER_CLASSES, "others"])
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to be kept.

    Attributes:
        min_words: Minimum word count. Shorter documents fail regardless of their histograms.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        max_char_distance, max_word_distance: Maximum distances for a very long text.
            Shorter texts are also allowed the distance expected from sampling noise at their size.
            The word threshold is an upper bound: languages with less spread get a tighter one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25


def _words() -> Column:
    """Tokenize the text into matches of ``_WORD_PATTERN`` without the cost of a regex."""
    normalized = text_or_empty()
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    return array_remove(split(normalized, " "), "")


def _language(documents: DataFrame) -> Column:
    lang_col = col("lang") if "lang" in documents.columns else lit(None)
    return coalesce(lang_col.cast("string"), lit("")).alias("lang")


def _join_on_language(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``rows`` to the materialized ``lookup`` table on ``lang``.

    The table is broadcast if its measured size is small enough. Otherwise adaptive query execution
    splits the skewed languages across tasks.
    """
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES:
        lookup = broadcast(lookup)
    return rows.join(lookup, "lang", "left")


def _get_top_languages(documents: DataFrame, count: int) -> list[str]:
    language_counts = documents.groupBy(_language(documents)).count()
    return [
        row.lang for row in language_counts.orderBy(desc("count"), "lang").take(count)
    ]


def find_common_words(documents: DataFrame) -> DataFrame:
    """Return the top lowercase words by document frequency for each ``lang``, as ``listed``."""
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    return (
        documents.select(
            _language(documents), explode(array_distinct(_words())).alias("word")
        )
        .filter(col("word").rlike(r"\A[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]{1,24}\z"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("listed"))
    )


def _elements_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements with a duplicate ``key``, which must be their primary sort key."""

    def find_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                *(key(get(sorted_values, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return let(sort_array(values), find_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Each trigram is packed into an integer, with its hash in the high bits and its position in the
    low bits. Sorting these leaves only a few candidates to compare as strings.
    """
    packed_keys = transform(
        F.slice(words, 3, size(words)),
        lambda third_word, pos: shiftleft(
            xxhash64(words[pos], words[pos + 1], third_word), 32
        )
        + pos,
    )

    def to_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << 32) - 1)
        return struct(
            array_join(F.slice(words, pos + 1, 3), " ").alias("text"), pos.alias("at")
        )

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(3))
        )
        return array_sum(increments)

    candidates = transform(
        _elements_with_duplicate_keys(packed_keys, lambda x: shiftright(x, 32)),
        to_trigram,
    )
    return let(
        sort_array(
            _elements_with_duplicate_keys(candidates, lambda x: x["text"])["at"]
        ),
        count_covered,
    )


def _histogram(values: Column) -> Column:
    """Return a map from each distinct value in an array to its count."""

    def count_runs(sorted_values: Column, run_ends: Column) -> Column:
        counts = transform(
            run_ends, lambda pos, i: pos - coalesce(get(run_ends, i - 1), lit(-1))
        )
        return map_from_arrays(
            transform(run_ends, lambda pos: sorted_values[pos]), counts
        )

    def build_histogram(sorted_values: Column) -> Column:
        run_ends = array_indices_where(
            sorted_values, lambda value, i: ~value.eqNullSafe(get(sorted_values, i + 1))
        )
        return let(run_ends, lambda ends: count_runs(sorted_values, ends))

    return let(sort_array(values), build_histogram)


def _build_document_profiles(
    documents: DataFrame, common_words: DataFrame, fallbacks: list[str]
) -> DataFrame:
    """Count each row's words, duplicate lines, character ``classes`` and ``common`` words.

    ``common`` covers the ``common_words`` of the row's own language and of the ``fallbacks``.
    """
    is_fallback = col("lang").isin(fallbacks)
    vocabulary = sorted(
        {
            word
            for row in common_words.filter(is_fallback).collect()
            for word in row.listed
        }
    )

    def is_common(word: Column) -> Column:
        return word.isin(vocabulary) | array_contains("listed", word)

    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    texts = documents.select(doc_id(), _language(documents), "text")
    rows = _join_on_language(texts, common_words.filter(~is_fallback)).select(
        "doc_id",
        "lang",
        "listed",
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("rest_0"),
        _words().alias("words"),
        lines.alias("lines"),
    )
    # Most characters are a-z, and an ASCII range removes them much faster than Unicode classes.
    # Stripping whitespace first lets a single match span many words.
    rows = rows.withColumn("rest_1", array_join("words", ""))
    remaining = regexp_replace("rest_1", "[a-z]+", "")
    for i, pattern in enumerate(_CHARACTER_CLASSES.values(), start=2):
        rows = rows.withColumn(f"rest_{i}", regexp_replace(remaining, pattern, ""))
        remaining = col(f"rest_{i}")
    lengths = [length(f"rest_{i}").cast("bigint") for i in _CLASS_INDICES.values()]
    return rows.select(
        "doc_id",
        "lang",
        "text_hash",
        lengths[0].alias("n_chars"),
        size("words").cast("bigint").alias("n_words"),
        (size("lines") - size(array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(col("words")).alias("n_repeat_words"),
        array(
            *(before - after for before, after in zip(lengths, [*lengths[1:], 0]))
        ).alias("classes"),
        _histogram(F.filter("words", is_common)).alias("common"),
    )


def _build_language_references(
    profiles: DataFrame, common_words: DataFrame
) -> DataFrame:
    """Build a ``reference`` of class and word frequencies per ``lang`` with enough distinct texts."""
    distinct_profiles = profiles.dropDuplicates(["lang", "text_hash"])
    # Rounding limits each median's aggregation state to 1001 distinct values.
    class_freqs = (
        F.round(col("classes")[i] / col("n_chars"), 3) for i in _CLASS_INDICES.values()
    )
    languages = (
        distinct_profiles.groupBy("lang")
        .agg(
            array(*map(F.median, class_freqs)).alias("medians"),
            F.count("*").alias("documents"),
        )
        .filter(col("documents") >= MIN_REFERENCE_DOCUMENTS)
    )
    # Sum as decimals so that the result doesn't depend on row order.
    freq_sum = F.sum((col("count") / col("n_words")).cast("decimal(8,7)")).cast(
        "double"
    )
    word_freq_sums = (
        distinct_profiles.select(
            "lang", "n_words", explode("common").alias("word", "count")
        )
        .groupBy("lang", "word")
        .agg(freq_sum.alias("sum"))
        .groupBy("lang")
        .agg(map_from_entries(collect_list(struct("word", "sum"))).alias("sums"))
    )
    total = coalesce(nullifzero(_sum_doubles(col("medians"))), lit(1.0))
    reference = struct(
        "lang",
        transform("medians", lambda median: median / total).alias("classes"),
        col("listed").alias("words"),
        _relative_frequencies(col("listed"), col("sums"), col("documents")).alias(
            "shares"
        ),
    )
    language_stats = languages.join(common_words, "lang").join(
        word_freq_sums, "lang", "left"
    )
    return language_stats.select("lang", reference.alias("reference"))


def _sum_doubles(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _relative_frequencies(words: Column, counts: Column, total: Column) -> Column:
    """Return each word's value in the ``counts`` map (0 if missing) divided by ``total``."""
    return transform(
        words, lambda w: coalesce(try_element_at(counts, w), lit(0)) / total
    )


def jensen_shannon_distance(p_freqs: Column, q_freqs: Column) -> Column:
    """Return the Jensen-Shannon distance between two arrays of relative frequencies.

    If an array sums to less than 1, the remaining probability mass forms an extra bin.
    """

    def append_remainder(values: Column) -> Column:
        return let(
            values, lambda v: array_append(v, greatest(1 - _sum_doubles(v), lit(0.0)))
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        append_remainder(p_freqs),
        append_remainder(q_freqs),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(greatest(_sum_doubles(terms), lit(0.0)))


def _expected_sampling_distance(n_bins: int, sample_size: Column) -> Column:
    """Estimate a sample's typical distance from its own distribution (chi-square approximation)."""
    return sqrt((n_bins - 1) / (8 * math.log(2) * sample_size))


def _word_distance(reference: Column) -> Column:
    word_freqs = _relative_frequencies(
        reference["words"], col("common"), col("n_words")
    )
    return jensen_shannon_distance(word_freqs, reference["shares"])


def _expected_word_distance() -> Column:
    return _expected_sampling_distance(COMMON_WORDS + 1, col("n_words"))


def _with_margins(
    references: DataFrame, profiles: DataFrame, max_margin: float
) -> DataFrame:
    """Add a ``margin`` to each ``reference``: the word distance allowed on top of sampling noise.

    A distinct text's residual is its word distance minus the expected distance for its length. The
    margin is ``ALLOWED_DEVIATIONS`` standard deviations above the median residual. The deviation is
    estimated from the lower half of the distribution, since low-quality text inflates the upper
    half. A language with fewer than ``MIN_SPREAD_DOCUMENTS`` texts uses the margin pooled over all
    languages, or ``max_margin`` if the pooled sample is also too small.
    """
    residual = F.round(_word_distance(col("reference")) - _expected_word_distance(), 3)
    p16 = col("quantiles")[0]
    median = col("quantiles")[1]
    margins = checkpoint_and_release(
        _join_on_language(profiles, references)
        .filter(isnotnull("reference"))
        .select("lang", "text_hash", residual.alias("surplus"))
        .distinct()
        .rollup("lang")
        .agg(
            percentile("surplus", [0.16, 0.5]).alias("quantiles"),
            F.count("*").alias("texts"),
        )
        .filter(col("texts") >= MIN_SPREAD_DOCUMENTS)
        .select("lang", (median + ALLOWED_DEVIATIONS * (median - p16)).alias("margin"))
    )
    pooled = margins.filter(isnull("lang")).first()
    estimated_margin = coalesce("margin", lit(pooled.margin if pooled else max_margin))
    margin = least(greatest(estimated_margin, lit(0.0)), lit(max_margin))
    return references.join(margins, "lang", "left").select(
        "lang", col("reference").withField("margin", margin).alias("reference")
    )


def _select_best_comparison(
    fallbacks: list[Row], thresholds: QualityThresholds
) -> Column:
    """Return the comparison with a profile's own ``reference`` if it passes, else the best match."""
    n_chars = col("n_chars")
    n_words = col("n_words")
    char_limit = thresholds.max_char_distance + _expected_sampling_distance(
        len(_CLASS_INDICES), n_chars
    )

    def compute_distances(reference: Column) -> Column:
        class_freqs = transform("classes", lambda count: count / n_chars)
        return struct(
            reference["lang"].alias("lang"),
            jensen_shannon_distance(class_freqs, reference["classes"]).alias("chars"),
            _word_distance(reference).alias("words"),
            (reference["margin"] + _expected_word_distance()).alias("word_limit"),
        )

    def score_distances(distances: Column) -> Column:
        max_ratio = greatest(
            distances["chars"] / char_limit,
            distances["words"] / distances["word_limit"],
        )
        fields = (distances[name].alias(name) for name in ("lang", "chars", "words"))
        return struct(max_ratio.alias("excess"), *fields)

    def find_best(references: Column) -> Column:
        return array_min(
            transform(transform(references, compute_distances), score_distances)
        )

    own_refs = array_compact(array("reference"))
    all_refs = concat(
        own_refs, array(*(struct(*named(row.asDict())) for row in fallbacks))
    )
    comparison = let(
        find_best(own_refs),
        lambda own: when(own["excess"] <= 1, own).otherwise(find_best(all_refs)),
    )
    return when(n_words > 0, comparison)


def check_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    fallback_languages: int = FALLBACK_LANGUAGES,
) -> DataFrame:
    """Return text statistics, distances and a ``kept`` flag for every row.

    Words are split on ASCII whitespace. ``base_failed`` flags texts that are too short or too
    repetitive. Any other text is kept if it meets the thresholds for its own language or, since
    ``lang`` may be wrong, for one of the ``fallback_languages`` most frequent languages;
    ``reference_lang`` records which was used. A missing ``lang`` is treated as the language ``""``.
    If none of these languages has ``MIN_REFERENCE_DOCUMENTS`` texts, only ``base_failed`` applies.

    Null or blank texts have zero words and null distances, and are not kept. Rows with null or
    duplicate ids are each evaluated on their own text.
    """
    common_words = checkpoint_and_release(find_common_words(documents))
    top_languages = _get_top_languages(documents, fallback_languages)
    n_words = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    profiles = checkpoint_and_release(
        _build_document_profiles(documents, common_words, top_languages)
    ).withColumn(
        "base_failed", (n_words < max(thresholds.min_words, 1)) | too_repetitive
    )
    eligible = profiles.filter("NOT base_failed")
    references = checkpoint_and_release(
        _build_language_references(eligible, common_words)
    )
    references = checkpoint_and_release(
        _with_margins(references, eligible, thresholds.max_word_distance)
    )
    fallbacks = [
        row.reference
        for row in references.filter(col("lang").isin(top_languages)).collect()
    ]
    nearest = with_pushdown_barrier(_select_best_comparison(fallbacks, thresholds))
    scored_profiles = _join_on_language(profiles, references).withColumn(
        "nearest", nearest
    )
    meets_thresholds = coalesce(col("nearest.excess") <= 1, lit(True))
    return scored_profiles.select(
        "doc_id",
        "n_words",
        (col("n_chars") - col("classes")[_CLASS_INDICES["spaces"]]).alias("word_chars"),
        col("classes")[_CLASS_INDICES["symbols"]].alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & meets_thresholds).alias("kept"),
        col("nearest.lang").alias("reference_lang"),
        col("nearest.chars").alias("char_distance"),
        col("nearest.words").alias("word_distance"),
    )
