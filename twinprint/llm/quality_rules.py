"""Rule-based quality filtering against per-language reference distributions. Spark SQL only.

Each document is profiled with two histograms: character classes, and the language's common words
versus all other words. Each is compared with the language's reference by Jensen-Shannon distance.
The first detects symbol spam and all-caps text; the second detects lists and menus, which lack
function words.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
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
    explode_outer,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from twinprint.operators.skew import salted_join
from twinprint.sources.scratch import materialize

# Regex character classes. There are three additional classes: whitespace, lowercase or caseless
# letters, and symbols (everything else).
CHARACTER_CLASSES = {
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}。、，",
}
CLASS_COUNT = len(CHARACTER_CLASSES) + 3

# Maximum number of languages for which references (about 1 KB each) are broadcast.
BROADCAST_LANGUAGES = 10_000

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words, max_repeat_percent: the base rules, on length and on words in repeated passages.
        max_class_distance, max_word_distance: distance limits for long documents. Short documents
            have noisy histograms, so their limits are widened to allow for sampling noise.
        min_histogram_words: minimum word count for the common-word histogram check to apply.
        common_words, common_word_length: how many of a language's most frequent words count as
            common, and their maximum length in letters.
        min_reference_documents: minimum number of documents passing the base rules needed to build
            a language's reference. Without a reference, only the base rules apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.15
    max_word_distance: float = 0.27
    min_histogram_words: int = 50
    common_words: int = 16
    common_word_length: int = 6
    min_reference_documents: int = 5


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate each row of ``docs`` ``(doc_id, text, lang)``, including null or duplicate ids.

    References are built from all documents of a language that pass the base rules: the median ratio
    of each character class, which is robust to outliers, and the pooled word counts.

    Output columns, in addition to ``doc_id`` and ``lang`` (other input columns are ignored):
        n_words, word_chars: the number of words, split on ASCII whitespace, and their total code
            points. Both are 0 for a null text.
        n_symbols: characters among ``#*$%&|<>``.
        n_dup_lines: non-blank lines that duplicate an earlier line.
        n_repeat_words: words in any 8-word window that occurs twice or more.
        base_failed: whether any base rule is violated.
        kept: whether the base rules and both limits are met.
        class_distance, word_distance: from 0 to 1, or null if not evaluated. Documents with a null
            language share one reference for ``class_distance`` and have none for ``word_distance``.
    """
    texts = docs.select("doc_id", "lang", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("language", xxhash64("lang"))
    with_common_words = _join_on_language(texts, _find_common_words(texts, rules))
    profiles = materialize(
        _build_document_profiles(
            with_common_words.withColumn("words", _split_words("text"))
        )
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    profiles = profiles.withColumn("base_failed", base_failed)
    with_references = _join_on_language(
        profiles, _build_reference_profiles(profiles.where("NOT base_failed"), rules)
    )

    has_enough_words = (col("n_words") >= rules.min_histogram_words) & col(
        "lang"
    ).isNotNull()
    class_distance = jensen_shannon("class_counts", "class_reference")
    word_distance = jensen_shannon("word_counts", "word_reference")
    with_distances = with_references.withColumns(
        {
            "class_distance": when(col("n_words") >= rules.min_words, class_distance),
            "word_distance": when(has_enough_words, word_distance),
        }
    )
    passes_rules = (
        ~col("base_failed")
        & _is_within_limit("class_distance", rules.max_class_distance, CLASS_COUNT)
        & _is_within_limit(
            "word_distance", rules.max_word_distance, rules.common_words + 1
        )
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = (
        "base_failed",
        passes_rules.alias("kept"),
        "class_distance",
        "word_distance",
    )
    return with_distances.select("doc_id", *count_cols, *result_cols, "lang")


def jensen_shannon(first: str, second: str) -> Column:
    """Return the base-2 Jensen-Shannon distance of two weight arrays, or null if either sums to 0."""

    def bin_divergence(p: Column, q: Column) -> Column:
        return (
            sum(when(x > 0, x * log2(2 * x / (p + q))).otherwise(0) for x in (p, q)) / 2
        )

    def divergence(sums: Column) -> Column:
        terms = zip_with(
            first, second, lambda p, q: bin_divergence(p / sums[0], q / sums[1])
        )
        return when(array_min(sums) > 0, greatest(_array_sum(terms), lit(0.0)))

    both_non_null = col(first).isNotNull() & col(second).isNotNull()
    return when(
        both_non_null,
        sqrt(_let(array(_array_sum(first), _array_sum(second)), divergence)),
    )


def _is_within_limit(distance_col: str, limit: float, bins: int) -> Column:
    """Check a distance against its limit, allowing for sampling noise. Null distances pass.

    Noise adds about (bins - 1) / (8 n ln 2) to the squared distance; the tolerance is twice that.
    """
    tolerance = try_divide(lit((bins - 1) / (4 * math.log(2))), "n_words")
    return coalesce(col(distance_col) ** 2 <= limit**2 + tolerance, lit(True))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _array_sum(weights: Column | str) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)


def _split_words(text: str) -> Column:
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def _join_on_language(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= BROADCAST_LANGUAGES:
        return df.join(broadcast(lookup_df), "language", "left")
    return salted_join(df, lookup_df, "language", "doc_id", "left")


def _find_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    words = docs.select("language", explode_outer(_split_words("text")).alias("word"))
    short_words = words.where(length("word") <= rules.common_word_length)
    counts = short_words.groupBy("language", "word").agg(F.count("*").alias("uses"))
    # The count condition prevents the more expensive regex from being pushed below the aggregation.
    alphabetic_words = counts.where(
        when(col("uses") > 1, col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("uses"), "word")
    )
    top_words = alphabetic_words.withColumn("place", rank).where(
        col("place") <= rules.common_words
    )
    return top_words.groupBy("language").agg(
        sort_array(collect_list("word")).alias("common")
    )


def _build_document_profiles(docs: DataFrame) -> DataFrame:
    """Compute each document's counts and both histograms in one pass, without a shuffle."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parsed = docs.select(
        "doc_id",
        "lang",
        "language",
        "words",
        "common",
        length("text").alias("chars"),
        length(array_join("words", "")).alias("word_chars"),
        regexp_replace("text", r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias(
            "others"
        ),
        lines.alias("lines"),
        F.filter("words", lambda word: array_contains("common", word)).alias("hits"),
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("others", f"[^{char_class}]+", ""))

    def append_derived_counts(regex_counts: Column) -> Column:
        letters = col("word_chars") - length("others")
        symbols = aggregate(
            regex_counts, length("others"), lambda acc, count: acc - count
        )
        return concat(regex_counts, array(expr("chars - word_chars"), letters, symbols))

    class_counts = _let(
        array(*map(count_chars, CHARACTER_CLASSES.values())), append_derived_counts
    )
    word_counts = transform(
        "common", lambda word: size("hits") - size(array_remove("hits", word))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(col("words")),
    }
    return parsed.select(
        "doc_id",
        "lang",
        "language",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        class_counts.alias("class_counts"),
        array_append(word_counts, size("words") - size("hits")).alias("word_counts"),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by 64-bit hashes, each computed from the hashes of its two halves.
    """

    def combine_hashes(hashes: Column, width: int) -> Column:
        n_windows = size(hashes) - width
        halves = F.slice(hashes, 1, n_windows), F.slice(hashes, width + 1, n_windows)
        return zip_with(*halves, lambda left, right: xxhash64(left, right))

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(ordered, i - 1)["hash"], get(ordered, i + 1)["hash"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    def count_repeated_words(windows: Column) -> Column:
        indexed = transform(
            windows, lambda key, i: struct(key.alias("hash"), i.alias("start"))
        )
        starts = _let(sort_array(indexed), find_repeated_starts)
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(_let(starts, count_covered_words))

    bigrams = combine_hashes(words, 1)
    four_grams = _let(bigrams, lambda hashes: combine_hashes(hashes, 2))
    eight_grams = _let(four_grams, lambda hashes: combine_hashes(hashes, 4))
    return when(
        size(words) > REPEAT_WINDOW, _let(eight_grams, count_repeated_words)
    ).otherwise(0)


def _build_reference_profiles(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    chars = _array_sum("class_counts")
    # Rounding keeps the ratios' cardinality low, so the exact median needs little memory.
    ratios = (
        F.round(try_divide(col("class_counts")[i], chars), 3)
        for i in range(CLASS_COUNT)
    )
    word_totals = (F.sum(get("word_counts", i)) for i in range(rules.common_words + 1))
    references = profiles.groupBy("language").agg(
        F.count("*").alias("documents"),
        array(*map(median, ratios)).alias("class_reference"),
        array_compact(array(*word_totals)).alias("word_reference"),
    )
    return references.where(col("documents") >= rules.min_reference_documents).drop(
        "documents"
    )
