"""Quality filters based on repetition counts and divergence from per-language profiles.

Implemented entirely with DataFrame expressions. The first pass finds each language's common words,
and the second computes per-row metrics. All later steps use only those metrics.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    drop_last,
    let,
    quoted,
    sanitized_text,
    ngram_at,
    with_lookup_fields,
    split_words,
)
from riskloom.sources.storage import cut_lineage

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Lowercase or caseless letters, whitespace, uppercase letters, prose punctuation, and digits.
# All remaining characters fall into a final symbol class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\s\p{Z}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"""[.,;:!?¿¡'"()\p{Pd}\p{Pi}\p{Pf}。、，]+""",
    r"\p{N}+",
)

# A language's most frequent alphabetic words are binned by rank: 1, 2-3, 4-7, 8-15 and 16-31. By
# Zipf's law the bins have similar counts, so even short texts fill them. Other words go in bin 0.
WORD_BINS = 5
NUM_COMMON_WORDS = 2**WORD_BINS - 1

_POSITION_BITS = 31


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum Jensen-Shannon distances (0 to 1) and the minimum text lengths they apply to.

    Histograms of short texts are dominated by sampling noise. The squared threshold is therefore
    raised by ``noise_allowance`` times the divergence expected by chance at the text's length.
    """

    max_character_distance: float = 0.3
    max_word_distance: float = 0.25
    noise_allowance: float = 4.0
    min_characters: int = 200
    min_words: int = 30
    min_profile_documents: int = 10


def find_common_words(documents: DataFrame) -> DataFrame:
    """Return the most frequent ``words`` per non-null ``lang``, breaking ties lexicographically."""
    texts = documents.filter(F.col("lang").isNotNull())
    words = texts.select("lang", F.explode(split_words(sanitized_text())).alias("word"))
    # In the aggregate the regex runs once per distinct word; a filter would run it per occurrence.
    frequency = F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.count("*")).alias(
        "uses"
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    ranked = (
        words.groupBy("lang", "word")
        .agg(frequency)
        .filter("uses > 0")
        .withColumn("rank", rank)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return (
        ranked.filter(F.col("rank") <= NUM_COMMON_WORDS)
        .groupBy("lang")
        .agg(sorted_words.alias("words"))
    )


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add counts, ``base_failed`` and two histograms to documents with ``text`` and ``lang``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram).
    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or more
    than 20% repeated words. ``character_histogram`` holds counts per character class, and
    ``word_histogram`` holds counts per rank bin of the language's common words.

    Long texts are not truncated, duplicate rows are preserved, and existing output columns are
    overwritten.
    """

    def compute_metrics(lookup: Column) -> Column:
        def measure_text(text: Column) -> Column:
            word_metrics = let(
                split_words(text), lambda words: _word_metrics(words, lookup["words"])
            )
            lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
            return F.struct(
                word_metrics.alias("words"),
                _character_metrics(text).alias("characters"),
                let(lines, _count_duplicates).alias("repeated_lines"),
            )

        return let(let(sanitized_text(), measure_text), _metrics_struct)

    return with_lookup_fields(
        documents, F.col("lang"), find_common_words(documents), compute_metrics
    )


def build_language_profiles(
    metrics: DataFrame, thresholds: DivergenceThresholds = DivergenceThresholds()
) -> DataFrame:
    """Build reference histograms for each non-null ``lang``, in parts per thousand.

    Each bin is the median proportion over texts that meet the minimum length, making it robust to
    junk and very large documents. A histogram is null if too few texts qualify.
    """

    def median_histogram(name: str, num_bins: int, min_count: int) -> Column:
        total = _array_sum(F.col(name))
        divisor = F.when(total >= max(min_count, 1), total)
        # An exact median keeps a count per distinct value, so round to limit cardinality.
        medians = (
            F.median(F.round(1000.0 * F.col(name)[i] / divisor))
            for i in range(num_bins)
        )
        has_enough_documents = F.count(divisor) >= thresholds.min_profile_documents
        return F.when(has_enough_documents, F.array(*medians)).alias(name)

    by_language = metrics.filter(F.col("lang").isNotNull()).groupBy("lang")
    return by_language.agg(
        median_histogram(
            "character_histogram", len(CHARACTER_CLASSES) + 1, thresholds.min_characters
        ),
        median_histogram("word_histogram", WORD_BINS + 1, thresholds.min_words),
    )


def with_quality_flag(
    metrics: DataFrame, thresholds: DivergenceThresholds = DivergenceThresholds()
) -> DataFrame:
    """Add the ``kept`` flag and each histogram's distance from the row's language profile.

    A text is kept unless ``base_failed`` is true, or ``character_distance`` or ``word_distance``
    exceeds its threshold. A distance is null, and ignored, if the text is too short or its language
    is null or has no profile. The input is materialised to avoid recomputing the metrics, so drop
    wide columns first. Existing output columns are overwritten.
    """

    def compare_to_profile(
        name: str, profile: Column, min_count: int, max_distance: float
    ) -> tuple[Column, Column]:
        total = _array_sum(F.col(name))
        distance = F.when(
            total >= min_count, jensen_shannon_distance(F.col(name), profile[name])
        )
        sampling_noise = F.try_divide(F.size(name) - 1, 8 * math.log(2) * total)
        return distance, distance > F.sqrt(
            max_distance**2 + thresholds.noise_allowance * sampling_noise
        )

    def evaluate_quality(profile: Column) -> Column:
        character_distance, is_character_outlier = compare_to_profile(
            "character_histogram",
            profile,
            thresholds.min_characters,
            thresholds.max_character_distance,
        )
        word_distance, is_word_outlier = compare_to_profile(
            "word_histogram",
            profile,
            thresholds.min_words,
            thresholds.max_word_distance,
        )
        is_rejected = F.coalesce(
            F.col("base_failed") | is_character_outlier | is_word_outlier, F.lit(False)
        )
        return F.struct(
            (~is_rejected).alias("kept"),
            character_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
        )

    materialised = cut_lineage(metrics)
    return with_lookup_fields(
        materialised,
        F.col("lang"),
        build_language_profiles(materialised, thresholds),
        evaluate_quality,
    )


def drop_low_quality(
    documents: DataFrame, thresholds: DivergenceThresholds = DivergenceThresholds()
) -> DataFrame:
    """Return the documents that pass the quality filters, with all columns unchanged."""
    other_columns = [quoted(name) for name in documents.drop("text").columns]
    wrapped = documents.select(F.struct(*other_columns).alias("others"), "text", "lang")
    filtered = with_quality_flag(with_quality_metrics(wrapped), thresholds).filter(
        "kept"
    )
    return filtered.select("others.*", "text").select(*map(quoted, documents.columns))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two histograms, or null if either is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalise_histogram(left),
        _normalise_histogram(right),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _metrics_struct(measures: Column) -> Column:
    words = measures["words"]
    characters = measures["characters"]
    counts = {
        "n_words": words["count"],
        "word_chars": characters["in_words"],
        "n_symbols": characters["symbols"],
        "n_dup_lines": measures["repeated_lines"],
        "n_repeat_words": words["repeated"],
    }
    counts = {name: count.cast("bigint") for name, count in counts.items()}
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return F.struct(
        *(count.alias(name) for name, count in counts.items()),
        ((counts["n_words"] < MIN_WORDS) | is_repetitive).alias("base_failed"),
        characters["histogram"].alias("character_histogram"),
        words["histogram"].alias("word_histogram"),
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _word_metrics(words: Column, common_words: Column) -> Column:
    return F.struct(
        F.size(words).alias("count"),
        _count_repeated_words(words).alias("repeated"),
        _word_histogram(words, common_words).alias("histogram"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. Overlaps are counted only once."""

    def build_ngram(start: Column) -> Column:
        return F.struct(
            ngram_at(words, start, REPEAT_WINDOW).alias("text"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return _array_sum(F.transform(starts, count_new_words))

    ngrams = F.sort_array(F.transform(_candidate_repeat_starts(words), build_ngram))
    return let(let(ngrams, find_repeat_starts), count_covered_words)


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the starts of n-grams that share a hash of their first two and last two words.

    Building every n-gram string would cost more than all other metrics combined. Instead, each is
    packed into one integer, with the hash in the high bits and the start position in the low bits.
    """

    def build_sorted_keys(bigram_hashes: Column) -> Column:
        def pack_key(first_hash: Column, start: Column) -> Column:
            combined_hash = first_hash.bitwiseXOR(
                F.shiftright(bigram_hashes[start + (REPEAT_WINDOW - 2)], 7)
            )
            return F.shiftleft(combined_hash, _POSITION_BITS).bitwiseOR(start)

        return F.sort_array(
            F.transform(drop_last(bigram_hashes, REPEAT_WINDOW - 2), pack_key)
        )

    def pair_if_same_hash(left: Column, right: Column) -> Column:
        return F.when(
            F.shiftright(left.bitwiseXOR(right), _POSITION_BITS) == 0,
            F.array(left, right),
        )

    keys = let(
        _map_adjacent_pairs(words, lambda left, right: F.xxhash64(left, right)),
        build_sorted_keys,
    )
    collisions = F.flatten(
        F.array_compact(
            let(
                keys,
                lambda sorted_keys: _map_adjacent_pairs(sorted_keys, pair_if_same_hash),
            )
        )
    )
    mask = 2**_POSITION_BITS - 1
    return F.transform(
        F.array_distinct(collisions), lambda key: key.bitwiseAND(mask).cast("int")
    )


def _map_adjacent_pairs(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return F.zip_with(drop_last(items, 1), F.slice(items, 2, F.size(items)), combine)


def _character_metrics(text: Column) -> Column:
    """Compute character metrics, stripping runs of a-z and spaces first so regexes scan less."""

    def build_metrics(num_spaces: Column, remaining: Column) -> Column:
        stripped_counts = F.array(
            F.length(text) - F.length(remaining) - num_spaces, num_spaces
        )
        remaining_counts = _class_counts(remaining, CHARACTER_CLASSES)
        histogram = F.zip_with(
            remaining_counts,
            stripped_counts,
            lambda n, extra: n + F.coalesce(extra, F.lit(0)),
        )
        return F.struct(
            (
                F.length(text) - num_spaces - F.regexp_count(remaining, F.lit(r"\s"))
            ).alias("in_words"),
            F.regexp_count(remaining, F.lit("[#*$%&|<>]")).alias("symbols"),
            histogram.alias("histogram"),
        )

    remaining = F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
    num_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return let(
        num_spaces,
        lambda count: let(remaining, lambda chars: build_metrics(count, chars)),
    )


def _class_counts(text: Column, classes: tuple[str, ...]) -> Column:
    if not classes:
        return F.array(F.length(text))

    def count_classes(remaining: Column) -> Column:
        return F.concat(
            F.array(F.length(text) - F.length(remaining)),
            _class_counts(remaining, classes[1:]),
        )

    return let(F.regexp_replace(text, classes[0], ""), count_classes)


def _word_histogram(words: Column, common_words: Column) -> Column:
    def assign_bins(common_words_csv: Column) -> Column:
        max_length = F.array_max(F.transform(common_words, F.octet_length))
        candidates = let(
            max_length,
            lambda size: F.filter(words, lambda w: F.octet_length(w) <= size),
        )
        ranks = F.transform(
            candidates, lambda word: F.find_in_set(word, common_words_csv)
        )
        return F.transform(F.array_remove(ranks, 0), _rank_bin)

    def count_per_bin(bins: Column) -> Column:
        counts = (
            F.size(bins) - F.size(F.array_remove(bins, n + 1)) for n in range(WORD_BINS)
        )
        return F.array(F.size(words) - F.size(bins), *counts)

    return let(let(F.concat_ws(",", common_words), assign_bins), count_per_bin)


def _rank_bin(rank: Column) -> Column:
    return F.log2(2 * rank + 1).cast("int")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _normalise_histogram(histogram: Column) -> Column:
    return let(
        histogram,
        lambda bins: F.transform(bins, lambda n: F.try_divide(n, _array_sum(bins))),
    )
