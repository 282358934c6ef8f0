"""Tests for the quality rules, using a pure Python reference and synthetic low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.quality import (
    DivergenceThresholds,
    find_common_words,
    drop_low_quality,
    jensen_shannon_distance,
    build_language_profiles,
    with_quality_metrics,
    with_quality_flag,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_documents,
    collect_sorted_by_id,
    get_physical_plan,
    generate_text,
    split_words,
    with_conflicting_columns,
)

CLEAN = [generate_text(seed, 40 + 10 * seed) for seed in range(40)]

# Synthetic, deliberately corrupted texts.
JUNK = [
    " ".join(f"{word}###" for word in generate_text(100).split()),
    " | ".join(word for word in generate_text(101, 200).split() if len(word) > 5),
    " ".join(str(number**3) for number in range(100, 200)),
    generate_text(102).upper(),
    generate_text(103, lang="de"),
]


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def found_counts(row) -> tuple:
    names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return tuple(row[name] for name in names)


def test_base_counts_match_python_reference(spark):
    repeated_ngram = "v w x y z v w x y z "
    boundary_texts = [repeated_ngram + " ".join(map(str, range(n))) for n in (39, 40)]
    long_text = (
        f"{generate_text(7, 60_000)}\n{generate_text(8, 900)}\n{generate_text(8, 900)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *JUNK,
        *boundary_texts,
        "a a a a a",
        "a a a a a a",
        "a b " * 4,
        long_text,
    ]
    rng = random.Random(0)
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(300)]
    metrics_df = with_quality_metrics(
        with_conflicting_columns(make_documents(spark, texts), "kept", "N_WORDS")
    )
    flagged_df = with_quality_flag(metrics_df)
    rows = collect_sorted_by_id(flagged_df)
    assert list(map(found_counts, rows)) == list(map(base_counts, texts))
    assert not any(row.kept for row in rows if row.base_failed)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(metrics_df) + get_physical_plan(flagged_df),
    )


def test_jensen_shannon_distance_on_known_histograms(spark):
    pairs = [([2, 2], [5, 5]), ([1, 0], [0, 9]), ([4, 0], [1, 1]), ([0, 0], [1, 1])]
    actual_df = spark.range(1).select(
        *(jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs)
    )
    assert tuple(actual_df.first()) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None)
    )


def test_language_profile_matches_known_values(spark):
    documents = make_documents(spark, ["b b b a a ä D, 12\n#€"])
    assert find_common_words(documents).collect() == [("en", ["b", "a", "ä"])]
    thresholds = DivergenceThresholds(
        min_characters=1, min_words=1, min_profile_documents=1
    )
    (profile,) = build_language_profiles(
        with_quality_metrics(documents), thresholds
    ).collect()
    assert profile == ("en", [300, 400, 50, 50, 100, 100], [333, 333, 333, 0, 0, 0])


def test_repeated_spam_does_not_skew_language_profile(spark):
    spam = [f"{'buy now 4$ ' * 500}{i}" for i in range(len(CLEAN) // 2)]
    filtered_df = drop_low_quality(make_documents(spark, CLEAN + spam))
    assert [row.text for row in collect_sorted_by_id(filtered_df)] == CLEAN


def test_drops_only_low_quality_documents_and_preserves_schema(spark):
    documents = with_conflicting_columns(make_documents(spark, CLEAN + JUNK), "kept")
    filtered_df = drop_low_quality(documents.union(documents))
    assert filtered_df.schema.simpleString() == documents.schema.simpleString()
    assert collect_sorted_by_id(filtered_df) == [
        row for row in collect_sorted_by_id(documents)[: len(CLEAN)] for _ in "12"
    ]


def test_divergence_checks_skip_short_texts_and_unknown_languages(spark):
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(CLEAN)]
    rows += [(-3, "q# r# s# t# u# v# w# x# y# z#", "en")]
    rows += [(-2, JUNK[4], "rare"), (-1, JUNK[4], None)]
    metrics_df = with_quality_metrics(make_corpus(spark, [*rows, (None, None, None)]))
    for row in collect_sorted_by_id(with_quality_flag(metrics_df))[:3]:
        assert (row.kept, row.character_distance, row.word_distance) == (
            True,
            None,
            None,
        )


def test_quality_flags_agree_with_labels(spark, sample_tables):
    flagged_df = queries.quality_verdicts(spark, sample_tables)
    for table in ("documents", "labels"):
        flagged_df = flagged_df.join(
            queries.read_table(spark, sample_tables, table), "doc_id", "left"
        )
    rows = flagged_df.collect()
    assert [found_counts(row) for row in rows] == [
        base_counts(row.text) for row in rows
    ]
    assert all(row.kept for row in rows if row.quality == 1 and not row.base_failed)
    low_quality_kept = [row.kept for row in rows if row.quality == 0]
    assert sum(low_quality_kept) <= 0.25 * len(low_quality_kept)
