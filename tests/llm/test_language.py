"""Tests for language identification: forward-backward correctness and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from riskloom.llm import queries, word_hashes
from riskloom.llm.crf import forward_backward
from riskloom.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_corpus,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, lang=lang), lang)
        for seed, lang in enumerate([*LANGUAGES] * 20)
    ]
    invalid_rows = [
        (100, generate_text(1), None),
        (101, "123", "digits"),
        (102, None, "no"),
        (None, "a", "x"),
    ]
    return fit_language_model(make_corpus(spark, rows + invalid_rows))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    emissions = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(emissions)
    pair_counts = np.zeros_like(transitions)
    for rows in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(rows))]
        transition_scores = [
            sum(transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        scores = np.add(
            transition_scores, [emissions[rows, path].sum() for path in paths]
        )
        for path, weight in zip(
            paths, np.exp(scores) / np.exp(scores).sum(), strict=True
        ):
            marginals[rows, path] += weight
            np.add.at(pair_counts, (path[:-1], path[1:]), weight)
    actual_marginals, actual_counts = forward_backward(emissions, transitions, lengths)
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(pair_counts)


def test_learned_transitions_label_unknown_word_from_context(model):
    assert model.languages == ("de", "en", "fr")
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()
    for lang_index, lang in enumerate(model.languages):
        *_, marginals = model.label(
            [f"{generate_text(500, 6, lang)} жж {generate_text(501, 6, lang)}"]
        )
        assert marginals[6, lang_index] > 0.9


def test_detects_language_span_boundaries(spark, model):
    parts = [
        generate_text(600, 30, "fr") + " les",
        "the " + generate_text(601, 68) + " the",
        "der und die zu",
    ]
    (row,) = identify_languages(
        make_documents(spark, ["😀 " + " ".join(parts)]), model
    ).collect()
    actual = [(span.lang, row.text[span.start : span.end]) for span in row.lang_spans]
    assert actual == list(zip(("fr", "en", "de"), parts, strict=True))
    assert (row.lang_pred, row.score) == ("en", pytest.approx(70 / 105, abs=0.02))


def test_handles_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\ufe0f",
        generate_text(1, 8_000) + " " + generate_text(2, 24_000, "de"),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts, None), "score", "lang_pred"
    )
    for input_df in (documents, documents.coalesce(1)):
        rows = collect_sorted_by_id(identify_languages(input_df, model))
        for row, text in zip(rows, texts, strict=True):
            has_letter = any(map(str.isalpha, text or ""))
            assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter
            assert bool(row.lang_spans) == has_letter
        assert (rows[-1].lang_pred, rows[-1].score) == (
            "de",
            pytest.approx(0.75, abs=0.01),
        )


def test_labels_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = [
        generate_text(seed, 5 * seed, lang)
        for seed, lang in enumerate([*LANGUAGES] * 3)
    ]
    unbatched = [
        np.concatenate(part)
        for part in zip(*(model.label([t]) for t in texts), strict=True)
    ]
    monkeypatch.setattr(word_hashes, "_CHARACTERS_PER_STEP", 50)
    for batched, expected in zip(model.label(texts)[1:], unbatched[1:], strict=True):
        assert batched == pytest.approx(expected, abs=1e-5)


def test_accuracy_on_held_out_documents(spark, sample_tables):
    documents = queries.read_table(spark, sample_tables, "documents", "doc_id", "lang")
    rows = (
        queries.document_languages(spark, sample_tables)
        .join(documents, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == documents.count() and sum(is_correct) >= 0.95 * len(is_correct) > 0
    )
