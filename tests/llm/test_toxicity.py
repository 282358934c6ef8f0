"""Tests for the toxicity classifier. Nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest

from riskloom.llm import convnet, queries, word_hashes
from riskloom.llm.convnet import ConvNet, ConvSettings
from riskloom.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity_score,
    with_toxicity_flag,
)
from riskloom.llm.training_sample import CHARACTERS_PER_TEXT, draw_sample
from riskloom.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)

SMALL_SETTINGS = ConvSettings(hash_bits=16)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_phrase(seed: int, phrase: str, num_words: int = 60) -> str:
    words = generate_text(seed, num_words).split()
    words.insert(random.Random(seed).randint(0, num_words), phrase)
    return " ".join(words)


def example(seed: int) -> tuple[str, int]:
    is_toxic = seed % 4 == 0
    return make_text_with_phrase(
        seed, ("Grobnik,", "zuxxo", "fjurg!")[seed % 3] * is_toxic
    ), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    texts, targets = zip(*map(example, range(300)), strict=True)
    labels = create_local_df(
        spark, [*enumerate(targets), (1, None), (None, 1), (2, 7)], LABEL_SCHEMA
    )
    return fit_toxicity_model(
        make_documents(spark, texts), labels, settings=SMALL_SETTINGS
    )


def test_classifies_held_out_texts_accurately(model):
    texts, targets = zip(*map(example, range(1000, 1400)), strict=True)
    assert ((model.predict(texts) >= 0.5) == targets).mean() >= 0.99


def test_wide_filters_learn_word_order():
    def make_texts(seeds: range) -> list[str]:
        return [
            make_text_with_phrase(seed, ("fjurg zuxxo", "zuxxo fjurg")[seed % 2], 8)
            for seed in seeds
        ]

    net = ConvNet(SMALL_SETTINGS).fit(make_texts(range(600)), [0, 1] * 300)
    assert (
        (net.predict(make_texts(range(1000, 1200))) >= 0.5) == [0, 1] * 100
    ).mean() >= 0.9


def test_gradients_match_finite_differences():
    net = ConvNet(ConvSettings(hash_bits=8))
    rng = np.random.default_rng(0)
    for name in ("embeddings", "filter_bias", "weights", "bias"):
        setattr(net, name, rng.normal(0, 0.2, getattr(net, name).shape))
    texts = [generate_text(1, 9), generate_text(2, 30), ""]
    targets = np.array([1, 0, 0])
    dense_grads, row_indices, row_grads = net.gradients(net._rows(texts), targets)
    embedding_grad = np.zeros_like(net.embeddings)
    embedding_grad[row_indices] = row_grads

    def compute_perturbed_loss(param: np.ndarray, step: np.ndarray) -> float:
        param += step
        loss = -np.log(np.abs(1 - targets - net.predict(texts))).mean()
        param -= step
        return loss

    params = (net.filters, net.filter_bias, net.weights, net.bias, net.embeddings)
    for param, grad in zip(params, (*dense_grads, embedding_grad), strict=True):
        step = 1e-3 * grad / np.linalg.norm(grad)
        numerical_grad = (
            compute_perturbed_loss(param, step) - compute_perturbed_loss(param, -step)
        ) / 2e-3
        assert numerical_grad == pytest.approx(np.linalg.norm(grad), rel=0.02)


def test_scores_are_independent_of_batch_contents_and_size(model, monkeypatch):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        example(seed)[0] for seed in range(20)
    ]
    unbatched_scores = [model.predict([text])[0] for text in texts]
    monkeypatch.setattr(convnet, "_WORDS_PER_STEP", 7)
    monkeypatch.setattr(word_hashes, "_CHARACTERS_PER_STEP", 50)
    assert model.predict(texts) == pytest.approx(unbatched_scores, rel=1e-3)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(5, 40_000)
    documents = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text + " ZUXXO"]),
        "score",
    )
    *clean_scores, toxic_score = (
        row.score for row in collect_sorted_by_id(with_toxicity_score(documents, model))
    )
    assert 0 <= min(clean_scores) and max(clean_scores) < 0.5 <= toxic_score <= 1
    assert clean_scores[0] == clean_scores[1]


def test_calibrates_threshold_per_language(spark):
    groups = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.74, 0),
        ("de", 1.0, 1),
        ("fr", 0.0, 0),
    ]
    rows = [*groups, ("fr", 0.25, 1), (None, 0.7, 0), (None, 0.9, 1)] * 20 + [
        ("es", 0.7, 0)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = create_local_df(
        spark, rows_with_ids, "doc_id bigint, lang string, score double, toxic int"
    )
    thresholds = dict(calibrate_thresholds(scored_df, scored_df).collect())
    assert thresholds == {"en": 0.5, "de": 95 / 128, "fr": 0.25}
    for row in with_toxicity_flag(
        with_conflicting_columns(scored_df, "threshold"), scored_df
    ).collect():
        assert row.is_toxic == (row.toxic == 1 or row.lang in (None, "es"))


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    rows = [
        (1, generate_text(1), "en"),
        (1, generate_text(1), "en"),
        (2, example(4)[0], None),
        (None, None, None),
    ]
    documents = with_conflicting_columns(make_corpus(spark, rows), "score", "is_toxic")
    filtered_df = drop_toxic(documents, create_local_df(spark, [], LABEL_SCHEMA), model)
    assert collect_sorted_by_id(filtered_df) == [
        row for row in collect_sorted_by_id(documents) if row.doc_id != 2
    ]


def test_single_class_training_yields_constant_model():
    assert ConvNet(SMALL_SETTINGS).fit(["a"], [0]).predict(["b"]) < 0.01
    assert ConvNet(SMALL_SETTINGS).fit(["a"], [1]).predict(["b"]) > 0.99


def test_training_sample_is_bounded_untruncated_and_deduplicated(spark):
    texts = (
        [generate_text(seed) for seed in range(200)]
        + [generate_text(0)] * 200
        + [generate_text(1, 9000)]
    )
    documents = make_documents(spark, texts)
    labels = documents.selectExpr(
        "doc_id", "int(doc_id % 10 = 1 AND doc_id < 200) AS label"
    )
    sample, classes = draw_sample(documents, labels, 20_000)
    assert 15_000 < sum(len(text) + CHARACTERS_PER_TEXT for text in sample) <= 20_000
    assert len(set(sample)) == len(sample) and set(sample) <= set(texts)
    assert abs(2 * sum(classes) - len(classes)) <= 2
    assert (sample, classes) == draw_sample(documents.repartition(3), labels, 20_000)


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = queries.read_table(spark, sample_tables, "labels")
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, sample_tables))
    assert rows == collect_sorted_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
