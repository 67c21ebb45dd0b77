"""Tests for language identification: held-out accuracy, score calibration and rejection of unknown scripts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from remitlens.llm import language, language_model, queries
from remitlens.llm.language_model import LanguageModel, TrainingConfig
from tests.compare import by_key, records
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    table,
    with_conflicting_columns,
)

# Synthetic languages that share most of their letters.
ALPHABETS = {"aa": "etaoinshr", "bb": "etaoinsdl", "cc": "etaoiäöhd"}
FAST_TRAINING = TrainingConfig(steps=4000)


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (random_text(seed, 60, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(400)
    ]
    edge_cases = [
        (None, "aa"),
        ("1234", "digits"),
        ("unlabelled", None),
        *[examples[0]] * 500,
    ]
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, *pair, None, None)
            for doc_id, pair in enumerate(examples + edge_cases)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return language.train(labelled, training=FAST_TRAINING)


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    rows = by_key(queries.document_languages(spark, sample_dir), "doc_id")
    labels = {
        row["doc_id"]: row["lang"] for row in sample_rows(sample_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        rows.keys() == labels.keys()
        and {doc_id for doc_id, row in rows.items() if row["held_out"]} == held_out
    )
    assert (
        np.mean([rows[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows.values()]) < 0.01


def test_scores_are_calibrated_on_short_texts(model):
    seeds = range(1000, 2000)
    cases = [
        (random_text(seed, 1 + seed % 4, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in seeds
    ]
    predictions, scores, _ = model.new_predictor()(
        pa.array([text for text, _ in cases])
    )
    is_correct = np.array(
        [
            prediction == lang
            for prediction, (_, lang) in zip(predictions.to_pylist(), cases)
        ]
    )
    assert 0.8 < is_correct.mean() < 0.99 and scores.mean() == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        is_correct[scores > 0.95].mean() > 0.95 > 0.7 > is_correct[scores < 0.6].mean()
    )


def test_rejects_unknown_script_and_scores_full_text(spark, model):
    mixed_text = (
        random_text(1, 2000, ALPHABETS["aa"])
        + " "
        + random_text(2, 200_000, ALPHABETS["bb"])
    )
    texts = [
        None,
        "",
        "12 + 3!",
        random_text(3, 40, "абвгдежз"),
        mixed_text,
        random_text(4, 40, ALPHABETS["cc"]).upper(),
    ]
    rows = records(language.identify(documents(spark, texts), model).orderBy("doc_id"))
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0.0)] * 3
    assert [row["rejected"] for row in rows] == [True, True, True, True, False, False]
    assert [row["lang_pred"] for row in rows[4:]] == ["bb", "cc"] and rows[3][
        "lang_pred"
    ] in ALPHABETS


def test_accepts_mixtures_of_two_known_languages(sample_dir):
    rows = sample_rows(sample_dir, "documents")
    model = LanguageModel.fit(
        [row["text"][:1000] for row in rows],
        [row["lang"] for row in rows],
        FAST_TRAINING,
    )
    german, french = (
        " ".join(row["text"] for row in rows if row["lang"] == lang)
        for lang in ("de", "fr")
    )
    mixed_texts = [
        f"{german[:size]} {french[: 4000 - size]}" for size in range(0, 4000, 20)
    ]
    _, scores, rejected = model.new_predictor()(pa.array(mixed_texts))
    assert scores.min() < 0.55 and not rejected.any()


def test_scores_are_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS[:-2]]
        + [random_text(seed) for seed in range(20)]
        + ["eta" * 500]
    )
    expected = model.new_predictor()(texts)[1]
    monkeypatch.setattr(language_model, "_CHARACTERS_PER_STEP", 37)
    monkeypatch.setattr(language_model, "_WORDS_PER_STEP", 11)
    assert model.new_predictor()(texts)[1] == pytest.approx(expected, abs=1e-4)


def test_training_is_independent_of_partitioning_and_ignores_invalid_rows(
    labelled, model
):
    retrained = language.train(
        with_conflicting_columns(labelled.repartition(3), "label", "draw", "rank"),
        training=FAST_TRAINING,
    )
    assert (
        model.languages == list(ALPHABETS)
        and (retrained.embeddings == model.embeddings).all()
    )


def test_training_sample_is_bounded_and_balanced(labelled, monkeypatch):
    monkeypatch.setattr(
        LanguageModel, "fit", lambda texts, labels, training: (texts, labels)
    )
    texts, labels = language.train(
        labelled, language.SampleBounds(per_language=50, in_all=90, excerpt_chars=20)
    )
    assert sorted(labels) == sorted(list(ALPHABETS) * 30) and {
        len(text) for text in texts
    } == {20}


@pytest.mark.parametrize("lang", [None, "en"], ids=["no labels", "one language"])
def test_keeps_texts_with_letters_when_trained_on_fewer_than_two_languages(spark, lang):
    docs = with_conflicting_columns(
        documents(spark, [None, "42", "some words", "some words"], lang),
        "score",
        "rejected",
    )
    filtered_docs = language.filter_identified(
        docs, language.train(docs, training=FAST_TRAINING)
    )
    assert filtered_docs.columns == docs.columns and by_key(
        filtered_docs, "doc_id", "rejected"
    ) == {2: "mine", 3: "mine"}
