"""Tests for PII detection and redaction with regex patterns and a CRF tagger. All personal data is synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitlens.llm import queries
from remitlens.llm.batches import lengths_to_offsets
from remitlens.llm.pii import crf, detect_pii, redact
from remitlens.llm.pii.examples import SCHEMA, generate_synthetic_examples
from remitlens.llm.pii.patterns import find_pattern_spans
from remitlens.llm.pii.tagger import train_tagger
from tests.compare import by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a_@.-+( )0",
    "b.c",
    "x@y.z",
    "1.2.",
    "255",
    "256",
    "0001",
    "4111 1111",
    "1111-1111",
    "+1 555",
    "٣",
]


def reference_spans(text: str) -> list[tuple]:
    """Find email, IP, card and phone spans using naive, unoptimized regexes."""

    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_card(match: str) -> bool:
        digits = extract_digits(match)[::-1]
        return (
            12 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=24).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1", "+1 (", "@a", "a@b.", "@."]
)
def test_patterns_avoid_excessive_backtracking_on_repetitive_input(unit):
    assert all(
        span.kind in ("ip", "email") for span in find_pattern_spans(unit * 200_000)
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 5, 2, 5, 0]
    offsets = lengths_to_offsets(np.array(lengths))
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(sum(lengths), 3))
    best_tags = []
    marginals = np.zeros_like(emissions)
    counts = np.zeros_like(transitions)
    for start, length in zip(offsets, lengths):
        paths, tokens = list(product(range(3), repeat=length)) if length else [], range(
            start, start + length
        )
        weights = np.exp(
            [
                emissions[tokens, path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
                for path in paths
            ]
        )
        best_tags += paths[weights.argmax()] if paths else []
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += probability
            np.add.at(counts, ((0, *path), (*path, 0)), probability)

    assert (
        crf.viterbi(emissions, transitions, crf.PackedBatch(offsets)).tolist()
        == best_tags
    )
    actual_marginals, actual_counts = crf.forward_backward(
        emissions, transitions, crf.PackedBatch(offsets)
    )
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(counts)


def test_tagger_has_high_precision_and_recall_on_held_out_sentences(spark, tagger):
    examples = records(generate_synthetic_examples(spark, rows=1500, seed=1))
    predictions = tagger.new_decoder()(
        pa.array([example["text"] for example in examples])
    )
    expected = {
        (row, *span.values())
        for row, example in enumerate(examples)
        for span in example["spans"]
    }
    actual = {
        (row, *span[:3]) for row, spans in enumerate(predictions) for span in spans
    }
    assert len(expected & actual) > 0.9 * max(len(expected), len(actual))


def test_tagger_learns_entity_types_from_training_data(spark):
    def make_example(seed: int) -> tuple:
        prefix = f"{random_text(seed, 3)} badge "
        return f"{prefix}QX-{1000 + seed} {random_text(-seed, 3)}", [
            ("badge", len(prefix), len(prefix) + 7)
        ]

    trained = train_tagger(
        table(spark, SCHEMA, [*map(make_example, range(60)), (None, None), ("", [])])
    )
    (spans,) = trained.new_decoder()(
        pa.array(["first line\n😀 lost badge ZZ-4711, sadly"])
    )
    assert [span[:3] for span in spans] == [("badge", 24, 31)]
    untrained = train_tagger(table(spark, SCHEMA, []))
    assert (
        redact(documents(spark, ["Dr. Ada Quill, a@b.example"]), untrained).first().text
        == "Dr. Ada Quill, [EMAIL]"
    )


def test_redacts_only_pii(spark, tagger):
    cases = {
        "😀 write to ada@mail.example.org or +44 20 7946 0958.": "😀 write to [EMAIL] or [PHONE].",
        "we met Dr. Ada Quill at noon": "we met Dr. [NAME] at noon",
        'set the token = "9f2c4e6a8b0d1f3e5a7c9b1d3f5e7a9c0b2d4f6e" first': 'set the token = "[SECRET]" first',
        "paid with 4111 1111 1111 1111 from 10.0.0.1@relay.example": "paid with [CARD] from [EMAIL]",
        random_text(1, 100_000)
        + " SSN 078-05-1120": random_text(1, 100_000)
        + " SSN [ID_NUMBER]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Order 4111111111111112 of version 3.1 left New York in 1999 for 999.1.1.1.",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*cases, *clean_texts]), "masked", "spans"
    )
    rows = sorted(
        records(redact(docs, tagger, length="n_chars")), key=lambda row: row["doc_id"]
    )
    assert [row["text"] for row in rows] == [*cases.values(), *clean_texts]
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )
    assert list(rows[0]) == docs.columns and rows[0]["masked"] == "mine"
    assert [
        row["spans"] for row in records(detect_pii(docs.filter("text IS NULL"), tagger))
    ] == [[]]
    assert redact(documents(spark, []), tagger).isEmpty()


def test_query_returns_pattern_and_secret_spans(spark, sample_dir):
    rows = by_key(queries.pii_spans(spark, sample_dir), "doc_id")
    for document in sample_rows(sample_dir, "documents"):
        row, expected = rows.pop(document["doc_id"]), reference_spans(document["text"])
        pattern_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            expected
        )
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer('(?i)token = "(.{40})"', document["text"])
        ]
        assert sorted(filter(None, row["spans"].split(","))) == sorted(
            pattern_spans + secret_spans
        )
    assert not rows
