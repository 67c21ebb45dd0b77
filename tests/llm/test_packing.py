"""Tests for sequence packing: plans fit all pieces in a near-minimal number of sequences, and no tokens are lost."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitlens.llm import bpe, packing, packing_plan, queries
from tests.compare import by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    table,
    with_conflicting_columns,
)


def count_planned_sequences(histogram: np.ndarray) -> int:
    plan = packing_plan.plan_sequences(histogram)
    planned_histogram = np.zeros_like(histogram)
    for lengths, count in plan:
        assert 0 < sum(lengths) < len(histogram) and count > 0
        np.add.at(planned_histogram, list(lengths), count)
    assert (planned_histogram == histogram).all()
    return sum(count for _, count in plan)


def count_filled_sequences(rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_enumerates_all_patterns_of_up_to_three_lengths():
    histogram = np.array([0, 1, 1, 0, 1, 1, 1, 0, 1, 0, 0, 1, 1])
    expected = [
        c[::-1]
        for c in combinations_with_replacement([0, *np.flatnonzero(histogram)], 3)
        if sum(c) == 12
    ]
    assert sorted(map(tuple, packing_plan.enumerate_patterns(histogram).T)) == sorted(
        expected
    )


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    for lengths, count in (
        ((51, 26, 23), 6000),
        ((40, 33, 27), 3000),
        ((44, 28, 28), 5000),
    ):
        np.add.at(histogram, list(lengths), count)
    assert count_planned_sequences(histogram) == 14_000
    assert sum(count for _, count in packing_plan.pack_residuals(histogram)) > 14_500


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=30))
def test_plan_covers_all_pieces_for_any_histogram(counts):
    count_planned_sequences(np.array([0, *counts]))


@pytest.mark.parametrize(
    ("pieces", "median"), [(1_000, 500), (1_000_000, 100), (1_000_000, 700)]
)
def test_packing_is_near_optimal_for_lognormal_lengths(pieces, median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 1.0, pieces).astype(int)
        % 2048
        + 1
    )
    assert (
        count_planned_sequences(np.bincount(lengths, minlength=2049))
        <= 1.003 * lengths.sum() / 2048 + 1
    )


def test_assembled_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, vocabulary, library_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (62, 63, 64, 127, 128))]
    docs = with_conflicting_columns(
        documents(spark, texts), "piece", "length", "offset", "rank", "lane"
    )
    packed = packing.pack(
        packing.chunk_documents(bpe.encode(docs, vocabulary).drop("text"), capacity=64),
        capacity=64,
    )
    assert packed.first()["rank"] == "mine"

    pieces = defaultdict(dict)
    for sequence in records(packing.assemble_sequences(packed)):
        ids = bpe.ids_from_bytes(sequence["ids"])
        assert len(ids) <= 64
        for piece in sequence["pieces"]:
            pieces[piece["doc_id"]][piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    for doc_id, text in enumerate(texts):
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert pieces[doc_id] == {
            start // 64: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


def test_packing_is_independent_of_partitioning_and_handles_skew_and_duplicates(spark):
    pieces = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    assignments = by_key(packing.pack(pieces, capacity=50), "doc_id")
    assert (
        by_key(packing.pack(pieces.repartition(3), capacity=50), "doc_id")
        == assignments
    )
    baseline = list(assignments.values())
    doubled = records(packing.pack(pieces.union(pieces), capacity=50))
    assert len(doubled) == 12_000 and count_filled_sequences(
        doubled, 50
    ) <= 2.01 * count_filled_sequences(baseline, 50)


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 2048"):
        packing.pack(
            table(spark, "doc_id long, piece int, length long", [(1, 0, length)])
        )


def test_empty_input_returns_no_sequences(spark):
    assert records(queries.pack_documents(documents(spark, []))) == []


def test_query_packs_all_sample_pieces(spark, sample_dir, library_tokenizer):
    rows = records(queries.packed_pieces(spark, sample_dir))
    expected = Counter()
    for document in sample_rows(sample_dir, "documents"):
        ids = [
            *library_tokenizer.encode(document["text"], add_special_tokens=False).ids,
            0,
        ]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected[
                document["doc_id"],
                start // 2048,
                start,
                len(piece),
                crc32(bpe.ids_to_bytes(piece)),
            ] += 1
    assert Counter(tuple(row.values())[:5] for row in rows) == expected
    assert (
        count_filled_sequences(rows, 2048)
        <= sum(row["length"] for row in rows) / 2048 + 2
    )
