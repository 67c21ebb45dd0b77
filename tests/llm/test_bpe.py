"""Tests that BPE encoding and decoding exactly match the ``tokenizers`` library."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitlens.llm import bpe, queries
from remitlens.llm.batches import WordCache
from tests.compare import by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aab'sS .!1\ń Σİß",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "😀",
]


def assert_encoding_matches_library(
    texts: list[str], encoder: bpe.Encoder, library_tokenizer
) -> None:
    expected = [
        encoding.ids
        for encoding in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        bpe.ids_from_bytes(ids)
        for ids in encoder(pa.array(texts, pa.string())).to_pylist()
    ] == expected


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.Encoder:
    return bpe.Encoder(vocabulary)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_library_for_arbitrary_text(encoder, library_tokenizer, texts):
    assert_encoding_matches_library(texts, encoder, library_tokenizer)


def test_encoding_matches_library_for_common_and_repeated_characters(
    encoder, library_tokenizer
):
    texts = [
        f"{char} a{char}b {char}{char}. 1{char}'s" for char in map(chr, range(0x3100))
    ]
    repeated_texts = [
        pattern * count
        for pattern in ("a", "!", "ab", "é", "ha")
        for count in range(40)
    ]
    assert_encoding_matches_library(texts + repeated_texts, encoder, library_tokenizer)


def test_word_cache_returns_all_results_when_full():
    cache = WordCache(
        lambda words: pa.array([len(word) for word in words.to_pylist()], pa.int64()),
        capacity=3,
    )
    for words in (["a", "bb"], ["ccc", "a", "dddd"], [], ["eeeee", "dddd", "bb"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))


def test_round_trip_matches_library_for_edge_case_documents(
    spark, vocabulary, library_tokenizer
):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "ids", "decoded")
    rows = records(bpe.decode(bpe.encode(docs.union(docs), vocabulary), vocabulary))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert bpe.ids_from_bytes(row["ids"]) == ids and row["_result"] == "mine"
        assert row["decoded"] == library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_encodes_invalid_utf8_as_replacement_character(
    spark, vocabulary, library_tokenizer
):
    # The text is deliberately corrupted: 0xFF is not valid UTF-8.
    ids = (
        bpe.encode(spark.sql("SELECT string(X'61FF62') AS text"), vocabulary)
        .select("ids")
        .first()
        .ids
    )
    assert bpe.ids_from_bytes(ids) == library_tokenizer.encode("a�b").ids


def test_decodes_null_special_and_unknown_ids(spark, vocabulary):
    encoded = table(
        spark,
        "key int, ids binary",
        [(1, None), (2, bpe.ids_to_bytes([0, 999_999, 49_407]))],
    )
    assert by_key(bpe.decode(encoded, vocabulary), "key", "decoded") == {
        1: "",
        2: "! <|endoftext|>",
    }


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="with word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="a later merge"):
        bpe.MergeTable([(3, 0, 2), (0, 1, 3)], tokens=4)


def test_token_round_trip_query_hashes_every_sample_document(
    spark, sample_dir, library_tokenizer
):
    rows = by_key(queries.token_round_trip(spark, sample_dir), "doc_id")
    for document in sample_rows(sample_dir, "documents"):
        ids = library_tokenizer.encode(document["text"], add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (bpe.ids_to_bytes(ids), decoded)
        )
        assert list(rows.pop(document["doc_id"]).values())[1:] == [len(ids), *digests]
    assert not rows
