"""Tests for the corpus pipeline: per-stage effects, pass-through of clean documents and edge-case inputs."""

import pytest

import corpus_pipeline
from remitlens.plans.checkpoints import materialize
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


def test_each_stage_drops_or_modifies_only_targeted_documents(spark):
    clean_texts = [random_text(seed, 1500) for seed in range(40)]
    # The email address is synthetic.
    dirty_texts = {
        100: "too short",
        101: random_text(101, 100).replace(" ", " | "),
        102: " ".join(map(str, range(1000, 1100))),
        103: clean_texts[0],
        104: clean_texts[1].upper() + " again",
        105: random_text(105, 100) + " ada@mail.example",
    }
    rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text))
        for doc_id, text in [*enumerate(clean_texts), *dirty_texts.items()]
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids[name] = (
            by_key(input_docs, "doc_id").keys() - by_key(docs, "doc_id").keys()
        )
    assert dropped_ids == {
        "quality_rules": {100, 101},
        "language_id": {102},
        "simhash_near_dedup": {103, 104},
        "pii": set(),
    }
    assert by_key(docs, "doc_id", "text") == {
        **dict(enumerate(clean_texts)),
        105: random_text(105, 100) + " [EMAIL]",
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(spark, name, stage):
    edge_cases = documents(spark, [*EDGE_CASE_TEXTS, random_text(1)]).union(
        table(spark, DOCUMENT_SCHEMA, [(None, random_text(2), None, None, None)])
    )
    docs = with_conflicting_columns(
        edge_cases.union(edge_cases),
        "kept",
        "score",
        "fingerprint",
        "spans",
        "ids",
        "length",
        "host",
        "masked",
    )
    result = stage(spark, docs, "")
    assert {None, len(EDGE_CASE_TEXTS)} <= {row["doc_id"] for row in records(result)}
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_drops_low_quality_and_duplicate_sample_documents(spark, sample_dir):
    packed_ids = {
        row["doc_id"] for row in records(corpus_pipeline.run(spark, sample_dir))
    }
    texts = {row["doc_id"]: row["text"] for row in sample_rows(sample_dir, "documents")}
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    labels = sample_rows(sample_dir, "labels")
    high_quality_ids, low_quality_ids = (
        {row["doc_id"] for row in labels if row["quality"] == quality}
        for quality in (1, 0)
    )
    assert not packed_ids & low_quality_ids and len(
        packed_ids & high_quality_ids
    ) > 0.75 * len(high_quality_ids)
