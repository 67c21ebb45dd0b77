"""Tests for quality filtering: parity with reference SQL, rule thresholds and shrinkage of host failure rates."""

from functools import partial

import duckdb
import numpy as np
import pytest

from remitlens.llm import quality, queries
from tests.compare import assert_same_rows, by_key, records
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.metrics import collect_stage_metrics


@pytest.mark.parametrize(
    "texts", [None, EDGE_CASE_TEXTS, []], ids=["sample", "odd", "empty"]
)
def test_signals_match_reference_sql(spark, sample_dir, tmp_path, texts):
    if texts is not None:
        documents(spark, texts, source=None).write.parquet(
            str(tmp_path / "documents.parquet")
        )
    data_dir = sample_dir if texts is None else str(tmp_path)
    connection = duckdb.connect().register(
        "documents", queries.read_table(spark, data_dir, "documents").toArrow()
    )
    expected = connection.sql(queries.QUALITY_SIGNALS_SQL)
    result = queries.document_quality(spark, data_dir)
    rows = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    assert_same_rows(records(result.select(*expected.columns)), rows)
    assert result.filter("base_failed AND kept").isEmpty()


def test_each_rule_at_its_boundary(spark):
    def make_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    cases = {
        make_words(50): [],
        make_words(49): ["too_short"],
        make_words(30) + " x" * 30: [],
        make_words(29) + " x" * 30: ["repeated_words"],
        make_words(50) + "#" * 10: [],
        make_words(50) + "#" * 11: ["symbols"],
        make_words(38) + "".join(f"\nagain\nv{i}" for i in range(6)): [],
        make_words(36)
        + "".join(f"\nagain\nv{i}" for i in range(7)): ["duplicate_lines"],
    }
    results = by_key(
        quality.evaluate_documents(quality.with_signals(documents(spark, cases))),
        "text",
    )
    assert {text: row["failed_rules"] for text, row in results.items()} == cases
    assert all(row["kept"] == (not row["failed_rules"]) for row in results.values())


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 8000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist()
    )
    prior = quality.fit_prior(
        table(spark, "host_documents long, host_failures long", counts), min_strength=1
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.12)


def test_rejects_high_failure_rate_host_only_with_sufficient_sample_size(spark):
    hosts = {f"site{i}.example": (1, 19) for i in range(12)} | {
        "tiny.example": (3, 1),
        None: (50, 1),
    }
    hosts |= {"https://user@WWW.Spam.example:8080/a": (45, 5), "spam.example": (45, 5)}
    texts = [
        (host, text)
        for host, (n_failed, n_passed) in hosts.items()
        for text in ["junk"] * n_failed + [random_text(1)] * n_passed
    ]
    rows = [
        (doc_id, text, "en", host, len(text))
        for doc_id, (host, text) in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "host", "kept", "n_words", "host_rejected"
    )
    filtered_docs = quality.filter_by_quality(docs)
    assert (
        filtered_docs.columns == docs.columns
        and filtered_docs.first()["kept"] == "mine"
    )
    expected = {
        host: n_passed
        for host, (_, n_passed) in hosts.items()
        if "pam" not in str(host)
    }
    assert (
        by_key(filtered_docs.groupBy("source").count(), "source", "count") == expected
    )

    rates_df = (
        quality.evaluate_documents(quality.with_signals(docs))
        .select("host", "host_failure_rate")
        .distinct()
    )
    rates = by_key(rates_df, "host", "host_failure_rate")
    assert (
        0.05
        < rates["site0.example"]
        < rates["tiny.example"]
        < 0.5
        < rates["spam.example"]
        < 0.9
        and rates[None] is None
    )


def test_filter_avoids_shuffle_when_accepted_hosts_exceed_broadcast_limit(
    spark, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        quality,
        "broadcast_if_small",
        partial(quality.broadcast_if_small, limit_bytes=4096),
    )
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, random_text(n), "en", f"site{n}.example", None) for n in range(2000)],
    )
    filtered_docs = quality.filter_by_quality(docs)
    assert (
        sum(collect_stage_metrics(spark, filtered_docs.toArrow).shuffled) == 0
        and filtered_docs.count() == 2000
    )
