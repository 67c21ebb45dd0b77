"""Tests that models beat their baselines on holdout claims, avoid target leakage and are reused once saved."""

from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from remitlens.learning import payments
from remitlens.learning.causes import CLASSES
from remitlens.learning.classifier import TokenClassifier
from remitlens.queries import learning
from tests.compare import by_key, records, sql_records
from tests.rows import claim, denial, payment, write_inputs

CUTOFF = datetime(2025, 7, 1)
MODELS = [
    learning.cause_classifier,
    learning.hybrid_detection,
    learning.denial_risk,
    learning.expected_payment,
]

parametrize_models = pytest.mark.parametrize(
    "query", MODELS, ids=lambda query: query.__name__
)


def grouped(data_dir: str, query: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in sql_records(data_dir, query):
        groups[row["claim_id"]].append(row)
    return groups


def true_causes(data_dir: str) -> dict[str, str]:
    labels = sql_records(data_dir, "ingest_labels")
    causes = {
        row["claim_id"]: row["injected_error"] if row["is_preventable"] else "none"
        for row in labels
    }
    return {claim_id: cause for claim_id, cause in causes.items() if cause}


def recent_denied_claims(data_dir: str) -> dict[str, tuple]:
    """Return the rule-based cause and denied dollars for each denied claim with no service date before the cutoff."""
    flagged = grouped(data_dir, "detected_leakage")
    return {
        claim_id: (
            min(
                (row["detected_cause"] for row in flagged[claim_id]),
                key=CLASSES.index,
                default="none",
            ),
            sum(round((row["denied_amount"] or 0) * 100) for row in rows) / 100,
        )
        for claim_id, rows in grouped(data_dir, "fct_denials").items()
        if not any(
            row["service_date"] and row["service_date"] < CUTOFF.date() for row in rows
        )
    }


def staged_versions(data_dir: str, select) -> dict[str, dict]:
    """Return the version of each claim that ``select`` picks by ``received_at``, unless it is quarantined."""
    quarantined = {
        (row["claim_id"], row["received_at"])
        for row in sql_records(data_dir, "claim_quarantine")
    }
    versions = (
        select(rows, key=lambda row: row["received_at"])
        for rows in grouped(data_dir, "ingest_claims").values()
    )
    return {
        row["claim_id"]: row
        for row in versions
        if (row["claim_id"], row["received_at"]) not in quarantined
    }


def evaluation(spark, model_dir) -> dict:
    (metrics,) = records(spark.read.parquet(f"{model_dir}/evaluation.parquet"))
    return metrics


def assert_approx_equal(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys() != set()
    assert all(
        actual[claim_id] == pytest.approx(expected[claim_id], abs=1e-6)
        for claim_id in actual
    )


@pytest.fixture(scope="module")
def trained(spark, messy_dir, tmp_path_factory) -> dict:
    """Train each model on the messy dataset and return its directory and predictions, keyed by query."""
    model_dirs = {query: str(tmp_path_factory.mktemp("model")) for query in MODELS}
    return {
        query: (path, by_key(query(spark, messy_dir, path), "claim_id"))
        for query, path in model_dirs.items()
    }


def test_cause_classifier_has_lower_error_rate_than_rules(spark, sample_dir, tmp_path):
    rows = by_key(
        learning.cause_classifier(spark, sample_dir, str(tmp_path)), "claim_id"
    )
    labels = true_causes(sample_dir)
    model_error = fmean(
        rows[i]["predicted_cause"] != labels[i] for i in rows.keys() & labels.keys()
    )
    rule_error = fmean(
        rows[i]["rule_cause"] != labels[i] for i in rows.keys() & labels.keys()
    )
    assert model_error <= 0.5 * rule_error
    metrics = evaluation(spark, tmp_path)
    assert (metrics["model_accuracy"], metrics["rule_accuracy"]) == pytest.approx(
        (1 - model_error, 1 - rule_error)
    )


def test_hybrid_detection_classifies_denials_missed_by_rules(
    spark, sample_dir, tmp_path
):
    rows = by_key(
        learning.hybrid_detection(spark, sample_dir, str(tmp_path)), "claim_id"
    )
    labels = true_causes(sample_dir)
    pairs = [
        (row["final_cause"], labels[i])
        for i, row in rows.items()
        if row["decided_by"] == "model" and i in labels
    ]
    assert sum(pred != actual for pred, actual in pairs) <= 0.6 * sum(
        actual != "none" for _, actual in pairs
    )
    metrics = evaluation(spark, tmp_path)
    assert metrics["unclassified_share_after"] < metrics["unclassified_share_before"]


def test_denial_risk_outperforms_base_rate(spark, sample_dir, tmp_path):
    risk = by_key(
        learning.denial_risk(spark, sample_dir, str(tmp_path)),
        "claim_id",
        "denial_probability",
    )
    remits = grouped(sample_dir, "ingest_remits")
    train_ids = (
        i
        for i, row in staged_versions(sample_dir, min).items()
        if row["received_at"] < CUTOFF
    )
    train_flags = (
        [row["denial_flag"] for row in remits[i] if row["received_at"] < CUTOFF]
        for i in train_ids
    )
    base_rate = fmean(any(flags) for flags in train_flags if flags)
    denied = {
        i: any(row["denial_flag"] for row in remits[i]) for i in risk if remits[i]
    }
    model_brier = fmean((risk[i] - y) ** 2 for i, y in denied.items())
    baseline_brier = fmean((base_rate - y) ** 2 for y in denied.values())
    assert model_brier <= 0.5 * baseline_brier
    assert list(evaluation(spark, tmp_path).values()) == pytest.approx(
        [len(denied), model_brier, baseline_brier]
    )


def test_fee_schedule_outperforms_flat_rate(spark, sample_dir, tmp_path):
    predicted = by_key(
        learning.expected_payment(spark, sample_dir, str(tmp_path)),
        "claim_id",
        "expected_paid",
    )
    billed = {
        i: row["billed_amount"] or 0
        for i, row in staged_versions(sample_dir, max).items()
    }
    ledger = sql_records(sample_dir, "claim_status_merge")
    settled = (
        row
        for row in ledger
        if (row["remits"], row["claim_status"]) == (1, "accepted")
        and row["net_paid"] > 0
    )
    paid = {
        row["claim_id"]: row["net_paid"]
        for row in settled
        if billed.get(row["claim_id"], 0) > 0
    }
    train_ids = paid.keys() - predicted.keys()
    holdout_ids = paid.keys() & predicted.keys()
    flat_rate = sum(paid[i] for i in train_ids) / sum(billed[i] for i in train_ids)
    model_error = sum(abs(predicted[i] - paid[i]) for i in holdout_ids)
    baseline_error = sum(abs(flat_rate * billed[i] - paid[i]) for i in holdout_ids)
    assert model_error <= 0.5 * baseline_error
    assert list(evaluation(spark, tmp_path).values()) == pytest.approx(
        [len(holdout_ids), model_error, baseline_error]
    )


def test_new_claims_get_denial_risk_and_expected_payment(messy_dir, trained):
    def billed(rows) -> dict:
        return {row["claim_id"]: row["billed_amount"] for row in rows}

    def get_new_versions(select) -> list[dict]:
        return [
            row
            for row in staged_versions(messy_dir, select).values()
            if row["received_at"] >= CUTOFF
        ]

    risks = trained[learning.denial_risk][1]
    estimates = trained[learning.expected_payment][1]
    assert billed(risks.values()) == billed(get_new_versions(min))
    assert all(0 <= row["denial_probability"] <= 1 for row in risks.values())
    assert billed(estimates.values()) == billed(
        row for row in get_new_versions(max) if (row["billed_amount"] or 0) > 0
    )
    assert all(
        0 <= row["expected_paid"] <= row["billed_amount"] for row in estimates.values()
    )


@parametrize_models
def test_predictions_are_independent_of_holdout_outcomes_and_row_order(
    spark, messy, trained, tmp_path, query
):
    predictions = trained[query][1]
    tables = {table: rows[::-1] for table, rows in messy.items()}
    if query in (learning.cause_classifier, learning.hybrid_detection):
        tables["labels"] = [
            row for row in tables["labels"] if row["claim_id"] not in predictions
        ]
    elif query is learning.denial_risk:
        tables["remits"] = [
            row for row in tables["remits"] if row["received_at"] < CUTOFF
        ]
    else:
        tables["remits"] = [
            row for row in tables["remits"] if row["claim_id"] not in predictions
        ]
    assert_approx_equal(
        by_key(query(spark, write_inputs(tmp_path, **tables)), "claim_id"), predictions
    )


@parametrize_models
def test_saved_model_scores_without_retraining(
    spark, messy_dir, trained, monkeypatch, query
):
    monkeypatch.delattr(TokenClassifier, "fit")
    monkeypatch.delattr(payments, "fit_fee_schedule")
    model_dir, predictions = trained[query]
    assert_approx_equal(
        by_key(query(spark, messy_dir, model_dir), "claim_id"), predictions
    )


@parametrize_models
def test_model_predicts_without_training_data(spark, tmp_path, query):
    new_claim = claim(
        "A",
        service_date="2025-08-01",
        submission_date="2025-08-02",
        received_at="2025-08-02",
    )
    data_dir = write_inputs(
        tmp_path,
        [new_claim],
        [payment("A", denial_flag=True, received_at="2025-09-01")],
    )
    (row,) = records(query(spark, data_dir))
    assert None not in row.values()


@pytest.mark.parametrize("query", MODELS, ids=lambda query: query.__name__)
def test_saved_model_rejects_cutoff_within_training_period(
    spark, messy_dir, tmp_path, query
):
    query(spark, messy_dir, str(tmp_path))
    with pytest.raises(ValueError, match="trained up to 2025-07-01"):
        query(spark, messy_dir, str(tmp_path), cutoff="2025-06-30")


def test_unpaid_flagged_claims_are_valued_at_payer_rate(spark, tmp_path):
    history = [
        claim(f"settled {n}", payer_id="P1" if n % 2 else "P2") for n in range(200)
    ]
    paid = [
        payment(row["claim_id"], paid_amount=50.0 if row["payer_id"] == "P1" else 70.0)
        for row in history
    ]
    paid[1]["paid_amount"] = 5000.0
    miscoded = [
        claim(name, icd10_code=None, payer_id=name[:2])
        for name in ("P1 open", "P2 open", "P2 appealed")
    ]
    denials = [denial(row["claim_id"]) for row in miscoded] * 2 + [
        denial("again", carc_code="18")
    ]
    data_dir = write_inputs(
        tmp_path,
        [*history, *miscoded, claim("again")],
        [*paid, *denials, payment("P2 appealed")],
    )
    assert sorted(
        tuple(row.values())
        for row in records(learning.recoverable_leakage(spark, data_dir))
    ) == [
        ("P1", "duplicate_claim", 1, 100.0, 0.0),
        ("P1", "invalid_dx_pair", 1, 100.0, pytest.approx(50, abs=0.1)),
        ("P2", "invalid_dx_pair", 1, 100.0, pytest.approx(70, abs=0.1)),
    ]
