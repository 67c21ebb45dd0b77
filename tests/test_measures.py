"""Tests for the KPI mart, measures, alerts and scorecard against hand-calculated values."""

from datetime import date

import pytest

from remitlens.models import DenialModels
from remitlens.operators import dashboard, labels, measures, monitoring, scoring
from remitlens.operators.rules import STANDARD_RULES, Rule
from remitlens.sources.inputs import Inputs
from tests.compare import assert_same_rows, by_key, records
from tests.rows import claim, denial, label, payment


def test_mart_rounds_rate_and_yield_separately_and_uses_claim_amounts(models_of):
    claims = [claim(str(n)) for n in range(33)]
    remits = [
        denial("0", billed_amount=80.0),
        payment("1", denial_flag=None),
        *(payment(str(n)) for n in range(2, 32)),
    ]
    models = models_of(claims, remits)
    (kpis,) = records(models.mart_rcm_kpis)
    assert (kpis["total_claims"], kpis["denial_rate"], kpis["first_pass_yield"]) == (
        32,
        0.0313,
        0.9688,
    )
    assert (
        kpis["denied_dollars"],
        records(models.fct_leakage)[0]["denied_dollars"],
    ) == (100.0, 80.0)


def test_mart_sorts_months_ascending_with_nulls_last(models_of):
    service_dates = {"undated": None, "may": "2025-05-31T23:59", "april": "2025-04-01"}
    claims = [
        claim(claim_id, service_date=day, billed_amount=None)
        for claim_id, day in service_dates.items()
    ]
    mart = records(
        models_of(
            claims, [denial("undated"), denial("may"), payment("april")]
        ).mart_rcm_kpis
    )
    assert [(row["service_month"], row["denied_dollars"]) for row in mart] == [
        (date(2025, 4, 1), 0.0),
        (date(2025, 5, 1), None),
        (None, None),
    ]


def test_cause_filter_applies_only_to_preventable_measures(models_of):
    claims = [
        claim("late", submission_date="2025-09-01"),
        claim("twice"),
        claim("open"),
        claim("other", payer_id="P2"),
    ]
    remits = [
        denial("late"),
        denial("twice", carc_code="18"),
        denial("open"),
        denial("other"),
    ]
    facts = models_of(claims, remits).fact_stack
    (row,) = records(
        measures.denial_measures(
            facts, ["service_year"], "payer_id = 'P1'", ["timely_filing"]
        )
    )
    assert list(row.values()) == [date(2025, 1, 1), 3, 300.0, 1, 100.0, 1 / 3]


def test_measures_from_stored_tables_match_classified_denials(spark, messy_dir):
    models = DenialModels.read(Inputs(spark, messy_dir))
    stored = measures.union_fact_tables(models.fct_denials, models.detected_leakage)
    dimensions = ["department_name", "service_quarter", "detected_cause"]
    assert_same_rows(
        *(
            records(measures.denial_measures(facts, dimensions))
            for facts in (stored, models.fact_stack)
        )
    )


@pytest.mark.parametrize("dimension", ["payer_id", "department_id", "detected_cause"])
def test_kpi_measures_rejects_non_time_dimensions(models_of, dimension):
    with pytest.raises(ValueError, match=dimension):
        measures.kpi_measures(models_of().mart_rcm_kpis, by=["year", dimension])


def test_denial_measures_rejects_unknown_dimension(models_of):
    with pytest.raises(ValueError, match="patient_id"):
        measures.denial_measures(models_of().fact_stack, ["patient_id"])


def test_top_pattern_card_lists_all_tied_patterns(models_of):
    claims = [claim("b", payer_id="P2"), claim("a", icd10_code=None)]
    detected = models_of(
        claims, [denial("b", carc_code="18"), denial("a")]
    ).detected_leakage
    overall = by_key(
        dashboard.build_top_pattern_cards(detected, separator="; "), "department_id"
    )[None]
    assert list(overall.values()) == [
        None,
        "Alder / invalid_dx_pair; Birch / duplicate_claim",
        100.0,
        2,
    ]


def test_coverage_alert_requires_two_consecutive_months_strictly_above_threshold(
    models_of,
):
    unclassified_dollars = {
        "2024-11": 20.0,
        "2024-12": 20.01,
        "2025-01": 20.01,
        "2025-03": 50.0,
    }
    claims, remits = [], []
    for month, amount in unclassified_dollars.items():
        claims += [
            claim(f"{prefix} {month}", service_date=f"{month}-05", submission_date=None)
            for prefix in "ab"
        ]
        remits += [
            denial(f"a {month}", billed_amount=amount),
            denial(f"b {month}", billed_amount=80.0, carc_code="18"),
        ]
    months = records(
        monitoring.rule_coverage_alert(models_of(claims, remits).fact_stack).orderBy(
            "service_month"
        )
    )
    assert [month["over_limit"] for month in months] == [False, True, True, True]
    assert [month["alert"] for month in months] == [False, False, True, False]


@pytest.fixture
def judged(inputs_of):
    claim_ids = ("right", "wrong cause", "unlabeled", "missed", "paid")
    remits = [denial(claim_id, carc_code="18") for claim_id in claim_ids[:3]]
    remits += [denial("missed", billed_amount=600.0), payment("paid")]
    ground_truth = [
        label(claim_id, "missing_auth")
        for claim_id in ("wrong cause", "missed", "paid")
    ]
    ground_truth.append(label("right", "duplicate_claim"))
    inputs = inputs_of(
        [claim(claim_id) for claim_id in claim_ids], remits, ground_truth
    )
    return DenialModels.read(inputs), inputs.read("claim_labels")


def test_scorecard(judged):
    models, ground_truth = judged
    (scorecard,) = records(scoring.scorecard(models.fact_stack, ground_truth))
    assert list(scorecard.values()) == [2, 1, 1, 0.6667, 0.6667, 0.6667, 0.5, 0.25]


def test_compare_rule_sets_scores_custom_rules(judged):
    models, ground_truth = judged
    rule_sets = {
        "today": STANDARD_RULES,
        "tomorrow": [*STANDARD_RULES, Rule("missing_auth", "carc_code = '50'")],
    }
    rows = by_key(
        scoring.compare_rule_sets(models.denial_evidence, ground_truth, rule_sets),
        "rule_set",
    )
    assert list(rows["today"].values()) == ["today", 3, 300.0, 2, 1, 1, 0]
    assert list(rows["tomorrow"].values()) == ["tomorrow", 4, 900.0, 3, 2, 0, 1]


def test_attach_labels_joins_one_to_one_and_reports_side_with_duplicate_keys(
    judged, caplog
):
    models, ground_truth = judged
    with caplog.at_level("INFO", "remitlens"):
        assert labels.attach_labels(models.claims, ground_truth).count() == 5
    assert "claims=5 preventable=4" in caplog.text
    with pytest.raises(labels.DuplicateKeyError, match="5 among the claims$"):
        labels.attach_labels(models.claims.union(models.claims), ground_truth)
    with pytest.raises(labels.DuplicateKeyError, match="repeat: 4 among the labels$"):
        labels.attach_labels(models.claims, ground_truth.union(ground_truth))
