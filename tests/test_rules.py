"""Test each detection rule against manually derived expected causes."""

import pytest
from pyspark.sql import functions as F

from remitlens.models import DenialModels
from remitlens.operators import detection
from remitlens.operators.rules import CAUSES, STANDARD_RULES, Rule, parse_rules
from remitlens.queries.detection import duplicate_families, explained_leakage
from remitlens.sources.inputs import Inputs
from tests.compare import by_key, records
from tests.rows import claim, denial, payment, write_inputs

KNEE_PROCEDURE = {"cpt_code": "002", "icd10_code": "B1"}

# Claim ID -> (overrides for a valid claim, overrides for its denial, expected cause).
CASES = {
    "sound": ({}, {}, None),
    "payer says duplicate": ({}, {"carc_code": "18"}, "duplicate_claim"),
    "padded duplicate code": ({}, {"carc_code": "018"}, None),
    "other codes are not believed": ({}, {"carc_code": "197"}, None),
    "repeats a paid claim": (
        {"patient_id": "twice", "billed_amount": 5.0},
        {"carc_code": None},
        "duplicate_claim",
    ),
    "repeats a dropped claim": ({"patient_id": "once"}, {}, None),
    "tie a": ({"patient_id": None, "submission_date": "2025-03-15T23:00"}, {}, None),
    "tie b": (
        {"patient_id": None, "service_date": "2025-03-10T08:00"},
        {},
        "duplicate_claim",
    ),
    "a undated": (
        {"patient_id": "pair", "submission_date": None},
        {},
        "duplicate_claim",
    ),
    "b dated": ({"patient_id": "pair"}, {}, None),
    "last covered day": (
        {"service_date": "2025-03-10T23:00", "coverage_end_date": "2025-03-10"},
        {},
        None,
    ),
    "day after coverage": (
        {"coverage_end_date": "2025-03-09T23:59"},
        {},
        "coverage_termed",
    ),
    "unknown coverage": ({"coverage_end_date": None}, {}, None),
    "filed on the limit": (
        {"payer_id": "P2", "submission_date": "2025-04-09T23:00"},
        {},
        None,
    ),
    "filed three days late": (
        {"payer_id": "P2", "submission_date": "2025-04-12"},
        {},
        "timely_filing",
    ),
    "no authorization": ({"department_id": "MRI"}, {}, "missing_auth"),
    "blank authorization": ({"department_id": "MRI", "auth_number": ""}, {}, None),
    "undated, no authorization": (
        {"department_id": "MRI", "service_date": None},
        {},
        "missing_auth",
    ),
    "foreign diagnosis": ({"icd10_code": "B1"}, {}, "invalid_dx_pair"),
    "lower-case diagnosis": ({"icd10_code": "a1"}, {}, "invalid_dx_pair"),
    "no diagnosis": ({"icd10_code": None}, {}, "invalid_dx_pair"),
    "no modifier": (KNEE_PROCEDURE, {}, "missing_modifier"),
    "blank modifier": ({**KNEE_PROCEDURE, "modifier": " "}, {}, None),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    claims = [claim(name, **overrides) for name, (overrides, _, _) in CASES.items()]
    remits = [denial(name, **overrides) for name, (_, overrides, _) in CASES.items()]
    claims.append(
        claim(
            "paid original",
            patient_id="twice",
            submission_date="2025-03-11",
            icd10_code=None,
        )
    )
    claims.append(
        claim(
            "dropped original",
            patient_id="once",
            submission_date="2025-03-11",
            department_id="?",
        )
    )
    return write_inputs(
        tmp_path_factory.mktemp("cases"), claims, [*remits, payment("paid original")]
    )


@pytest.fixture(scope="module")
def causes(spark, cases_dir):
    return by_key(
        DenialModels.read(Inputs(spark, cases_dir)).classified,
        "claim_id",
        "detected_cause",
    )


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_cause(causes, name):
    assert causes[name] == CASES[name][2]


def test_paid_claim_with_defects_is_not_classified(causes):
    assert "paid original" not in causes


def test_explanations_include_evidence(spark, cases_dir):
    rows = by_key(explained_leakage(spark, cases_dir), "claim_id")
    assert rows["repeats a paid claim"]["original_claim_id"] == "paid original"
    assert rows["payer says duplicate"]["original_claim_id"] is None
    days_over = {
        "day after coverage": 1,
        "filed three days late": 3,
        "no modifier": None,
    }
    assert {name: rows[name]["days_over"] for name in days_over} == days_over
    assert len({row["explanation"] for row in rows.values()}) == len(CAUSES)


def test_rules_apply_in_priority_order(models_of):
    overrides = {
        **KNEE_PROCEDURE,
        "payer_id": "P2",
        "department_id": "MRI",
        "icd10_code": "A1",
    }
    overrides |= {"coverage_end_date": "2025-01-01", "submission_date": "2025-06-01"}
    fixes = [
        {},
        {"coverage_end_date": None},
        {"payer_id": "P1"},
        {"auth_number": "1"},
        KNEE_PROCEDURE,
        {"modifier": "LT"},
    ]
    claims = [claim("0", **overrides)]
    remits = [denial("0", carc_code="18")]
    for i, fix in enumerate(fixes, 1):
        overrides |= fix
        claims.append(claim(str(i), **overrides))
        remits.append(denial(str(i)))

    models = models_of(claims, remits)
    assert by_key(models.classified, "claim_id", "detected_cause") == dict(
        zip("0123456", [*CAUSES, None])
    )
    flags_df = detection.compute_rule_flags(models.denial_evidence)
    assert by_key(flags_df, "claim_id", "rules_hit") == dict(zip("6543210", range(7)))


def test_supports_custom_rules(models_of):
    claims = [
        claim("dear"),
        claim("junk", department_id="MRI", auth_number="N/A"),
        claim("neither"),
    ]
    remits = [denial("dear", billed_amount=9000.0), denial("junk"), denial("neither")]
    evidence_df = models_of(claims, remits).denial_evidence
    rules = [
        *STANDARD_RULES,
        Rule("missing_auth", "auth_required AND auth_number IN ('N/A', 'PENDING')"),
        Rule("needs_records", F.col("denied_amount") > 5000),
    ]
    detected_causes = by_key(
        detection.classify(evidence_df, rules), "claim_id", "detected_cause"
    )
    assert detected_causes == {
        "dear": "needs_records",
        "junk": "missing_auth",
        "neither": None,
    }
    assert by_key(
        detection.compute_rule_flags(evidence_df, rules), "claim_id", "missing_auth"
    )["junk"]
    assert detection.flagged(detection.classify(evidence_df, [])).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[[rules]]",
        '[[rule]]\ncause = "x"',
        '[rule]\ncause = "x"\ncondition = "true"',
    ],
)
def test_rejects_malformed_rule_file(text):
    with pytest.raises(ValueError, match="rule"):
        parse_rules(text)


@pytest.mark.parametrize(
    ("amounts", "is_reported"),
    [
        ([166.66, 166.67, 166.67], True),
        ([166.66, 166.66, 166.67], False),
        ([250.0, 250.0], False),
        ([None] * 3, False),
    ],
)
def test_patterns_use_inclusive_thresholds_and_group_by_payer_name(
    models_of, amounts, is_reported
):
    claims = [claim(str(n), payer_id="P3" if n else "P1") for n in range(len(amounts))]
    remits = [
        denial(str(n), carc_code="18", billed_amount=amount)
        for n, amount in enumerate(amounts)
    ]
    patterns = records(
        detection.find_leakage_patterns(models_of(claims, remits).detected_leakage)
    )
    assert [(row["payer_name"], row["denied_dollars"]) for row in patterns] == [
        ("Alder", 500.0)
    ] * is_reported


def test_duplicate_clusters_are_transitive_across_both_match_keys(spark, tmp_path):
    # Each claim matches one neighbor on service date and the other on authorization number.
    linked_claims = [
        claim(
            f"K{n:02}",
            patient_id="PT",
            service_date=f"2025-01-{1 + n // 2:02}",
            auth_number=f"AU{(n + 1) // 2}",
        )
        for n in range(40)
    ]
    linked_claims[17]["submission_date"] = "2025-02-01"
    null_patient_claims = [
        claim("null 1", patient_id=None),
        claim("null 2", patient_id=None),
    ]
    members = records(
        duplicate_families(
            spark, write_inputs(tmp_path, linked_claims + null_patient_claims)
        )
    )
    assert len(members) == 40
    assert {
        (row["family_id"], row["family_size"], row["rebilled_dollars"])
        for row in members
    } == {("K17", 40, 3900.0)}
