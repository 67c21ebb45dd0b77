"""Tests for iterative, sampling and sketch-based analyses against brute-force Python implementations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from remitlens.models import DenialModels
from remitlens.operators import dashboard, mining, worklists
from remitlens.operators.rules import Rule, first_cause
from remitlens.operators.themes import summarize_themes
from remitlens.queries import analysis
from remitlens.queries.dashboard import approx_patients_affected
from remitlens.queries.detection import audit_sample
from remitlens.sources.inputs import Inputs
from tests.compare import assert_same_rows, by_key, records, sql_records
from tests.rows import claim, denial, payment, write_inputs


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def total_denied_cents(rows) -> int:
    return sum(round((row["denied_amount"] or 0) * 100) for row in rows)


def test_next_rules_cover_matches_greedy_set_cover(spark, data_dir):
    uncovered, expected = sql_records(data_dir, "unclassified_denials"), []
    while len(expected) < 10:
        matches = defaultdict(list)
        for row in uncovered:
            for column in ("carc_code", "cpt_code", "department_id", "icd10_code"):
                if row[column] is not None:
                    matches[row["payer_id"], column, row[column]].append(row)
        best = min(
            matches,
            key=lambda candidate: (-total_denied_cents(matches[candidate]), candidate),
            default=None,
        )
        if best is None or total_denied_cents(matches[best]) <= 0:
            break
        uncovered = [row for row in uncovered if row not in matches[best]]
        gain = total_denied_cents(matches[best]) / 100
        remaining = total_denied_cents(uncovered) / 100
        expected.append((len(expected) + 1, *best, len(matches[best]), gain, remaining))
    assert [
        tuple(row.values())
        for row in records(analysis.next_rules_cover(spark, data_dir))
    ] == expected


def test_adjusted_denial_factors_match_25_iterations_of_proportional_fitting(
    spark, data_dir
):
    denial_flags = defaultdict(list)
    for remit in sql_records(data_dir, "stg_remits"):
        denial_flags[remit["claim_id"]].append(bool(remit["denial_flag"]))
    cells = Counter()
    pairs = Counter()
    denied = Counter()
    for row in sql_records(data_dir, "stg_claims"):
        cell = (
            ("payer", row["payer_id"]),
            ("department", row["department_id"]),
            ("procedure", row["cpt_code"]),
        )
        for is_denied in denial_flags[row["claim_id"]]:
            cells[cell] += 1
            pairs.update(cell)
            denied.update(cell if is_denied else ())

    factors = dict.fromkeys(pairs, 1.0)
    base_rate = denied.total() / max(pairs.total(), 1)
    for dimension in [0, 1, 2] * 25:
        expected = Counter()
        for (payer, department, procedure), n in cells.items():
            member = (payer, department, procedure)[dimension]
            expected[member] += (
                n
                * base_rate
                * factors[payer]
                * factors[department]
                * factors[procedure]
            )
        factors |= {
            m: factors[m] * denied[m] / expected[m] if denied[m] else 0.0
            for m in expected
        }

    rows = [
        tuple(row.values())
        for row in records(analysis.adjusted_denial_factors(spark, data_dir))
    ]
    assert sorted(rows) == [
        (*m, pairs[m], denied[m], pytest.approx(factors[m], rel=1e-9))
        for m in sorted(pairs)
    ]


def assert_within_sketch_bounds(rows: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {tuple(row.values())[:4]: row["estimated_denials"] for row in rows}
    assert len(estimates) == len(rows) and all(
        row["total_denials"] == total for row in rows
    )
    assert {
        key for key, n in exact_counts.items() if n >= total / 2000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= max(total / 4000, 1)
            and abs(estimate - exact_counts[key]) <= total / 4000
        )


def test_approx_frequent_denials_finds_all_heavy_hitters(spark, data_dir):
    denials = sql_records(data_dir, "fct_denials")
    exact_counts = Counter(
        (row["payer_id"], row["cpt_code"], row["icd10_code"], row["carc_code"])
        for row in denials
    )
    assert_within_sketch_bounds(
        records(analysis.approx_frequent_denials(spark, data_dir)), exact_counts
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(mining, "_SKETCHES_PER_MERGE", 2)
    diagnosis = "string(if(id % 2 = 0, -id, floor(1500 * pow(pmod(xxhash64(id), 10000) / 10000, 2)))) AS icd10_code"
    df = spark.range(0, 400_000, 1, 4)
    denials = df.selectExpr(
        "'P' AS payer_id", "'' AS cpt_code", diagnosis, "string(NULL) AS carc_code"
    )
    exact_counts = Counter(tuple(row.values()) for row in records(denials))
    assert len(exact_counts) > 200_000
    assert_within_sketch_bounds(records(mining.frequent_denials(denials)), exact_counts)


def test_patient_estimate_is_within_tolerance_at_high_cardinality(spark):
    columns = (
        "'cause' AS detected_cause",
        "string(id % 2) AS payer_id",
        "string(id div 2) AS patient_id",
    )
    result = records(
        dashboard.estimate_affected_patients(spark.range(600_000).selectExpr(*columns))
    )
    assert [row["patients"] for row in result] == pytest.approx([300_000] * 4, rel=0.03)


def test_audit_sample_is_deterministic_per_seed_and_ignores_duplicates(spark):
    detected = spark.range(1000).selectExpr(
        "'P' AS payer_id", "'cause' AS detected_cause", "string(id) AS claim_id"
    )
    sample = records(worklists.audit_sample(detected))
    assert_same_rows(
        records(
            worklists.audit_sample(detected.union(detected.limit(100)).repartition(3))
        ),
        sample,
    )
    reseeded_sample = records(worklists.audit_sample(detected, seed=7))
    assert (
        len(
            {row["claim_id"] for row in sample}
            & {row["claim_id"] for row in reseeded_sample}
        )
        < 6
    )


def test_themes_cover_all_unclassified_denials_and_produce_valid_rules(spark, data_dir):
    themes = records(analysis.unclassified_themes(spark, data_dir))
    denials = sql_records(data_dir, "unclassified_denials")
    assert sum(theme["denials"] for theme in themes) == len(denials)
    assert sum(
        round(theme["denied_dollars"] * 100) for theme in themes
    ) == total_denied_cents(denials)

    rule_themes = [theme for theme in themes if theme["rule_condition"]]
    rules = [
        Rule(theme["description"], theme["rule_condition"]) for theme in rule_themes
    ]
    unclassified = DenialModels.read(Inputs(spark, data_dir)).unclassified_denials
    matched = (
        unclassified.groupBy(first_cause(rules).alias("theme"))
        .count()
        .filter(F.isnotnull("theme"))
    )
    assert by_key(matched, "theme", "count") == {
        theme["description"]: theme["rule_denials"] for theme in rule_themes
    }


def test_payer_policies_use_denial_rate_not_volume_and_exclude_defective_claims(
    spark, tmp_path
):
    knee_fields = {"cpt_code": "002", "icd10_code": "B1", "modifier": "LT"}
    visit_claims = [claim(f"visit {n}") for n in range(300)]
    knee_claims = [claim(f"knee {n}", **knee_fields) for n in range(10)]
    unauthorized_claims = [claim(f"scan {n}", department_id="MRI") for n in range(50)]
    denied_ids = {
        row["claim_id"]
        for row in [*visit_claims[:15], *knee_claims[:9], *unauthorized_claims]
    }
    claims = visit_claims + knee_claims + unauthorized_claims
    remits = [
        (denial if row["claim_id"] in denied_ids else payment)(row["claim_id"])
        for row in claims
    ]
    policies = analysis.payer_policies(spark, write_inputs(tmp_path, claims, remits))
    assert by_key(policies, "attribute_value", "denial_rate") == {"002": 0.9, "B1": 0.9}


def test_themes_recover_synthetic_clusters(models_of):
    knee_fields = {"payer_id": "P2", "cpt_code": "002", "modifier": "LT"}
    cases = [
        *([{**knee_fields, "icd10_code": dx}, "it's"] for dx in ["B1", "B2"] * 10),
        *(
            [{"payer_id": payer, "icd10_code": dx}, "16"]
            for payer in ("P1", "P2", "P3", "P4")
            for dx in ("A1", "A2")
        ),
        [{**knee_fields, "icd10_code": "B1"}, "29"],
        [{"cpt_code": "002", "department_id": "CT"}, "27"],
    ]
    claims = [claim(str(n), **overrides) for n, (overrides, _) in enumerate(cases)]
    remits = [denial(str(n), carc_code=code) for n, (_, code) in enumerate(cases)]
    themes = records(summarize_themes(models_of(claims, remits).fct_denials))
    assert [
        (theme["description"], theme["denials"], theme["rule_denials"])
        for theme in themes
    ] == [
        (
            "Denied with reason code it's by payer P2 in department WARD for procedure 002.",
            21,
            20,
        ),
        ("Denied with reason code 16 in department WARD for procedure 001.", 8, 8),
        ("Scattered denials that resemble none of the themes.", 1, 0),
    ]
