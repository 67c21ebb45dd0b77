"""Test that injected errors match their labels and are detected by the rules."""

import math
from collections import Counter
from datetime import datetime

import pytest
from remitlens.models import ClaimModels, DenialModels
from remitlens.operators import injection
from remitlens.operators.deliveries import get_latest_claims
from remitlens.operators.rules import CAUSES, GENERIC_CODES, PRIMARY_CODES
from remitlens.queries import injection as queries
from remitlens.queries.jobs import backtest_rules
from remitlens.sources.inputs import Inputs
from tests.compare import assert_same_rows, by_key, records, sql_records
from tests.rows import claim, label, write_inputs


def assert_count_within_tolerance(count: int, expected: float) -> None:
    assert abs(count - expected) <= 4 * math.sqrt(expected) + 2


def timestamps_to_dates(row: dict) -> dict:
    return {
        name: value.date() if isinstance(value, datetime) else value
        for name, value in row.items()
    }


def preventable(data_dir: str) -> dict:
    labels = sql_records(data_dir, "ingest_labels")
    return {
        row["claim_id"]: row["injected_error"]
        for row in labels
        if row["is_preventable"]
    }


def current_claims(data_dir: str) -> dict:
    return {row["claim_id"]: row for row in sql_records(data_dir, "claims_upsert")}


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_labels_match_exact_rate_and_are_uniformly_distributed(spark, data_dir):
    labels = by_key(queries.inject_labels(spark, data_dir), "claim_id")
    claim_ids = sorted(current_claims(data_dir))
    cause_counts = Counter(
        row["injected_error"] for row in labels.values() if row["is_preventable"]
    )
    assert sorted(labels) == claim_ids
    assert (
        cause_counts.total()
        == len(claim_ids) * 12 // 100
        == sum(row["injected_error"] in CAUSES for row in labels.values())
    )
    for cause in CAUSES:
        assert_count_within_tolerance(cause_counts[cause], cause_counts.total() / 6)
    for start in range(0, len(claim_ids), len(claim_ids) // 10):
        decile_ids = claim_ids[start : start + len(claim_ids) // 10]
        assert_count_within_tolerance(
            sum(labels[claim_id]["is_preventable"] for claim_id in decile_ids),
            cause_counts.total() / 10,
        )


@pytest.mark.parametrize(
    ("rate", "picked"), [(0, 0), (0.29, 29), (0.999, 99), (1, 100)]
)
def test_sample_size_is_rounded_down_exactly(spark, rate, picked):
    claims = spark.range(300).selectExpr("string(id % 100) AS claim_id")
    assert (
        injection.generate_labels(claims, rate).filter("is_preventable").count()
        == picked
    )


@pytest.mark.parametrize("rate", [-0.01, 1.01, math.nan])
def test_rejects_rate_outside_0_to_1(spark, rate):
    with pytest.raises(ValueError, match="rate"):
        injection.generate_labels(spark.range(1).selectExpr("'A' AS claim_id"), rate)


def test_error_injection_changes_only_columns_for_labeled_error(
    spark, data_dir, tmp_path
):
    injected = by_key(queries.inject_errors(spark, data_dir, str(tmp_path)), "claim_id")
    originals = current_claims(data_dir)
    ground_truth = preventable(data_dir)
    lookups = ClaimModels.read(Inputs(spark, data_dir)).lookups
    filing_limits = by_key(lookups.payers, "payer_id", "filing_limit_days")
    needs_auth = by_key(lookups.departments, "department_id", "auth_required")
    needs_modifier = by_key(lookups.procedures, "cpt_code", "modifier_required")
    valid_dx_pairs = {
        tuple(row.values()) for row in sql_records(data_dir, "valid_dx_pairs")
    }
    known_diagnoses = {diagnosis for _, diagnosis in valid_dx_pairs}

    def is_staged(row: dict) -> bool:
        return (
            row["payer_id"] in filing_limits
            and row["department_id"] in needs_auth
            and row["cpt_code"] in needs_modifier
        )

    assert set(injected) == {
        i
        for i, row in originals.items()
        if is_staged(row) and ground_truth.get(i) in CAUSES[1:]
    }
    for claim_id, row in injected.items():
        original, service_date = (
            timestamps_to_dates(originals[claim_id]),
            row["service_date"],
        )
        changed_columns = {
            name for name in row.keys() & original.keys() if row[name] != original[name]
        }
        assert row["injected_error"] == ground_truth[claim_id]
        match row["injected_error"]:
            case "missing_auth":
                assert changed_columns <= {"department_id", "auth_number"}
                assert needs_auth[row["department_id"]] and row["auth_number"] is None
            case "timely_filing":
                assert changed_columns <= {"submission_date"}
                submission_date = row["submission_date"]
                assert (
                    5
                    <= (submission_date - service_date).days
                    - filing_limits[row["payer_id"]]
                    <= 89
                    if service_date
                    else submission_date is None
                )
            case "coverage_termed":
                assert changed_columns <= {"coverage_end_date"}
                coverage_end_date = row["coverage_end_date"]
                assert (
                    10 <= (service_date - coverage_end_date).days <= 119
                    if service_date
                    else coverage_end_date is None
                )
            case "invalid_dx_pair":
                assert changed_columns <= {"icd10_code"}
                assert (
                    row["icd10_code"] in known_diagnoses
                    and (row["cpt_code"], row["icd10_code"]) not in valid_dx_pairs
                )
            case "missing_modifier":
                assert (
                    changed_columns <= {"cpt_code", "icd10_code", "modifier"}
                    and row["modifier"] is None
                )
                assert (
                    needs_modifier[row["cpt_code"]]
                    and (row["cpt_code"], row["icd10_code"]) in valid_dx_pairs
                )

    output_claims = by_key(
        spark.read.parquet(f"{tmp_path}/claims_with_errors.parquet").drop(
            "injected_error"
        ),
        "claim_id",
    )
    assert output_claims.keys() == originals.keys()
    assert all(
        output_claims[claim_id] == originals[claim_id]
        for claim_id in originals.keys() - injected.keys()
    )


def test_claim_is_unchanged_when_error_cannot_be_injected(inputs_of):
    causes = ("missing_auth", "invalid_dx_pair", "missing_modifier", "duplicate_claim")
    inputs = inputs_of(
        [claim(cause, auth_number="AU", modifier="LT") for cause in causes],
        labels=[label(cause, cause) for cause in causes],
        ref_departments=[("WARD", "Ward", False)],
        ref_procedures=[
            ("001", "Visit", False, ["A1"]),
            ("003", "Nothing is allowed", True, []),
        ],
    )
    models = ClaimModels.read(inputs)
    labels = inputs.read("claim_labels")
    with_errors = injection.inject_claim_errors(models.claims, labels, models.lookups)
    with_duplicates = injection.inject_duplicate_claims(
        models.claims, labels, orphan_rate=0
    )
    for output_claims in (with_errors, with_duplicates):
        assert_same_rows(
            records(output_claims.select(*models.claims.columns)),
            records(models.claims),
        )


def test_injected_duplicates_copy_unlabeled_donor_claims(spark, data_dir, tmp_path):
    injected = by_key(
        queries.inject_duplicates(spark, data_dir, str(tmp_path)), "claim_id"
    )
    originals = current_claims(data_dir)
    ground_truth = preventable(data_dir)
    assert set(injected) == {
        claim_id
        for claim_id in originals
        if ground_truth.get(claim_id) == "duplicate_claim"
    }
    donor_ids = [
        row["donor_claim_id"] for row in injected.values() if row["donor_claim_id"]
    ]
    assert_count_within_tolerance(len(injected) - len(donor_ids), 0.15 * len(injected))
    assert (
        len(set(donor_ids)) > 0.8 * len(donor_ids)
        and not ground_truth.keys() & donor_ids
    )
    for claim_id, row in injected.items():
        source = timestamps_to_dates(originals[row["donor_claim_id"] or claim_id])
        assert all(row[name] == source[name] for name in injection.DONOR_COLUMNS)
        if row["donor_claim_id"]:
            assert 1 <= (row["submission_date"] - source["submission_date"]).days <= 19
        else:
            assert row["submission_date"] == source["submission_date"]

    output_claims = spark.read.parquet(
        f"{tmp_path}/claims_with_duplicates.parquet"
    ).drop("injected_error", "donor_claim_id")
    unmodified_claims = {
        claim_id: row
        for claim_id, row in by_key(output_claims, "claim_id").items()
        if claim_id not in injected
    }
    assert unmodified_claims == {
        claim_id: row for claim_id, row in originals.items() if claim_id not in injected
    }


def test_denials_are_injected_for_labeled_claims(spark, data_dir, tmp_path):
    injected = by_key(
        queries.inject_denials(spark, data_dir, str(tmp_path)), "remit_id"
    )
    remits = sql_records(data_dir, "ingest_remits")
    ground_truth = preventable(data_dir)
    billed_amounts = {
        row["remit_id"]: row["billed_amount"]
        for row in remits
        if ground_truth.get(row["claim_id"]) in CAUSES
    }
    assert injected.keys() == billed_amounts.keys()
    code_by_claim = {}
    for remit_id, row in injected.items():
        assert row["denial_flag"] and row["paid_amount"] == 0
        assert (
            row["billed_amount"] == row["adjustment_amount"] == billed_amounts[remit_id]
        )
        assert (
            code_by_claim.setdefault(row["claim_id"], row["carc_code"])
            == row["carc_code"]
        )
    for cause in CAUSES:
        code_counts = Counter(
            code
            for claim_id, code in code_by_claim.items()
            if ground_truth[claim_id] == cause
        )
        assert set(code_counts) <= {PRIMARY_CODES[cause], GENERIC_CODES[cause]}
        if PRIMARY_CODES[cause] != GENERIC_CODES[cause]:
            assert_count_within_tolerance(
                code_counts[GENERIC_CODES[cause]], 0.2 * code_counts.total()
            )

    output_remits = records(
        spark.read.parquet(f"{tmp_path}/remits_with_denials.parquet").drop(
            "injected_error"
        )
    )
    assert len(output_remits) == len(remits)
    assert_same_rows(
        *(
            [row for row in rows if row["remit_id"] not in injected]
            for rows in (output_remits, remits)
        )
    )


def test_injection_depends_on_seed_but_not_input_order(
    spark, messy, messy_dir, tmp_path
):
    def run_injection(data_dir: str, seed: int) -> list[dict]:
        models = DenialModels.read(Inputs(spark, data_dir))
        claims = get_latest_claims(models.claims)
        labels = Inputs(spark, data_dir).read("claim_labels")
        return [
            by_key(injection.generate_labels(models.claims, seed=seed), "claim_id"),
            by_key(
                injection.inject_claim_errors(claims, labels, models.lookups, seed),
                "claim_id",
            ),
            by_key(
                injection.inject_duplicate_claims(claims, labels, seed=seed), "claim_id"
            ),
            by_key(
                injection.inject_remit_denials(
                    models.remits, labels, seed=seed
                ).distinct(),
                "remit_id",
            ),
        ]

    baseline_results = run_injection(messy_dir, 42)
    assert (
        run_injection(
            write_inputs(
                tmp_path, **{table: rows[::-1] for table, rows in messy.items()}
            ),
            42,
        )
        == baseline_results
    )
    assert all(
        result != baseline
        for result, baseline in zip(run_injection(messy_dir, 7), baseline_results)
    )


def test_rules_detect_injected_errors(spark, sample_dir, tmp_path):
    (scorecard,) = records(backtest_rules(spark, sample_dir, str(tmp_path)))
    assert scorecard["injected_claims"] == scorecard["clean_claims"] * 12 // 100 >= 200
    assert (
        scorecard["true_positives"] + scorecard["false_negatives"]
        == scorecard["injected_claims"]
    )
    assert (
        min(scorecard["precision"], scorecard["recall"], scorecard["cause_accuracy"])
        >= 0.95
    )
    for table in ("claims", "remits", "labels"):
        output_df = spark.read.parquet(f"{tmp_path}/backtest_{table}.parquet")
        assert output_df.count() == scorecard["clean_claims"]
        assert ("injected_error" in output_df.columns) == (table == "labels")


def test_backtest_scores_zero_on_empty_input(spark, empty_dir):
    assert [set(row.values()) for row in records(backtest_rules(spark, empty_dir))] == [
        {0}
    ]
