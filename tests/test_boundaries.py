"""Test report boundary conditions on small inputs, with expected values computed by hand rather than by SQL."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from remitlens.queries.catalog import all_queries
from tests.rows import claim, denial, label, payment

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))
BAD_DIAGNOSIS = "invalid_dx_pair"
NO_AUTH = "missing_auth"


@pytest.fixture
def report(spark, inputs_of):
    """Return a function that runs a named query on input rows and collects the selected columns as a row multiset."""

    def run_query(
        name: str, columns: str, *input_rows, where: str = "true", **tables
    ) -> Counter:
        result = all_queries()[name](spark, inputs_of(*input_rows, **tables).folder)
        return Counter(
            map(tuple, result.filter(where).select(*columns.split()).collect())
        )

    return run_query


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def day(start: str, days: int) -> datetime:
    return datetime.fromisoformat(start) + timedelta(days=days)


def flagged(claim_specs: dict, **changes) -> tuple[list[dict], list[dict]]:
    """Build claims with no diagnosis and their denials, given a billed amount or field overrides per claim ID."""
    overrides_by_id = {
        key: value if isinstance(value, dict) else {"billed_amount": value}
        for key, value in claim_specs.items()
    }
    claims = [
        claim(key, **{"icd10_code": None, **changes, **overrides})
        for key, overrides in overrides_by_id.items()
    ]
    return claims, [
        denial(row["claim_id"], billed_amount=row["billed_amount"]) for row in claims
    ]


def test_receivables_include_inactive_months_and_payers(report):
    claims = [
        claim("A", submission_date="2025-01-31"),
        claim("B", payer_id="P2", submission_date="2025-02-01"),
    ]
    remits = [payment("A", remit_date="2025-03-31", received_at="2025-04-01")]
    columns = "payer_id month_end submitted_dollars answered_dollars open_dollars days_in_receivables"
    assert report("days_in_receivables", columns, claims, remits) == rows(
        ("P1", date(2025, 1, 31), 100, 0, 100, 92),
        ("P1", date(2025, 2, 28), 0, 0, 100, 90),
        ("P1", date(2025, 3, 31), 0, 100, 0, 0),
        ("P1", date(2025, 4, 30), 0, 0, 0, None),
        ("P2", date(2025, 2, 28), 100, 0, 100, 90),
        ("P2", date(2025, 3, 31), 0, 0, 100, 90),
        ("P2", date(2025, 4, 30), 0, 0, 100, 89),
    )


def test_development_triangle_has_no_gaps_through_latest_received_month(report):
    claims = [
        claim("A", service_date="2025-01-31"),
        claim("B", service_date="2025-01-01"),
        claim("C"),
    ]
    remits = [
        denial("A", received_at="2025-03-01"),
        payment("unknown", received_at="2025-04-30"),
    ]
    columns = "service_month months_after claims answered_claims denied_claims"
    january = [
        (JANUARY, 0, 2, 0, 0),
        (JANUARY, 1, 2, 0, 0),
        (JANUARY, 2, 2, 1, 1),
        (JANUARY, 3, 2, 1, 1),
    ]
    march = [(MARCH, 0, 1, 0, 0), (MARCH, 1, 1, 0, 0)]
    assert report("remit_development", columns, claims, remits) == rows(
        *january, *march
    )


def test_refile_deadlines_are_inclusive_and_exclude_claims_paid_on_resubmission(report):
    payers = {
        "last day": "P2",
        "too late": "P2",
        "no refiling limit": "P3",
        "paid as another": "P1",
    }
    claims, remits = flagged(
        {claim_id: {"payer_id": payer} for claim_id, payer in payers.items()}
    )
    remits[1]["remit_date"] = "2025-04-03"
    claims.append(
        claim(
            "another",
            patient_id="patient of paid as another",
            submission_date="2025-04-20",
        )
    )
    remits.append(payment("another", received_at="2025-05-04T23:00"))
    assert report(
        "refile_deadlines", "claim_id refile_by days_left", claims, remits
    ) == rows(
        ("last day", date(2025, 5, 4), 0), ("no refiling limit", date(2025, 7, 8), 65)
    )


def test_key_repair_requires_unambiguous_match(report):
    payers = [("P1", "Alder", 90), ("AB", "Birch", 90), ("ab", "Cedar", 90)]
    claims = [
        claim("A", payer_id=payer) for payer in (" 0p1 ", " 0p1 ", "Ab", "ab", None)
    ]
    assert report(
        "key_repairs",
        "written_value suggested_key claim_rows",
        claims,
        ref_payers=payers,
    ) == rows((" 0p1 ", "P1", 2), ("Ab", None, 1), (None, None, 1))


def test_recovery_requires_positive_net_payment_after_denial_date(report):
    claims, remits = flagged(
        {"same day": 100.0, "one cent": 100.0, "taken back": 100.0}
    )
    remits += [
        payment("same day", remit_date="2025-04-04T23:00"),
        *[payment("one cent", remit_date="2025-04-05", paid_amount=0.01)] * 2,
        payment("taken back", remit_date="2025-04-06"),
        payment(
            "taken back",
            remit_id="reversal",
            remit_date="2025-04-07",
            paid_amount=-60.0,
        ),
    ]
    assert report("denial_recovery", "*", claims, remits) == rows(
        ("P1", BAD_DIAGNOSIS, 3, 1, 0.01, 1.0)
    )


def test_payment_band_includes_45_and_75_percent(report):
    remits = [
        payment(str(paid), paid_amount=paid)
        for paid in (44.99, 45.0, 75.0, 75.01, 75.01, None)
    ]
    remits += [payment("nothing billed", billed_amount=0.0), denial("denied")]
    assert report("payment_band_check", "*", [], remits) == rows(
        ("P1", APRIL, 4, 1, 1, 0.01, 0.01)
    )


def test_filing_lag_percentiles_are_exact_and_limit_is_inclusive(report):
    claims = [
        claim(str(lag), submission_date=day("2025-03-10", lag))
        for lag in (*range(-1, 17), 90, 91)
    ]
    claims.append(claim("undated", submission_date=None))
    assert report("filing_lag_exposure", "*", claims) == rows(
        ("P1", "WARD", 90, 20, 8, 90, 91, 1, 100.0)
    )


def test_remit_lag_quantiles_count_every_claim_remit_pair(report):
    remits = [
        payment("A", remit_id=str(lag), remit_date=day("2025-03-15", lag))
        for lag in range(-2, 8)
    ]
    remits.append(payment("A", remit_date=None))
    expected = rows(("P1", 20, 2, 6, 7), (None, 20, 2, 6, 7))
    assert (
        report("approx_remit_lag_quantiles", "*", [claim("A")] * 2, remits) == expected
    )


def test_aging_bucket_upper_bounds_are_inclusive(report):
    ages = (-1, 30, 31, 60, 61, 90, 91, 120, 121)
    claims = [claim(str(age), submission_date=day("2025-04-05", -age)) for age in ages]
    claims += [claim("undated", submission_date=None), claim("answered")]
    assert report(
        "open_claims_aging",
        "age_bucket open_claims oldest_days",
        claims,
        [denial("answered")],
    ) == rows(
        ("0-30", 2, 30),
        ("31-60", 2, 60),
        ("61-90", 2, 90),
        ("91-120", 2, 120),
        ("121+", 1, 121),
        ("undated", 1, None),
    )


def test_load_audit_counts_rows_as_late_from_third_calendar_day(report):
    submission_dates = {
        "in time": "2025-03-14",
        "late": "2025-03-13T23:59",
        "undated": None,
    }
    claims = [
        claim(claim_id, submission_date=submitted_at)
        for claim_id, submitted_at in submission_dates.items()
    ]
    assert report("load_audit", "*", claims, [denial("A")] * 2) == rows(
        ("raw_claims", date(2025, 3, 16), 3, 3, 1, 1, 0, 300),
        ("raw_remits", date(2025, 4, 5), 2, 1, 0, 0, 2, 200),
    )


def test_remit_exceptions_flag_one_cent_or_one_day_differences_and_skip_null_comparisons(
    report,
):
    overrides_by_id = {
        "same day": {"remit_date": "2025-03-15"},
        "nulls": {"payer_id": None, "billed_amount": None, "remit_date": None},
        "day before": {"remit_date": "2025-03-14T23:59"},
        "a cent more": {"billed_amount": 100.01},
        "misspelt": {"payer_id": "p1", "carc_code": "050"},
        "orphan": {"claim_id": None, "denial_flag": None},
    }
    remits = [
        denial("A", remit_id=remit_id) | overrides
        for remit_id, overrides in overrides_by_id.items()
    ]
    claims = [claim("A", submission_date="2025-03-15T18:00")]
    assert report("remit_exceptions", "remit_id problem", claims, remits * 2) == rows(
        ("day before", "before_submission"),
        *(("a cent more", problem) for problem in ("billed_mismatch", "unbalanced")),
        *(("misspelt", problem) for problem in ("payer_mismatch", "unknown_code")),
        *(("orphan", problem) for problem in ("no_claim", "no_decision")),
    )


def test_claim_count_bridge_shows_offsetting_adjustments(report):
    claims = [
        claim("thrice"),
        claim("open"),
        claim("dropped", payer_id=None),
        claim("undated", service_date=None),
    ]
    remits = [denial("thrice"), denial("thrice"), payment("thrice"), denial("dropped")]
    assert report("claim_count_bridge", "*", claims, remits) == rows(
        (MARCH, 3, 1, 1, 2, 3), (None, 1, 0, 1, 0, 0)
    )


def test_label_audit_validates_labels_against_claims(report):
    claims = [
        claim("right", icd10_code=None),
        claim("hides another", department_id="MRI"),
        claim("no cause"),
    ]
    labels = [
        label(claim_id, BAD_DIAGNOSIS)
        for claim_id in ("right", "hides another", "absent")
    ]
    labels.append(label("no cause", None, is_preventable=True))
    expected = rows((BAD_DIAGNOSIS, 3, 1, 1, 1, 1), (None, 1, 0, 1, 1, 0))
    assert report("label_audit", "*", claims, [denial("right")], labels) == expected


def test_carc_match_requires_exact_primary_code(report):
    remits = [
        denial("A", remit_id=str(code), carc_code=code)
        for code in ("11", "011", "11 ", None)
    ]
    expected = rows((False, "P1", 4, 3, 0.75), (True, None, 4, 3, 0.75))
    assert (
        report(
            "carc_mismatch",
            "*",
            [],
            [*remits, payment("A")],
            [label("A", BAD_DIAGNOSIS)],
        )
        == expected
    )


def test_rule_overlap_pairs_single_matching_rule_with_itself(report):
    tables = flagged({"one defect": 1.0, "two defects": {"department_id": "MRI"}})
    assert report("rule_overlap", "*", *tables, where="denials > 0") == rows(
        (BAD_DIAGNOSIS, BAD_DIAGNOSIS, 1, 1), (NO_AUTH, BAD_DIAGNOSIS, 1, 100)
    )


def test_lift_is_null_when_baseline_denial_rate_is_zero(report):
    claims, remits = flagged({"A": 1.0, "B": {"payer_id": "P2"}})
    claims += [claim("C"), claim("D"), claim("E", payer_id="P2"), claim("unanswered")]
    remits += [denial("C"), payment("C"), payment("D"), payment("E")]
    assert report(
        "rule_denial_lift", "payer_id rule_name denial_rate lift", claims, remits
    ) == rows(
        ("P1", "none", 0.5, 1),
        ("P1", BAD_DIAGNOSIS, 1, 2),
        ("P2", "none", 0, None),
        ("P2", BAD_DIAGNOSIS, 1, None),
    )


def test_dx_pair_gap_requires_three_claims_and_denial_rate_below_half(report):
    outcomes = {
        "gap": (payment, payment, denial),
        "half": (payment, payment, denial, denial),
        "few": (payment,) * 2,
    }
    cases = [
        (f"{code}{n}", code, make_remit)
        for code, factories in outcomes.items()
        for n, make_remit in enumerate(factories)
    ]
    claims = [claim(key, icd10_code=code) for key, code, _ in cases]
    remits = [make_remit(key) for key, _, make_remit in cases]
    assert report("dx_pair_gaps", "*", claims, remits) == rows(("001", "gap", 3, 1, 1))


def test_pareto_cuts_off_at_exactly_80_percent_and_breaks_ties_by_key(report):
    amounts = {"P3": 80.0, "P2": 10.0, "P1": 10.0, "P4": 0.0}
    tables = flagged(
        {
            payer: {"payer_id": payer, "billed_amount": amount}
            for payer, amount in amounts.items()
        }
    )
    assert report(
        "leakage_pareto", "cell_rank payer_id cumulative_share in_top_80", *tables
    ) == rows((1, "P3", 0.8, True), (2, "P1", 0.9, False), (3, "P2", 1.0, False))


def test_leakage_matrix_leaves_empty_cells_null_and_separates_payers_with_same_name(
    report,
):
    tables = flagged(
        {"A": 0.1, "B": 0.2, "C": {"payer_id": "P3", "billed_amount": None}}
    )
    assert report(
        "leakage_matrix", f"payer_id department_id {BAD_DIAGNOSIS} {NO_AUTH}", *tables
    ) == rows(
        ("P1", None, 0.3, None),
        ("P1", "WARD", 0.3, None),
        ("P3", None, None, None),
        ("P3", "WARD", None, None),
    )


def test_share_of_parent_is_null_when_parent_total_is_zero(report):
    tables = flagged({"A": 5.0, "B": {"payer_id": "P2", "billed_amount": -5.0}})
    assert report(
        "root_cause_tree", "tree_depth preventable_dollars share_of_parent", *tables
    ) == rows(
        (0, 0, None), (1, 0, None), (2, 5, None), (2, -5, None), (3, 5, 1), (3, -5, 1)
    )


def test_null_month_is_distinct_from_grand_total(report):
    claims, remits = flagged({"A": 7.0}, service_date=None)
    claims += map(claim, "BCD")
    assert report(
        "command_center", "*", claims, [*remits, *map(payment, "BCD")]
    ) == rows(
        (True, None, 0.25, 0.75, 7, 7),
        (False, None, 1, 0, 7, 7),
        (False, MARCH, 0, 1, None, None),
    )


def test_date_dimension_spans_month_start_to_last_denied_service_date(report):
    claims = [
        claim("A", service_date="2025-03-03"),
        claim("paid", service_date="2025-03-20"),
    ]
    expected = (
        (date(2025, 3, day_of_month), 2025, 1, 3, MARCH, weekday)
        for day_of_month, weekday in ((1, 6), (2, 7), (3, 1))
    )
    assert report("dim_date", "*", claims, [denial("A"), payment("paid")]) == rows(
        *expected
    )


def test_confusion_matrix_by_cause_and_scorecard_by_quarter(report):
    claims, remits = flagged(
        {"hit": 1.0, "other cause": 2.0, "false alarm": 4.0}, service_date="2025-03-31"
    )
    claims.append(claim("miss", service_date="2025-04-01"))
    labels = [
        label("hit", BAD_DIAGNOSIS),
        label("other cause", NO_AUTH),
        label("miss", NO_AUTH),
    ]
    tables = claims, [*remits, denial("miss")], labels
    assert report(
        "cause_confusion", "is_true injected_error detected_cause", *tables
    ) == rows(
        *((True, cause, BAD_DIAGNOSIS) for cause in (BAD_DIAGNOSIS, NO_AUTH)),
        (False, None, BAD_DIAGNOSIS),
        (True, NO_AUTH, None),
    )
    assert report("sliced_scorecard", "*", *tables) == rows(
        ("P1", JANUARY, 2, 1, 0, 1, 3, 3, 0.6667, 1),
        ("P1", APRIL, 0, 0, 1, 0, 0, 100, 0, 0),
    )


def test_near_duplicate_claims_are_one_to_three_days_apart(report):
    day_offsets = {"b": 0, "a": 0, "three days": 3, "four more": 7, "next day": 8}
    claims = [
        claim(key, patient_id="PT", service_date=day("2025-03-01", offset))
        for key, offset in day_offsets.items()
    ]
    claims.append(
        claim(
            "a cent more",
            patient_id="PT",
            service_date="2025-03-02",
            billed_amount=100.01,
        )
    )
    expected = rows(("three days", "a", 3, 2), ("next day", "four more", 1, 1))
    assert report("near_duplicate_claims", "*", claims) == expected


def test_denial_spike_requires_more_than_twice_trailing_28_day_rate(report):
    def make_remits(payer: str, days_before: int, *factories) -> list[dict]:
        changes = {"payer_id": payer, "remit_date": day("2025-04-01", -days_before)}
        return [
            factory(f"{payer} {days_before} {index}", **changes)
            for index, factory in enumerate(factories)
        ]

    remits = (
        make_remits("P1", 29, denial)
        + make_remits("P1", 28, denial, payment, payment)
        + make_remits("P1", 0, *[denial] * 3)
    )
    remits += make_remits("P2", 1, denial, payment) + make_remits(
        "P2", 0, *[denial] * 3
    )
    remits += (
        make_remits("P3", 1, payment)
        + make_remits("P3", 0, *[denial] * 2)
        + make_remits("P4", 0, *[denial] * 3)
    )
    spikes = report(
        "denial_spikes",
        "payer_id prior_remits is_spike",
        [],
        remits,
        where="remit_day = '2025-04-01'",
    )
    assert spikes == rows(
        ("P1", 3, True), ("P2", 2, False), ("P3", 1, False), ("P4", 0, False)
    )


def test_growth_alert_requires_two_months_of_strictly_faster_growth(report):
    claims, remits = flagged(
        {str(month): {"service_date": f"2025-0{month}-01"} for month in range(1, 5)}
    )
    for remit, amount in zip(remits, (10.0, 10.0, 10.01, 10.02)):
        remit["billed_amount"] = amount
    assert report(
        "leakage_growth_alert", "service_month grows_faster alert", claims, remits
    ) == rows(
        (JANUARY, False, False),
        (FEBRUARY, False, False),
        (MARCH, True, False),
        (APRIL, True, True),
    )


def test_pattern_requires_three_denials_and_half_percent_support(report):
    codes = ["4"] * 4 + ["11"] * 3 + [None] * 793
    claims = map(claim, map(str, range(800)))
    remits = [denial(str(n), carc_code=code) for n, code in enumerate(codes)]
    where = "attributes = 1 AND carc_code IS NOT NULL"
    assert report(
        "unclassified_patterns", "carc_code denials lift", claims, remits, where=where
    ) == rows(("4", 4, 1))


def test_worklist_returns_top_100_with_ties_broken_by_id_and_nulls_last(report):
    tables = flagged(
        {"a": 5.0, "B": 5.0, "null 1": None, "null 2": None}
        | {f"C{n:02}": -1.0 for n in range(97)}
    )
    boundary_rows = report(
        "claim_worklist",
        "worklist_rank claim_id",
        *tables,
        where="worklist_rank NOT BETWEEN 3 AND 98",
    )
    assert boundary_rows == rows((1, "B"), (2, "a"), (99, "C96"), (100, "null 1"))
