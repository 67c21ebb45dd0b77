"""Tests for releasing quarantined claims and auditing corrections, using hand-verified cases."""

from dataclasses import replace
from datetime import datetime

import pytest
from remitlens.queries import audits
from remitlens.queries.catalog import sql_statements
from tests.compare import by_key
from tests.rows import claim, denial


def test_audit_compares_each_correction_with_previous_staged_version(spark, inputs_of):
    first_ts = datetime(2025, 4, 5, 9)
    second_ts = datetime(2025, 4, 5, 9, 0, 1)
    third_ts = datetime(2025, 6, 1)
    claims = [
        claim("A", icd10_code=None, department_id="MRI"),
        *[claim("A", department_id="MRI", received_at=first_ts)] * 2,
        claim(
            "A",
            department_id="MRI",
            auth_number="",
            coverage_end_date="2025-03-09",
            received_at=second_ts,
        ),
        claim("A", payer_id="unknown", received_at="2025-05-01"),
        claim("A", received_at=third_ts),
        claim("never corrected", icd10_code=None),
    ]
    result = audits.correction_audit(
        spark, inputs_of(claims, [denial("A", received_at=first_ts)]).folder
    )
    assert sorted(
        map(
            tuple,
            result.select(
                "received_at", "rule_name", "outcome", "after_denial"
            ).collect(),
        )
    ) == [
        (first_ts, "invalid_dx_pair", "cured", False),
        (first_ts, "missing_auth", "remains", False),
        (second_ts, "coverage_termed", "introduced", True),
        (second_ts, "missing_auth", "cured", True),
        (third_ts, "coverage_termed", "cured", True),
    ]
