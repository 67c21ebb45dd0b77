"""Test trend analyses against manually calculated expected values."""

import pytest

from remitlens.operators import monitoring, receivables
from tests.compare import by_key
from tests.rows import claim, denial, payment


def test_denial_rate_bridge_separates_rate_and_mix_effects(models_of):
    # (service date, payer ID) -> one letter per claim: d = denied, p = paid.
    history = {
        ("2025-01-10", "P1"): "pppp",
        ("2025-02-10", "P2"): "ddpp",
        ("2025-04-10", "P2"): "dddp",
        ("2025-06-30", "P3"): "dppp",
        ("2025-10-01", "P1"): "d",
    }
    claims, remits = [], []
    for (service_date, payer_id), outcomes in history.items():
        for outcome in outcomes:
            claims.append(
                claim(str(len(claims)), service_date=service_date, payer_id=payer_id)
            )
            remits.append(denial(claims[-1]["claim_id"], denial_flag=outcome == "d"))
    models = models_of(claims, remits)

    bridge = by_key(
        monitoring.denial_rate_bridge(models.stg_claims, models.remits), "payer_id"
    )
    effects = {
        payer_id: (row["mix_effect"], row["rate_effect"])
        for payer_id, row in bridge.items()
    }
    assert effects == {"P1": (0, 0), "P2": (0, 1 / 8), "P3": (1 / 8, 0)}
    assert sum(map(sum, effects.values())) == 4 / 8 - 2 / 8


def test_response_curves_treat_open_claims_as_right_censored(models_of):
    claims = [
        claim(claim_id, submission_date="2025-03-01")
        for claim_id in ("quick", "slow", "ignored")
    ]
    claims.append(claim("recent", submission_date="2025-03-16"))
    models = models_of(
        claims,
        [
            payment("quick", received_at="2025-03-11"),
            denial("slow", received_at="2025-03-31"),
        ],
    )
    curve = by_key(
        receivables.compute_response_curves(models.claims, models.remits),
        "days_waited",
        "answered_share",
    )
    assert curve == pytest.approx({10: 1 / 4, 30: 1 - 3 / 4 * 1 / 2})
