"""Test that incremental tables are independent of batching and tolerate replays and restarts."""

import random

import pytest

from remitlens.incremental.claims import CurrentClaims
from remitlens.incremental.detection import IncrementalDetection
from remitlens.incremental.kpis import IncrementalMart
from remitlens.incremental.ledger import ClaimLedger
from remitlens.models import DenialModels
from remitlens.operators.rules import Rule
from remitlens.queries.catalog import sql_statements
from remitlens.sources.inputs import Inputs
from tests.compare import assert_matches_sql, by_key, records
from tests.rows import claim, denial, payment, write_inputs


@pytest.fixture(scope="module")
def shuffled_loads(spark, messy, tmp_path_factory) -> list[DenialModels]:
    """Randomly split the dirty tables into three loads so that versions and duplicates arrive out of order."""
    rng = random.Random(5)
    claims, remits = (
        rng.sample(messy[table], len(messy[table])) for table in ("claims", "remits")
    )
    load_dirs = (
        write_inputs(tmp_path_factory.mktemp("load"), claims[n::3], remits[n::3])
        for n in range(3)
    )
    return [DenialModels.read(Inputs(spark, load_dir)) for load_dir in load_dirs]


def test_claims_upsert_is_order_independent_and_idempotent(
    spark, messy_dir, shuffled_loads, tmp_path
):
    for load in [*shuffled_loads, shuffled_loads[0]]:
        CurrentClaims(spark, tmp_path).merge(load.claims)
    assert_matches_sql(
        CurrentClaims(spark, tmp_path).read(),
        messy_dir,
        sql_statements()["claims_upsert"],
    )
    assert (
        spark.read.schema("claim_id string")
        .parquet(f"{tmp_path}/changes/batch=4")
        .isEmpty()
    )


def test_late_arriving_older_remit_updates_totals_but_not_status(
    spark, models_of, tmp_path
):
    ledger = ClaimLedger(spark, tmp_path)
    ledger.post(models_of(remits=[payment("A", remit_date="2025-06-02")]).remits)
    ledger.post(models_of(remits=[denial("A", paid_amount=-0.01)]).remits)
    (row,) = records(ledger.read())
    assert (row["remits"], row["denials"], row["net_paid"], row["claim_status"]) == (
        2,
        1,
        59.99,
        "accepted",
    )


def test_remit_is_classified_when_claim_arrives_and_reclassified_by_late_original(
    spark, models_of, tmp_path
):
    loads = [
        models_of(remits=[denial("B")]),
        models_of([claim("B", patient_id="PT", icd10_code=None)]),
        models_of([claim("A", patient_id="PT")]),
    ]
    table = IncrementalDetection(spark, tmp_path, loads[0].lookups, loads[0].reasons)
    for load_number, load in enumerate(loads, 1):
        table.apply_load(load_number, load.claims, load.remits)
    assert sorted(tuple(row.values()) for row in records(table.changes())) == [
        (2, "B", "invalid_dx_pair", 0, 1, 100.0),
        (3, "B", "duplicate_claim", 0, 1, 100.0),
        (3, "B", "invalid_dx_pair", 1, 0, 0.0),
    ]
    assert by_key(table.read(as_of=2), "claim_id", "detected_cause") == {
        "B": "invalid_dx_pair"
    }


def test_flag_is_removed_when_rule_no_longer_matches(spark, models_of, tmp_path):
    first = models_of([claim("B", patient_id="PT")], [denial("B")])
    second = models_of([claim("A", patient_id="PT")])
    rules = [Rule("first_try", "NOT is_resubmission")]
    table = IncrementalDetection(spark, tmp_path, first.lookups, first.reasons, rules)
    table.apply_load(1, first.claims, first.remits)
    table.apply_load(2, second.claims, second.remits)
    assert (table.read(as_of=1).count(), table.read().count()) == (1, 0)


def test_load_replaces_only_affected_months(spark, models_of, tmp_path):
    first = models_of(
        [claim("march"), claim("april", service_date="2025-04-02")],
        [denial("march"), denial("april")],
    )
    second = models_of(remits=[payment("march")])
    mart = IncrementalMart(spark, tmp_path, first.lookups)
    mart.apply_load(1, first.claims, first.remits)
    mart.apply_load(2, second.claims, second.remits)
    assert spark.read.parquet(f"{tmp_path}/mart_rcm_kpis/changes/batch=2").count() == 1
    history = mart.history().selectExpr(
        "load_number", "month(service_month)", "total_claims", "added_claims"
    )
    assert sorted(map(tuple, history.collect())) == [
        (1, 3, 1, 1),
        (1, 4, 1, 1),
        (2, 3, 2, 1),
        (2, 4, 1, 0),
    ]
