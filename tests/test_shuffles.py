"""Test scan and shuffle counts for the large tables when only lookup tables can be broadcast."""

import re

import pytest

from remitlens.incremental.claims import CurrentClaims
from remitlens.incremental.detection import IncrementalDetection
from remitlens.incremental.kpis import IncrementalMart
from remitlens.incremental.ledger import ClaimLedger
from remitlens.models import DenialModels
from remitlens.queries.catalog import all_queries
from remitlens.sources.inputs import Inputs
from remitlens.streaming.remits import DenialFeedback
from tests.compare import by_key
from tests.metrics import collect_stage_metrics
from tests.rows import LOOKUPS, claim, append_input_file, denial, write_inputs

HISTORY_SIZE = 5_000
PAIR_AGGREGATE_QUERIES = (
    "adjusted_denial_factors",
    "denial_rate_bridge",
    "claim_count_bridge",
    "approx_remit_lag_quantiles",
)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory) -> list[DenialModels]:
    """Return a large initial load and a small incremental load that touches its lowest and highest claim IDs."""
    ids = [f"C{i:04}" for i in range(HISTORY_SIZE)]
    late_claims = [
        claim(claim_id, received_at="2025-05-01")
        for claim_id in (ids[0], ids[-1], "new")
    ]
    tables = [
        (map(claim, ids), map(denial, ids)),
        (late_claims, [denial(row["claim_id"]) for row in late_claims]),
    ]
    return [
        DenialModels.read(
            Inputs(spark, write_inputs(tmp_path_factory.mktemp("load"), *rows))
        )
        for rows in tables
    ]


def test_detection_scans_claims_twice_without_large_shuffles(spark, sample_dir):
    models = DenialModels.read(Inputs(spark, sample_dir))
    claim_count = models.claims.count()
    remit_count = models.remits.count()
    metrics = collect_stage_metrics(spark, lambda: models.detected_leakage.toArrow())
    assert (
        metrics.read.count(claim_count) == 2
        and sum(row_count >= remit_count for row_count in metrics.read) == 4
    )
    assert sum(row_count > claim_count / 4 for row_count in metrics.shuffled) == 0


def test_detection_does_not_shuffle_descriptive_columns(spark, sample_dir, capsys):
    DenialModels.read(Inputs(spark, sample_dir)).detected_leakage.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        re.search("_name|_desc", columns) for columns in exchange_inputs
    )


def test_denial_fact_prunes_columns_and_pushes_down_filter(spark, sample_dir, capsys):
    DenialModels.read(Inputs(spark, sample_dir)).fct_denials.explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    (claim_scan,), (remit_scan,) = (
        [scan for scan in scans if table in scan]
        for table in ("raw_claims", "raw_remits")
    )
    assert "units" not in claim_scan and "billed_amount" not in claim_scan
    assert "EqualTo(denial_flag,true)" in remit_scan and "paid_amount" not in remit_scan


@pytest.mark.parametrize("name", ["mart_rcm_kpis", *PAIR_AGGREGATE_QUERIES])
def test_claim_remit_join_shuffles_each_side_once(spark, sample_dir, name):
    remit_count = Inputs(spark, sample_dir).read("raw_remits").count()
    metrics = collect_stage_metrics(
        spark, lambda: all_queries()[name](spark, sample_dir).toArrow()
    )
    assert sum(row_count > 0.8 * remit_count for row_count in metrics.shuffled) == 2


@pytest.mark.parametrize("table", ["claims", "ledger", "mart", "detection"])
def test_incremental_load_does_not_shuffle_full_history(spark, loads, tmp_path, table):
    def apply_load(load_id: int) -> None:
        load = loads[load_id]
        if table == "claims":
            CurrentClaims(spark, tmp_path).merge(load.claims)
        elif table == "ledger":
            ClaimLedger(spark, tmp_path).post(load.remits)
        elif table == "mart":
            IncrementalMart(spark, tmp_path, load.lookups).apply_load(
                load_id, load.claims, load.remits
            )
        else:
            detection = IncrementalDetection(
                spark, tmp_path, load.lookups, load.reasons
            )
            detection.apply_load(load_id, load.claims, load.remits)

    apply_load(0)
    assert (
        0
        < sum(collect_stage_metrics(spark, lambda: apply_load(1)).shuffled)
        < HISTORY_SIZE / 10
    )


def test_load_checks_for_duplicate_visits_once(spark, models_of, tmp_path):
    claims = [
        claim(f"C{i:04}", patient_id=f"P{i % (HISTORY_SIZE - 1)}")
        for i in range(HISTORY_SIZE)
    ]
    load = models_of(claims, [denial("C0000"), denial("C4999")])
    detection = IncrementalDetection(spark, tmp_path, load.lookups, load.reasons)
    metrics = collect_stage_metrics(
        spark, lambda: detection.apply_load(1, load.claims, load.remits)
    )
    # One scan each to store the claims, count visits, and select the duplicate, unique and denied claims.
    assert sum(metrics.read) // HISTORY_SIZE == 5
    # One shuffle for each of the two tables that store claims, plus one carrying a single hash per claim.
    assert sum(metrics.shuffled) // HISTORY_SIZE == 3


def test_feedback_micro_batch_does_not_shuffle_claims(spark, tmp_path):
    for table, rows in {
        **LOOKUPS,
        "raw_claims": [claim(f"C{i:04}") for i in range(HISTORY_SIZE)],
    }.items():
        append_input_file(tmp_path, table, rows)
    source_dir = append_input_file(tmp_path, "raw_remits", [denial("C0001")])
    staging_dir = append_input_file(
        tmp_path / "outside",
        "raw_remits",
        [denial("C0000"), denial("C4999", carc_code="18")],
    )
    job = DenialFeedback(spark, tmp_path / "job", interval="100 milliseconds")
    query = job.start_on(Inputs(spark, tmp_path))

    def process_second_batch() -> None:
        (staging_dir / "0.parquet").rename(source_dir / "1.parquet")
        query.processAllAvailable()

    try:
        query.processAllAvailable()
        assert (
            0
            < sum(collect_stage_metrics(spark, process_second_batch).shuffled)
            < HISTORY_SIZE / 10
        )
    finally:
        query.stop()
    assert by_key(job.feedback(), "claim_id", "outcome")["C4999"] == "duplicate_claim"
