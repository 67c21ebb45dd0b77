"""Test shuffle bytes relative to the size of the claims table, at a 5% denial rate."""

import random

import pyarrow.parquet as pq
import pytest

from remitlens.queries.incremental import incremental_detection
from remitlens.queries.jobs import backtest_rules
from remitlens.sources.storage import write_table
from tests.metrics import collect_stage_metrics
from tests.rows import claim, denial, payment, write_inputs

CLAIMS, PATIENT_ID_LENGTH = 2_000, 2_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write synthetic inputs with long, random patient IDs that dominate the size of the claims table."""
    rng = random.Random(0)
    ids = [f"C{i:04}" for i in range(CLAIMS)]
    claims = [
        claim(claim_id, patient_id=rng.randbytes(PATIENT_ID_LENGTH // 2).hex())
        for claim_id in ids
    ]
    remits = [
        payment(claim_id) if i % 20 else denial(claim_id)
        for i, claim_id in enumerate(ids)
    ]
    return write_inputs(tmp_path_factory.mktemp("wide"), claims, remits)


def measure_shuffle_amplification(spark, query, data_dir: str) -> float:
    metrics = collect_stage_metrics(spark, lambda: query(spark, data_dir).toArrow())
    return sum(metrics.shuffled_bytes) / (CLAIMS * PATIENT_ID_LENGTH)


def test_backtest_shuffles_less_than_claims_table_size(spark, wide_dir):
    assert measure_shuffle_amplification(spark, backtest_rules, wide_dir) < 1


def test_write_table_uses_zstd_unless_session_sets_codec(spark, set_conf, tmp_path):
    def write_and_get_codec() -> str:
        write_table(spark.range(0, 10, 1, 1), tmp_path, "numbers")
        (file,) = tmp_path.glob("numbers.parquet/*.parquet")
        return pq.read_metadata(file).row_group(0).column(0).compression

    assert write_and_get_codec() == "ZSTD"
    set_conf({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codec() == "SNAPPY"


def test_load_shuffles_claims_only_to_write_two_target_tables(spark, wide_dir):
    metrics = collect_stage_metrics(
        spark,
        lambda: incremental_detection(
            spark, wide_dir, cutoffs=["2025-01-01"]
        ).toArrow(),
    )
    assert sum(metrics.shuffled_bytes) < 2.5 * CLAIMS * PATIENT_ID_LENGTH
    assert max(metrics.shuffled) < 2 * CLAIMS
