"""Tests for batch job outputs, failure handling and recovery."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitlens.cli import main
from remitlens.jobs.build import MODELS, build, select_models
from remitlens.jobs.ingest import ingest
from remitlens.jobs.report import ALERTS
from remitlens.jobs.score import score
from remitlens.plans.checkpoints import scratch_tables
from remitlens.queries import audits, detection
from remitlens.queries.catalog import sql_statements
from remitlens.sources.inputs import Inputs
from remitlens.sources.schemas import SCHEMAS
from remitlens.sources.storage import TableWriteError, exists
from remitlens.sources.warehouse import Warehouse
from remitlens.streaming.remits import DailyDenials, DenialFeedback
from tests.compare import by_key
from tests.rows import claim, denial, label, write_inputs

# Directory options passed to each CLI command.
FOLDERS = {
    **dict.fromkeys(["run", "all", "release"], ("input", "warehouse", "exports")),
    **dict.fromkeys(["score", "reconcile"], ("input", "warehouse")),
    **dict.fromkeys(["load", "watch", "query"], ("input", "output")),
    "report": ("warehouse", "output"),
}


@pytest.fixture
def small_dir(tmp_path) -> str:
    ids = ["secret-1", "secret-2", "secret-3"]
    remits = [denial(claim_id, carc_code="18", billed_amount=200.0) for claim_id in ids]
    return write_inputs(
        tmp_path / "input", map(claim, ids), remits, [label(ids[0], "duplicate_claim")]
    )


def snapshot_files(directory: Path) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def list_parquet_tables(directory: Path) -> set[str]:
    return {path.stem for path in directory.glob("*.parquet")}


def models_with_failure(model_name: str):
    def failing_query(warehouse):
        return warehouse["stg_claims"].select(
            F.raise_error("out of memory").cast("double").alias("denied_dollars")
        )

    return [
        replace(model, query=failing_query) if model.name == model_name else model
        for model in MODELS
    ]


def test_warehouse_cannot_overwrite_input(spark, small_dir):
    before = snapshot_files(Path(small_dir))
    with pytest.raises(ValueError, match="its own input"):
        ingest(Inputs(spark, small_dir), Warehouse(spark, f"file:{small_dir}/"))
    assert snapshot_files(Path(small_dir)) == before


def test_build_registers_staging_views_and_times_each_model(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    ingest(Inputs(spark, small_dir), warehouse, in_place=True)
    durations = build(warehouse)
    assert (
        list(durations) == [model.name for model in MODELS]
        and min(durations.values()) > 0
    )
    assert list_parquet_tables(tmp_path / "warehouse") == {
        "fct_denials",
        "fct_leakage",
        "mart_rcm_kpis",
    }
    assert (
        spark.sql("SELECT * FROM stg_claims JOIN stg_remits USING (claim_id)").count()
        == 3
    )


def test_select_models_rejects_unknown_model():
    with pytest.raises(ValueError, match="unknown model fct_refunds"):
        select_models("stg_claims", "fct_refunds")


def test_cached_result_is_invalidated_on_source_change_and_deleted_when_replaced(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    files = warehouse.keep(
        "few", warehouse.attach("numbers", spark.range(3)), ["numbers"]
    ).inputFiles()
    warehouse.attach("others", spark.range(1))
    assert warehouse.kept("few").count() == 3 and "few" not in warehouse.tables()
    warehouse.store("numbers", spark.range(5))
    assert warehouse.kept("few") is None
    warehouse.keep("few", warehouse["numbers"], ["numbers"])
    assert warehouse.kept("few").count() == 5 and not any(
        exists(spark, file) for file in files
    )


def test_unpublished_table_is_hidden_from_readers_and_discarded(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.store("numbers", spark.range(3))
    with warehouse.drafting("numbers"):
        with pytest.raises(TableWriteError):
            warehouse.publish("numbers")
        warehouse.prepare("numbers", spark.range(5))
        assert Warehouse(spark, tmp_path)["numbers"].count() == 3
    assert (
        warehouse["numbers"].count() == 3
        and list((tmp_path / "_staging").iterdir()) == []
    )


def test_scratch_tables_are_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables() as store:
        files = store(spark.range(3)).inputFiles()
        assert files and all(exists(spark, file) for file in files)
        raise ZeroDivisionError
    assert not any(exists(spark, file) for file in files)


def test_failed_write_preserves_existing_rows_and_cleans_up_staging(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.store("numbers", spark.range(3))
    failing_df = spark.range(0, 40, 1, 4).select(
        F.when(F.col("id") < 39, F.col("id")).otherwise(F.raise_error("full"))
    )
    with pytest.raises(TableWriteError, match="table numbers"):
        warehouse.store("numbers", failing_df.toDF("id"))
    assert (
        warehouse["numbers"].count(),
        spark.read.parquet(warehouse.path("numbers")).count(),
    ) == (3, 3)
    assert list((tmp_path / "_staging").iterdir()) == []

    # This overwrite reads from its own target, so the old rows must stay readable during the write.
    assert (
        warehouse.store("numbers", warehouse["numbers"].filter("id > 0")).count() == 2
    )
    (retired_path,) = (tmp_path / "_retired").iterdir()
    assert spark.read.parquet(str(retired_path)).count() == 3


def test_rerun_overwrites_worklists_and_quarantine(
    spark, messy_dir, small_dir, tmp_path
):
    for data_dir in (messy_dir, small_dir):
        detection.team_worklists(spark, data_dir, str(tmp_path))
        audits.claim_quarantine(spark, data_dir, str(tmp_path))
    assert [path.name for path in tmp_path.glob("team_worklists.parquet/*=*")] == [
        "detected_cause=duplicate_claim"
    ]
    quarantine = spark.read.parquet(str(tmp_path / "claim_quarantine.parquet"))
    assert quarantine.isEmpty() and set(SCHEMAS["raw_claims"]) < set(quarantine.columns)


@pytest.fixture
def command(spark, small_dir, tmp_path, capsys):
    """Provide a runner that executes a CLI command on ``small_dir`` and returns its exit status and parsed JSON."""

    def run(name: str, *extra_args: str) -> tuple[int, list[dict]]:
        dir_args = [f"--{option}={tmp_path / option}" for option in FOLDERS[name]]
        status = main([name, *extra_args, *dir_args], spark)
        return status, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


def test_run_score_reconcile_and_report_end_to_end(command, caplog):
    status, (pattern,) = command("run", "--min-dollars=600")
    assert (status, pattern["detected_cause"], pattern["denied_dollars"]) == (
        0,
        "duplicate_claim",
        600.0,
    )
    status, (scorecard,) = command("score")
    assert (status, scorecard["true_positives"], scorecard["precision"]) == (
        0,
        1,
        0.3333,
    )
    status, checks = command("reconcile")
    assert (status, len(checks)) == (0, 7)
    assert command("report") == (0, [dict.fromkeys(ALERTS, [])])
    assert "stored detected_leakage: {'row_count': 3, 'dollars': 600.0}" in caplog.text
    assert "secret" not in caplog.text


def test_failed_run_skips_scoring(command, tmp_path):
    assert command("all", "--in-place")[0] == 0
    assert command("all", f"--table=raw_claims={tmp_path}/lost.parquet") == (1, [])


def test_custom_cause_is_detected_and_reconciles_only_with_rule_file(command, tmp_path):
    ids = ["A", "B", "C"]
    write_inputs(
        tmp_path / "input",
        map(claim, ids),
        [denial(claim_id, billed_amount=900.0) for claim_id in ids],
    )
    (tmp_path / "rules.toml").write_text(
        '[[rule]]\ncause = "needs_records"\ncondition = "denied_amount > 800"\n'
    )
    status, (pattern,) = command("run", "--in-place", f"--rules={tmp_path}/rules.toml")
    assert (status, pattern["detected_cause"]) == (0, "needs_records")
    assert command("reconcile", f"--rules={tmp_path}/rules.toml")[0] == 0
    assert [
        check["check_name"] for check in command("reconcile")[1] if not check["passed"]
    ] == ["known_causes"]


def test_load_is_idempotent_and_rejects_out_of_order_batches(command, tmp_path, caplog):
    (tmp_path / "floors").write_text("--min-dollars=600\n--min-claims=3\n")
    first_result = command("load", "20250331", f"@{tmp_path}/floors")
    assert (
        first_result[0],
        [pattern["denied_dollars"] for pattern in first_result[1]],
    ) == (0, [600.0])
    assert command("load", "20250331") == first_result

    before = snapshot_files(tmp_path / "output")
    assert command("load", "20250330") == (1, [])
    assert "older than load 20250331" in caplog.text
    assert snapshot_files(tmp_path / "output") == before


def test_watch_processes_available_data_and_stops(spark, command, tmp_path):
    assert command("watch", "daily_denials") == (0, [])
    assert by_key(
        DailyDenials(spark, tmp_path / "output/daily_denials").totals(),
        "payer_id",
        "denials",
    ) == {"P1": 3}


def test_watch_applies_rule_file(spark, command, tmp_path):
    write_inputs(tmp_path / "input", [claim("A")], [denial("A")])
    condition = (
        "days_to_remit = 20 AND carc_desc = 'Not necessary' AND denied_amount = 100"
    )
    (tmp_path / "rules.toml").write_text(
        f'[[rule]]\ncause = "needs_records"\ncondition = "{condition}"\n'
    )
    assert command("watch", "denial_feedback", f"--rules={tmp_path}/rules.toml") == (
        0,
        [],
    )
    feedback = DenialFeedback(spark, tmp_path / "output/denial_feedback").feedback()
    assert by_key(feedback, "claim_id", "outcome") == {"A": "needs_records"}


def test_query_command_runs_query_by_name(command, tmp_path):
    assert command("query", "team_worklists") == (
        0,
        [{"query": "team_worklists", "row_count": 3}],
    )
    assert list_parquet_tables(tmp_path / "output") == {"team_worklists"}
