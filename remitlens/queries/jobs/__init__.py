"""Batch jobs. Each writes its ``warehouse`` and ``exports`` to the output directory and returns a report.

A job that depends on upstream tables builds them first, reading the inputs in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlens.jobs.backtest import backtest
from remitlens.jobs.build import build, build_report, select_models
from remitlens.jobs.ingest import ingest
from remitlens.jobs.report import refresh_dashboard
from remitlens.jobs.score import score
from remitlens.operators import detection
from remitlens.plans.literals import literal_table
from remitlens.queries._setup import (
    load_denial_models,
    resolve_output_dir,
    open_warehouse,
)
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import join_path
from remitlens.sources.warehouse import Warehouse, control_totals


def ingest_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the input files into seven warehouse tables and return their row counts."""
    return control_totals(
        ingest(Inputs(spark, data_dir), open_warehouse(spark, output_dir))
    )


def build_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the five layered models and report their control totals."""
    warehouse = open_warehouse(spark, output_dir)
    ingest(Inputs(spark, data_dir), warehouse, in_place=True)
    build(warehouse)
    return build_report(warehouse)


def backtest_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject labeled errors into the clean claims and evaluate the rules against them."""
    return backtest(
        load_denial_models(spark, data_dir),
        resolve_output_dir(spark, output_dir, "backtest"),
    )
