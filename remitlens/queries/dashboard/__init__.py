"""Queries for the dashboard's dimensions, measures and visuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlens.operators import dashboard, measures
from remitlens.plans.concurrency import map_concurrently
from remitlens.queries._setup import load_denial_models, resolve_output_dir
from remitlens.sources.storage import write_table


def star_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payer, department and cause dimension tables and return their members."""
    folder = resolve_output_dir(spark, output_dir, "dimensions")
    tables = dashboard.build_shared_dimensions(
        load_denial_models(spark, data_dir).fct_denials
    )
    payers, departments, causes = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return (
        payers.select(F.lit("payer"), "payer_id", "payer_name")
        .union(
            departments.select(F.lit("department"), "department_id", "department_name")
        )
        .union(causes.select(F.lit("cause"), "detected_cause", "detected_cause"))
        .toDF("dimension", "member_id", "member_name")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contiguous date dimension that the fact tables join to on service date."""
    models = load_denial_models(spark, data_dir)
    return dashboard.build_date_dimension(models.fct_denials, models.mart_rcm_kpis)


def denial_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate denied and preventable claims and dollars over a cube of payer, department and month."""
    return measures.denial_measure_cube(load_denial_models(spark, data_dir).fact_stack)


def sliced_measures(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Compute denial measures by payer and cause for one service year."""
    in_year = F.col("service_date").between(f"{year}-01-01", f"{year}-12-31")
    return measures.denial_measures(
        load_denial_models(spark, data_dir).fact_stack,
        ["payer_id", "detected_cause"],
        in_year,
    )


def kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly mart to quarters, years and a grand total."""
    return measures.kpi_measures(load_denial_models(spark, data_dir).mart_rcm_kpis)


def command_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial rate, first-pass yield, and denied and preventable dollars, overall and per month."""
    models = load_denial_models(spark, data_dir)
    return dashboard.command_center(models.mart_rcm_kpis, models.fact_stack)


def top_leakage_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer and cause with the highest leakage, overall and per department."""
    return dashboard.build_top_pattern_cards(
        load_denial_models(spark, data_dir).detected_leakage
    )


def leakage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate preventable dollars by payer and cause, with drill-down to department."""
    return dashboard.leakage_matrix(
        load_denial_models(spark, data_dir).detected_leakage
    )


def root_cause_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down preventable dollars by cause, then payer, then department."""
    return dashboard.root_cause_tree(
        load_denial_models(spark, data_dir).detected_leakage
    )


def leakage_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leakage patterns by dollars and flag those that account for the top 80%."""
    return dashboard.leakage_pareto(
        load_denial_models(spark, data_dir).detected_leakage
    )


def approx_patients_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients affected by preventable denials, with subtotals."""
    return dashboard.estimate_affected_patients(
        load_denial_models(spark, data_dir).detected_leakage
    )
