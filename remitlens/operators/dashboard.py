"""Dimension tables and aggregates for the dashboard visuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.functions.money import dollars, sum_cents
from remitlens.functions.ratios import share_margin
from remitlens.operators.measures import claim_rates, aggregate_denials
from remitlens.operators.rules import CAUSES
from remitlens.plans.checkpoints import materialize
from remitlens.plans.literals import literal_table
from remitlens.plans.ranking import with_running_totals
from remitlens.plans.subtotals import rollup_grouping_sets, aggregate_grouping_sets

# 2^15 registers give a standard error of about 0.6%.
_PATIENT_SKETCH_BITS = 15


def build_shared_dimensions(
    denials: DataFrame, causes: Sequence[str] = CAUSES
) -> dict[str, DataFrame]:
    """Build ``dim_payer`` and ``dim_department``, limited to members with denials, and ``dim_cause``."""
    members = materialize(
        denials.select(
            "payer_id", "payer_name", "department_id", "department_name"
        ).distinct()
    )
    cause_rows = ({"detected_cause": cause} for cause in causes)
    return {
        "dim_payer": members.select("payer_id", "payer_name").distinct(),
        "dim_department": members.select("department_id", "department_name").distinct(),
        "dim_cause": literal_table(
            denials.sparkSession, cause_rows, "detected_cause string"
        ),
    }


def build_date_dimension(denials: DataFrame, mart: DataFrame) -> DataFrame:
    """Build a contiguous date dimension spanning the denials' service dates and the mart's service months."""
    dates = denials.select("service_date").union(mart.select("service_month"))
    date_range = dates.agg(
        F.min("service_date").alias("first_day"),
        F.max("service_date").alias("last_day"),
    )
    date_col = "calendar_date"
    return date_range.select(
        F.explode(F.sequence("first_day", "last_day")).alias(date_col)
    ).select(
        date_col,
        F.year(date_col).alias("calendar_year"),
        F.quarter(date_col).alias("calendar_quarter"),
        F.month(date_col).alias("calendar_month"),
        F.trunc(date_col, "month").alias("month_start"),
        (F.weekday(date_col) + 1).alias("day_of_week"),
    )


def command_center(mart: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the four KPI cards, overall and by month, using rates from ``mart`` and dollars from ``facts``."""
    monthly_measures = mart.select(
        "service_month", "total_claims", "denied_claims"
    ).unionByName(
        aggregate_denials(facts, "service_month").select(
            "service_month", "denied_cents", "preventable_cents"
        ),
        allowMissingColumns=True,
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in monthly_measures.columns
        if name != "service_month"
    )
    return aggregate_grouping_sets(
        monthly_measures, rollup_grouping_sets("service_month"), *sum_exprs
    ).select(
        (~F.col("by_service_month")).alias("is_total"),
        "service_month",
        *claim_rates("denied_claims", "total_claims"),
        dollars("denied_cents").alias("denied_dollars"),
        dollars("preventable_cents").alias("preventable_dollars"),
    )


def build_top_pattern_cards(leakage: DataFrame, separator: str = "") -> DataFrame:
    """Return the top 'payer / cause' by leakage, per department and overall. Ties are concatenated in sorted order."""
    pattern_cols = ["payer_name", "detected_cause"]
    totals = aggregate_grouping_sets(
        _aggregate_denials(leakage, "department_id", *pattern_cols),
        [["department_id", *pattern_cols], pattern_cols],
        coalesce_zero(F.sum("cents")).alias("cents"),
    )
    rank = F.rank().over(Window.partitionBy("department_id").orderBy(F.desc("cents")))
    # The size of the collected list is bounded by the number of payers times the number of causes.
    labels = F.sort_array(F.collect_list(F.concat_ws(" / ", *pattern_cols)))
    return (
        totals.withColumn("place", rank)
        .filter("place = 1")
        .groupBy("department_id")
        .agg(
            F.array_join(labels, separator).alias("top_pattern"),
            dollars(F.max("cents")).alias("top_dollars"),
            F.count("*").alias("tied_patterns"),
        )
    )


def leakage_matrix(leakage: DataFrame, causes: Sequence[str] = CAUSES) -> DataFrame:
    """Pivot preventable dollars by cause, with one row per payer and department plus a subtotal per payer."""
    payer_cols = ["payer_id", "payer_name"]
    cause_totals = (
        dollars(F.sum(F.when(F.col("detected_cause") == c, F.col("cents")))).alias(c)
        for c in causes
    )
    return aggregate_grouping_sets(
        _aggregate_denials(leakage, *payer_cols, "department_id", "detected_cause"),
        [payer_cols, [*payer_cols, "department_id"]],
        *cause_totals,
        dollars(F.sum("cents")).alias("total_dollars"),
    ).select(*payer_cols, "department_id", *causes, "total_dollars")


def root_cause_tree(
    leakage: DataFrame,
    hierarchy_cols: Sequence[str] = ("detected_cause", "payer_id", "department_id"),
) -> DataFrame:
    """Roll up preventable claims and dollars by ``hierarchy_cols``, with each node's share of its parent."""
    depth = sum(F.col(f"by_{column}").cast("int") for column in hierarchy_cols)
    nodes = aggregate_grouping_sets(
        _aggregate_denials(leakage, *hierarchy_cols),
        rollup_grouping_sets(*hierarchy_cols),
        coalesce_zero(F.sum("claims")).alias("preventable_claims"),
        F.sum("cents").alias("cents"),
    ).withColumn("tree_depth", depth)
    # Children sum to their parent, so the parent's total is a window sum over a node and its siblings.
    parent_keys = (
        F.when(F.col("tree_depth") > level, F.col(column))
        for level, column in enumerate(hierarchy_cols, 1)
    )
    parent_cents = F.sum("cents").over(Window.partitionBy("tree_depth", *parent_keys))
    return nodes.select(
        "tree_depth",
        *hierarchy_cols,
        "preventable_claims",
        dollars("cents").alias("preventable_dollars"),
        F.when(F.col("tree_depth") > 0, F.try_divide("cents", parent_cents)).alias(
            "share_of_parent"
        ),
    )


def leakage_pareto(leakage: DataFrame) -> DataFrame:
    """Rank (payer, department, procedure, cause) groups with positive leakage and flag the top 80% of dollars."""
    group_cols = ("payer_id", "department_id", "cpt_code", "detected_cause")
    ranked = with_running_totals(
        _aggregate_denials(leakage, *group_cols).filter("cents > 0"),
        {"cell_rank": F.lit(1), "running_cents": F.col("cents")},
        order=[F.desc("cents"), *group_cols],
    )
    preceding_cents = F.col("running_cents") - F.col("cents")
    return ranked.withColumn("all_cents", ranked.agg(F.sum("cents")).scalar()).select(
        "cell_rank",
        *group_cols,
        F.col("claims").alias("denied_claims"),
        dollars("cents").alias("denied_dollars"),
        F.try_divide("running_cents", "all_cents").alias("cumulative_share"),
        (share_margin(preceding_cents, "all_cents", 0.8) < 0).alias("in_top_80"),
    )


def estimate_affected_patients(leakage: DataFrame) -> DataFrame:
    """Estimate the number of distinct patients with flagged denials by cause and payer, with subtotals.

    Each group has a fixed-size HyperLogLog sketch. Subtotals merge the sketches, so a patient who
    appears under multiple payers or causes is counted once.
    """
    group_cols = ("detected_cause", "payer_id")
    # Hash the id first, because the sketch ignores empty strings.
    patient_hash = F.when(F.isnotnull("patient_id"), F.xxhash64("patient_id"))
    sketches = leakage.groupBy(*group_cols).agg(
        F.count("*").alias("claims"),
        F.hll_sketch_agg(patient_hash, _PATIENT_SKETCH_BITS).alias("sketch"),
    )
    return aggregate_grouping_sets(
        sketches,
        rollup_grouping_sets(*group_cols),
        coalesce_zero(F.sum("claims")).alias("flagged_rows"),
        coalesce_zero(F.hll_sketch_estimate(F.hll_union_agg("sketch", True))).alias(
            "patients"
        ),
    ).select(*group_cols, "flagged_rows", "patients")


def _aggregate_denials(leakage: DataFrame, *group_cols: str) -> DataFrame:
    return leakage.groupBy(*group_cols).agg(
        F.count("*").alias("claims"), sum_cents("denied_amount").alias("cents")
    )
