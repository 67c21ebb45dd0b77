"""Reconciliation checks for warehouse invariants, run directly against the tables to detect corruption."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, coalesce_zero
from remitlens.functions.money import cents
from remitlens.operators.duplicates import get_original_submissions
from remitlens.operators.rules import CAUSES, PRIMARY_CODES
from remitlens.plans.literals import literal_table
from remitlens.sources.schemas import LABEL_COLUMNS

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# A check returns a single row and column containing its violation count.
Check = Callable[[Tables], DataFrame]


def denied_only(tables: Tables) -> DataFrame:
    """Count pairs of a denial and a non-denial remit with the same ``claim_id``."""
    return _count_join_rows(
        tables["fct_denials"], tables["stg_remits"].filter("NOT denial_flag")
    )


def label_isolation(tables: Tables) -> DataFrame:
    """Count label columns that have leaked into any of the tables."""
    leak_count = sum(
        column.lower() in LABEL_COLUMNS
        for table in tables.values()
        for column in table.columns
    )
    return _violation_count_df(next(iter(tables.values())).sparkSession, leak_count)


def dollars_tie_out(tables: Tables) -> DataFrame:
    """Return the absolute difference in denied cents between the leakage and denial fact tables."""
    return _gap(
        tables["fct_leakage"],
        cents("denied_dollars"),
        tables["fct_denials"],
        cents("denied_amount"),
    )


def counts_tie_out(tables: Tables) -> DataFrame:
    """Return the absolute difference in claim count between the mart and the raw table."""
    return _gap(
        tables["mart_rcm_kpis"], F.col("total_claims"), tables["raw_claims"], F.lit(1)
    )


def known_causes(tables: Tables, causes: Sequence[str] = CAUSES) -> DataFrame:
    """Count flagged denials whose cause is null or not in ``causes``."""
    return tables["detected_leakage"].agg(
        F.count_if(~is_true(F.col("detected_cause").isin(*causes)))
    )


def originals_kept(tables: Tables) -> DataFrame:
    """Count pairs of an original submission and a denial flagged as a duplicate without the payer's duplicate code."""
    inferred_duplicates_df = tables["detected_leakage"].filter(
        (F.col("detected_cause") == "duplicate_claim")
        & (F.col("carc_code") != PRIMARY_CODES["duplicate_claim"])
    )
    return _count_join_rows(
        inferred_duplicates_df, get_original_submissions(tables["stg_claims"])
    )


def rates_complement(tables: Tables) -> DataFrame:
    """Count months whose denial rate and first-pass yield do not sum to 1 within rounding tolerance."""
    rate_sum = F.col("denial_rate").cast("decimal(30,12)") + F.col(
        "first_pass_yield"
    ).cast("decimal(30,12)")
    return tables["mart_rcm_kpis"].agg(F.count_if(F.abs(rate_sum - 1) * 10_000 > 1))


CHECKS: Mapping[str, Check] = {
    "denied_only": denied_only,
    "label_isolation": label_isolation,
    "dollars_tie_out": dollars_tie_out,
    "counts_tie_out": counts_tie_out,
    "known_causes": known_causes,
    "originals_kept": originals_kept,
    "rates_complement": rates_complement,
}


def reconcile(
    spark: SparkSession, tables: Tables, checks: Mapping[str, Check] = CHECKS
) -> DataFrame:
    """Return one row per check with its ``violations`` count and ``passed`` flag.

    A check with a missing table or column fails with null violations; the others still run.
    """

    def run_check(name: str, check: Check) -> DataFrame:
        try:
            result_df = (
                check(tables)
                .toDF("violations")
                .select(coalesce_zero("violations").alias("violations"))
            )
        except (KeyError, AnalysisException) as error:
            log.warning(
                "check %s cannot be measured: %s", name, str(error).splitlines()[0]
            )
            result_df = _violation_count_df(spark, None)
        violations = F.col("violations").cast("long")
        return result_df.select(
            F.lit(name).alias("check_name"),
            violations,
            is_true(violations == 0).alias("passed"),
        )

    return reduce(
        DataFrame.unionByName,
        (run_check(name, check) for name, check in checks.items()),
    )


def _violation_count_df(spark: SparkSession, violations: int | None) -> DataFrame:
    return literal_table(spark, [{"violations": violations}], "violations bigint")


def _gap(
    left: DataFrame, left_value: Column, right: DataFrame, right_value: Column
) -> DataFrame:
    signed_values_df = left.select(left_value.alias("value")).union(
        right.select(-right_value)
    )
    return signed_values_df.agg(F.abs(F.sum("value")))


def _count_join_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the row count of an inner join on ``claim_id`` from per-key counts, without running the join."""
    combined_df = left.select("claim_id", F.lit(True).alias("is_left")).union(
        right.select("claim_id", F.lit(False))
    )
    is_left = F.col("is_left")
    pair_count = (F.count_if(is_left) * F.count_if(~is_left)).alias("pairs")
    return (
        combined_df.filter("claim_id IS NOT NULL")
        .groupBy("claim_id")
        .agg(pair_count)
        .agg(F.sum("pairs"))
    )
