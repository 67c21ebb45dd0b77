"""Denial rate factors by payer, department and procedure, each adjusted for the other two dimensions.

Raw rates are confounded: a department's may be high only because it bills a strict payer. The expected
denial rate is modeled as the overall rate times one factor per dimension, and the factors are estimated
by iterative proportional fitting (Deming and Stephan, 1940).

The claims are scanned once and aggregated by payer, department and procedure; these counts stay distributed.
Each iteration is one pass over the counts and collects a single number per payer-department group (the
``desk`` column), so the data sent to the driver is bounded by the two lookup tables, not by claim volume.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from remitlens.operators.kpis import compute_remit_measures
from remitlens.plans.checkpoints import materialize
from remitlens.plans.joins import join_skewed
from remitlens.plans.literals import literal_array, literal_table
from remitlens.plans.sizing import broadcast_if_small

_PAYER_DEPARTMENT_KEY = ["payer_id", "department_id"]
_SCHEMA = "dimension string, member_id string, pairs bigint, denied_pairs bigint, denial_factor double"


class _Dimension:
    """Driver-side counts and current factors for the payer or department dimension."""

    def __init__(self, name: str, group_rows: Sequence[Row]):
        self.name = name
        self.members = sorted({row[f"{name}_id"] for row in group_rows})
        member_index = {member: index for index, member in enumerate(self.members)}
        self._member_of_desk = np.array(
            [member_index[row[f"{name}_id"]] for row in group_rows]
        )
        self.pairs = self._per_member([row.pairs for row in group_rows])
        self.denied_pairs = self._per_member([row.denied_pairs for row in group_rows])
        self.factors = np.ones(len(self.members))

    def desk_factors(self) -> np.ndarray:
        return self.factors[self._member_of_desk]

    def fit(self, expected_per_group: np.ndarray) -> None:
        """Set each factor to observed denials divided by the denials expected without this dimension."""
        expected = self._per_member(expected_per_group)
        self.factors = np.divide(
            self.denied_pairs, expected, out=np.zeros_like(expected), where=expected > 0
        )

    def rows(self) -> list[dict]:
        return [
            {
                "dimension": self.name,
                "member_id": m,
                "pairs": int(n),
                "denied_pairs": int(d),
                "denial_factor": f,
            }
            for m, n, d, f in zip(
                self.members, self.pairs, self.denied_pairs, self.factors.tolist()
            )
        ]

    def _per_member(self, group_values) -> np.ndarray:
        return np.bincount(self._member_of_desk, weights=group_values)


def adjusted_denial_factors(
    stg_claims: DataFrame, remits: DataFrame, num_iterations: int = 25
) -> DataFrame:
    """Return a row for each payer, department and procedure, with its claim-remit pair counts and fitted factor.

    Factors are initialized to 1. Each iteration updates the payer, department and procedure factors, in that order.
    """
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    spark = stg_claims.sparkSession
    count_aggs = [F.sum(name).alias(name) for name in ("pairs", "denied_pairs")]
    remit_counts = compute_remit_measures(remits).selectExpr(
        "claim_id", "remits AS pairs", "denials AS denied_pairs"
    )
    pairs = join_skewed(
        stg_claims.select("claim_id", *_PAYER_DEPARTMENT_KEY, "cpt_code"),
        remit_counts,
        "claim_id",
    )
    cells = materialize(
        pairs.groupBy(*_PAYER_DEPARTMENT_KEY, "cpt_code").agg(*count_aggs)
    )

    group_index = F.row_number().over(Window.orderBy(*_PAYER_DEPARTMENT_KEY)) - 1
    groups = materialize(
        cells.groupBy(*_PAYER_DEPARTMENT_KEY)
        .agg(*count_aggs)
        .withColumn("desk", group_index)
    )
    group_rows = sorted(groups.collect(), key=lambda row: row.desk)
    if not group_rows:
        return literal_table(spark, [], _SCHEMA)
    procedures = materialize(
        cells.join(
            broadcast_if_small(groups.select(*_PAYER_DEPARTMENT_KEY, "desk")),
            _PAYER_DEPARTMENT_KEY,
        )
        .groupBy("cpt_code")
        .agg(*count_aggs, F.collect_list(F.struct("desk", "pairs")).alias("desks"))
    )

    payers = _Dimension("payer", group_rows)
    departments = _Dimension("department", group_rows)
    overall_rate = payers.denied_pairs.sum() / payers.pairs.sum()
    fitted = procedures.withColumn("denial_factor", F.lit(1.0))
    for _ in range(num_iterations):
        expected = overall_rate * _weighted_pairs_per_payer_department(fitted)
        payers.fit(expected * departments.desk_factors())
        departments.fit(expected * payers.desk_factors())
        fitted = _fit_procedure_factors(
            procedures,
            overall_rate * payers.desk_factors() * departments.desk_factors(),
        )

    return literal_table(spark, payers.rows() + departments.rows(), _SCHEMA).union(
        fitted.select(
            F.lit("procedure"), "cpt_code", "pairs", "denied_pairs", "denial_factor"
        )
    )


def _fit_procedure_factors(procedures: DataFrame, group_rates: np.ndarray) -> DataFrame:
    expected_expr = "aggregate(desks, 0D, (total, cell) -> total + cell.pairs * desk_rates[cell.desk])"
    with_rates = procedures.withColumn(
        "desk_rates", literal_array(group_rates.tolist(), "double")
    )
    return with_rates.withColumn(
        "denial_factor",
        F.expr(f"coalesce(try_divide(denied_pairs, {expected_expr}), 0D)"),
    )


def _weighted_pairs_per_payer_department(fitted: DataFrame) -> np.ndarray:
    """Sum the claim-remit pair counts per payer-department group, weighted by procedure factor."""
    cells = fitted.selectExpr("inline(desks)", "denial_factor")
    totals = cells.groupBy("desk").agg(F.expr("sum(pairs * denial_factor)")).collect()
    return np.array([total for _, total in sorted(totals)])
