"""Duplicate claim detection.

A *visit* is keyed by patient, payer, procedure and service date; nulls compare equal. Its *original* is
the earliest submitted row, with null dates last and ties broken by the smallest claim id. Every other
row of the visit is a *resubmission*, including another copy or version of the original claim. Rows
dropped in staging belong to no visit.

A placeholder patient id can cause unbounded skew on one visit key, so no function here ranks a whole
visit in a single task.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.dates import to_day
from remitlens.functions.money import cents
from remitlens.plans.checkpoints import materialize
from remitlens.plans.filters import KEY_HASH, filter_duplicate_candidates
from remitlens.plans.joins import join_skewed
from remitlens.plans.key_filter import KeyFilter
from remitlens.plans.ranking import first_per_key, with_running_totals

VISIT_KEYS = ("patient_id", "payer_id", "cpt_code", "service_date")

# The struct makes joins null-safe; the leading hash makes sorting cheap.
_PACKED_VISIT_KEYS = (KEY_HASH, "visit")
_VISIT_STRUCT_EXPR = f"struct({', '.join(VISIT_KEYS)}) AS visit"
_POSITIONS_PER_TASK = 100_000


def submission_order() -> Column:
    """Return a struct sort key that orders a visit's original first; its ``claim_id`` field identifies the claim."""
    return F.struct(
        F.isnull("submission_date").alias("undated"), "submission_date", "claim_id"
    )


def get_original_submissions(
    stg_claims: DataFrame, screened: bool = False
) -> DataFrame:
    """Return the original submission of every visit, including visits billed only once.

    Set ``screened`` if the input is already prefiltered for duplicate visits, to avoid building a second filter.
    """
    if screened:
        return first_per_key(
            stg_claims, [F.xxhash64(*VISIT_KEYS), *VISIT_KEYS], [submission_order()]
        )
    dup_filter = KeyFilter.of_repeats(stg_claims, VISIT_KEYS)
    return get_original_submissions(
        dup_filter.passed(stg_claims), screened=True
    ).unionByName(dup_filter.stopped(stg_claims))


def find_duplicate_visits(stg_claims: DataFrame) -> DataFrame:
    """Return each ``visit`` with multiple rows and its ``original_claim_id``, using map-side partial aggregation."""
    return (
        stg_claims.groupBy(F.xxhash64(*VISIT_KEYS), *VISIT_KEYS)
        .agg(
            F.min(submission_order())["claim_id"].alias("original_claim_id"),
            F.expr("count(*) AS visit_rows"),
        )
        .filter("visit_rows > 1")
        .selectExpr(_VISIT_STRUCT_EXPR, "original_claim_id")
    )


def find_denied_duplicate_visits(
    stg_claims: DataFrame, denials: DataFrame
) -> DataFrame:
    """Return a superset of the duplicate visits in the denial fact, prefiltering claims to reduce the shuffle."""
    return find_duplicate_visits(KeyFilter.of(denials, VISIT_KEYS).passed(stg_claims))


def find_resubmitted_claims(stg_claims: DataFrame, screened: bool = False) -> DataFrame:
    """Return the distinct ids of claims with at least one resubmission row.

    For ``screened``, see :func:`get_original_submissions`.
    """
    candidates = (
        stg_claims
        if screened
        else KeyFilter.of_repeats(stg_claims, VISIT_KEYS).passed(stg_claims)
    )
    row_counts = _count_claim_rows_per_visit(
        candidates, find_duplicate_visits(candidates)
    )
    return (
        row_counts.filter("count > 1 OR claim_id <> original_claim_id")
        .select("claim_id")
        .distinct()
    )


def find_denied_resubmissions(
    denials: DataFrame, remits: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the denied subset of :func:`find_resubmitted_claims`, each with the smallest original id it duplicates.

    ``visits`` is the output of :func:`find_denied_duplicate_visits` over all claims. The denial fact ``denials``
    already contains every row of a denied claim, once per denial in ``remits``, which avoids rescanning the claims.
    """
    evidence_dfs = (
        join_skewed(
            denials.selectExpr(_VISIT_STRUCT_EXPR, "claim_id"), visits, "visit"
        ).drop("visit"),
        visits.selectExpr("original_claim_id AS claim_id", "true AS leads_visit"),
        remits.filter("denial_flag").selectExpr("claim_id", "true AS is_refusal"),
    )
    other_original_expr = "min(nullif(original_claim_id, claim_id))"
    # A claim duplicates itself if it has more than one row on any visit where it is the original.
    self_dup_expr = "if(count_if(original_claim_id = claim_id) > count(leads_visit) * count(is_refusal), claim_id, NULL)"
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), evidence_dfs)
        .groupBy("claim_id")
        .agg(
            F.expr(
                f"least({other_original_expr}, {self_dup_expr}) AS original_claim_id"
            )
        )
        .filter("original_claim_id IS NOT NULL")
    )


def duplicate_candidates(stg_claims: DataFrame) -> DataFrame:
    """Return each resubmission row with its position in the visit (starting at 2) and the original claim id."""
    submissions = _count_claim_rows_per_visit(
        stg_claims, find_duplicate_visits(stg_claims), "submission_date"
    )
    numbered = with_running_totals(
        submissions.withColumnRenamed("count", "copies").withColumn(
            KEY_HASH, F.xxhash64("visit")
        ),
        {"last_position": F.col("copies")},
        order=[submission_order()],
        key=_PACKED_VISIT_KEYS,
    )
    last_position = F.col("last_position")
    first_position = F.greatest(last_position - F.col("copies") + 1, F.lit(2))
    # Copies were counted rather than ranked. Explode them back into rows in chunks to spread the work across tasks.
    chunks = (
        numbered.filter(last_position > 1)
        .withColumn(
            "run_start",
            F.explode(
                F.sequence(first_position, last_position, F.lit(_POSITIONS_PER_TASK))
            ),
        )
        .repartition(KEY_HASH, "run_start")
    )
    chunk_end = F.least(F.col("run_start") + _POSITIONS_PER_TASK - 1, last_position)
    return chunks.select(
        "visit.*",
        F.explode(F.sequence("run_start", chunk_end)).alias("group_position"),
        "claim_id",
        "original_claim_id",
    )


def find_near_duplicate_claims(
    current_claims: DataFrame, max_days_apart: int = 3
) -> DataFrame:
    """Find claims with the same patient, payer, procedure and amount as one up to ``max_days_apart`` days earlier.

    The duplicate rule misses these because the service dates differ. Each claim is returned with its
    nearest earlier match and its match count. Claims are aggregated by day rather than compared
    pairwise, so a window partition has at most one row per calendar day.
    """
    match_keys = ("patient_id", "payer_id", "cpt_code", "billed_cents")
    partition_cols = [KEY_HASH, *match_keys]
    non_null_claims = current_claims.select(
        "claim_id",
        "patient_id",
        "payer_id",
        "cpt_code",
        cents("billed_amount").alias("billed_cents"),
        F.unix_date(to_day("service_date")).alias("day"),
    ).dropna()
    candidates = materialize(
        filter_duplicate_candidates(materialize(non_null_claims), match_keys)
    )

    day_window = Window.partitionBy(*partition_cols).orderBy("day")
    matches = (
        candidates.groupBy(*partition_cols, "day")
        .agg(F.count("*").alias("claims"), F.min("claim_id").alias("first_claim_id"))
        .select(
            *match_keys,
            "day",
            F.lag("first_claim_id").over(day_window).alias("earlier_claim_id"),
            (F.col("day") - F.lag("day").over(day_window)).alias("days_apart"),
            F.sum("claims")
            .over(day_window.rangeBetween(-max_days_apart, -1))
            .alias("earlier_matches"),
        )
        .filter("earlier_matches > 0")
    )
    return join_skewed(candidates, matches, [*match_keys, "day"]).select(
        "claim_id", "earlier_claim_id", "days_apart", "earlier_matches"
    )


def _count_claim_rows_per_visit(
    rows: DataFrame, visits: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count the staged ``rows`` in the duplicate ``visits``, grouped by visit, claim and ``extra_keys``."""
    joined = join_skewed(
        rows.selectExpr(_VISIT_STRUCT_EXPR, "claim_id", *extra_keys), visits, "visit"
    )
    return joined.groupBy("visit", "original_claim_id", "claim_id", *extra_keys).count()
