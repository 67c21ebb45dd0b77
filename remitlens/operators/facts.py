"""The denial fact table and the revenue leakage summary built from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.dates import to_day
from remitlens.functions.money import sum_dollars
from remitlens.operators.staging import (
    LOOKUP_ATTRIBUTES,
    Lookups,
    stage_claims,
    with_dx_validity,
    with_reason_text,
)
from remitlens.plans.joins import join_skewed
from remitlens.plans.key_filter import KeyFilter


def denial_facts(
    claims: DataFrame, remits: DataFrame, lookups: Lookups, reasons: DataFrame
) -> DataFrame:
    """Build the denial fact: one row per denied remit and staged row of its claim, with the rule inputs.

    Denials are identified by ``denial_flag`` only. ``denied_amount`` is the remit's billed amount,
    regardless of the amount paid. ``claims`` and ``remits`` may be raw or staged.
    """
    return enrich_denials(join_denials_to_claims(claims, remits), lookups, reasons)


def denied_remits(remits: DataFrame) -> DataFrame:
    """Filter raw or staged ``remits`` to denials, selecting the columns used by the denial fact and detection."""
    return remits.filter("denial_flag").select(
        "claim_id", "remit_date", "carc_code", "denial_flag", "billed_amount"
    )


def prefilter_denied_claims(claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Return a superset of the denied claims' rows without shuffling ``claims``. Dropped rows have no denial fact."""
    return KeyFilter.of(remits.filter("denial_flag"), ["claim_id"]).passed(claims)


def join_denials_to_claims(claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Join each denied remit to every row of its claim, omitting lookup attributes.

    Names and descriptions are much wider than their keys, so they are joined after the last shuffle.
    """
    denials = remits.filter("denial_flag").select(
        "claim_id",
        to_day("remit_date").alias("remit_date"),
        "carc_code",
        "billed_amount",
    )
    return join_skewed(
        claims.drop("billed_amount", "units", "received_at", *LOOKUP_ATTRIBUTES),
        denials,
        "claim_id",
    )


def drop_descriptions(denials: DataFrame) -> DataFrame:
    """Drop the lookup-derived columns, leaving the denial fact narrow as in :func:`join_denials_to_claims`."""
    return denials.drop(*LOOKUP_ATTRIBUTES, "carc_desc", "dx_pair_valid")


def enrich_denials(
    pairs: DataFrame, lookups: Lookups, reasons: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the denial fact from the output of :func:`join_denials_to_claims`, retaining the ``keep`` columns."""
    passthrough_cols = ["remit_date", "carc_code", *keep]
    staged = stage_claims(
        pairs.withColumn("units", F.lit(None)), lookups, keep=passthrough_cols
    )
    facts = with_reason_text(staged, reasons).selectExpr(
        *(
            name
            for name in staged.columns
            if name not in ("billed_amount", "units", *passthrough_cols)
        ),
        "remit_date",
        "bigint(datediff(remit_date, submission_date)) AS days_to_remit",
        "carc_code",
        "carc_desc",
        "billed_amount",
        "billed_amount AS denied_amount",
        *keep,
    )
    return with_dx_validity(facts, lookups.dx_pairs)


def summarize_leakage(denials: DataFrame) -> DataFrame:
    """Aggregate all denials, preventable or not, by payer, reason code and department."""
    group_cols = (
        "payer_id",
        "payer_name",
        "carc_code",
        "carc_desc",
        "department_id",
        "department_name",
    )
    denied_dollars = sum_dollars("denied_amount")
    return denials.groupBy(*group_cols).agg(
        F.count("*").alias("denied_claims"),
        denied_dollars.alias("denied_dollars"),
        F.try_divide(denied_dollars, F.count("denied_amount")).alias(
            "avg_denied_amount"
        ),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
    )
