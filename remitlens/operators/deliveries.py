"""Deduplicate raw records into claims and remits.

The raw tables hold one row per received record: a claim reappears when it is corrected or resent, and a
remit when a payer's file is sent twice. Claim rows with the same ``claim_id`` and ``received_at`` are
duplicates, as are remit rows with the same ``remit_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true
from remitlens.functions.money import sum_cents
from remitlens.plans.ranking import first_per_key


def latest_received_timestamp(claims: DataFrame, remits: DataFrame) -> Column:
    """Return the latest ``received_at`` across both tables, used as the as-of timestamp for reports."""
    return (
        claims.select("received_at")
        .union(remits.select("received_at"))
        .agg(F.max("received_at"))
        .scalar()
    )


def get_latest_claims(claims: DataFrame) -> DataFrame:
    """Return the most recently received version of each claim."""
    return first_per_key(claims, ["claim_id"], [F.desc("received_at")])


def get_earliest_claims(claims: DataFrame) -> DataFrame:
    """Return the earliest received version of each claim."""
    return first_per_key(claims, ["claim_id"], ["received_at"])


def deduplicate_remits(remits: DataFrame, *columns: str) -> DataFrame:
    """Return one row per remit, with ``remit_id`` and the given columns."""
    return remits.select("remit_id", *columns).distinct()


def get_claim_denial_status(remits: DataFrame) -> DataFrame:
    """Return one row per claim with a remit, with ``is_denied`` true if any of its remits is a denial."""
    return remits.groupBy("claim_id").agg(
        is_true(F.bool_or("denial_flag")).alias("is_denied")
    )


def get_net_paid_claim_ids(remits: DataFrame) -> DataFrame:
    """Return the ids of claims whose payments, net of recoupments, total at least one cent."""
    payments = deduplicate_remits(
        remits.filter("paid_amount <> 0"), "claim_id", "paid_amount"
    )
    net_payments = payments.groupBy("claim_id").agg(
        sum_cents("paid_amount").alias("paid_cents")
    )
    return net_payments.filter("paid_cents > 0").select("claim_id")
