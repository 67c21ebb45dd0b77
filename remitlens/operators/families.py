"""Clustering of duplicate claims that rebill the same care.

Two claims match if they bill the same visit, or the same procedure and amount to the same payer
under the same authorization. A resubmission often changes one match key and keeps the other, so each
cluster (a *family* in the output) is a connected component of the match graph. Nulls never match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.functions.dates import to_day
from remitlens.functions.money import cents, dollars
from remitlens.operators.duplicates import VISIT_KEYS, submission_order
from remitlens.plans.checkpoints import materialize
from remitlens.plans.components import connected_components
from remitlens.plans.filters import KEY_HASH, filter_duplicate_candidates
from remitlens.plans.joins import join_skewed


def find_duplicate_clusters(current_claims: DataFrame) -> DataFrame:
    """Return each claim that belongs to a cluster of two or more. The input must have one row per claim.

    ``family_id`` is the id of the earliest submitted member; ``rebilled_dollars`` is the total billed by the rest.
    """
    # Connect claims that share a match key to one representative (``hub``) rather than pairwise. Connected
    # components then runs on the much smaller graph of hubs that share a claim.
    match_keys = materialize(_candidate_match_keys(current_claims))
    hubs = (
        match_keys.groupBy(KEY_HASH, "link")
        .agg(F.min("claim_id").alias("hub"))
        .drop(KEY_HASH)
    )
    claim_hubs = materialize(
        join_skewed(match_keys, hubs, "link")
        .groupBy("claim_id", "submission_date", "cents")
        .agg(F.min("hub").alias("hub"), F.max("hub").alias("other_hub"))
    )
    edges = claim_hubs.filter("hub <> other_hub").select("hub", "other_hub").distinct()
    with_components = join_skewed(
        claim_hubs, connected_components(edges).toDF("hub", "family"), "hub", "left"
    )
    members = materialize(
        with_components.withColumn("family", F.coalesce("family", "hub"))
    )

    earliest_claim = F.min(submission_order().withField("cents", F.col("cents")))
    clusters = members.groupBy("family").agg(
        earliest_claim["claim_id"].alias("family_id"),
        F.count("*").alias("family_size"),
        dollars(F.sum("cents") - earliest_claim["cents"]).alias("rebilled_dollars"),
    )
    return join_skewed(
        members.select("family", "claim_id"),
        clusters.filter("family_size > 1"),
        "family",
    ).drop("family")


def _candidate_match_keys(claims: DataFrame) -> DataFrame:
    """Return one row per claim and match key (``link``) that another claim may share."""
    # Finding shared keys takes two passes; materialize to avoid recomputing each claim's latest version.
    eligible = materialize(
        claims.dropna(subset=["payer_id", "cpt_code"]).select(
            "claim_id",
            *VISIT_KEYS,
            "auth_number",
            "billed_amount",
            to_day("submission_date").alias("submission_date")
        )
    )
    visit_key = _build_match_key(
        "visit", F.col("patient_id"), F.unix_date(to_day("service_date")).cast("long")
    )
    auth_key = _build_match_key(
        "authorization", F.col("auth_number"), cents("billed_amount")
    )
    keys_df = eligible.select(
        "claim_id",
        "submission_date",
        coalesce_zero(cents("billed_amount")).alias("cents"),
        F.explode(F.array(visit_key, auth_key)).alias("link"),
    )
    return filter_duplicate_candidates(
        keys_df.filter("link.subject IS NOT NULL AND link.detail IS NOT NULL"), ["link"]
    )


def _build_match_key(kind: str, subject: Column, detail: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        "payer_id",
        "cpt_code",
        subject.alias("subject"),
        detail.alias("detail"),
    )
