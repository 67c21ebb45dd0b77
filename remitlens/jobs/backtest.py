"""Backtest job: inject known errors into the user's clean claims, run detection and score the result."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.draws import DEFAULT_SEED
from remitlens.models import DenialModels
from remitlens.operators import detection, injection, scoring
from remitlens.operators.injection import ERROR_RATE
from remitlens.operators.rules import first_cause
from remitlens.plans.checkpoints import materialize, release
from remitlens.plans.concurrency import run_concurrently
from remitlens.plans.joins import join_sparse
from remitlens.sources.storage import Location, write_table

log = logging.getLogger(__name__)


def get_clean_claim_ids(models: DenialModels) -> DataFrame:
    """Return the ids of clean claims.

    A clean claim has service and submission dates, exactly one claim row and one remit, is not a
    resubmission, and violates no rule.
    """
    return _flag_clean_claim_ids(models).filter("is_clean").select("claim_id")


def _flag_clean_claim_ids(models: DenialModels) -> DataFrame:
    """Return every claim id found in the claims or remits, with an ``is_clean`` flag."""
    # Resubmissions are never clean, so the rules only need to evaluate each row in isolation.
    evidence = detection.claim_evidence(models.stg_claims, models.lookups, None)
    denials = models.fct_denials.withColumn("is_resubmission", F.lit(False))
    passes_rules = first_cause(models.rules).isNull()
    sources = {
        "claims": models.claims,
        "remits": models.remits,
        "sound": evidence.filter(passes_rules).dropna(
            subset=["service_date", "submission_date"]
        ),
        "flagged": denials.filter(~passes_rules)
        .select("claim_id")
        .union(models.resubmissions),
    }
    tagged = [
        df.select("claim_id", F.lit(name).alias("source"))
        for name, df in sources.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("claim_id")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
    )
    return counts.selectExpr(
        "claim_id",
        "claims = 1 AND remits = 1 AND sound = 1 AND flagged = 0 AS is_clean",
    )


def backtest(
    models: DenialModels,
    output_dir: Location,
    rate: float = ERROR_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the backtest and return one row with the clean and injected claim counts and the scorecard.

    The modified claims, modified remits and labels are written to ``output_dir`` as three separate tables
    whose names do not collide with any input. Inputs are never modified, and detection does not use the labels.
    """
    spark = models.claims.sparkSession
    claim_flags = materialize(_flag_clean_claim_ids(models))
    labels = write_table(
        injection.generate_labels(claim_flags.filter("is_clean"), rate, seed),
        output_dir,
        "backtest_labels",
    )

    def filter_clean_rows(df: DataFrame) -> DataFrame:
        # Most claims are clean, so an anti join against the rest shuffles fewer rows.
        return join_sparse(
            df.filter("claim_id IS NOT NULL"),
            claim_flags.filter("NOT is_clean"),
            "claim_id",
            "left_anti",
        )

    def write_backtest_claims() -> DataFrame:
        clean_df = filter_clean_rows(models.claims)
        with_errors = materialize(
            injection.inject_claim_errors(clean_df, labels, models.lookups, seed).drop(
                "injected_error"
            )
        )
        with_duplicates = injection.inject_duplicate_claims(
            with_errors, labels, seed=seed
        )
        result = write_table(
            with_duplicates.select(*models.claims.columns),
            output_dir,
            "backtest_claims",
        )
        release(with_errors)
        return result

    def write_backtest_remits() -> DataFrame:
        clean_df = filter_clean_rows(models.remits)
        with_denials = injection.inject_remit_denials(clean_df, labels, seed=seed)
        return write_table(
            with_denials.select(*models.remits.columns), output_dir, "backtest_remits"
        )

    claims, remits = run_concurrently(
        spark, write_backtest_claims, write_backtest_remits
    )
    release(claim_flags)
    clean_count, injected_count = labels.agg(
        F.count("*"), F.count_if("is_preventable")
    ).first()
    log.info(
        "backtest data written to %s: clean=%d injected=%d",
        output_dir,
        clean_count,
        injected_count,
    )

    backtest_models = DenialModels(
        claims, remits, models.lookups, models.reasons, models.rules
    )
    return scoring.scorecard(backtest_models.fact_stack, labels).select(
        F.lit(clean_count).cast("long").alias("clean_claims"),
        F.lit(injected_count).cast("long").alias("injected_claims"),
        "*",
    )
