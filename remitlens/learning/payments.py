"""Estimate the expected payment for claims, since billed amounts overstate the revenue lost to denials.

The model is an interpretable *fee schedule*: the paid-to-billed ratio is an overall rate plus adjustments
for the payer, the procedure and their interaction. Each term is the median of the residuals left by the
previous terms (Tukey's median polish), which makes it robust to outlying underpayments and overpayments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.functions.dates import start_of_day
from remitlens.functions.money import total_dollars
from remitlens.learning.cutoffs import (
    ALL_HISTORY,
    record_cutoff,
    validate_training_cutoff,
)
from remitlens.learning.evaluation import record_evaluation
from remitlens.operators import staging
from remitlens.operators.deliveries import (
    deduplicate_remits,
    get_latest_claims,
    get_net_paid_claim_ids,
)
from remitlens.operators.staging import Lookups
from remitlens.plans.checkpoints import materialize
from remitlens.plans.literals import literal_table
from remitlens.plans.ranking import first_per_key
from remitlens.plans.sizing import broadcast_if_small
from remitlens.sources import storage
from remitlens.sources.storage import Location

# Adjustment levels in fitting order, each mapped to its grouping columns.
LEVELS = {
    "payer": ["payer_id"],
    "procedure": ["cpt_code"],
    "payer and procedure": ["payer_id", "cpt_code"],
}

# Fallback overall rate when there are no settled claims: the midpoint of the typical range.
DEFAULT_RATE = 0.60

# An adjustment based on this many claims gets a weight of 0.5; the weight approaches 1 with more claims.
_SHRINKAGE_PRIOR_CLAIMS = 5
_RATE_STEPS = 1000


def get_settled_payments(remits: DataFrame) -> DataFrame:
    """Return the ``paid_amount`` of each claim whose only remit, after deduplication, is a non-denied payment."""
    is_payment = ~F.col("denial_flag") & (F.col("paid_amount") > 0)
    claims = (
        deduplicate_remits(remits, "claim_id", "denial_flag", "paid_amount")
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("remits"),
            F.max(F.when(is_payment, F.col("paid_amount"))).alias("paid_amount"),
        )
    )
    return claims.filter("remits = 1 AND paid_amount IS NOT NULL").drop("remits")


def fit_fee_schedule(settled: DataFrame) -> DataFrame:
    """Fit a fee schedule to claims with a ``paid_amount``. Returns rows of ``level``, key columns and ``rate``."""
    # Cap and bin the ratios so that medians are computed over a bounded histogram rather than individual claims.
    paid_ratio = (
        F.rint(
            F.least(F.col("paid_amount") / F.col("billed_amount"), F.lit(1.0))
            * _RATE_STEPS
        )
        / _RATE_STEPS
    )
    histogram = materialize(
        settled.groupBy("payer_id", "cpt_code", paid_ratio.alias("residual")).count()
    )
    median = F.percentile("residual", 0.5, F.col("count"))
    shrinkage_factor = F.sum("count") / (F.sum("count") + _SHRINKAGE_PRIOR_CLAIMS)

    overall = histogram.agg(F.coalesce(median, F.lit(DEFAULT_RATE))).first()[0]
    schedule = literal_table(
        settled.sparkSession,
        [{"level": "overall", "rate": overall}],
        "level string, rate double",
    )
    histogram = histogram.withColumn("residual", F.col("residual") - overall)
    for level, keys in LEVELS.items():
        rates = materialize(
            histogram.groupBy(*keys).agg((median * shrinkage_factor).alias("rate"))
        )
        histogram = (
            histogram.join(rates, keys)
            .withColumn("residual", F.col("residual") - F.col("rate"))
            .drop("rate")
        )
        schedule = schedule.unionByName(
            rates.withColumn("level", F.lit(level)), allowMissingColumns=True
        )
    return schedule


def with_expected_paid(schedule: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``expected_paid``, clamped between 0 and the billed amount. Unseen keys get no adjustment."""
    paid_ratio: Column = (
        schedule.filter("level = 'overall'").agg(F.sum("rate")).scalar()
    )
    joined = claims
    for level, keys in LEVELS.items():
        rates = schedule.filter(F.col("level") == level).select(
            *keys, F.col("rate").alias(level)
        )
        joined = joined.join(broadcast_if_small(rates), keys, "left")
        paid_ratio = paid_ratio + coalesce_zero(level)
    clamped_ratio = F.greatest(F.lit(0.0), F.least(F.lit(1.0), paid_ratio))
    return joined.select(
        *claims.columns,
        F.round(clamped_ratio * F.col("billed_amount"), 2).alias("expected_paid")
    )


def get_billable_claims(
    claims: DataFrame, remits: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the latest claim versions with valid keys and a positive billed amount, with ``paid_amount`` if settled."""
    staged = staging.stage_claims(
        get_latest_claims(claims), lookups, keep=["received_at"]
    )
    pruned = staged.select(
        "claim_id", "payer_id", "cpt_code", "billed_amount", "received_at"
    )
    return pruned.filter("billed_amount > 0").join(
        get_settled_payments(remits), "claim_id", "left"
    )


def load_or_fit_schedule(
    folder: Location, settled: DataFrame, cutoff: str = ALL_HISTORY
) -> DataFrame:
    """Load the fee schedule from ``folder``, or fit one to ``settled`` and save it if none exists.

    ``settled`` must hold claims from before ``cutoff``. Raises ``ValueError`` if the saved schedule has a later cutoff.
    """
    spark = settled.sparkSession
    path = storage.table_path(folder, "fee_schedule")
    if storage.is_committed(spark, path):
        validate_training_cutoff(spark, folder, cutoff)
        return spark.read.parquet(path)
    record_cutoff(spark, folder, cutoff)
    return storage.write_parquet(fit_fee_schedule(settled), path)


def predict_expected_payments(
    claims: DataFrame,
    remits: DataFrame,
    lookups: Lookups,
    cutoff: str,
    model_folder: Location,
) -> DataFrame:
    """Predict the payment for each claim received on or after ``cutoff``, assuming it is accepted.

    A schedule is fitted to settled claims received before the cutoff unless ``model_folder`` already contains one.
    Actual payments of the scored claims are used only to record its error against a flat-rate baseline.
    """
    billable = materialize(get_billable_claims(claims, remits, lookups))
    is_history = F.col("received_at") < start_of_day(cutoff)
    settled = billable.filter(is_history & F.isnotnull("paid_amount"))
    predictions = with_expected_paid(
        load_or_fit_schedule(model_folder, settled, cutoff),
        billable.filter(~is_history),
    )
    record_evaluation(compute_absolute_errors(predictions, settled), model_folder)
    return predictions.select("claim_id", "payer_id", "billed_amount", "expected_paid")


def estimate_recoverable_leakage(
    detected: DataFrame, remits: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return the count, denied dollars and recoverable dollars of unpaid flagged claims by payer and cause.

    Each claim is counted once, using its largest denial. Duplicate claims have no recoverable value, since
    the service is paid on the original claim.
    """
    order = [F.desc("denied_amount"), "detected_cause", "payer_id", "cpt_code"]
    claims = first_per_key(detected.filter("denied_amount > 0"), ["claim_id"], order)
    unpaid = claims.join(get_net_paid_claim_ids(remits), "claim_id", "left_anti")
    return (
        with_expected_paid(
            schedule, unpaid.withColumnRenamed("denied_amount", "billed_amount")
        )
        .groupBy("payer_id", "detected_cause")
        .agg(
            F.count("*").alias("unpaid_claims"),
            total_dollars("billed_amount").alias("denied_dollars"),
            total_dollars(
                "expected_paid", F.col("detected_cause") != "duplicate_claim"
            ).alias("recoverable_dollars"),
        )
    )


def compute_absolute_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the schedule and a flat-rate baseline on settled claims."""
    flat_rate = training.agg(
        F.try_divide(F.sum("paid_amount"), F.sum("billed_amount"))
    ).scalar()
    labeled = predictions.filter("paid_amount IS NOT NULL").withColumn(
        "flat_paid", flat_rate * F.col("billed_amount")
    )
    return labeled.agg(
        F.count("*").alias("judged_claims"),
        F.sum(F.abs(F.col("expected_paid") - F.col("paid_amount"))).alias(
            "model_error"
        ),
        F.sum(F.abs(F.col("flat_paid") - F.col("paid_amount"))).alias("baseline_error"),
    )
