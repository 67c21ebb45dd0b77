"""Input data quality audits: load statistics, claims rejected by staging, and remits that cannot be posted."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import true_condition_names, coalesce_zero
from remitlens.functions.dates import to_day, days_between, month_start
from remitlens.functions.money import cents, total_dollars
from remitlens.operators.deliveries import get_latest_claims
from remitlens.operators.kpis import compute_remit_measures
from remitlens.operators.staging import UNKNOWN_KEY_FLAGS, Lookups, flag_unknown_keys
from remitlens.plans.joins import join_skewed
from remitlens.plans.sizing import broadcast_if_small


def load_audit(claims: DataFrame, remits: DataFrame, grace_days: int = 2) -> DataFrame:
    """Summarize rows, distinct ids, late and undated rows, denials and billed dollars by table and received date.

    A row is late if it was received more than ``grace_days`` after its submission or remit date.
    """

    def select_audit_columns(
        df: DataFrame,
        table_name: str,
        id_col: str,
        event_date_col: str,
        is_denial: Column,
    ) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            to_day("received_at").alias("received_day"),
            F.col(id_col).alias("row_id"),
            days_between(event_date_col, "received_at").alias("delay"),
            is_denial.alias("is_denial"),
            "billed_amount",
        )

    audit_rows = select_audit_columns(
        claims, "raw_claims", "claim_id", "submission_date", F.lit(False)
    ).unionByName(
        select_audit_columns(
            remits, "raw_remits", "remit_id", "remit_date", F.col("denial_flag")
        )
    )
    return audit_rows.groupBy("table_name", "received_day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("row_id").alias("distinct_ids"),
        F.count_if(F.col("delay") > grace_days).alias("late_rows"),
        F.count_if(F.isnull("delay")).alias("undated_rows"),
        F.count_if("is_denial").alias("denial_rows"),
        total_dollars("billed_amount").alias("billed_dollars"),
    )


def get_rejected_claims(claims: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the full claim rows rejected by staging, with a flag for each null or unknown foreign key."""
    return flag_unknown_keys(claims, lookups).filter("NOT is_staged").drop("is_staged")


def key_repairs(claims: DataFrame, lookups: Lookups) -> DataFrame:
    """List each unknown payer, department or procedure key with its row count, billed dollars and suggested key.

    A key is suggested if it is the only known key that differs just in case, surrounding spaces or leading zeros.
    """
    lookup_tables = lookups.by_key()
    known_keys = _get_lookup_keys(lookups)
    return (
        claims.unpivot(
            ["billed_amount"], list(lookup_tables), "key_name", "written_value"
        )
        .join(
            broadcast_if_small(known_keys), ["key_name", "written_value"], "left_anti"
        )
        .groupBy("key_name", "written_value")
        .agg(
            F.count("*").alias("claim_rows"),
            total_dollars("billed_amount").alias("billed_dollars"),
        )
        .withColumn("tidied", _normalize_key("written_value"))
        .join(
            broadcast_if_small(_build_key_suggestions(lookups)),
            ["key_name", "tidied"],
            "left",
        )
        .select(
            "key_name", "written_value", "suggested_key", "claim_rows", "billed_dollars"
        )
    )


def with_repaired_keys(rejected: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``repaired_<key>`` to :func:`get_rejected_claims` output: the key if known, else its suggestion or null."""
    suggestions = _build_key_suggestions(lookups)
    for key, unknown_flag_col in UNKNOWN_KEY_FLAGS.items():
        key_suggestions = broadcast_if_small(
            suggestions.filter(F.col("key_name") == key).drop("key_name")
        )
        repaired_key = (
            F.when(F.col(unknown_flag_col), F.col("suggested_key"))
            .otherwise(F.col(key))
            .alias(f"repaired_{key}")
        )
        joined = rejected.withColumn("tidied", _normalize_key(key)).join(
            key_suggestions, "tidied", "left"
        )
        rejected = joined.select(*rejected.columns, repaired_key)
    return rejected


def split_by_repair(proposed_repairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`with_repaired_keys` into fully repaired rows and the remaining, unchanged rows.

    Repaired rows keep each original key value in ``written_<key>``.
    """
    repaired_cols = {key: f"repaired_{key}" for key in UNKNOWN_KEY_FLAGS}
    is_fully_repaired = F.least(*map(F.isnotnull, repaired_cols.values()))
    column_updates = {f"written_{key}": F.col(key) for key in repaired_cols} | {
        key: F.col(name) for key, name in repaired_cols.items()
    }
    repaired_claims = (
        proposed_repairs.filter(is_fully_repaired)
        .withColumns(column_updates)
        .drop(*repaired_cols.values(), *UNKNOWN_KEY_FLAGS.values())
    )
    return repaired_claims, proposed_repairs.filter(~is_fully_repaired).drop(
        *repaired_cols.values()
    )


def remit_exceptions(
    remits: DataFrame, claims: DataFrame, reason_codes: DataFrame
) -> DataFrame:
    """Return one row per remit and failed check that prevents posting it to the latest version of its claim."""
    latest_claims = get_latest_claims(claims).select(
        "claim_id",
        F.lit(True).alias("has_claim"),
        F.col("payer_id").alias("claim_payer_id"),
        F.col("billed_amount").alias("claim_amount"),
        "submission_date",
    )
    known_codes = reason_codes.select("carc_code", F.lit(True).alias("has_known_code"))
    postings = join_skewed(remits, latest_claims, "claim_id", "left")
    failure_conditions = {
        "no_claim": F.isnull("has_claim"),
        "payer_mismatch": F.col("payer_id") != F.col("claim_payer_id"),
        "billed_mismatch": cents("billed_amount") != cents("claim_amount"),
        "before_submission": to_day("remit_date") < to_day("submission_date"),
        "unbalanced": cents("paid_amount") + cents("adjustment_amount")
        != cents("billed_amount"),
        "unknown_code": F.isnull("has_known_code"),
        "no_decision": F.isnull("denial_flag"),
    }
    exceptions = postings.join(
        broadcast_if_small(known_codes), "carc_code", "left"
    ).select(
        "remit_id",
        F.explode(true_condition_names(failure_conditions)).alias("problem"),
        "claim_id",
        "payer_id",
        "billed_amount",
    )
    # Few remits fail a check, so deduplicate the exceptions rather than the full input.
    return exceptions.distinct()


def claim_count_bridge(
    claims: DataFrame, remits: DataFrame, lookups: Lookups
) -> DataFrame:
    """Reconcile the raw row count with the mart's claim count for each service month.

    Staging drops rows, claims without a remit are excluded from the mart, and each additional remit for a claim
    adds one to the count. Reporting only the net difference would hide these offsetting effects.
    """
    flagged_claims = flag_unknown_keys(claims, lookups).select(
        "claim_id", month_start("service_date").alias("service_month"), "is_staged"
    )
    remit_counts = compute_remit_measures(remits).select("claim_id", "remits")
    # Joining to remits fans out claim rows, so count the raw rows in a separate scan without the join.
    raw_counts = flagged_claims.groupBy("service_month").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~F.col("is_staged")).alias("dropped_rows"),
    )
    joined_counts = (
        join_skewed(
            flagged_claims.filter("is_staged"), remit_counts, "claim_id", "left"
        )
        .groupBy("service_month")
        .agg(
            F.count_if(F.isnull("remits")).alias("unremitted_rows"),
            F.sum("remits").alias("mart_claims"),
        )
    )
    count_cols = ("raw_rows", "dropped_rows", "unremitted_rows")
    by_month = raw_counts.unionByName(joined_counts, allowMissingColumns=True).groupBy(
        "service_month"
    )
    return by_month.agg(
        *(
            coalesce_zero(F.sum(name)).alias(name)
            for name in (*count_cols, "mart_claims")
        )
    ).selectExpr(
        "service_month",
        *count_cols,
        f"mart_claims - ({' - '.join(count_cols)}) AS extra_remit_rows",
        "mart_claims",
    )


def _normalize_key(key: str) -> Column:
    return F.regexp_replace(F.upper(F.trim(key)), "^0+", "")


def _get_lookup_keys(lookups: Lookups) -> DataFrame:
    keys = (table.select(F.lit(key), key) for key, table in lookups.by_key().items())
    return reduce(DataFrame.union, keys).toDF("key_name", "written_value")


def _build_key_suggestions(lookups: Lookups) -> DataFrame:
    """Map each ``key_name`` and normalized value (``tidied``) to its known key, or null if the match is ambiguous."""
    by_normalized_key = _get_lookup_keys(lookups).groupBy(
        "key_name", _normalize_key("written_value").alias("tidied")
    )
    return by_normalized_key.agg(
        F.when(F.count("*") == 1, F.min("written_value")).alias("suggested_key")
    )
