"""Labeled error injection. Each injection step writes the full modified table and returns the injected rows."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.functions.dates import to_day
from remitlens.operators import injection
from remitlens.operators.deliveries import deduplicate_remits, get_latest_claims
from remitlens.plans.checkpoints import materialize
from remitlens.queries._setup import load_claim_models, resolve_output_dir
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import write_table


def inject_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 12% of the claims and assign each an error to inject."""
    return injection.generate_labels(Inputs(spark, data_dir).read("raw_claims"))


def inject_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject the attribute error specified by each claim's label."""
    models = load_claim_models(spark, data_dir)
    labels = Inputs(spark, data_dir).read("claim_labels")
    modified_claims = injection.inject_claim_errors(
        get_latest_claims(models.claims), labels, models.lookups
    )
    return _cast_date_columns(
        _write_and_select_injected(modified_claims, output_dir, "claims_with_errors")
    ).select(
        "claim_id",
        "injected_error",
        "payer_id",
        "service_date",
        "billed_amount",
        "department_id",
        "cpt_code",
        "icd10_code",
        "modifier",
        "auth_number",
        "submission_date",
        "coverage_end_date",
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the claims labeled as duplicates into resubmissions of other claims."""
    claims, labels = Inputs(spark, data_dir).read_all("raw_claims", "claim_labels")
    modified_claims = injection.inject_duplicate_claims(
        materialize(get_latest_claims(claims)), labels
    )
    injected = _cast_date_columns(
        _write_and_select_injected(
            modified_claims, output_dir, "claims_with_duplicates"
        )
    )
    return injected.select(
        "claim_id", "donor_claim_id", *injection.DONOR_COLUMNS, "submission_date"
    )


def inject_denials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the remits of labeled claims into denials, 20% of them with a generic reason code."""
    modified_remits = injection.inject_remit_denials(
        *Inputs(spark, data_dir).read_all("raw_remits", "claim_labels")
    )
    return deduplicate_remits(
        _write_and_select_injected(modified_remits, output_dir, "remits_with_denials"),
        "claim_id",
        "injected_error",
        "carc_code",
        "denial_flag",
        "paid_amount",
        "billed_amount",
        "adjustment_amount",
    )


def _write_and_select_injected(
    df: DataFrame, output_dir: str | None, table: str
) -> DataFrame:
    written_df = write_table(
        df, resolve_output_dir(df.sparkSession, output_dir, "injection"), table
    )
    return written_df.filter("injected_error IS NOT NULL")


def _cast_date_columns(claims: DataFrame) -> DataFrame:
    return claims.withColumns(
        {c: to_day(c) for c in ("service_date", "submission_date", "coverage_end_date")}
    )
