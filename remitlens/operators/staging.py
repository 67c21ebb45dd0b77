"""Stage claims and remits by joining lookup attributes and truncating timestamps to dates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.dates import to_day
from remitlens.plans.sizing import broadcast_if_small

LOOKUP_TABLES = ("ref_payers", "ref_departments", "ref_procedures")

# Maps each foreign key of a claim to the flag column that marks it as null or unknown.
UNKNOWN_KEY_FLAGS = {
    "payer_id": "unknown_payer",
    "department_id": "unknown_department",
    "cpt_code": "unknown_procedure",
}

# Columns that staging adds to a claim from the three lookup tables.
LOOKUP_ATTRIBUTES = (
    "payer_name",
    "filing_limit_days",
    "department_name",
    "auth_required",
    "cpt_desc",
    "modifier_required",
)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to validate and enrich claims. Each has one row per key."""

    payers: DataFrame
    departments: DataFrame
    procedures: DataFrame
    dx_pairs: DataFrame

    @classmethod
    def of(
        cls, payers: DataFrame, departments: DataFrame, procedures: DataFrame
    ) -> "Lookups":
        """Build lookups from the input tables, where each procedure lists its allowed diagnoses."""
        return cls(
            payers, departments, procedures.drop("valid_dx"), valid_dx_pairs(procedures)
        )

    def by_key(self) -> dict[str, DataFrame]:
        """Return the payer, department and procedure tables, indexed by join key."""
        return {
            "payer_id": self.payers,
            "department_id": self.departments,
            "cpt_code": self.procedures,
        }


def valid_dx_pairs(procedures: DataFrame) -> DataFrame:
    """Return one row per valid procedure-diagnosis pair."""
    pairs = procedures.select(
        "cpt_code", F.explode(F.array_distinct("valid_dx")).alias("icd10_code")
    )
    return pairs.filter("icd10_code IS NOT NULL")


def with_lookup_attributes(
    claims: DataFrame, lookups: Lookups, how: str = "inner"
) -> DataFrame:
    """Join the payer, department and procedure attributes. An inner join drops claims with an unknown key."""
    for key, table in lookups.by_key().items():
        claims = claims.join(broadcast_if_small(table), key, how)
    return claims


def flag_unknown_keys(claims: DataFrame, lookups: Lookups) -> DataFrame:
    """Flag null or unknown keys without dropping claims. ``is_staged`` is true when all keys are known."""
    flagged = claims
    for key, table in lookups.by_key().items():
        known_keys = table.select(key, F.lit(False).alias(UNKNOWN_KEY_FLAGS[key]))
        flagged = flagged.join(broadcast_if_small(known_keys), key, "left")
    flags = list(UNKNOWN_KEY_FLAGS.values())
    return flagged.fillna(True, flags).select(
        *claims.columns, *flags, (~F.greatest(*flags)).alias("is_staged")
    )


def with_dx_validity(claims: DataFrame, dx_pairs: DataFrame) -> DataFrame:
    """Add ``dx_pair_valid``: whether the diagnosis is allowed for the procedure. A null diagnosis is invalid."""
    valid_pairs = dx_pairs.withColumn("dx_pair_valid", F.lit(True))
    joined = claims.join(
        broadcast_if_small(valid_pairs), ["cpt_code", "icd10_code"], "left"
    )
    return joined.selectExpr(*claims.columns, "dx_pair_valid IS TRUE AS dx_pair_valid")


def with_reason_text(remits: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add ``carc_desc``, the adjustment reason description; null for a null or unknown code."""
    return remits.join(broadcast_if_small(reasons), "carc_code", "left")


def stage_claims(
    claims: DataFrame, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Return claims that match all three lookups, with their lookup attributes and submission lag.

    Duplicates and claim versions are retained. ``keep`` lists additional input columns to pass through.
    """
    return with_lookup_attributes(claims, lookups).selectExpr(
        "claim_id",
        "patient_id",
        "payer_id",
        "payer_name",
        "filing_limit_days",
        "department_id",
        "department_name",
        "auth_required",
        "cpt_code",
        "cpt_desc",
        "modifier_required",
        "icd10_code",
        "modifier",
        "auth_number",
        "date(service_date) AS service_date",
        "date(submission_date) AS submission_date",
        "date(coverage_end_date) AS coverage_end_date",
        "bigint(datediff(submission_date, service_date)) AS submission_lag_days",
        "billed_amount",
        "units",
        *keep,
    )


def stage_remits(remits: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return all remits with ``remit_date`` truncated to a date and the adjustment reason description added."""
    return with_reason_text(remits, reasons).select(
        "remit_id",
        "claim_id",
        "payer_id",
        to_day("remit_date").alias("remit_date"),
        "carc_code",
        "carc_desc",
        "denial_flag",
        "paid_amount",
        "billed_amount",
        "adjustment_amount",
    )
