"""Input table schemas, with helpers to validate and enforce them."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMAS: dict[str, dict[str, str]] = {
    "raw_claims": {
        "claim_id": "string",
        "patient_id": "string",
        "payer_id": "string",
        "department_id": "string",
        "cpt_code": "string",
        "service_date": "timestamp_ntz",
        "submission_date": "timestamp_ntz",
        "billed_amount": "double",
        "units": "bigint",
        "icd10_code": "string",
        "modifier": "string",
        "auth_number": "string",
        "coverage_end_date": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "raw_remits": {
        "remit_id": "string",
        "claim_id": "string",
        "payer_id": "string",
        "remit_date": "timestamp_ntz",
        "carc_code": "string",
        "denial_flag": "boolean",
        "paid_amount": "double",
        "billed_amount": "double",
        "adjustment_amount": "double",
        "received_at": "timestamp_ntz",
    },
    "claim_labels": {
        "claim_id": "string",
        "injected_error": "string",
        "is_preventable": "boolean",
    },
    "ref_payers": {
        "payer_id": "string",
        "payer_name": "string",
        "filing_limit_days": "bigint",
    },
    "ref_departments": {
        "department_id": "string",
        "department_name": "string",
        "auth_required": "boolean",
    },
    "ref_procedures": {
        "cpt_code": "string",
        "cpt_desc": "string",
        "modifier_required": "boolean",
        "valid_dx": "array<string>",
    },
    "ref_carc": {"carc_code": "string", "carc_desc": "string"},
    "ref_refile_limits": {"payer_id": "string", "refile_limit_days": "bigint"},
}

# Ground truth columns. Must be excluded from all warehouse tables to prevent label leakage into detection.
LABEL_COLUMNS = ("injected_error", "is_preventable")


class SchemaError(ValueError):
    """Raised when an input is missing a declared column."""


def schema_ddl(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def require_columns(columns: Iterable[str], table: str, source: str) -> None:
    """Raise :class:`SchemaError`, reporting ``source`` and the missing names, if ``columns`` lacks a declared column."""
    actual_columns = {name.lower() for name in columns}
    if missing := [name for name in SCHEMAS[table] if name not in actual_columns]:
        raise SchemaError(f"{table}: {source} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: str, source: str = "the input", optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the declared columns of ``table`` in schema order, filling missing ``optional`` ones with nulls.

    Columns are cast after reading instead of enforcing the schema on read, so dates may be stored as dates or
    timestamps, and an all-null column may have any type that its writer assigned.
    """
    expected_types = SCHEMAS[table]
    if df.dtypes == list(expected_types.items()):
        return df
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    require_columns([*actual_types, *optional], table, source)
    return df.select(
        *(
            _cast_column(name, actual_types.get(name), dtype).alias(name)
            for name, dtype in expected_types.items()
        )
    )


def _cast_column(name: str, actual_type: str | None, expected_type: str) -> Column:
    if actual_type is None:
        return F.lit(None).cast(expected_type)
    if (actual_type, expected_type) == ("bigint", "timestamp_ntz"):
        # With spark.sql.legacy.parquet.nanosAsLong, these values are nanoseconds since the Unix epoch.
        return F.expr(
            f"timestampadd(MICROSECOND, {name} div 1000, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )
    if actual_type == "int":
        # An untyped null column is read as an integer, which has no direct cast to a timestamp.
        return F.col(name).cast("string").cast(expected_type)
    return F.col(name).cast(expected_type)
