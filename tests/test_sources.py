"""Test reading input tables and validating them against their schemas."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from remitlens.plans.literals import literal_table
from remitlens.sources.inputs import Inputs
from remitlens.sources.schemas import SCHEMAS, SchemaError
from tests.compare import by_key, records
from tests.rows import arrow_table, claim


def read_claims(spark, data_dir: Path, table: pa.Table):
    pq.write_table(table, data_dir / "raw_claims.parquet")
    return Inputs(spark, data_dir).read("raw_claims")


def replace_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return table.drop_columns(name).append_column(name, values)


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/raw_remits.parquet"):
        Inputs(spark, tmp_path).read("raw_remits")


def test_schema_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="payer_id, modifier"):
        read_claims(
            spark,
            tmp_path,
            arrow_table("raw_claims", [claim("A")]).drop_columns(
                ["payer_id", "modifier"]
            ),
        )


def test_compatible_types_are_cast_to_declared_schema(spark, tmp_path):
    expected = arrow_table(
        "raw_claims",
        [claim("A", submission_date="2025-03-09T02:30", coverage_end_date=None)],
    )
    variant = expected.append_column("comment", pa.array(["not declared"]))
    variant = replace_column(
        variant, "service_date", expected["service_date"].cast(pa.date32())
    )
    variant = replace_column(
        variant, "submission_date", expected["submission_date"].cast(pa.timestamp("ns"))
    )
    variant = replace_column(variant, "units", expected["units"].cast(pa.int32()))
    for name in ("modifier", "auth_number", "coverage_end_date"):
        variant = replace_column(variant, name, pa.nulls(1))

    claims_df = read_claims(spark, tmp_path, variant)
    assert claims_df.dtypes == list(SCHEMAS["raw_claims"].items())
    assert records(claims_df) == expected.to_pylist()
    assert records(claims_df)[0]["submission_date"] == datetime(2025, 3, 9, 2, 30)


def test_table_path_can_be_overridden(spark, tmp_path):
    pq.write_table(
        arrow_table("raw_claims", [claim("007")]), tmp_path / "bills.parquet"
    )
    inputs = Inputs(
        spark, tmp_path / "absent", {"raw_claims": tmp_path / "bills.parquet"}
    )
    assert list(by_key(inputs.read("raw_claims"), "claim_id")) == ["007"]


def pairs(spark, values: dict):
    return literal_table(
        spark,
        ({"key": k, "value": v} for k, v in values.items()),
        "key string, value int",
    )
