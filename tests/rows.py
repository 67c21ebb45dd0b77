"""Builders for test input tables. All patients, payers and codes are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from remitlens.operators.rules import CAUSES
from remitlens.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

LOOKUPS = {
    "ref_payers": [
        ("P1", "Alder", 90),
        ("P2", "Birch", 30),
        ("P3", "Alder", 120),
        ("P4", 'Érable, "Mutual" ', 45),
    ],
    "ref_departments": [
        ("WARD", "Ward", False),
        ("MRI", "Imaging", True),
        ("CT", "Imaging", True),
    ],
    "ref_procedures": [
        ("001", "Visit", False, ["A1", "A2", "A1", None]),
        ("002", "Knee\nrepair " + "x" * 40_000, True, ["B1", "B2"]),
        ("003", "Nothing is allowed", True, []),
    ],
    "ref_carc": [
        ("4", "No modifier"),
        ("11", "Wrong diagnosis"),
        ("16", ""),
        ("18", "Déjà billed"),
        ("26", "Not enrolled"),
        ("27", "Coverage ended"),
        ("29", "Too late"),
        ("50", "Not necessary"),
        ("197", "No authorization"),
    ],
    "ref_refile_limits": [("P1", 365), ("P2", 30), ("P3", None), ("P9", 60)],
}


def claim(claim_id: str, **changes) -> dict:
    """Build a valid claim with a unique patient, applying ``changes`` as field overrides."""
    return {
        "claim_id": claim_id,
        "patient_id": f"patient of {claim_id}",
        "payer_id": "P1",
        "department_id": "WARD",
        "cpt_code": "001",
        "service_date": "2025-03-10",
        "submission_date": "2025-03-15",
        "billed_amount": 100.0,
        "units": 1,
        "icd10_code": "A1",
        "modifier": None,
        "auth_number": None,
        "coverage_end_date": "2199-12-31",
        "received_at": "2025-03-16",
        **changes,
    }


def denial(claim_id: str | None, **changes) -> dict:
    """Build a denial remit whose default reason code matches no rule."""
    return {
        "remit_id": f"denial of {claim_id}",
        "claim_id": claim_id,
        "payer_id": "P1",
        "remit_date": "2025-04-04",
        "carc_code": "50",
        "denial_flag": True,
        "paid_amount": 0.0,
        "billed_amount": 100.0,
        "adjustment_amount": 100.0,
        "received_at": "2025-04-05",
        **changes,
    }


def payment(claim_id: str | None, **changes) -> dict:
    """Build a remit that pays 60% of the claim by default."""
    defaults = {
        "remit_id": f"payment of {claim_id}",
        "denial_flag": False,
        "paid_amount": 60.0,
        "adjustment_amount": 40.0,
    }
    return denial(claim_id, **{**defaults, **changes})


def label(claim_id: str, cause: str | None, **changes) -> dict:
    """Build the ground-truth label for a claim."""
    return {
        "claim_id": claim_id,
        "injected_error": cause,
        "is_preventable": cause is not None,
        **changes,
    }


def arrow_table(table: str, rows) -> pa.Table:
    """Convert dicts or tuples to an Arrow table with the declared schema. Timestamps may be ISO strings."""
    schema = SCHEMAS[table]
    rows = [
        dict(row) if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
    ]
    for row in rows:
        for name, dtype in schema.items():
            if dtype == "timestamp_ntz" and isinstance(row[name], str):
                row[name] = datetime.fromisoformat(row[name])
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()])
    )


def write_inputs(data_dir: Path, claims=(), remits=(), labels=(), **lookups) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables = {
        "raw_claims": claims,
        "raw_remits": remits,
        "claim_labels": labels,
        **LOOKUPS,
        **lookups,
    }
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), data_dir / f"{table}.parquet")
    return str(data_dir)


def append_input_file(landing_dir: Path, table: str, rows) -> Path:
    """Add one Parquet file to the directory for ``table`` and return that directory."""
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return table_dir


def generate_dirty_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate claims, remits and labels with nulls, ties, duplicates, multiple versions and corrupted codes.

    Values have low cardinality so that collisions and boundary cases are common.
    """
    rng = random.Random(seed)

    def sample_value(common_values, *edge_cases):
        return (
            rng.choice(edge_cases) if rng.random() < 0.12 else rng.choice(common_values)
        )

    def add_random_offset(start: datetime, *days: int) -> datetime:
        return start + timedelta(days=rng.choice(days), hours=rng.choice([0, 0, 23]))

    def sample_amount() -> float | None:
        return sample_value([100.0, 100.0, 250.1, 0.07, 1999.99], None, 0.0, -100.0)

    start_dates = [
        datetime(2024, 11, 30),
        datetime(2024, 12, 30),
        datetime(2025, 3, 8),
        datetime(2025, 6, 29),
    ]
    claim_ids = [
        f"{rng.choice(['C', 'c', 'É', 'Ｚ', '𝐀'])}{number}" for number in range(size)
    ]
    claims, remits = [], []
    for claim_id in claim_ids:
        start = sample_value(
            start_dates,
            datetime(1581, 12, 30),
            datetime(2025, 9, 1),
            datetime(2025, 10, 1),
        )
        latest_claim = {}
        for version in range(sample_value([1], 2, 3)):
            new_claim = claim(
                claim_id,
                patient_id=sample_value(
                    [f"PT{n}" for n in range(size // 40)], None, ""
                ),
                payer_id=sample_value(["P1", "P1", "P2", "P3"], "P4", "P4", "p1", None),
                department_id=sample_value(["WARD", "MRI"], "CT", "CT", "MRI ", None),
                cpt_code=sample_value(["001", "001", "002"], "003", "003", "1", None),
                service_date=sample_value(
                    [add_random_offset(start, 0, 1, 2, 4)], None, start
                ),
                submission_date=sample_value(
                    [add_random_offset(start, 5, 5, 6, 30, 31, 90, 92)],
                    None,
                    add_random_offset(start, -3),
                ),
                billed_amount=sample_amount(),
                units=sample_value([1], None, 7),
                icd10_code=sample_value(
                    ["A1", "A1", "A2", "B1"], None, "", "a1", "it's \\ odd"
                ),
                modifier=sample_value(["LT", "LT", None], ""),
                auth_number=sample_value([f"AU{n}" for n in range(12)], None, None, ""),
                coverage_end_date=sample_value(
                    [datetime(2199, 12, 31), datetime(9999, 12, 31)],
                    None,
                    add_random_offset(start, 0, 1),
                ),
            )
            latest_claim = {
                name: latest_claim.get(name, value) if rng.random() < 0.7 else value
                for name, value in new_claim.items()
            }
            received_at = max(start, start_dates[0]) + timedelta(
                days=rng.choice([2, 2, 200]), seconds=version
            )
            claims += [{**latest_claim, "received_at": received_at}] * sample_value(
                [1], 1, 2, 3
            )
        for _ in range(sample_value([1, 1, 1, 2], 0, 0, 4)):
            remit = denial(
                sample_value([claim_id], claim_id, claim_id, None, "no such claim"),
                remit_id=f"R{len(remits)}",
                payer_id=sample_value(["P1", "P1", "P2"], None, "p1"),
                remit_date=sample_value(
                    [add_random_offset(start, 3, 20, 21, 32, 48, 49)],
                    None,
                    add_random_offset(start, 20),
                ),
                carc_code=sample_value(
                    ["50", "50", "50", "16", "18", "29", "197"], None, "", "018", "18 "
                ),
                denial_flag=sample_value([True, True, False], None, False),
                paid_amount=sample_value([0.0, 45.0, 44.99, 75.0, 75.01], None, -45.0),
                billed_amount=sample_amount(),
                adjustment_amount=sample_value([55.0, 100.0], None),
                received_at=max(start, start_dates[0])
                + timedelta(days=rng.choice([-6, -5, 50, 51, 62, 63, 250])),
            )
            remits += [remit] * sample_value([1], 1, 2)
    labels = [
        label(
            claim_id,
            sample_value([*CAUSES, None], None, "Missing_Auth"),
            is_preventable=rng.random() < 0.6,
        )
        for claim_id in [*claim_ids, "no claim has this label"]
        if rng.random() < 0.9
    ]
    rng.shuffle(claims)
    rng.shuffle(remits)
    return {"claims": claims, "remits": remits, "labels": labels}
