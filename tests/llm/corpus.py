"""Small test corpora. All text is synthetic, including the personal data and the corrupted markup."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "two  WORDS\n",
    "\n\nline\nline\n \n \nline\r\nline",
    "Ünï cödé ΑΣ İ é Å 日本語 😀😀 \x00\x1c\x85 ",
    "It's 12½ o'clock; we'LL see'd... #*$%&|<>",
    "a b c a b c d a b",
    "a b c a b c d a b",
    "x" * 70_000,
    " ".join(f"w{i * i % 9973}" for i in range(150_000)),
]


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def documents(
    spark: SparkSession, texts, lang: str | None = "en", source: str | None = "web"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = (
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    )
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the ``names`` columns and others likely to collide with operators' own columns, all set to 'mine'."""
    common_names = ("_result", "row", "key", "id", "count", "node", "odd.name `x`")
    return df.withColumns(dict.fromkeys((*names, *common_names), F.lit("mine")))


def random_text(seed: int, num_words: int = 80, alphabet: str = "etaoinshrdlu") -> str:
    """Generate ``num_words`` random words from the characters in ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a sample table as dictionaries."""
    return pq.read_table(Path(sample_dir) / f"{table_name}.parquet").to_pylist()


def reference_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels.tolist()
