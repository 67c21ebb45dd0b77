"""Corpus pipeline: filter, deduplicate, redact and pack raw documents into training sequences.

Each stage consumes the full output of the previous one. All stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from remitlens.llm import language, pii, quality, simhash
from remitlens.llm.pii.examples import generate_synthetic_examples
from remitlens.llm.pii.tagger import train_tagger
from remitlens.llm.queries import pack_documents, read_table
from remitlens.plans.checkpoints import new_work_dir
from remitlens.sources.storage import table_path, write_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected host."""
    return quality.filter_by_quality(docs)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no match or no letters.

    If no document is labelled, all documents containing a letter are kept.
    """
    return language.filter_identified(docs, language.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Documents without PII are unchanged."""
    return pii.redact(
        docs, train_tagger(generate_synthetic_examples(spark)), length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each document chunk. Null text becomes one EOS token."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), table_path(work_dir, name))
    return docs
