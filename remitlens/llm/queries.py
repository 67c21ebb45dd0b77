"""Queries that run each corpus operator on a full table in ``data_dir``, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlens.llm import (
    bpe,
    embeddings,
    language,
    main_text,
    packing,
    pii,
    quality,
    sharding,
    simhash,
)
from remitlens.llm.columns import text_or_empty
from remitlens.llm.pii.examples import generate_synthetic_examples
from remitlens.llm.pii.tagger import train_tagger
from remitlens.plans.checkpoints import new_work_dir
from remitlens.sources.storage import table_path

SHARDS = 24

QUALITY_SIGNALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table ``table`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards and return each document's location, plus its shard if the shard count grew by one."""
    output_dir = new_work_dir(spark, "shards")
    sharded_df = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir,
        sharding.ShardingConfig(SHARDS),
    )
    return sharded_df.select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.jump_consistent_hash("doc_id", SHARDS + 1).alias("grown_shard"),
        "bucket",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the pattern-matched PII spans, plus a list of all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    return pii.detect_pii(
        docs, train_tagger(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95 and the first vector in its group."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules, host evaluation and ``kept`` flag."""
    signals_df = quality.with_signals(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return quality.evaluate_documents(signals_df.drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def pack_documents(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack ``docs``. Return each chunk's position and token id checksum, plus its ids if ``keep_ids``."""
    chunks = packing.chunk_documents(
        bpe.encode(docs.select("doc_id", "text"), bpe.Vocabulary())
    )
    checksummed_df = chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )
    return packing.pack(checksummed_df if keep_ids else checksummed_df.drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary(), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify(docs, language.train(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
