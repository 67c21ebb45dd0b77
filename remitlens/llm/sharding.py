"""Two-pass shuffle of a corpus into training shards, using only Spark SQL functions.

The first pass uses seeded hashes to assign each record to a shard and to a bucket within it, with enough buckets
for each to fit in memory. The second pass applies a Fisher-Yates shuffle to each bucket and writes it. Reading a
shard's buckets sequentially yields its records in uniformly random order.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import ColumnOrName
from remitlens.llm.columns import all_columns, text_or_empty, hash_uniform
from remitlens.sources.storage import Location

RECORD_HEADER_BYTES = 8

# A key jumps ln(shards) times on average. A key that reaches this limit stays in its current shard.
_MAX_JUMPS = 64

_BUCKET_KEYS = ["shard", "bucket"]


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count, shuffle seed, and limits on the average bucket size in bytes and rows."""

    shards: int
    seed: int = 0
    bucket_bytes: int = 32 * 1024**2
    bucket_rows: int = 32_768

    def __post_init__(self):
        if min(self.shards, self.bucket_bytes, self.bucket_rows) < 1:
            raise ValueError("shards, bucket_bytes and bucket_rows must be positive")


def record_size(text: ColumnOrName) -> Column:
    """Return the record size in bytes: the UTF-8 length of the text (zero if null) plus the header."""
    return F.octet_length(text_or_empty(text)).cast("long") + RECORD_HEADER_BYTES


def jump_consistent_hash(key: ColumnOrName, num_shards: int, seed: int = 0) -> Column:
    """Map ``key`` to a shard using jump consistent hashing (Lamping and Veach, 2014).

    When a shard is added, each key either stays in its current shard or moves to the new one.
    """

    def jump(shard: Column, _: Column) -> Column:
        next_shard = (shard + 1) / (
            1 - hash_uniform(F.lit(f"{seed}/shard"), key, shard)
        )
        return F.when(next_shard < num_shards, next_shard.cast("int")).otherwise(shard)

    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards - 1, _MAX_JUMPS)), F.lit(0), jump
    )


def shuffle_into_shards(
    docs: DataFrame,
    config: ShardingConfig,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``shard``, ``bucket`` and ``slot`` (the contiguous, zero-based position in the shard) to every row.

    The shard depends only on the key, the seed and the shard count, so identical texts are distributed like any
    others. Slots are independent of input partitioning. Rows with duplicate keys, including null, are all kept:
    they share a shard but get distinct slots. ``docs`` is read more than once, so it must be deterministic.
    """
    records = docs.select(
        F.col(key_col).alias("key"),
        record_size(text_col).alias("size"),
        F.struct(*all_columns(docs.drop(*_BUCKET_KEYS, "slot"))).alias("row"),
    )
    bucketed = _assign_buckets(records, config)
    row_number = F.row_number().over(
        Window.partitionBy(*_BUCKET_KEYS).orderBy(
            "ticket", F.xxhash64(F.to_json("row"))
        )
    )
    joined = bucketed.withColumn("arrival", row_number).join(
        _compute_bucket_permutations(bucketed, config.seed), _BUCKET_KEYS
    )
    slot = F.col("first_slot") + F.element_at("places", F.col("arrival"))
    return joined.select("row.*", *_BUCKET_KEYS, slot.alias("slot"))


def write_shards(
    docs: DataFrame,
    output_dir: Location,
    config: ShardingConfig,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to a new ``output_dir`` and return a DataFrame that reads it.

    Each bucket is written as one Parquet file, sorted by slot, under ``shard=S/bucket=B``.
    """
    shuffled = shuffle_into_shards(docs, config, key_col, text_col)
    ordered = shuffled.sortWithinPartitions(*_BUCKET_KEYS, "slot")
    ordered.write.parquet(str(output_dir), partitionBy=_BUCKET_KEYS, compression="zstd")
    return (
        docs.sparkSession.read.schema(shuffled.schema)
        .parquet(str(output_dir))
        .select(*all_columns(shuffled))
    )


def with_fisher_yates(df: DataFrame) -> DataFrame:
    """Replace the ``swaps`` column with ``places``, the final position of each element after a Fisher-Yates shuffle.

    Step ``i`` swaps the elements at ``i`` and ``swaps[i] <= i``. SQL arrays are immutable, so applying the swaps
    would copy the array at every step. Instead, each element is traced: element ``i`` moves to ``swaps[i]``, then to
    ``k`` at the next step ``k`` that targets its position, and so on. Pointer doubling traces all elements at once.
    """
    size = F.size("swaps").cast("long")

    def encode_swap(position: Column, step: Column) -> Column:
        return position * size + step

    def decode_with_next_step(code: Column, index: Column) -> Column:
        position = F.floor(code / size)
        next_code = F.get("picks", index + 1)
        next_step = F.when(F.floor(next_code / size) == position, next_code % size)
        return F.struct(
            (code % size).alias("step"),
            position.alias("place"),
            next_step.cast("int").alias("next_step"),
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(pointers, lambda pointer: F.get(pointers, pointer))

    # Add a self-swap for each position, so that its next step is the first later one to move an element out of it.
    self_swaps = F.transform("swaps", lambda _, step: encode_swap(step, step))
    self_moves = F.filter("moves", lambda move: move.step == move.place)
    initial_pointers = F.transform(
        self_moves, lambda move: F.coalesce(move.next_step, move.place.cast("int"))
    )
    doubling_rounds = F.array_repeat(F.lit(0), F.ceil(F.log2(size)).cast("int"))
    initial_moves = F.sort_array(
        F.filter(
            "moves", lambda move: F.get("swaps", move.step.cast("int")) == move.place
        )
    )
    return (
        df.withColumn(
            "picks",
            F.sort_array(F.array_union(F.transform("swaps", encode_swap), self_swaps)),
        )
        .transform(_prevent_inlining, "picks")
        .withColumn("moves", F.transform("picks", decode_with_next_step))
        .withColumn(
            "rest", F.aggregate(doubling_rounds, initial_pointers, double_pointers)
        )
        .transform(_prevent_inlining, "rest")
        .withColumn(
            "places",
            F.transform(
                initial_moves,
                lambda move: F.coalesce(F.get("rest", move.next_step), move.place),
            ),
        )
        .drop("swaps", "picks", "moves", "rest")
    )


def _prevent_inlining(df: DataFrame, name: str) -> DataFrame:
    """Prevent the optimizer from inlining a column into a lambda, which would recompute it for every element."""
    return df.withColumn(name, F.explode(F.array(name)))


def _assign_buckets(records: DataFrame, config: ShardingConfig) -> DataFrame:
    """Return each record's ``row``, ``shard``, ``bucket`` and the seeded hash (``ticket``) used for bucketing."""
    key_stats = records.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    total_rows, total_bytes, max_key_rows, max_key_bytes = (
        value or 0
        for value in key_stats.agg(
            F.sum("rows"), F.sum("size"), F.max("rows"), F.max("size")
        ).first()
    )
    num_buckets = max(
        1,
        math.ceil(
            max(total_rows / config.bucket_rows, total_bytes / config.bucket_bytes)
            / config.shards
        ),
    )

    hash_cols = [F.col("key")]
    if max_key_rows > config.bucket_rows or (
        max_key_rows > 1 and max_key_bytes > config.bucket_bytes
    ):
        # A hot key would overflow its bucket, so salt the hash with the row contents and duplicate number.
        records = _number_duplicates(records, config.bucket_rows)
        hash_cols += [F.to_json("row"), F.col("copy")]
    bucket_hash = F.xxhash64(F.lit(f"{config.seed}/bucket"), *hash_cols)
    return records.select(
        "row",
        bucket_hash.alias("ticket"),
        jump_consistent_hash("key", config.shards, config.seed).alias("shard"),
        F.pmod(bucket_hash, num_buckets).cast("int").alias("bucket"),
    )


def _number_duplicates(records: DataFrame, chunk_size: int) -> DataFrame:
    """Number identical records in the ``copy`` column by counting them, then exploding them in chunks across tasks."""
    counts = records.groupBy("key", "row").count()
    chunks = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(chunk_size)))
    ).repartition("key", "first")
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence("first", F.least(F.col("first") + chunk_size - 1, "count"))
        ),
    )


def _compute_bucket_permutations(bucketed: DataFrame, seed: int) -> DataFrame:
    """Compute each bucket's offset in its shard (``first_slot``) and the permutation of its records (``places``)."""

    def get_swap_index(step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}/swap"), *_BUCKET_KEYS, step), step + 1)

    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    )
    buckets = (
        bucketed.groupBy(*_BUCKET_KEYS)
        .count()
        .withColumn("first_slot", cumulative_count - F.col("count"))
    )
    steps = F.sequence(F.lit(0), F.col("count") - 1)
    bucket_swaps = buckets.repartition(*_BUCKET_KEYS).withColumn(
        "swaps", F.transform(steps, get_swap_index)
    )
    # The permutations hold one entry per record, so they must not be broadcast.
    return with_fisher_yates(_prevent_inlining(bucket_swaps, "swaps")).hint("merge")
