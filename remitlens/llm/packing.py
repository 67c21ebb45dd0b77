"""Pack tokenized documents into as few training sequences as possible.

Only the chunk length histogram, with one entry per length, is collected to the driver. The resulting plan
allocates slots for each length, and chunks are assigned to slots by their rank among chunks of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlens.llm import bpe
from remitlens.llm.batches import apply_arrow_kernel, lengths_to_offsets
from remitlens.llm.columns import all_columns, hash_uniform
from remitlens.llm.packing_plan import Pattern, plan_sequences
from remitlens.plans.checkpoints import materialize
from remitlens.plans.literals import literal_array

DEFAULT_CAPACITY = 2048

_BUCKETS_PER_PARTITION = 4


def chunk_documents(
    encoded: DataFrame, capacity: int = DEFAULT_CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each document's ``ids`` and split them into chunks of at most ``capacity`` tokens.

    Each chunk has its ``ids``, a 0-based index ``piece``, a token offset ``start`` and a ``length``. All but
    the last chunk of a document are full. A document with null or empty ids yields a single one-token chunk.
    """
    id_bytes = bpe.ID_TYPE.itemsize
    start = F.col("piece").cast("long") * capacity
    with_eos = encoded.withColumn(
        "ids",
        F.concat(F.coalesce("ids", F.lit(b"")), F.lit(bpe.ids_to_bytes([eos_id]))),
    )
    last_chunk_index = F.floor((bpe.token_count() - 1) / capacity).cast("int")
    return (
        with_eos.withColumn("piece", F.explode(F.sequence(F.lit(0), last_chunk_index)))
        .withColumns(
            {
                "start": start,
                "ids": F.substring(
                    "ids", (start * id_bytes + 1).cast("int"), capacity * id_bytes
                ),
            }
        )
        .withColumn("length", bpe.token_count())
    )


def pack(
    chunks: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    key_cols: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Chunks of equal ``length`` are ordered by a hash of ``key_cols``, independent of partitioning. Duplicate rows
    each get their own slot. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``. ``chunks``
    is materialized and shuffled once, so drop the ids first if only the assignments are needed.
    """
    row = F.struct(*all_columns(chunks.drop("sequence_id", "offset")))
    materialized = materialize(
        chunks.select(
            row.alias("row"),
            F.col("length").cast("int"),
            hash_uniform(*key_cols).alias("draw"),
        )
    )
    histogram = _compute_length_histogram(materialized, capacity)
    slots = PackingSlots(plan_sequences(histogram))
    ranked = _rank_by_length(materialized, histogram)
    assigned = apply_arrow_kernel(
        ranked, F.col("rank"), "sequence_id long, offset long", lambda: slots
    )
    return assigned.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and ``pieces`` metadata for attention masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", key_col, "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


class PackingSlots:
    """The slots of a packing plan, sorted by length and run-length encoded with one run per length and pattern."""

    def __init__(self, plan: list[Pattern]):
        runs, first_sequence = [], 0
        for lengths, num_sequences in plan:
            offset = 0
            for length, slots_per_sequence in Counter(lengths).items():
                runs.append(
                    (length, first_sequence, num_sequences, slots_per_sequence, offset)
                )
                offset += length * slots_per_sequence
            first_sequence += num_sequences
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._first_ranks = lengths_to_offsets(self._runs[:, 2] * self._runs[:, 3])

    def __call__(self, ranks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of the slot for each rank."""
        run_index = (
            np.searchsorted(self._first_ranks, ranks.to_numpy(), side="right") - 1
        )
        length, first_sequence, _, slots_per_sequence, offset = self._runs[run_index].T
        sequence_index, slot_index = np.divmod(
            ranks.to_numpy() - self._first_ranks[run_index], slots_per_sequence
        )
        return first_sequence + sequence_index, offset + slot_index * length


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count
    return histogram


def _rank_by_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a global 0-based ``rank``, ordered by ``length`` and ``draw``.

    To avoid skew, frequent lengths are range-bucketed on ``draw`` and each bucket is ranked independently. There
    is at most one bucket per length plus a few per shuffle partition, which bounds the broadcast offset table.
    """
    target_buckets = _BUCKETS_PER_PARTITION * int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_per_length = literal_array(
        (1 + histogram * target_buckets // max(histogram.sum(), 1)).tolist(), "long"
    )
    bucketed = chunks.withColumn(
        "lane", F.floor(F.col("draw") * F.get(buckets_per_length, "length"))
    )
    preceding_count = F.sum("count").over(Window.orderBy("length", "lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "draw", F.xxhash64(F.to_json("row"))
        )
    )
    return bucketed.join(F.broadcast(bucket_offsets), ["length", "lane"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
