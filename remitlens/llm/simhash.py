"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order hierarchical index.

Fingerprints are deduplicated first, so exact duplicates cost one row. To distribute the index across tasks, the
bits are split into ``max_distance + 1`` blocks: two close fingerprints must match on at least one block, so they
share the *cell* keyed by that block's value. Cells too large for one task are split recursively on their remaining
bits until all are small enough. No edges are lost, regardless of skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.llm.batches import apply_arrow_kernel
from remitlens.llm.columns import (
    sanitize_utf8,
    with_nullable_struct_fields,
    unique_column_name,
)
from remitlens.llm.gray_index import ALL_BITS, GrayIndex
from remitlens.llm.grouping import UnionFind, with_component_ids
from remitlens.plans.checkpoints import materialize
from remitlens.plans.joins import join_skewed
from remitlens.plans.literals import literal_array
from remitlens.plans.ranking import first_per_key
from remitlens.plans.sizing import broadcast_if_small

_CELL_KEYS = ["mask", "pattern"]
_SHINGLES_PER_STEP = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between near duplicates, and maximum fingerprints per cell."""

    shingle_words: int = 3
    max_distance: int = 3
    hash_seed: int = 42
    max_cell_rows: int = 500_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.max_cell_rows.bit_length()
        ):
            raise ValueError(
                "a shingle needs a word, and a cell room for 2 ** max_distance fingerprints"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes.

        Only A-Z are lowercased. A text with too few words forms a single shingle, and one with no words returns zero.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(self.hash_seed))
        votes = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
        return int.from_bytes(np.packbits(votes > 0), signed=True)


def with_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig(), text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column computed over the full text. Null and blank texts have fingerprint zero."""

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                config.fingerprint(encoded)
                for encoded in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return apply_arrow_kernel(
        docs, sanitize_utf8(text_col), "fingerprint long", lambda: fingerprint_batch
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the key, ``fingerprint`` and ``component_id`` of each row in ``docs``. The component id is the smallest
    key in the row's connected component of near duplicates. It is null only if every key in the component is null.
    """
    fingerprints = materialize(
        with_fingerprints(
            docs.select(key_col, text_col).toDF("id", "text"), config
        ).drop("text")
    )
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("id").alias("first_id")
        )
    )
    components = with_component_ids(
        nodes, find_spanning_links(nodes.select("node"), config)
    )
    groups = join_skewed(
        fingerprints,
        components.selectExpr("node AS fingerprint", "component_id"),
        "fingerprint",
    )
    return groups.select(F.col("id").alias(key_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged row with the smallest key per near-duplicate group, even if keys are null or duplicated."""
    id_col = unique_column_name(docs, "_identity")
    composite_id = F.struct(
        F.col(key_col).isNull().alias("is_null"),
        F.col(key_col).alias("key"),
        F.xxhash64(text_col).alias("text"),
    )
    docs_with_id = with_nullable_struct_fields(
        docs.withColumn(id_col, composite_id), id_col
    )
    representatives = find_near_duplicate_groups(
        docs_with_id, config, id_col, text_col
    ).filter(F.col(id_col) == F.col("component_id"))
    # Duplicate rows are reduced map-side before the shuffle, which the join then reuses.
    deduplicated = first_per_key(docs_with_id, [id_col], [id_col])
    return deduplicated.join(representatives.select(id_col).distinct(), id_col).drop(
        id_col
    )


def find_spanning_links(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node`` that yield the same components as all close pairs."""
    cells = (
        _assign_cells(nodes, config)
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
    )
    return cells.mapInArrow(
        partial(_search_partition, max_distance=config.max_distance), "a long, b long"
    )


def _assign_cells(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each ``node`` with the ``mask`` and ``pattern`` of every cell it must be indexed in."""
    num_blocks = config.max_distance + 1
    bits = np.array([1 << bit for bit in range(64)], np.uint64).view(np.int64)
    masks = literal_array(
        (int(block.sum()) for block in np.array_split(bits, num_blocks)), "long"
    )
    cells = _explode_masks(nodes.withColumn("masks", masks))
    finalized_cells = []
    while True:
        oversized_cells = materialize(
            cells.groupBy(*_CELL_KEYS)
            .count()
            .filter(F.col("count") > config.max_cell_rows)
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, finalized_cells, cells)
        finalized_cells.append(
            cells.join(broadcast_if_small(oversized_cells), _CELL_KEYS, "left_anti")
        )
        rows_to_split = cells.join(
            broadcast_if_small(oversized_cells), _CELL_KEYS, "left_semi"
        )
        refined_masks = broadcast_if_small(
            materialize(_refine_masks(rows_to_split, num_blocks))
        )
        cells = materialize(
            _explode_masks(rows_to_split.join(refined_masks, _CELL_KEYS)).distinct()
        )


def _explode_masks(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.explode("masks").alias("mask")).withColumn(
        "pattern", F.expr("node & mask")
    )


def _refine_masks(cell_rows: DataFrame, num_blocks: int) -> DataFrame:
    """Return ``num_blocks`` masks per cell, each extending the cell's mask with one block of bits.

    Near duplicates differ in few bits, and a block containing none of those bits would not split them. Bits are
    therefore assigned to blocks round-robin, starting with those that split the cell most evenly.
    """
    bit_counts_sql = ", ".join(f"sum(getbit(node, {bit}))" for bit in range(64))
    bit_balance_sql = (
        "struct(least(n, members - n) AS minority, shiftleft(1L, place) AS bit)"
    )
    refined_mask_sql = f"reduce(filter(bits, (bit, turn) -> turn % {num_blocks} = block), mask, (finer, bit) -> finer | bit)"
    return (
        cell_rows.groupBy(*_CELL_KEYS)
        .agg(F.expr(f"array({bit_counts_sql}) AS ones"), F.count("*").alias("members"))
        .selectExpr(
            *_CELL_KEYS,
            f"sort_array(transform(ones, (n, place) -> {bit_balance_sql}), false).bit AS bits",
        )
        .selectExpr(
            *_CELL_KEYS,
            f"transform(sequence(0, {num_blocks - 1}), block -> {refined_mask_sql}) AS masks",
        )
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for mask, fingerprints in _regroup_batches_by_cell(batches):
        index = GrayIndex(fingerprints.view(np.uint64), exact=mask & ALL_BITS)
        union_find = UnionFind(len(fingerprints))
        for left, right in index.close_pairs(max_distance):
            union_find.union(left, right)
        nodes = index.codes.view(np.int64)
        roots = nodes[union_find.roots()]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _regroup_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Regroup batches sorted by cell into ``(mask, fingerprints)`` pairs that contain only complete cells."""

    def group_by_mask(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (mask, rows[rows[:, 0] == mask, 2])
            for mask in np.unique(rows[:, 0]).tolist()
        )

    pending_rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [
                pending_rows,
                np.column_stack([batch[name] for name in (*_CELL_KEYS, "node")]),
            ]
        )
        in_last_cell = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        yield from group_by_mask(rows[~in_last_cell])
        pending_rows = rows[in_last_cell]
    yield from group_by_mask(pending_rows)
