"""Find near-duplicate embeddings with a random-projection forest and verify them by cosine similarity.

Identical vectors are deduplicated and counted. A sketch of each distinct vector is shuffled to its leaves; the full
vector is shuffled and compared in double precision only where the sketches cannot rule out a link. Each pair is
counted only in its first shared leaf, so tasks return counts and spanning edges rather than all pairs. There are
no false positives, but the forest may miss a few pairs near the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.llm.batches import (
    apply_arrow_kernel,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
)
from remitlens.llm.forest import Forest, ForestSettings, l2_normalize
from remitlens.llm.grouping import UnionFind, with_component_ids
from remitlens.llm.sketches import screen_candidates, sketch
from remitlens.plans.checkpoints import materialize, release
from remitlens.plans.joins import join_skewed
from remitlens.plans.sizing import broadcast_if_small

_COSINES_PER_STEP = 2**20
_TILE_KEYS = ["leaf", "length", "low", "high"]


def find_near_duplicate_vectors(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``key_col``, ``n_links``, ``component_id`` and ``kept`` for each row of ``df``.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the minimum
    key in the row's connected component, and ``kept`` is true if that is the row's own key. Vectors that are null,
    empty, zero, or contain null or non-finite values have no links. Vectors of different dimensions never match.
    """
    rows_df = df.select(
        F.col(key_col).alias("id"),
        F.col(vector_col).alias("vector"),
        _identity(vector_col).alias("node"),
    )
    dedup_aggs = (
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_df = materialize(
        rows_df.filter(F.col("node").isNotNull()).groupBy("node").agg(*dedup_aggs)
    )
    sample = (
        distinct_df.orderBy("node")
        .limit(settings.sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    forest = Forest.fit(
        [
            unit_vectors
            for _, unit_vectors in _group_by_dimension(sample.combine_chunks())
        ],
        distinct_df.count(),
        settings,
    )

    nodes_df = materialize(_with_leaves(distinct_df, forest))
    release(distinct_df)
    candidates_df = materialize(_screen_within_leaves(nodes_df, settings))
    matches_df = materialize(
        _compare_within_leaves(
            nodes_df.drop("leaves").join(broadcast_if_small(candidates_df), "node"),
            forest,
        )
    )
    release(candidates_df)
    core_nodes_df = nodes_df.filter(F.col("core") >= 0)
    # There are fewer cores than sampled vectors. Each becomes a hub whose id is too short to collide with a node hash.
    core_sizes_df = F.broadcast(
        core_nodes_df.groupBy("core").agg(F.sum("copies").alias("core_rows"))
    )
    hub_edges_df = core_nodes_df.select(
        "node", F.col("core").cast("string").cast("binary")
    )
    edges_df = (
        matches_df.filter("node <> root").select("node", "root").union(hub_edges_df)
    )

    totals_df = (
        with_component_ids(
            nodes_df.select("node", "first_id", "copies", "core"), edges_df
        )
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(core_sizes_df, "core", "left")
        .select(
            "node",
            "component_id",
            (coalesce_zero("links") + F.coalesce("core_rows", "copies") - 1).alias(
                "n_links"
            ),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return join_skewed(rows_df.drop("vector"), totals_df, "node", "left").select(
        F.col("id").alias(key_col),
        coalesce_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _identity(vector_col: str) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other value."""
    is_valid = F.forall(vector_col, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector_col, lambda x: x != 0
    )
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector_col)), 16, "0") for salt in range(2)
    )
    return F.when(is_valid, F.unhex(F.concat(*hashes)))


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and matrix of unit vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, l2_normalize(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


def _with_leaves(distinct_df: DataFrame, forest: Forest) -> DataFrame:
    """Route each vector through the forest and add ``core``, ``leaves``, ``sketch`` and ``length`` columns."""

    def kernel(vectors: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        cores = np.empty(len(vectors), np.int64)
        group_indices = []
        leaf_lists = []
        sketches = []
        for indices, unit_vectors in _group_by_dimension(vectors):
            cores[indices] = forest.cores(unit_vectors)
            vector_indices, leaves = forest.route(unit_vectors).leaves()
            group_indices.append(indices)
            leaf_lists.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(vector_indices)).astype(np.int32),
                    leaves,
                )
            )
            sketch_matrix = sketch(unit_vectors)
            sketches.append(
                from_bytes(
                    sketch_matrix.ravel(),
                    np.arange(len(sketch_matrix) + 1) * sketch_matrix.shape[1],
                )
            )
        input_order = np.concatenate(group_indices).argsort()
        return (
            cores,
            pa.concat_arrays(leaf_lists).take(input_order),
            pa.concat_arrays(sketches).take(input_order),
        )

    routed_df = apply_arrow_kernel(
        distinct_df,
        F.col("vector"),
        "core long, leaves array<long>, sketch binary",
        lambda: kernel,
    )
    return routed_df.withColumn("length", F.size("vector"))


def _assign_tiles(
    nodes_df: DataFrame, block_rows: int, *payload_cols: str
) -> DataFrame:
    """Replicate each node's ``payload_cols`` to every tile (a ``leaf`` and a pair of its blocks) it is compared in.

    A normal leaf is a single block. An oversized leaf is hash-partitioned into blocks, each holding vectors from one
    core or from no core, and gets a tile for every pair of blocks except pairs from the same core.
    """
    leaf_keys = ["leaf", "length"]
    core = F.col("core")
    exploded_df = nodes_df.withColumn("leaf", F.explode("leaves"))
    leaf_window = Window.partitionBy(*leaf_keys)
    n_blocks = F.ceil(F.col("count") / block_rows)
    oversized_df = materialize(
        exploded_df.groupBy(*leaf_keys, core)
        .count()
        .withColumn("rows", F.sum("count").over(leaf_window))
        .filter(F.col("rows") > block_rows)
        .select(
            *leaf_keys,
            core,
            (F.sum(n_blocks).over(leaf_window.orderBy(core)) - n_blocks).alias(
                "first_block"
            ),
            n_blocks.alias("own_blocks"),
            F.sum(n_blocks).over(leaf_window).alias("all_blocks"),
        )
    )
    blocks_df = exploded_df.join(
        broadcast_if_small(oversized_df), [*leaf_keys, "core"], "left"
    )
    blocks_df = blocks_df.fillna({"first_block": 0, "own_blocks": 1, "all_blocks": 1})

    first_block = F.col("first_block")
    own_blocks = F.col("own_blocks")
    n_skipped = F.when(core >= 0, own_blocks).otherwise(0)
    n_tiles = F.col("all_blocks") - n_skipped
    # In a single-block leaf, core members must still be compared with the leaf's other vectors.
    steps = F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)).when(
        F.col("all_blocks") == 1, F.array(F.lit(0))
    )
    paired_df = blocks_df.withColumn(
        "block", first_block + F.pmod(F.xxhash64("node"), own_blocks)
    ).withColumn("step", F.explode(steps))
    other_block = (first_block + n_skipped + F.col("step")) % F.col("all_blocks")
    tile_cols = (
        F.least("block", other_block).alias("low"),
        F.greatest("block", other_block).alias("high"),
    )
    return paired_df.select(
        *leaf_keys, *tile_cols, "block", "node", core, *payload_cols
    )


def _get_block_bounds(tile: pa.Table) -> tuple[int, int]:
    """Return the end index of the low block and the start index of the high block. ``tile`` must be sorted by block."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.searchsorted(blocks, low, side="right"), np.searchsorted(blocks, high)


def _screen_within_leaves(nodes_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return each ``node`` with a candidate match outside its own core, and the ``leaves`` containing such matches."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        (first_end, second_start), cores = (
            _get_block_bounds(tile),
            tile["core"].to_numpy(),
        )
        sketches = to_bytes(tile["sketch"].combine_chunks())[0].reshape(len(tile), -1)
        groups = np.where(cores >= 0, cores, ~np.arange(len(tile)))
        is_candidate = screen_candidates(
            sketches,
            groups,
            slice(first_end),
            slice(second_start, None),
            settings.min_cosine,
        )
        return tile.select(["node", "leaf"]).filter(is_candidate)

    tiles = _assign_tiles(nodes_df, settings.block_rows, "sketch").groupBy(_TILE_KEYS)
    candidates_df = tiles.applyInArrow(screen_tile, "node binary, leaf long")
    return candidates_df.groupBy("node").agg(F.collect_set("leaf").alias("leaves"))


def _compare_within_leaves(nodes_df: DataFrame, forest: Forest) -> DataFrame:
    """Return, per tile, each matched ``node`` with its matching row count (``links``) and union-find ``root``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        leaf = tile["leaf"][0].as_py()
        copies = tile["copies"].to_numpy()
        cores = tile["core"].to_numpy()
        ((_, unit_vectors),) = _group_by_dimension(tile["vector"].combine_chunks())
        routes = forest.route(unit_vectors)
        components = UnionFind(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for first, second in _find_similar_pairs(
            unit_vectors, *_get_block_bounds(tile), forest.settings.min_cosine
        ):
            not_same_core = (cores[first] < 0) | (cores[first] != cores[second])
            first, second = routes.first_met_in(
                leaf, first[not_same_core], second[not_same_core]
            )
            np.add.at(link_counts, first, copies[second])
            np.add.at(link_counts, second, copies[first])
            components.union(first, second)
        roots = tile["node"].take(components.roots())
        return pa.table(
            {"node": tile["node"], "root": roots, "links": link_counts}
        ).filter(link_counts > 0)

    tiles = _assign_tiles(
        nodes_df, forest.settings.block_rows, "copies", "vector"
    ).groupBy(_TILE_KEYS)
    return tiles.applyInArrow(compare_tile, "node binary, root binary, links long")


def _find_similar_pairs(
    unit_vectors: np.ndarray, first_end: int, second_start: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar row pairs ``i < j`` with ``i < first_end`` and ``j >= second_start``."""
    batch_rows = max(1, _COSINES_PER_STEP // len(unit_vectors))
    for row_start in range(0, first_end, batch_rows):
        col_start = max(row_start, second_start)
        first, second = np.nonzero(
            unit_vectors[row_start : min(row_start + batch_rows, first_end)]
            @ unit_vectors[col_start:].T
            >= min_cosine
        )
        above_diagonal = first + row_start < second + col_start
        yield first[above_diagonal] + row_start, second[above_diagonal] + col_start
