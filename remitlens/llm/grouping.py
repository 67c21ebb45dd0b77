"""Group near-duplicates by computing connected components over their links.

Each task reduces the pairs it finds to a spanning forest instead of emitting them all, so it outputs at most
one link per member regardless of how dense a group is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.plans.checkpoints import materialize
from remitlens.plans.components import connected_components
from remitlens.plans.joins import join_skewed

# Once graph contraction leaves at most this many links, finish in a single task to avoid a dozen more shuffles.
MAX_TASK_LINKS = 250_000


class UnionFind:
    """Vectorized disjoint-set structure over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left, right = self._find(left), self._find(right)
            is_disjoint = left != right
            left, right = (
                np.maximum(left, right)[is_disjoint],
                np.minimum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parents, left, right)

    def roots(self) -> np.ndarray:
        """Return each element's root, which is the smallest member of its set."""
        return self._find(np.arange(len(self._parents)))

    def _find(self, members: np.ndarray) -> np.ndarray:
        parents = self._parents[members]
        while ((grandparents := self._parents[parents]) != parents).any():
            self._parents[members] = parents = grandparents
        return parents


def with_component_ids(
    nodes: DataFrame, links: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` must have a unique ``node`` column and a ``first_id`` column.
    """
    components = materialize(
        connected_components(
            links, finish=_compute_components_in_single_task, finish_at=max_task_links
        )
    )
    members = nodes.select("node", "first_id").join(components, "node")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_component_ids = join_skewed(components, component_ids, "component").drop(
        "component"
    )
    return nodes.join(node_component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _compute_components_in_single_task(links: DataFrame) -> DataFrame:
    def compute_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if columns := [batch.columns for batch in batches]:
            endpoints = pa.concat_arrays(
                [chunk for chunks in zip(*columns) for chunk in chunks]
            ).dictionary_encode()
            union_find = UnionFind(len(endpoints.dictionary))
            union_find.union(*endpoints.indices.to_numpy().reshape(2, -1))
            yield pa.record_batch(
                {
                    "node": endpoints.dictionary,
                    "component": endpoints.dictionary.take(union_find.roots()),
                }
            )

    node_type = links.dtypes[0][1]
    return links.coalesce(1).mapInArrow(
        compute_components, f"node {node_type}, component {node_type}"
    )
