"""Connected components by randomized contraction (based on Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.plans.checkpoints import materialize, release
from remitlens.plans.joins import join_skewed


def connected_components(
    edges: DataFrame,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    finish_at: int = 0,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the two-column edge list ``edges``.

    A component's ID is one of its nodes. Each iteration maps every node to a nearby representative chosen by
    random priority, shrinking every component by a constant factor on average. The iteration count is thus
    logarithmic in the largest component's size, regardless of diameter, and each iteration has fewer edges.

    Once at most ``finish_at`` edges remain, ``finish`` is called to compute their components.
    """
    edges = materialize(edges.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while not mappings or (num_edges := edges.count()) > finish_at:
        mappings.append(materialize(_min_two_hop_priority(edges, len(mappings))))
        edges, previous_edges = materialize(_contract_edges(edges, mappings[-1])), edges
        release(previous_edges)
    if num_edges:
        mappings.append(finish(edges))

    # Later mappings have fewer nodes, so composing them in reverse joins the small tables first.
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_skewed(
            mapping, components.toDF("component", "onward"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("onward", "component").alias("component")
        )
    return components


def _min_two_hop_priority(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum-priority node in the closed neighborhood of its minimum-priority neighbor.

    The second hop contracts a star graph with a million leaves in a single iteration.
    """

    def priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), node).alias("number"),
            F.col(node).alias("holder"),
        )

    endpoints = (
        F.struct(F.col(a).alias("node"), priority(b).alias("ticket"))
        for a, b in ("ab", "ba")
    )
    nodes = (
        edges.select(F.inline(F.array(*endpoints)))
        .groupBy("node")
        .agg(F.min("ticket").alias("best"))
    )
    first_hop = nodes.select("node", F.col("best.holder").alias("neighbor"))
    second_hop = nodes.select(
        F.col("node").alias("neighbor"),
        F.least("best", priority("node")).alias("winner"),
    )
    return join_skewed(first_hop, second_hop, "neighbor").select(
        "node", F.col("winner.holder").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints with their representatives, then drop self-loops and duplicate edges."""
    for end in "ab":
        edges = (
            join_skewed(edges, mapping.toDF(end, "moved"), end)
            .drop(end)
            .withColumnRenamed("moved", end)
        )
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
