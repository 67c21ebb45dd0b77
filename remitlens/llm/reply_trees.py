"""Select the highest-scoring conversation paths from reply trees.

Paths are computed by self-joins on the links only, and the text is attached once at the end. Each join doubles the
ancestor distance (pointer jumping), so a thread of a million replies takes twenty joins, and no large tree
is ever collected in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.llm.columns import text_or_empty, with_nullable_struct_fields
from remitlens.plans.checkpoints import materialize, scratch_tables
from remitlens.plans.joins import join_skewed
from remitlens.plans.ranking import first_per_key, top_n_per_key, with_running_totals
from remitlens.plans.sizing import broadcast_if_small

DEFAULT_PART_TURNS = 512

_MESSAGE_KEYS = ["tree", "message_id"]
_CONTENT_KEYS = ["tree", "content"]
_PATH_COLUMNS = ["tree", "branch", "path_score", "n_turns"]
_PREFIX_CHARS = 32


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees stored as a narrow edge table (``links``) and message ``contents``, related by the ``content`` key."""

    links: DataFrame
    contents: DataFrame

    @classmethod
    def of_messages(cls, messages: DataFrame) -> "ReplyTrees":
        """Build trees from rows of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

        Null and NaN scores count as 0. A message with a null or missing parent is a root. Rows are deduplicated
        by message id, keeping the highest score. Messages without an id, and those in or descending from a
        cycle, are excluded from all paths. Rows with a null ``conv_id`` form their own tree.
        """
        score = coalesce_zero(F.nanvl(F.col("score").cast("double"), F.lit(0.0))).alias(
            "score"
        )
        content_key = F.struct("message_id", "role", F.xxhash64("text")).alias(
            "content"
        )
        valid_messages = messages.filter("message_id IS NOT NULL")
        links = valid_messages.select(
            _tree_join_key(), "message_id", "parent_id", score, content_key
        )
        distinct_links = first_per_key(
            links, _MESSAGE_KEYS, [F.desc("score"), "parent_id", "content"]
        )
        return cls(
            distinct_links,
            valid_messages.select(_tree_join_key(), content_key, "role", "text"),
        )

    @classmethod
    def of_turns(cls, turns: DataFrame) -> "ReplyTrees":
        """Build threads from rows of ``conv_id``, ``turn``, ``role`` and ``text``, each replying to the previous row.

        All rows are kept, including duplicates. Null turns sort last, and ties on turn are broken
        by role, text prefix and text hash.
        """
        role = text_or_empty("role")
        text = text_or_empty("text")
        content_key = F.struct(
            "turn", role.alias("role"), F.xxhash64(text).alias("text")
        ).alias("content")
        sort_key = F.struct(
            F.isnull("turn"), "turn", role, F.left(text, F.lit(_PREFIX_CHARS))
        ).alias("order")
        keyed_turns = turns.select(_tree_join_key(), sort_key, content_key)
        numbered_turns = with_running_totals(
            keyed_turns, {"message_id": F.lit(1)}, ["order", "content"], ["tree"]
        )
        links = numbered_turns.withColumns(
            {
                "parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)),
                "score": F.lit(0.0),
            }
        )
        return cls(
            links.drop("order"),
            turns.select(_tree_join_key(), content_key, "role", "text"),
        )

    def best_paths(
        self, branches: int = 1, part_turns: int = DEFAULT_PART_TURNS
    ) -> DataFrame:
        """Return the messages on the top ``branches`` root-to-leaf paths of each tree.

        The columns are ``conv_id``, ``branch`` (1-based rank by mean score, then leaf id), ``path_score``, ``n_turns``,
        ``position`` (0-based), ``part``, ``role`` and ``text``. Paths are split into parts of ``part_turns`` positions.
        The result is partitioned by ``conv_id`` and ``part``, so grouping by them does not shuffle the text again.
        """
        with scratch_tables() as checkpoint:
            links = checkpoint(self.links)
            path_stats, ancestor_tables = _compute_paths_and_ancestors(
                links, checkpoint
            )
            leaves = _find_leaf_messages(path_stats, links).withColumn(
                "path_score", F.expr("score / n_turns")
            )
            top_leaves = top_n_per_key(
                leaves,
                ["tree"],
                [F.desc("path_score"), "message_id"],
                branches,
                "branch",
            )
            path_ends = checkpoint(
                top_leaves.select(
                    *_PATH_COLUMNS,
                    "message_id",
                    (F.col("n_turns") - 1).alias("position"),
                )
            )
            keyed_paths = (
                _reconstruct_paths(path_ends, ancestor_tables)
                .join(links.select(*_MESSAGE_KEYS, "content"), _MESSAGE_KEYS)
                .drop("message_id")
            )
            paths = materialize(
                keyed_paths.withColumn("part", F.floor(F.col("position") / part_turns))
            )
        # Use a union and a window: a join would also partition by content, spreading a part across partitions.
        return (
            paths.unionByName(
                self._contents_by_part(paths, part_turns), allowMissingColumns=True
            )
            .withColumn("conv_id", F.col("tree.conv_id"))
            .repartition("conv_id", "part")
            .withColumn(
                "said",
                F.min("said").over(Window.partitionBy("conv_id", "part", "content")),
            )
            .filter("position IS NOT NULL")
            .select(
                "conv_id",
                "branch",
                "path_score",
                "n_turns",
                "position",
                "part",
                "said.*",
            )
        )

    def _contents_by_part(self, paths: DataFrame, part_turns: int) -> DataFrame:
        """Assign each message's role and text (``said``) to every ``part`` of ``paths`` that may reference it.

        Trees that fit in one part skip the lookup. Larger trees drop duplicates and messages that are not on a path.
        """
        contents = with_nullable_struct_fields(self.contents, *_CONTENT_KEYS).select(
            *_CONTENT_KEYS, F.struct("role", "text").alias("said")
        )
        tree_sizes = contents.groupBy("tree").count()
        large_trees = broadcast_if_small(
            materialize(tree_sizes.filter(F.col("count") > part_turns).select("tree"))
        )
        part_lookup = (
            paths.join(large_trees, "tree", "left_semi")
            .select(*_CONTENT_KEYS, "part")
            .distinct()
        )
        large_tree_contents = first_per_key(
            contents.join(large_trees, "tree", "left_semi"), _CONTENT_KEYS, ["said"]
        ).join(part_lookup, _CONTENT_KEYS)
        return (
            contents.join(large_trees, "tree", "left_anti")
            .withColumn("part", F.lit(0))
            .unionByName(large_tree_contents)
        )


def _tree_join_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key, since null struct fields compare equal."""
    return F.struct("conv_id").alias("tree")


def _compute_paths_and_ancestors(
    links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``n_turns`` and total ``score`` of each message's path from its root, and a list of ancestor
    tables. Table ``k`` maps messages that may have an ``ancestor`` 2 ** k levels up to that ancestor.

    Fully resolved trees are excluded from later joins, so one deep thread does not cause the others to be reshuffled.
    """
    initial_turns = F.lit(1).cast("long").alias("n_turns")
    current_df = links.select(
        *_MESSAGE_KEYS, F.col("parent_id").alias("ancestor"), initial_turns, "score"
    )
    resolved_dfs = []
    ancestor_tables = []
    pending_count = None
    while True:
        resolved_dfs.append(current_df.filter(F.col("ancestor").isNull()))
        pending_df = current_df.filter(F.col("ancestor").isNotNull())
        active_trees = checkpoint(pending_df.groupBy("tree").count())
        previous_count = pending_count
        pending_count = active_trees.agg(coalesce_zero(F.sum("count"))).first()[0]
        # In a tree, every iteration resolves at least one message, so no progress means only cycles remain.
        if pending_count in (0, previous_count):
            return reduce(DataFrame.union, resolved_dfs), ancestor_tables
        ancestor_tables.append(pending_df.select(*_MESSAGE_KEYS, "ancestor"))
        active_resolved_df = (
            reduce(DataFrame.union, resolved_dfs)
            .join(broadcast_if_small(active_trees), "tree")
            .drop("count")
        )
        ancestor_lookup = pending_df.union(active_resolved_df).toDF(
            "tree", "ancestor", "onward", "more_turns", "more_score"
        )
        current_df = checkpoint(
            join_skewed(
                pending_df, ancestor_lookup, ["tree", "ancestor"], "left"
            ).select(
                *_MESSAGE_KEYS,
                F.col("onward").alias("ancestor"),
                (F.col("n_turns") + coalesce_zero("more_turns")).alias("n_turns"),
                (F.col("score") + coalesce_zero("more_score")).alias("score"),
            )
        )


def _find_leaf_messages(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``messages`` that have no replies.

    Avoids an anti-join, which the optimizer would push into each branch of a union, re-sorting all parents for each.
    """
    parents = (
        links.selectExpr("tree", "parent_id AS message_id")
        .distinct()
        .withColumn("answered", F.lit(True))
    )
    return (
        messages.join(parents, _MESSAGE_KEYS, "left")
        .filter("answered IS NULL")
        .drop("answered")
    )


def _reconstruct_paths(
    path_ends: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand ``path_ends`` into full paths, starting each with the largest power-of-two jump within its depth."""
    path_nodes = path_ends.limit(0)
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        ends_at_level = path_ends.filter(F.shiftright("position", level) == 1)
        path_nodes = _add_ancestors(
            path_nodes.union(ends_at_level), ancestor_table, 2**level
        )
    return path_nodes.union(path_ends.filter("position = 0"))


def _add_ancestors(
    path_nodes: DataFrame, ancestor_table: DataFrame, distance: int
) -> DataFrame:
    """Return ``path_nodes`` plus each node's ancestor ``distance`` levels up, where one exists."""
    node = F.struct("message_id", "position")
    ancestor = F.struct(
        F.col("ancestor").alias("message_id"),
        (F.col("position") - distance).alias("position"),
    )
    return (
        path_nodes.join(ancestor_table, _MESSAGE_KEYS, "left")
        .select(*_PATH_COLUMNS, F.inline(F.array(node, ancestor)))
        .filter("position >= 0")
    )
