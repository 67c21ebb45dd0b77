"""Frequent pattern mining on denials to find candidates for new rules."""

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.functions.money import dollars, sum_cents
from remitlens.functions.ratios import share_margin
from remitlens.plans.checkpoints import materialize
from remitlens.plans.literals import literal_table

ATTRIBUTES = ("payer_id", "department_id", "cpt_code", "icd10_code", "carc_code")

# The error of a frequent-items sketch with n counters is at most 3.5 / n of the row count.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 256


def aggregate_by_attributes(denials: DataFrame) -> DataFrame:
    """Aggregate ``denials`` and ``cents`` by ``ATTRIBUTES`` and materialize the result for reuse."""
    totals_df = denials.groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("denials"),
        coalesce_zero(sum_cents("denied_amount")).alias("cents"),
    )
    return materialize(totals_df)


def frequent_patterns(
    denials: DataFrame,
    min_support: float = 0.005,
    min_denials: int = 3,
    max_attributes: int = 3,
) -> DataFrame:
    """Find frequent itemsets of up to ``max_attributes`` attribute values; a null attribute is a wildcard.

    ``lift`` is the ratio of a pattern's support to the support expected if its values were independent.
    """
    totals_df = aggregate_by_attributes(denials)
    total_denials = totals_df.agg(F.sum("denials")).scalar()
    grouping_sets = [
        list(cols)
        for size in range(max_attributes)
        for cols in combinations(ATTRIBUTES, size + 1)
    ]
    non_null_count = sum(F.isnotnull(name).cast("int") for name in ATTRIBUTES)
    patterns_df = materialize(
        totals_df.groupingSets(grouping_sets, *ATTRIBUTES)
        .agg(
            (len(ATTRIBUTES) - F.bit_count(F.grouping_id())).alias("attributes"),
            F.sum("denials").alias("denials"),
            dollars(F.sum("cents")).alias("denied_dollars"),
        )
        .withColumn("total", total_denials)
        .filter(non_null_count == F.col("attributes"))
        .filter(
            (F.col("denials") >= min_denials)
            & (share_margin("denials", "total", min_support) >= 0)
        )
        .withColumn("share", F.col("denials") / F.col("total"))
    )

    # Every item in a frequent pattern is itself frequent, and each attribute has at most 1 / min_support such items.
    items = [F.concat(F.lit(f"{name}="), name) for name in ATTRIBUTES]
    single_items_df = patterns_df.filter("attributes = 1").select(
        F.struct(F.coalesce(*items), "share").alias("entry")
    )
    support_by_item = single_items_df.agg(
        F.map_from_entries(F.collect_list("entry"))
    ).scalar()
    expected_support = math.prod(
        F.coalesce(F.try_element_at("shares", item), F.lit(1.0)) for item in items
    )
    return patterns_df.withColumn("shares", support_by_item).select(
        *ATTRIBUTES,
        "attributes",
        "denials",
        "denied_dollars",
        (F.col("share") / expected_support).alias("lift"),
    )


def greedy_rule_cover(denials: DataFrame, max_rules: int = 10) -> DataFrame:
    """Greedily select the payer-specific rules that cover the most denied dollars, in selection order.

    A candidate is a payer plus one value of one other attribute. Each iteration scans the distributed
    aggregates for the candidate with the largest gain on uncovered denials and collects only that row.
    """
    totals_df = aggregate_by_attributes(denials)
    candidate_cols = ("payer_id", "attribute_name", "attribute_value")
    uncovered_df = totals_df
    covered_cents = 0
    selected_rules = []
    while len(selected_rules) < max_rules:
        best = (
            uncovered_df.unpivot(
                ["payer_id", "denials", "cents"],
                None,
                "attribute_name",
                "attribute_value",
            )
            .dropna()
            .groupBy(*candidate_cols)
            .agg(F.sum("denials").alias("new_denials"), F.sum("cents").alias("gain"))
            .orderBy(F.desc("gain"), *candidate_cols)
            .first()
        )
        if best is None or best.gain <= 0:
            break
        covered_cents += best.gain
        selected_rules.append(
            {
                **best.asDict(),
                "pick_number": len(selected_rules) + 1,
                "covered_cents": covered_cents,
            }
        )
        matches_value = F.col(best.attribute_name).eqNullSafe(best.attribute_value)
        uncovered_df = uncovered_df.filter(
            ~((F.col("payer_id") == best.payer_id) & matches_value)
        )

    schema = (
        "pick_number int, payer_id string, attribute_name string, attribute_value string, "
        "new_denials bigint, gain bigint, covered_cents bigint"
    )
    total_cents = totals_df.agg(F.sum("cents")).scalar()
    return literal_table(denials.sparkSession, selected_rules, schema).select(
        "pick_number",
        *candidate_cols,
        "new_denials",
        dollars("gain").alias("new_dollars"),
        dollars(total_cents - F.col("covered_cents")).alias("remaining_dollars"),
    )


def frequent_denials(denials: DataFrame, min_support: float = 0.0005) -> DataFrame:
    """Find payer, procedure, diagnosis and reason code combinations with at least ``min_support`` of all denials.

    Each task aggregates its rows into a fixed-size sketch, and the sketches are merged in two stages, so
    the long tail of rare combinations is never shuffled. Counts are never underestimated, and are
    overestimated by at most ``min_support / 2`` of all denials.
    """
    attributes_df = denials.select("payer_id", "cpt_code", "icd10_code", "carc_code")
    top_k = math.ceil(2 / min_support)
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR * top_k)
    # Spark cannot merge zero sketches, so add a null item to guarantee at least one.
    placeholder_df = literal_table(denials.sparkSession, [{}], "item string")
    sketch_df = (
        attributes_df.select(F.to_json(F.struct("*")).alias("item"))
        .union(placeholder_df)
        .withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            F.count("item").alias("rows"),
        )
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_denials"),
        )
    )
    return (
        sketch_df.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_denials"
        )
        .filter(
            F.isnotnull("item")
            & (share_margin("count", "total_denials", min_support) >= 0)
        )
        .withColumn("item", F.from_json("item", attributes_df.schema))
        .select("item.*", F.col("count").alias("estimated_denials"), "total_denials")
    )
