"""Cluster unexplained denials into a few themes, each expressible as a rule.

A theme's centroid is a reason code plus the claim attributes that its denials share. Centroids are
chosen greedily by *area*, the number of denials times the number of shared values (Geerts, Goethals
and Mielikäinen, 2004), which favors clusters that are both large and specific. Unlike in k-means,
each centroid is an exact predicate. Denials that match none are then assigned to the nearest theme.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.money import total_dollars
from remitlens.operators.mining import ATTRIBUTES, aggregate_by_attributes
from remitlens.plans.checkpoints import materialize
from remitlens.plans.literals import literal_table

# Maps each column name to the value shared by a theme's denials.
Centroid = dict[str, str]

_ATTRIBUTE_PHRASES = {
    "carc_code": "with reason code",
    "payer_id": "by payer",
    "department_id": "in department",
    "cpt_code": "for procedure",
    "icd10_code": "with diagnosis",
}


def find_centroids(
    denials: DataFrame, max_themes: int = 12, min_denials: int = 3
) -> list[Centroid]:
    """Return centroids in selection order. Each iteration collects only the best candidate to the driver."""
    optional = [name for name in ATTRIBUTES if name != "carc_code"]
    grouping_sets = [
        ["carc_code", *cols]
        for size in range(len(optional) + 1)
        for cols in combinations(optional, size)
    ]
    num_grouped = len(ATTRIBUTES) - F.bit_count(F.grouping_id())
    num_non_null = sum(F.isnotnull(name).cast("int") for name in ATTRIBUTES)
    aggregates = [F.sum("denials").alias("denials"), num_grouped.alias("grouped")]
    is_candidate = (num_non_null == F.col("grouped")) & (
        F.col("denials") >= min_denials
    )
    area_order = [(F.col("denials") * F.col("grouped")).desc(), *ATTRIBUTES]

    uncovered = aggregate_by_attributes(denials)
    centroids = []
    while len(centroids) < max_themes:
        candidates = (
            uncovered.groupingSets(grouping_sets, *ATTRIBUTES)
            .agg(*aggregates)
            .filter(is_candidate)
        )
        best = candidates.orderBy(*area_order).first()
        if best is None:
            break
        centroids.append(
            {name: best[name] for name in _ATTRIBUTE_PHRASES if best[name] is not None}
        )
        uncovered = uncovered.filter(_centroid_similarity(centroids[-1]) < 1)
    return centroids


def assign_themes(denials: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add each denial's ``theme_number`` and ``likeness``, the fraction of that centroid's values it matches.

    A denial is assigned to the most similar centroid whose reason code, or at least half of whose values, it
    matches; ties go to the earliest. Unmatched denials get theme ``len(centroids) + 1`` and a ``likeness`` of 0.
    """

    def build_candidate(number: int, similarity: Column) -> Column:
        return F.struct(
            (1 - similarity).alias("distance"), F.lit(number).alias("number")
        )

    candidates = [build_candidate(len(centroids) + 1, F.lit(0.0))]
    for number, centroid in enumerate(centroids, 1):
        similarity = _centroid_similarity(centroid)
        candidates.append(
            F.when(
                (F.col("carc_code") == centroid["carc_code"]) | (similarity >= 0.5),
                build_candidate(number, similarity),
            )
        )
    nearest = denials.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.selectExpr(
        *denials.columns,
        "nearest.number AS theme_number",
        "1 - nearest.distance AS likeness",
    )


def summarize_themes(denials: DataFrame, max_themes: int = 12) -> DataFrame:
    """Return one row per theme plus a final row for outliers, so every denial is counted exactly once.

    ``rule_condition`` can be passed directly to a ``Rule``. When evaluated in theme order, it
    matches ``rule_denials`` of the theme's ``denials``.
    """
    denials = materialize(
        denials.select("claim_id", *ATTRIBUTES, "service_date", "denied_amount")
    )
    centroids = find_centroids(denials, max_themes)
    theme_rows = [
        {
            "description": _describe_centroid(c),
            "rule_condition": _build_rule_condition(c),
            **c,
        }
        for c in centroids
    ]
    theme_rows.append(
        {"description": "Scattered denials that resemble none of the themes."}
    )
    string_fields = ", ".join(
        f"{name} string"
        for name in ("description", "rule_condition", *_ATTRIBUTE_PHRASES)
    )
    themes = literal_table(
        denials.sparkSession,
        ({"theme_number": number, **row} for number, row in enumerate(theme_rows, 1)),
        f"theme_number int, {string_fields}",
    )
    theme_stats = (
        assign_themes(denials, centroids)
        .groupBy("theme_number")
        .agg(
            F.count("*").alias("denials"),
            F.count_if(F.col("likeness") == 1).alias("rule_denials"),
            total_dollars("denied_amount").alias("denied_dollars"),
            F.min("service_date").alias("first_service_date"),
            F.max("service_date").alias("last_service_date"),
            F.max_by("claim_id", F.struct("likeness", "claim_id")).alias(
                "example_claim_id"
            ),
        )
    )
    share = F.col("denials") / F.sum("denials").over(Window.partitionBy())
    return (
        themes.join(theme_stats, "theme_number")
        .withColumn("share_of_denials", share)
        .orderBy("theme_number")
    )


def _centroid_similarity(centroid: Centroid) -> Column:
    return sum(
        F.col(name).eqNullSafe(value).cast("int") for name, value in centroid.items()
    ) / len(centroid)


def _build_rule_condition(centroid: Centroid) -> str:
    escaped = {
        name: value.replace("\\", "\\\\").replace("'", "\\'")
        for name, value in centroid.items()
    }
    return " AND ".join(f"{name} = '{value}'" for name, value in escaped.items())


def _describe_centroid(centroid: Centroid) -> str:
    return (
        "Denied "
        + " ".join(
            f"{_ATTRIBUTE_PHRASES[name]} {value}" for name, value in centroid.items()
        )
        + "."
    )
