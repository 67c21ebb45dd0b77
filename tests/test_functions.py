"""Test exact arithmetic, calendar-day differences and deterministic random values."""

import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from remitlens.functions.dates import days_between
from remitlens.functions.draws import KeyedRandom
from remitlens.functions.money import cents, sum_dollars, total_dollars
from remitlens.functions.ratios import rounded_ratio, share_margin
from tests.compare import by_key, records


def test_dollars_to_cents_conversion_is_exact(spark):
    df = spark.range(-100_000, 100_000).select((F.col("id") * 1_000_003).alias("cents"))
    assert df.filter(cents(F.col("cents") / 100) != F.col("cents")).count() == 0


def test_sum_dollars_avoids_floating_point_error(spark):
    df = spark.range(0, 100_003, 1, 7).withColumn("amount", F.lit(0.1))
    exact_sum, float_sum = df.agg(sum_dollars("amount"), F.sum("amount")).first()
    assert exact_sum == 10_000.3 != float_sum


def test_all_null_amounts_give_null_sum_and_zero_total(spark):
    df = spark.range(3).withColumn("amount", F.lit(None).cast("double"))
    assert tuple(df.agg(sum_dollars("amount"), total_dollars("amount")).first()) == (
        None,
        0.0,
    )


def test_ratios_round_half_away_from_zero(spark):
    denominators = F.explode(F.lit([800, -800, 32, 7, 0]).cast("array<long>")).alias(
        "m"
    )
    cases = spark.range(-120, 120).select(F.col("id").alias("n"), denominators)
    for row in records(cases.withColumn("ratio", rounded_ratio("n", "m", 4))):
        if row["m"] == 0:
            assert row["ratio"] is None
        else:
            exact = Fraction(row["n"], row["m"])
            assert (
                row["ratio"]
                == math.copysign(int(abs(exact) * 10_000 + Fraction(1, 2)), exact)
                / 10_000
            )


def test_ratios_of_large_values_do_not_overflow(spark):
    df = spark.range(1).select(
        F.lit(10**18).alias("part"), F.lit(5 * 10**18).alias("whole")
    )
    row = df.select(
        rounded_ratio("part", "whole", 4),
        share_margin("part", "whole", 0.2) == 0,
        share_margin(F.col("part") + 1, "whole", 0.2) > 0,
    ).first()
    assert tuple(row) == (0.2, True, True)


def test_days_between_counts_calendar_days(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-08 23:00' AS dusk, TIMESTAMP_NTZ '2025-03-09 01:00' AS dawn"
    )
    assert tuple(
        df.select(days_between("dusk", "dawn"), days_between("dawn", "dusk")).first()
    ) == (1, -1)


def test_keyed_random_is_uniform_and_depends_only_on_seed_purpose_and_key(spark):
    def sample_values(num_partitions: int, seed: int, purpose: str) -> dict:
        df = spark.range(6000).repartition(num_partitions)
        return by_key(
            df.withColumn("face", KeyedRandom(seed, "id").between(purpose, 1, 6)),
            "id",
            "face",
        )

    baseline = sample_values(2, 42, "die")
    assert baseline == sample_values(5, 42, "die")
    assert all(850 < Counter(baseline.values())[value] < 1150 for value in range(1, 7))
    for other in (sample_values(2, 43, "die"), sample_values(2, 42, "second die")):
        assert 850 < sum(baseline[key] == other[key] for key in baseline) < 1150
