"""Test that prefiltering by duplicate or requested keys produces no false negatives."""

import pytest
from pyspark.sql import functions as F

from remitlens.plans.filters import filter_duplicate_candidates
from remitlens.plans.joins import join_sparse
from remitlens.plans.key_filter import KeyFilter
from tests.compare import assert_same_rows, by_key, records


def test_duplicate_candidates_include_all_rows_with_duplicate_keys(spark):
    df = spark.range(1000).withColumn(
        "key", F.expr("CASE WHEN id >= 20 THEN id WHEN id >= 2 THEN id div 2 END")
    )
    candidate_ids = by_key(filter_duplicate_candidates(df, ["key"]), "id").keys()
    assert set(range(20)) <= candidate_ids and len(candidate_ids) < 100


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(5000).withColumn("key", F.expr("nullif(id, 0)"))
    key_filter = KeyFilter.of(df.filter("id < 500"), ["key"])
    candidate_ids = by_key(key_filter.passed(df), "id").keys()
    rejected_ids = by_key(key_filter.stopped(df), "id").keys()
    assert set(range(500)) <= candidate_ids and len(candidate_ids) < 550
    assert sorted([*candidate_ids, *rejected_ids]) == list(range(5000))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_matches_regular_join_when_filter_is_saturated(
    spark, monkeypatch, how
):
    monkeypatch.setattr("remitlens.plans.key_filter._MAX_BLOCKS", 1)
    left = spark.range(3000).selectExpr("nullif(id div 2, 0) AS key", "id")
    right = spark.range(600).selectExpr(
        "nullif(id div 2, 0) * 3 AS key", "id AS partner"
    )
    assert_same_rows(
        records(join_sparse(left, right, "key", how)),
        records(left.join(right, "key", how)),
    )
