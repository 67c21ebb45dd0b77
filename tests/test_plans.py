"""Tests that optimized query plans match their naive equivalents and stay parallel under key skew."""

import random
import threading
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitlens.models import DenialModels
from remitlens.operators import duplicates
from remitlens.plans.checkpoints import materialize, release, get_checkpoint_dir
from remitlens.plans.components import connected_components
from remitlens.plans.concurrency import map_concurrently
from remitlens.plans.joins import join_skewed
from remitlens.plans.ranking import with_random_position, with_running_totals
from remitlens.plans.sizing import broadcast_if_small
from remitlens.queries import detection
from remitlens.queries.catalog import sql_statements
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import exists
from tests.compare import assert_matches_sql, by_key, records
from tests.rows import claim, denial, write_inputs

# Make Spark plan a few thousand rows as it would a few billion.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_join_skewed_splits_hot_key_between_aggregations_on_join_key(spark, set_conf):
    set_conf(LARGE_TABLE_SETTINGS)
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts = df.groupBy("key").count()

    def aggregate_by_key(joined):
        return joined.groupBy("key").agg(
            F.max("payload"), F.sum("count").alias("pairs")
        )

    result = aggregate_by_key(join_skewed(df, key_counts, "key"))
    assert "skew=true" in executed_plan(result)
    assert "skew=true" not in executed_plan(
        aggregate_by_key(df.join(key_counts, "key"))
    )
    assert by_key(result, "key", "pairs")[-1] == 10_000**2


def test_only_small_tables_are_broadcast(spark, set_conf):
    set_conf(LARGE_TABLE_SETTINGS)
    df, lookup = spark.range(1000), spark.range(100)
    assert "Broadcast" in executed_plan(df.join(broadcast_if_small(lookup), "id"))
    assert "Broadcast" not in executed_plan(
        df.join(broadcast_if_small(lookup, limit_bytes=100), "id")
    )


def test_running_totals_accumulate_across_partitions(spark, set_conf):
    set_conf(LARGE_TABLE_SETTINGS)
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 50, id % 101) AS key", "id", "id % 7 - 2 AS value"
    )
    result = records(
        with_running_totals(df, {"total": F.col("value")}, [F.desc("id")], ["key"])
    )
    assert len(result) == 3000
    for key in {row["key"] for row in result}:
        group = sorted(
            (row for row in result if row["key"] == key), key=lambda row: -row["id"]
        )
        assert [row["total"] for row in group] == list(
            accumulate(row["value"] for row in group)
        )


def test_random_positions_are_consecutive_and_ordered_by_random_key(spark):
    df = spark.range(5000).withColumn("draw", F.xxhash64(F.floor(F.col("id") / 2)))
    rows = sorted(
        records(with_random_position(df, F.col("draw"), "id")),
        key=lambda row: (row["draw"], row["id"]),
    )
    assert [(row["position"], row["population"]) for row in rows] == [
        (n, 5000) for n in range(1, 5001)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(3000)]
    edges += [(10_000, 10_001 + n) for n in range(3000)]
    edges += [
        (20_000 + rng.randrange(600), 20_000 + rng.randrange(600)) for _ in range(300)
    ]
    edges += [(30_000, 30_000), (30_001, 30_002), (30_002, 30_001)]

    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        small, large = sorted((expected[a], expected[b]), key=len)
        large |= small
        expected.update(dict.fromkeys(small, large))

    graph = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    actual = by_key(connected_components(graph), "node", "component")
    assert actual.keys() == expected.keys()
    assert all(component in expected[node] for node, component in actual.items())
    assert len(set(actual.values())) == len(
        {id(members) for members in expected.values()}
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_materialized_results(spark, sample_dir):
    df = materialize(spark.range(3))
    files = df.inputFiles()
    release(df)
    assert files and not any(exists(spark, path) for path in files)
    with pytest.raises(KeyError):
        release(Inputs(spark, sample_dir).read("ref_carc"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    def make_fake_session(conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))


def test_concurrent_actions_overlap_and_inherit_job_group(spark):
    barrier = threading.Barrier(3, timeout=30)

    def action(item: int):
        barrier.wait()
        return item, spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert map_concurrently(spark, action, range(3)) == [
            (0, "nightly"),
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    "query",
    [
        detection.duplicate_candidates,
        detection.explained_leakage,
        detection.near_duplicate_claims,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_with_skewed_visit_and_claim_keys(
    spark, tmp_path, set_conf, monkeypatch, query
):
    set_conf(LARGE_TABLE_SETTINGS)
    monkeypatch.setattr(duplicates, "_POSITIONS_PER_TASK", 64)
    hot_visit = [
        claim(f"V{n}", patient_id="unknown", submission_date=f"2025-03-{11 + n % 9}")
        for n in range(1000)
    ]
    duplicate_claims = [
        claim("copied", patient_id="unknown", service_date="2025-03-11")
    ] * 1000
    unskewed_claims = [claim(f"C{n}", patient_id=f"PT{n // 2}") for n in range(1000)]
    remits = [
        denial(row["claim_id"])
        for row in [*hot_visit[::3], *unskewed_claims[::3], duplicate_claims[0]]
    ]
    data_dir = write_inputs(
        tmp_path, hot_visit + duplicate_claims + unskewed_claims, remits
    )
    assert_matches_sql(
        query(spark, data_dir), data_dir, sql_statements()[query.__name__]
    )


def test_mart_avoids_many_to_many_join_explosion_on_hot_claim(spark, models_of):
    base = models_of([claim("A")], [denial("A")])

    def repeat(df):
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
        ).drop("copy")

    (kpis,) = records(
        DenialModels(
            repeat(base.claims), repeat(base.remits), base.lookups, base.reasons
        ).mart_rcm_kpis
    )
    assert (
        kpis["total_claims"],
        kpis["denied_dollars"],
        kpis["avg_days_to_remit"],
    ) == (4 * 10**10, 4e12, 20.0)
