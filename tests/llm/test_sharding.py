"""Tests for sharding: completeness, deterministic assignment and equivalence to a Fisher-Yates shuffle."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from remitlens.llm import queries
from remitlens.llm.sharding import (
    ShardingConfig,
    jump_consistent_hash,
    shuffle_into_shards,
    with_fisher_yates,
    write_shards,
)
from tests.compare import by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.test_lost_executors import simulate_executor_loss


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_positions_match_sequential_swaps(spark):
    rng = random.Random(1)
    swap_lists = [
        list(swaps)
        for size in range(1, 6)
        for swaps in product(*(range(step + 1) for step in range(size)))
    ]
    swap_lists += [
        [rng.randint(0, step) for step in range(size)] for size in (64, 65, 20_000)
    ]
    swap_lists += [
        [0] * 300,
        list(range(300)),
        [max(step - 1, 0) for step in range(300)],
    ]
    positions = by_key(
        with_fisher_yates(
            table(spark, "deck int, swaps array<long>", enumerate(swap_lists))
        ),
        "deck",
        "places",
    )
    for case_id, swaps in enumerate(swap_lists):
        items = list(range(len(swaps)))
        for step, target in enumerate(swaps):
            items[step], items[target] = items[target], items[step]
        assert [positions[case_id][item] for item in items] == list(range(len(items)))


def test_jump_hash_is_balanced_and_moves_keys_only_to_new_shard(spark):
    shard_counts = (1, 2, 3, 24, 25, 999, 1000)
    shards = (
        spark.range(30_000)
        .select(
            *(
                jump_consistent_hash("id", count).alias(str(count))
                for count in shard_counts
            )
        )
        .toArrow()
    )
    for count in (1, 2, 24, 999):
        before, after = (
            shards[str(count)].to_pylist(),
            shards[str(count + 1)].to_pylist(),
        )
        assert all(new in (old, count) for old, new in zip(before, after))
    sizes = Counter(shards["25"].to_pylist())
    assert (
        sorted(sizes) == list(range(25))
        and 1080 < min(sizes.values()) <= max(sizes.values()) < 1320
    )


def test_order_depends_on_seed_but_not_partitioning_or_executor_loss(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )

    def shuffle_with_seed(df, seed: int):
        return shuffle_into_shards(df, ShardingConfig(3, seed, bucket_rows=100))

    result = shuffle_with_seed(docs, 0)
    rows = by_key(result, "doc_id")
    simulate_executor_loss(spark)
    assert (
        rows
        == by_key(result, "doc_id")
        == by_key(shuffle_with_seed(docs.repartition(5), 0), "doc_id")
    )
    assert (
        sum(
            row == rows[doc_id]
            for doc_id, row in by_key(shuffle_with_seed(docs, 1), "doc_id").items()
        )
        < 20
    )
    assert_contiguous_slots(list(rows.values()))
    order = [
        row["doc_id"]
        for row in sorted(rows.values(), key=lambda row: (row["shard"], row["slot"]))
    ]
    assert sum(a < b for a, b in zip(order, order[1:])) == pytest.approx(1500, abs=80)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Broadcast", "SinglePartition")
    )


def test_hot_key_does_not_skew_buckets(spark):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    rows = records(shuffle_into_shards(docs, ShardingConfig(2, bucket_rows=100)))
    assert (
        Counter(row["doc_id"] for row in rows).most_common(2)[0] == (None, 1000)
        and len(rows) == 3000
    )
    assert max(Counter((row["shard"], row["bucket"]) for row in rows).values()) < 200
    assert_contiguous_slots(rows)


def test_writes_all_rows_in_slot_order_and_fails_if_output_exists(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "Shard", "slot", "size", "ticket", "places"
    )
    config = ShardingConfig(2, bucket_bytes=100_000)
    rows = records(write_shards(docs.union(docs), tmp_path / "shards", config))
    assert Counter(row["text"] for row in rows) == Counter(EDGE_CASE_TEXTS * 2)
    assert {
        row[name] for row in rows for name in ("size", "row", "places", "odd.name `x`")
    } == {"mine"}
    for shard in range(2):
        files = sorted(
            tmp_path.glob(f"shards/shard={shard}/*/*.parquet"),
            key=lambda path: int(path.parent.name[7:]),
        )
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and slots
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, tmp_path / "shards", config)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(
        documents(spark, []), tmp_path / "shards", ShardingConfig(4)
    ).isEmpty()


def test_query_returns_all_sample_documents(spark, sample_dir):
    rows = by_key(queries.shuffled_shards(spark, sample_dir), "doc_id")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in sample_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()
    } == expected
    assert {row["shard"] for row in rows.values()} == set(range(24))
    assert all(row["grown_shard"] in (row["shard"], 24) for row in rows.values())
    assert_contiguous_slots(list(rows.values()))
