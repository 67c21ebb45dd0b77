"""Test SimHash fingerprints, the Gray-order index and grouping against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from remitlens.llm import queries, simhash
from remitlens.llm.gray_index import GrayIndex, gray_rank
from remitlens.llm.grouping import UnionFind, with_component_ids
from remitlens.llm.simhash import SimHashConfig
from tests.compare import by_key, records
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    random_text,
    sample_rows,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * ((hashes >> np.uint64(bit)) & 1).sum() > len(hashes)
    )


def hamming_distances(codes) -> np.ndarray:
    codes = np.array(codes, np.uint64)
    return np.bitwise_count(codes[:, None] ^ codes)


def clustered_codes(seed: int) -> list[int]:
    """Generate random codes, chains of near neighbors, and a dense cluster that varies in only 12 bits."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list({*codes, *(codes[5] ^ rng.getrandbits(12) << 3 for _ in range(600))})


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize(
    ("max_distance", "exact"), [(0, 0), (3, 0), (6, 0), (3, 0xFFFF << 48), (3, 0xF0F0)]
)
def test_close_pairs_match_brute_force(max_distance, exact):
    index = GrayIndex(np.array(clustered_codes(1) + [0], np.uint64), exact)
    actual_pairs = [
        pair for block in index.close_pairs(max_distance) for pair in zip(*block)
    ]
    is_close = (hamming_distances(index.codes) <= max_distance) & (
        hamming_distances(index.codes & np.uint64(exact)) == 0
    )
    assert sorted(actual_pairs) == list(zip(*np.nonzero(np.triu(is_close, 1))))


def test_union_find_merges_long_shuffled_path():
    path = np.random.default_rng(0).permutation(50_000)
    union_find = UnionFind(50_001)
    for edge_indices in np.array_split(np.random.default_rng(1).permutation(49_999), 7):
        union_find.union(path[edge_indices], path[edge_indices + 1])
    assert union_find.roots().tolist() == [0] * 50_000 + [50_000]


def test_splitting_oversized_cells_preserves_connected_components(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    codes = clustered_codes(2)
    config = SimHashConfig(max_cell_rows=200)
    nodes = table(
        spark,
        "first_id long, node long",
        enumerate(np.array(codes, np.uint64).view(np.int64).tolist()),
    )
    assert (
        simhash._assign_cells(nodes, config)
        .groupBy("mask", "pattern")
        .count()
        .filter("count > 200")
        .isEmpty()
    )
    components = with_component_ids(
        nodes,
        simhash.find_spanning_links(nodes.select("node"), config),
        max_task_links=5,
    )
    assert by_key(components, "first_id", "component_id") == dict(
        enumerate(reference_components(hamming_distances(codes) <= 3))
    )


def test_edge_case_texts_have_expected_fingerprints_and_groups(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "fingerprint", "component_id"
    )
    rows = sorted(
        records(simhash.find_near_duplicate_groups(docs.union(docs))),
        key=lambda row: row["doc_id"],
    )
    expected = [reference_fingerprint(text) for text in EDGE_CASE_TEXTS]
    assert (
        rows[::2] == rows[1::2]
        and [row["fingerprint"] % 2**64 for row in rows[::2]] == expected
    )
    assert [row["component_id"] for row in rows[::2]] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
    ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    texts = [random_text(seed, 3000) for seed in range(4)]
    pairs = [
        (5, texts[0]),
        (3, texts[0] + " more"),
        (None, texts[0]),
        (None, texts[1]),
        (7, texts[2]),
        (7, texts[3]),
    ]
    docs = with_conflicting_columns(
        table(
            spark, DOCUMENT_SCHEMA, [(*pair, None, None, None) for pair in pairs * 2]
        ),
        "_identity",
    )
    deduplicated_docs = simhash.drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert by_key(deduplicated_docs, "text", "doc_id") == {
        texts[0] + " more": 3,
        texts[1]: None,
        texts[2]: 7,
        texts[3]: 7,
    }


def test_deduplication_handles_empty_input(spark):
    assert records(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_near_duplicate_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = sorted(sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    codes = [reference_fingerprint(row["text"]) for row in docs]
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{code:016x}",
            "component_id": docs[root_index]["doc_id"],
        }
        for row, code, root_index in zip(
            docs, codes, reference_components(hamming_distances(codes) <= 3)
        )
    ]
    assert (
        records(queries.near_duplicate_texts(spark, sample_dir).orderBy("doc_id"))
        == expected
    )
