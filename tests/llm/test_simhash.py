"""Test SimHash clustering against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelflift.llm import vantage_trees
from shelflift.llm.queries import near_duplicate_groups
from shelflift.llm.simhash import cluster_near_duplicates, drop_near_duplicates
from tests.llm.documents import NO_BROADCASTS, generate_text, table

STORY = generate_text("story", 1500)
DOCS = [
    *[(100 - n, f"{STORY} {generate_text(n, 3)}") for n in range(20)],
    *[(200 + n, generate_text(n, 40)) for n in range(30)],
    (1, "Two\tWORDS"),
    (2, "two words"),
    (3, "É à"),
    (4, "é à"),
    (None, "two words"),
    (None, "alone without an id"),
    (5, "said twice over"),
    (5, "said twice over"),
    (5, "same id and other text"),
    (7, None),
    (8, ""),
    (6, " \n"),
    (9, generate_text("long", 60_000)),
]


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_close_pairs(fingerprints, max_distance):
    unsigned = fingerprints.view(np.uint64)
    is_close = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    return set(zip(*np.nonzero(np.triu(is_close, 1))))


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_simhash_dedup(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = reference_components(
        range(len(docs)), reference_close_pairs(np.array(fingerprints, np.uint64), 3)
    )
    ids = [doc_id for doc_id, _ in docs]
    component_ids = [
        min({ids[n] for n in components[index]} - {None}, default=None)
        for index in range(len(docs))
    ]
    return list(zip(ids, fingerprints, component_ids))


@pytest.fixture(scope="module")
def points():
    """Generate fingerprints in sparse chains, a dense cluster and a group with equal low 32 bits."""
    rng, fingerprints = random.Random(3), set()

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(500):
        value = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(value := flip_random_bits(value, rng.randint(1, 5)))
    fingerprints |= {flip_random_bits(2**63 + 5, rng.randint(0, 3)) for _ in range(500)}
    for _ in range(300):
        fingerprints |= {value := rng.getrandbits(32) << 32, value ^ 7 << 40}
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_vantage_tree_pairs_match_brute_force(points, max_distance, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_SIZE", 16)
    monkeypatch.setattr(vantage_trees, "COMPARISONS_AT_ONCE", 1000)
    actual = set()
    for mask in vantage_trees.HALF_MASKS:
        for left, right in vantage_trees.find_close_pairs(points, mask, max_distance):
            actual.update(zip(left, right))
    assert actual == reference_close_pairs(points, max_distance)


def test_shards_respect_size_limit_and_colocate_close_pairs(spark, points):
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": points}))
    shard_rows = vantage_trees.split_into_shards(
        fingerprints_df, max_distance=3, shard_size=700
    ).collect()
    shards_by_fingerprint = defaultdict(set)
    for row in shard_rows:
        shards_by_fingerprint[row.fingerprint].add(row.shard)
    assert max(Counter(row.shard for row in shard_rows).values()) <= 700
    assert all(
        shards_by_fingerprint[points[a]] & shards_by_fingerprint[points[b]]
        for a, b in reference_close_pairs(points, 3)
    )


def test_sharded_connected_components_match_brute_force(spark, points):
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": points}))
    edges = vantage_trees.link_close_fingerprints(
        fingerprints_df, 3, shard_size=1500
    ).collect()
    pairs = [(points[a], points[b]) for a, b in reference_close_pairs(points, 3)]
    assert reference_components(points, edges) == reference_components(points, pairs)


def test_tiles_oversized_shards_that_cannot_be_split_by_radius(spark, points):
    fingerprints = points[::3]
    max_distance = 16
    shard_size = 300
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    shards_df = vantage_trees.split_into_shards(
        fingerprints_df, max_distance, shard_size
    )
    assert (
        max(Counter(row.shard for row in shards_df.collect()).values()) > 2 * shard_size
    )
    tile_rows = vantage_trees.tile_oversized_shards(shards_df, shard_size).collect()
    shards_by_fingerprint = defaultdict(set)
    for row in tile_rows:
        shards_by_fingerprint[row.fingerprint].add(row.shard)
    assert max(Counter(row.shard for row in tile_rows).values()) <= 1.2 * shard_size
    pairs = [
        (fingerprints[a], fingerprints[b])
        for a, b in reference_close_pairs(fingerprints, max_distance)
    ]
    assert all(shards_by_fingerprint[a] & shards_by_fingerprint[b] for a, b in pairs)
    edges = vantage_trees.link_close_fingerprints(
        fingerprints_df, max_distance, shard_size
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )


def test_edge_case_clusters_match_brute_force(spark, configure):
    configure(NO_BROADCASTS)
    rows = cluster_near_duplicates(
        table(spark, DOCS, extra=["fingerprint", "key"])
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert Counter(actual) == Counter(reference_simhash_dedup(DOCS))


def test_deduplication_keeps_one_row_per_cluster(spark):
    deduplicated = drop_near_duplicates(
        table(spark, DOCS, extra=["place", "listed_key"])
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [81, *range(200, 230), 1, 3, 4, None, 5, 5, 6, 9]
    )
    assert all(row[:2] in DOCS and row[2:] == ("mine", "mine") for row in deduplicated)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_simhash_dedup(docs)
    }
    assert (
        set(map(tuple, near_duplicate_groups(spark, sample_dir).collect())) == expected
    )
