"""Detect near-duplicate documents using SimHash (Charikar, 2002) and vantage-point trees.

The search runs on distinct fingerprints, so a group of exact duplicates adds only one row to it.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf
from shelflift.llm.corpus import (
    broadcast_if_small,
    filter_by_keys,
    row_key,
    materialize,
    unique_column_name,
    valid_utf8_text,
)
from shelflift.llm.vantage_trees import link_close_fingerprints
from shelflift.operators.graph import connected_components

HASH_SEED = 42
SHARD_SIZE = 65_536


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are
    null. Words are split on ASCII whitespace, and ASCII letters are case-insensitive. Text shorter
    than one shingle is treated as a single shingle. Text with no words has fingerprint 0, which is
    clustered like any other.

    Args:
        max_distance: Maximum Hamming distance at which two fingerprints are linked.
        shard_size: Number of fingerprints per search task. Does not affect the result.
    """
    clustered = _assign_clusters(docs, shingle_words, max_distance, shard_size)
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row from each cluster found by ``cluster_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a content
    hash, so the result does not depend on input order.
    """
    duplicate_keys = materialize(
        _assign_clusters(docs, shingle_words, max_distance, shard_size)
        .filter("has_company")
        .groupBy("key", (F.col("key") == F.col("first")).alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    deduped = filter_by_keys(docs, row_key(), duplicate_keys, "anti")
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return deduped
    row_number_col = unique_column_name(docs, "place")
    tiebreak_window = Window.partitionBy(row_key()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    return deduped.union(
        filter_by_keys(docs, row_key(), tied_keys, "semi")
        .withColumn(row_number_col, F.row_number().over(tiebreak_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the strict bitwise majority of the shingles' XXH64 hashes as a signed integer."""
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    digests = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _simhash_batch(texts: pa.Array, shingle_words: int) -> list[int]:
    return [simhash(text, shingle_words) for text in texts.to_pylist()]


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and cluster assignment of each row.

    ``first`` is the cluster's canonical key. ``has_company`` marks clusters with multiple rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 64."
        )
    hash_batch = partial(_simhash_batch, shingle_words=shingle_words)
    fingerprint = apply_batch_udf(
        docs.sparkSession, hash_batch, valid_utf8_text().cast("binary"), "long"
    )
    rows = materialize(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    vertices = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("rows")
        )
    )
    edges = link_close_fingerprints(vertices, max_distance, shard_size)
    components = materialize(
        connected_components(vertices, "fingerprint", edges, "component")
    )
    canonical_keys = materialize(
        components.groupBy("component")
        .agg(F.min("best")["key"].alias("first"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    cluster_lookup = materialize(
        components.join(broadcast_if_small(canonical_keys), "component").select(
            "fingerprint", "first"
        )
    )
    return rows.join(
        broadcast_if_small(cluster_lookup), "fingerprint", "left"
    ).withColumns(
        {"has_company": F.col("first").isNotNull(), "first": F.coalesce("first", "key")}
    )
