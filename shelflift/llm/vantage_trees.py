"""Link all 64-bit fingerprints within a given Hamming distance using vantage-point trees.

Each node partitions its fingerprints by their distance to a vantage point. By the triangle
inequality, two fingerprints within ``reach`` of each other differ by at most ``reach`` in that
distance. The outer branch holds the fingerprints beyond ``radius`` and the inner branch holds those
up to ``radius + reach``, so every close pair shares a branch and no cross-branch comparison is
needed.

The overhead comes from the overlap between branches, which shrinks with ``reach``. For any pair,
one of the two 32-bit halves contains at most half of the differing bits. Two trees are therefore
built, each measuring distance on one half with half the threshold. A node falls back to all 64 bits
if its fingerprints vary too little in that half.

Spark builds the top levels of the trees until each shard fits in a task, which builds the remaining
levels locally. A shard that cannot be split at any radius is divided into task-sized tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflift.llm.batches import configure_workers
from shelflift.llm.corpus import broadcast_if_small, materialize
from shelflift.operators.reshape import union_all

# Bit masks as signed 64-bit integers.
ALL_BITS_MASK = -1
HALF_MASKS = (0xFFFFFFFF, ~0xFFFFFFFF)

# Maximum fraction of a shard's rows (per branch), or of a node's comparisons, left after a split.
MAX_SPLIT_RATIO = 0.9
LEAF_SIZE = 256
COMPARISONS_AT_ONCE = 1 << 20


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the pairs within the distance.

    Each shard emits at most one edge per fingerprint, so its output is linear even for a dense
    cluster.

    Args:
        fingerprints: Materialized DataFrame with distinct ``fingerprint`` values.
    """

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy()
        roots = np.arange(len(values))
        for left, right in find_close_pairs(
            values, shard["half"][0].as_py(), max_distance
        ):
            roots = _union_sets(roots, left, right)
        is_non_root = roots != np.arange(len(values))
        return pa.table({"a": values[is_non_root], "b": values[roots[is_non_root]]})

    configure_workers(fingerprints.sparkSession)
    shards = tile_oversized_shards(
        split_into_shards(fingerprints, max_distance, shard_size), shard_size
    )
    return shards.groupBy("half", "shard").applyInArrow(
        build_shard_edges, "a long, b long"
    )


def split_into_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``half``, ``shard`` and ``fingerprint`` rows where every close pair shares a shard.

    A shard's ID is a hash of its tree path and is also used as its vantage point. A shard exceeds
    ``shard_size`` only if its fingerprints are too close together to be split at any radius.
    """
    tree_rows = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(HALF_MASKS))).alias("half")
    )
    frontier = tree_rows.withColumn("shard", F.xxhash64("half"))
    leaves = []
    while not (
        splits := materialize(_find_best_splits(frontier, max_distance, shard_size))
    ).isEmpty():
        distance = _distance_to_vantage(F.col("bits"))
        radius = F.col("radius")
        branches = F.array(
            F.when(radius.isNull(), F.col("shard")),
            F.when(
                distance <= radius + F.col("reach"), F.xxhash64("shard", F.lit("inner"))
            ),
            F.when(distance > radius, F.xxhash64("shard", F.lit("outer"))),
        )
        level = materialize(
            frontier.join(broadcast_if_small(splits), ["half", "shard"], "left")
            .select(
                "fingerprint",
                "half",
                F.explode(branches).alias("shard"),
                radius.isNull().alias("is_leaf"),
            )
            .filter("shard IS NOT NULL")
        )
        leaves.append(level.filter("is_leaf").drop("is_leaf"))
        frontier = level.filter("NOT is_leaf").drop("is_leaf")
    return union_all([*leaves, frontier])


def tile_oversized_shards(shards: DataFrame, shard_size: int) -> DataFrame:
    """Replace each oversized shard with tiles of about ``shard_size`` rows, preserving all pairs.

    Fingerprints are hashed into blocks of about ``shard_size / 2`` rows, and each pair of blocks
    forms a tile. Tiling prunes no comparisons, so it is a last resort for distance thresholds too
    large for triangle inequality pruning.
    """
    oversized_shards = materialize(
        shards.groupBy("half", "shard")
        .agg(F.ceil(2 * F.count("*") / shard_size).alias("blocks"))
        .filter("blocks > 2")
    )
    if oversized_shards.isEmpty():
        return shards
    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    tile_id = F.xxhash64(
        "shard", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return (
        shards.join(broadcast_if_small(oversized_shards), ["half", "shard"], "left")
        .withColumn("other", F.explode_outer(other_block_ids))
        .select("fingerprint", "half", tile_id.alias("shard"))
    )


def find_close_pairs(
    fingerprints: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within ``max_distance``.

    Includes every such pair that differs in at most ``max_distance // 2`` bits under ``half_mask``.
    """
    rng = np.random.default_rng(0)
    stack = [np.arange(len(fingerprints))]
    while stack:
        indices = stack.pop()
        points = fingerprints[indices]
        if len(points) > LEAF_SIZE and (
            branches := _split_node(points, half_mask, max_distance, rng)
        ):
            stack += [indices[branch] for branch in branches]
            continue
        batch_size = max(1, COMPARISONS_AT_ONCE // len(points))
        for start in range(0, len(points), batch_size):
            distances = _popcount(
                points[start : start + batch_size, None] ^ points[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), distances.shape[1]
            )
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _distance_to_vantage(bits: Column) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("shard")).bitwiseAND(bits))


def _find_best_splits(
    shards: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Find the bit mask and radius that minimize the larger branch of each oversized shard."""
    masks_expr = f"stack(2, half, {max_distance // 2}, {ALL_BITS_MASK}L, {max_distance}) AS (bits, reach)"
    histogram = (
        shards.selectExpr("*", masks_expr)
        .groupBy(
            "half",
            "shard",
            "bits",
            "reach",
            _distance_to_vantage(F.col("bits")).alias("radius"),
        )
        .count()
    )
    radius_window = Window.partitionBy("half", "shard", "bits").orderBy("radius")

    def cumulative_count(offset: int) -> Column:
        return F.sum("count").over(
            radius_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    total_count = cumulative_count(Window.unboundedFollowing)
    uses_all_bits = F.col("bits") == ALL_BITS_MASK
    inner_count = F.when(uses_all_bits, cumulative_count(max_distance)).otherwise(
        cumulative_count(max_distance // 2)
    )
    return (
        histogram.repartition("half", "shard")
        .withColumns(
            {
                "size": total_count,
                "larger": F.greatest(inner_count, total_count - cumulative_count(0)),
            }
        )
        .filter(f"size > {shard_size} AND larger <= {MAX_SPLIT_RATIO} * size")
        .groupBy("half", "shard")
        .agg(F.min(F.struct("larger", "bits", "reach", "radius")).alias("best"))
        .select("half", "shard", "best.bits", "best.reach", "best.radius")
    )


def _split_node(
    points: np.ndarray, half_mask: int, max_distance: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return inner and outer branch masks, or None if splitting prunes too few comparisons."""
    for bits, reach in ((half_mask, max_distance // 2), (ALL_BITS_MASK, max_distance)):
        distances = _popcount((points ^ rng.choice(points)) & bits)
        distance_cdf = np.bincount(distances, minlength=65 + reach).cumsum() / len(
            points
        )
        comparison_ratios = distance_cdf[reach:] ** 2 + (1 - distance_cdf[:65]) ** 2
        radius = int(comparison_ratios.argmin())
        if comparison_ratios[radius] <= MAX_SPLIT_RATIO:
            return distances <= radius + reach, distances > radius
    return None


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each index pair, compressing paths so every index points to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
