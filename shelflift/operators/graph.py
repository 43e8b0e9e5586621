"""Iterative graph algorithms: connected components and chain resolution.

The number of iterations is logarithmic in the length of the longest chain. Each iteration is
materialized, so query plans stay small and losing an executor costs at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.operators.joins import join_table, normalize_join_keys
from shelflift.session import materialize


def build_exact_match_edges(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Build edges ``a``-``b`` linking each key to the minimum key with the same non-null values."""
    min_keys = df.groupBy(*columns).agg(F.min(key).alias("a"))
    return join_table(df, min_keys, columns, "inner").selectExpr("a", f"{key} AS b")


def connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the minimum key in its connected component, which may be its own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Each step is an aggregation and a join, so the neighbours of a
    high-degree node are never collected in one task, and the edge count never grows.

    Args:
        edges: Undirected edges between keys, in columns ``a`` and ``b``.
    """
    directed_edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges)).distinct()
        )
    joined = join_table(
        nodes, directed_edges.withColumnRenamed("low", output_col), {key: "high"}
    )
    return joined.withColumn(output_col, F.coalesce(output_col, key))


def resolve_chains(
    edges: DataFrame, group_cols: Sequence[str], source: str, target: str
) -> DataFrame:
    """Add each chain's terminal node as ``final_value`` and the distance to it as ``hops``.

    A node is terminal if it has no outgoing edge or has a self-loop. Both columns are null for a
    chain that reaches a cycle. Uses pointer jumping: each iteration doubles the distance covered
    by the unresolved chains.

    Args:
        edges: At most one edge per group and source, without nulls.
    """
    non_terminal = edges.filter(f"{source} <> {target}").selectExpr(
        *group_cols, source, "true AS _moves"
    )
    next_hop_keys = {**normalize_join_keys(group_cols), "final_value": source}
    initial_chains = edges.withColumns(
        {"final_value": F.col(target), "hops": F.expr(f"bigint({source} <> {target})")}
    )
    chains = materialize(join_table(initial_chains, non_terminal, next_hop_keys))
    unresolved_count = chains.filter("_moves").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        successors = chains.filter("hops > 0").select(
            *group_cols,
            source,
            F.struct("final_value", "hops", "_moves").alias("_onward"),
        )
        updates = {
            "final_value": F.coalesce("_onward.final_value", "final_value"),
            "hops": F.expr("hops + coalesce(_onward.hops, 0)"),
            "_moves": F.col("_onward._moves"),
        }
        chains = materialize(
            join_table(chains, successors, next_hop_keys)
            .withColumns(updates)
            .drop("_onward")
        )
        unresolved_count, previous_count = (
            chains.filter("_moves").count(),
            unresolved_count,
        )
    result_exprs = {
        "final_value": F.expr("if(_moves, NULL, final_value)"),
        "hops": F.expr("if(_moves, NULL, int(hops))"),
    }
    return chains.withColumns(result_exprs).drop("_moves")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_table(edges, _get_min_neighbours(edges), {"low": "high"})
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_table(edges, _get_min_neighbours(edges), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, has_lower)")
        .groupBy("node")
        .agg(F.expr("bool_or(has_lower) AND count(*) > 1").alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
