"""Key validation and resolution against master data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.operators.joins import add_lookup_columns
from shelflift.operators.reshape import union_all

RESOLUTION_METHODS = ("product_id_match", "sku_match", "unresolvable")


def get_distinct_keys(sources: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Return the distinct values of the sources' key expressions as ``raw_key``, including null."""
    return union_all(
        df.selectExpr(f"{key} AS raw_key") for df, key in sources
    ).distinct()


def flag_orphans(
    df: DataFrame,
    key: str,
    master_df: DataFrame,
    master_key_exprs: Iterable[str],
    output_col: str,
) -> DataFrame:
    """Flag rows whose key matches none of the master table's key expressions.

    A null key counts as missing rather than orphaned. Nulls in the master table are ignored.
    """
    explode_expr = f"explode(array({', '.join(master_key_exprs)})) AS known_key"
    known_keys = (
        master_df.selectExpr(explode_expr)
        .distinct()
        .withColumn("_is_known", F.lit(True))
    )
    is_orphan = f"int({key} IS NOT NULL AND _is_known IS NULL)"
    return add_lookup_columns(
        df, known_keys, {key: "known_key"}, {output_col: is_orphan}
    )


def resolve_products(
    df: DataFrame, key: str, products: DataFrame, listed_keys: DataFrame | None = None
) -> DataFrame:
    """Resolve product keys, adding ``product_id``, ``resolution_method`` and ``is_resolvable``.

    An exact product id match takes precedence, followed by a case-insensitive SKU match. If
    several products share the SKU, the smallest id is used. Rows are never duplicated.

    Ids and SKUs share one lookup table keyed in upper case, so ``df`` is joined only once.

    Args:
        products: One row per ``product_id``, with its upper-cased ``sku``.
        listed_keys: Keys in a ``listed_key`` column. If given, the same join adds ``is_listed``.
    """
    key_variants = products.selectExpr(
        "stack(2, upper(product_id), product_id, NULL, sku, NULL, product_id)"
        " AS (folded_key, exact_id, sku_owner)"
    )
    agg_exprs = [
        F.collect_set("exact_id").alias("_id_cases"),
        F.min("sku_owner").alias("_sku_owner"),
    ]
    if listed_keys is not None:
        key_variants = union_all(
            [key_variants, listed_keys.withColumn("folded_key", F.upper("listed_key"))]
        )
        agg_exprs.append(F.collect_set("listed_key").alias("_listed_cases"))
    lookup_df = key_variants.groupBy("folded_key").agg(*agg_exprs)
    is_id = f"array_contains(_id_cases, {key})"
    is_sku = "_sku_owner IS NOT NULL"
    method = (
        f"if({is_id}, 'product_id_match', if({is_sku}, 'sku_match', 'unresolvable'))"
    )
    resolution_exprs = {
        "product_id": f"if({is_id}, {key}, _sku_owner)",
        "resolution_method": method,
        "is_resolvable": f"if({is_id} OR {is_sku}, 1, 0)",
    }
    if listed_keys is not None:
        resolution_exprs["is_listed"] = f"array_contains(_listed_cases, {key}) IS TRUE"
    return add_lookup_columns(
        df, lookup_df, {f"upper({key})": "folded_key"}, resolution_exprs
    )
