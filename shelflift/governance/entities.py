"""Entity resolution for retailers and products that appear under multiple IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.parsing import is_blank
from shelflift.functions.text import name_key
from shelflift.operators.graph import connected_components, build_exact_match_edges
from shelflift.operators.joins import join_table, add_lookup_columns
from shelflift.operators.reshape import format_output, union_all
from shelflift.operators.similarity import find_similar_pairs, build_one_edit_edges
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize
from shelflift.sources.schemas import SALES_FEED
from shelflift.sources.store import TableStore

SURVIVOR_ID_COLUMN = "surviving_retailer_id"


def retailer_duplicate_candidates(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Return pairs of retailers with similar names, along with their sales. No records are merged."""
    warehouse = Warehouse.open(spark, source)
    accounts_df = warehouse["stg_retailers"].withColumn(
        "text", name_key("retailer_name")
    )
    pairs_df = find_similar_pairs(accounts_df.filter("text <> ''"), "text", max_edits)
    for side in ("a", "b"):
        ids_df = accounts_df.selectExpr("text", f"retailer_id AS {side}")
        pairs_df = join_table(pairs_df, ids_df, {f"text_{side}": "text"}, "inner")
    pairs_df = materialize(
        pairs_df.filter("edits > 0 OR a < b").selectExpr(
            "least(a, b) AS retailer_id_a", "greatest(a, b) AS retailer_id_b", "edits"
        )
    )

    candidate_ids_df = pairs_df.selectExpr(
        "explode(array(retailer_id_a, retailer_id_b)) AS id"
    ).distinct()
    warehouse = warehouse.with_sales_subset(
        lambda wh: join_table(
            wh[SALES_FEED], candidate_ids_df, {"upper(retailer_id)": "id"}, "semi"
        )
    )
    account_sales_df = materialize(_accounts_with_sales(warehouse))
    for side in ("a", "b"):
        renamed_df = account_sales_df.toDF(
            f"retailer_id_{side}", f"name_{side}", f"sales_{side}"
        )
        pairs_df = join_table(pairs_df, renamed_df, [f"retailer_id_{side}"])
    columns = [
        "retailer_id_a",
        "retailer_id_b",
        "name_a",
        "name_b",
        "edits",
        "sales_a",
        "sales_b",
    ]
    return format_output(pairs_df.select(columns))


def retailer_consolidation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Group retailer accounts that reviewers approved as duplicates, and restate their sales.

    Approvals match accounts by name and apply transitively; the smallest ID survives. The mapping
    from retired to surviving IDs is written to ``retailer_id_map``.
    """
    warehouse = Warehouse.open(spark, source)
    id_map_df = store_retailer_id_map(warehouse, TableStore(spark, output_dir))
    members_df = materialize(
        with_survivor_id(_accounts_with_sales(warehouse), id_map_df)
    )
    group_totals_df = members_df.groupBy(SURVIVOR_ID_COLUMN).agg(
        F.count("*").alias("group_size"), F.sum("own_sales").alias("group_sales")
    )
    columns = [
        "retailer_id",
        SURVIVOR_ID_COLUMN,
        "group_size",
        "own_sales",
        "group_sales",
    ]
    return format_output(
        join_table(members_df, group_totals_df, [SURVIVOR_ID_COLUMN]).select(columns)
    )


def with_survivor_id(df: DataFrame, id_map_df: DataFrame) -> DataFrame:
    """Add the surviving retailer ID to each row. Unmapped and null IDs pass through unchanged."""
    return add_lookup_columns(
        df,
        id_map_df,
        ["retailer_id"],
        {SURVIVOR_ID_COLUMN: f"coalesce({SURVIVOR_ID_COLUMN}, retailer_id)"},
    )


def store_retailer_id_map(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Write and return the mapping from retired to surviving retailer IDs for approved duplicates."""
    accounts_df = warehouse["stg_retailers"].select("retailer_id", "retailer_name")
    min_ids_df = accounts_df.groupBy("retailer_name").agg(
        F.min("retailer_id").alias("first_id")
    )
    approved_df = warehouse["stg_ai_taxonomy_suggestions"].filter(
        "source_field = 'retailer_name' AND is_approved = 1"
    )
    for side, name_col in (("a", "raw_value"), ("b", "suggested_canonical_value")):
        ids_df = min_ids_df.withColumnRenamed("first_id", side)
        approved_df = join_table(
            approved_df, ids_df, {name_col: "retailer_name"}, "inner"
        )
    # Link accounts with identical names only if that name appears in an approval.
    names_df = approved_df.selectExpr(
        "explode(array(raw_value, suggested_canonical_value)) AS name"
    )
    matched_accounts_df = join_table(
        accounts_df, names_df.distinct(), {"retailer_name": "name"}, "semi"
    )
    same_name_edges_df = build_exact_match_edges(
        matched_accounts_df, ["retailer_name"], "retailer_id"
    )
    edges_df = union_all([approved_df.select("a", "b"), same_name_edges_df])

    components_df = connected_components(
        accounts_df, "retailer_id", edges_df, SURVIVOR_ID_COLUMN
    )
    retired_df = components_df.select("retailer_id", SURVIVOR_ID_COLUMN).filter(
        f"retailer_id <> {SURVIVOR_ID_COLUMN}"
    )
    return store.replace("retailer_id_map", retired_df)


def product_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster likely duplicate products for manual review. No records are merged.

    Products are linked by a shared SKU, or by names within edit distance 1 in the same franchise.
    """
    products_df = materialize(
        Warehouse.open(spark, source)["dim_product"].select(
            "product_id", "sku", "franchise", name_key("product_name").alias("name")
        )
    )
    matchable_df = products_df.filter("franchise IS NOT NULL AND name <> ''")
    distinct_names_df = matchable_df.groupBy("franchise", "name").agg(
        F.min("product_id").alias("product_id")
    )
    edges_df = union_all(
        [
            build_exact_match_edges(
                products_df.filter(~is_blank("sku")), ["sku"], "product_id"
            ),
            build_exact_match_edges(matchable_df, ["franchise", "name"], "product_id"),
            build_one_edit_edges(
                distinct_names_df, ["franchise"], "name", "product_id"
            ),
        ]
    )
    components_df = connected_components(
        products_df.select("product_id"), "product_id", edges_df, "cluster_id"
    )
    cluster_sizes_df = components_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return join_table(components_df, cluster_sizes_df, ["cluster_id"])


def _accounts_with_sales(warehouse: Warehouse) -> DataFrame:
    sales_by_retailer = warehouse["stg_pos_weekly"].groupBy("retailer_id")
    accounts_df = warehouse["stg_retailers"].select("retailer_id", "retailer_name")
    return join_table(
        accounts_df,
        sales_by_retailer.agg(F.sum("gross_sales").alias("own_sales")),
        ["retailer_id"],
    )
