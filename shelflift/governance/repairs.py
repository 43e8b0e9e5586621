"""Release quarantined records once reviewers confirm which product their key refers to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import only_if
from shelflift.functions.metrics import IS_CLEAN, sum_measures
from shelflift.operators.joins import join_table, add_lookup_columns
from shelflift.operators.keys import resolve_products
from shelflift.operators.reshape import format_output, union_all
from shelflift.operators.sieve import split_by_bloom_filter
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.quality.orphans import orphan_key_quarantine
from shelflift.sources.schemas import SALES_FEED
from shelflift.sources.store import TableStore

# Product key column of each input table.
PRODUCT_KEY_COLUMNS = {
    "marketing_campaigns_raw": "mapped_product_key",
    SALES_FEED: "product_key",
    "pos_baseline_history_raw": "product_key",
    "promo_calendar_raw": "product_key",
}
# Staging table and product key column used to compute each released-row count.
RELEASED_COUNT_SOURCES = {
    "released_campaigns": ("stg_campaigns", "mapped_product_key"),
    "released_sales_rows": ("stg_pos_weekly", "product_key"),
    "released_baselines": ("stg_pos_baseline", "product_key"),
}


def orphan_key_release(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Map confirmed orphan keys to their products and report lift before and after the repair.

    An unresolvable key is repaired if its approved suggestions name exactly one known product. The
    job writes ``product_key_repairs``, ``product_key_conflicts``, ``restated_marketing_lift`` and
    the remaining ``orphan_key_quarantine`` rows. The inputs and published lift are not modified.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    repairs = _store_repairs(warehouse, store)
    repaired_warehouse = apply_key_repairs(warehouse, repairs).with_pinned(
        "stg_products", "dim_campaign"
    )
    orphan_key_quarantine(spark, repaired_warehouse, store.root)
    lift_by_phase = {
        "before": _get_lift_for_products(warehouse, repairs),
        "after": store.replace(
            "restated_marketing_lift", repaired_warehouse["fct_marketing_lift"]
        ),
    }

    filtered_warehouse = warehouse.with_sales_subset(
        lambda wh: split_by_bloom_filter(
            wh[SALES_FEED], repairs, {"product_key": "raw_key"}
        )[0]
    )
    metric_dfs = [repairs.selectExpr("product_id", "1 AS repaired_keys")]
    for metric, (table, key_col) in RELEASED_COUNT_SOURCES.items():
        released = join_table(
            filtered_warehouse[table].select(key_col),
            repairs,
            {key_col: "raw_key"},
            "inner",
        )
        metric_dfs.append(released.selectExpr("product_id", f"1 AS {metric}"))
    for phase, lift in lift_by_phase.items():
        clean_lift = only_if(IS_CLEAN, "absolute_sales_lift").alias(
            f"clean_sales_lift_{phase}"
        )
        metric_dfs.append(
            lift.select("product_id", F.lit(1).alias(f"lift_rows_{phase}"), clean_lift)
        )
    count_cols = [
        "repaired_keys",
        *RELEASED_COUNT_SOURCES,
        *[f"lift_rows_{phase}" for phase in lift_by_phase],
    ]
    return format_output(
        union_all(metric_dfs)
        .groupBy("product_id")
        .agg(
            *[F.count(name).alias(name) for name in count_cols],
            *sum_measures(f"clean_sales_lift_{phase}" for phase in lift_by_phase),
        )
        .filter("repaired_keys > 0")
    )


def apply_key_repairs(warehouse: Warehouse, repairs: DataFrame) -> Warehouse:
    """Return a warehouse with each ``raw_key`` replaced by its ``product_id`` before staging."""
    for table, key_col in PRODUCT_KEY_COLUMNS.items():
        join_keys = {key_col: "raw_key"}
        repair_exprs = {key_col: f"coalesce(product_id, {key_col})"}
        if table == SALES_FEED:
            candidates, unmatched = split_by_bloom_filter(
                warehouse[table], repairs, join_keys
            )
            repaired = union_all(
                [
                    add_lookup_columns(candidates, repairs, join_keys, repair_exprs),
                    unmatched,
                ]
            )
        else:
            repaired = add_lookup_columns(
                warehouse[table], repairs, join_keys, repair_exprs
            )
        warehouse = warehouse.with_rows(table, repaired)
    return warehouse


def _get_lift_for_products(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Return lift rows for the given products, or the full lift table if it is already stored."""
    if not warehouse.is_stored("fct_marketing_lift"):
        campaigns = join_table(
            warehouse["dim_campaign"], products, ["product_id"], "semi"
        )
        warehouse = warehouse.with_rows("dim_campaign", campaigns).with_pinned(
            "dim_campaign"
        )
    return warehouse["fct_marketing_lift"]


def _store_repairs(warehouse: Warehouse, store: TableStore) -> DataFrame:
    products = warehouse["dim_product"]
    approved = (
        warehouse["stg_ai_taxonomy_suggestions"]
        .filter(
            "is_approved = 1 AND source_field = 'product_key' AND raw_value IS NOT NULL"
        )
        .selectExpr(
            "suggestion_id",
            "raw_value AS raw_key",
            "suggested_canonical_value AS target",
        )
    )
    orphans = resolve_products(approved, "raw_key", products).filter(
        "is_resolvable = 0"
    )
    candidates = join_table(
        orphans.select(approved.columns), products, {"target": "product_id"}, "semi"
    )
    resolutions = candidates.groupBy("raw_key").agg(
        F.min("target").alias("product_id"),
        F.expr("min(target) < max(target) AS is_disputed"),
    )
    tables = {
        "product_key_repairs": resolutions.filter("NOT is_disputed").drop(
            "is_disputed"
        ),
        "product_key_conflicts": join_table(
            candidates, resolutions.filter("is_disputed"), ["raw_key"], "semi"
        ),
    }
    return store.replace_all(tables)["product_key_repairs"]
