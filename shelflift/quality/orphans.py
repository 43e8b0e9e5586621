"""Referential integrity checks for records with unknown product, retailer or campaign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import only_if
from shelflift.operators.joins import join_table
from shelflift.operators.keys import flag_orphans, resolve_products
from shelflift.operators.reshape import union_all
from shelflift.operators.sieve import split_by_bloom_filter
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize
from shelflift.sources.schemas import SALES_FEED
from shelflift.sources.store import TableStore

# For each staging table: its record ID column and the foreign keys that must resolve.
CHECKED_KEYS = {
    "stg_campaigns": ("campaign_id", ["mapped_product_key"]),
    "stg_pos_weekly": ("pos_id", ["product_key", "retailer_id"]),
    "stg_pos_baseline": ("baseline_id", ["product_key", "retailer_id"]),
    "stg_promo_calendar": ("promo_id", ["retailer_id"]),
    "stg_marketing_performance": ("performance_id", ["campaign_id"]),
    "stg_funnel_events": ("event_id", ["campaign_id"]),
}


def orphan_key_quarantine(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per staged record and orphan key, for source owners to fix.

    The records themselves stay in staging.
    """
    warehouse = Warehouse.open(spark, source).with_sales_subset(_prefilter_orphan_sales)
    quarantine_df = union_all(
        _find_orphan_keys(warehouse, table) for table in CHECKED_KEYS
    )
    return TableStore(spark, output_dir).replace("orphan_key_quarantine", quarantine_df)


def approx_frequent_orphan_keys(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Return the most frequent unresolvable product keys in raw sales, to prioritize fixes.

    Aggregating by key before resolving reduces the feed enough that no sketch is needed:
    ``estimated_rows`` is exact.
    """
    warehouse = Warehouse.open(spark, source)
    keys_df = (
        warehouse[SALES_FEED]
        .groupBy("product_key")
        .agg(F.count("*").alias("estimated_rows"))
    )
    orphans_df = materialize(
        resolve_products(keys_df, "product_key", warehouse["stg_products"])
        .filter("product_key IS NOT NULL AND product_id IS NULL")
        .select("product_key", "estimated_rows")
    )
    total_orphan_rows = orphans_df.agg(F.sum("estimated_rows")).scalar()
    is_frequent = F.try_divide("estimated_rows", "orphan_rows") >= min_share
    return orphans_df.withColumn("orphan_rows", total_orphan_rows).filter(is_frequent)


def _prefilter_orphan_sales(warehouse: Warehouse) -> DataFrame:
    """Return all raw sales with an orphan key, plus a few Bloom filter false positives.

    Only the distinct keys are shuffled.
    """
    sales_df = warehouse[SALES_FEED]
    keys = ("product_key", "retailer_id")
    keys_df = sales_df.select(*keys).distinct()
    conditions = []
    for key in keys:
        keys_df, reasons = _join_master_data(warehouse, keys_df, key)
        conditions += reasons.values()
    orphans_df = keys_df.filter(" OR ".join(conditions)).withColumn(
        "retailer_id", F.upper("retailer_id")
    )
    join_keys = {"product_key": "product_key", "upper(retailer_id)": "retailer_id"}
    return split_by_bloom_filter(sales_df, orphans_df, join_keys)[0]


def _find_orphan_keys(warehouse: Warehouse, table: str) -> DataFrame:
    id_col, foreign_keys = CHECKED_KEYS[table]
    df, violations = warehouse[table], []
    for key in foreign_keys:
        df, reasons = _join_master_data(warehouse, df, key)
        violations += [
            only_if(condition, f"('{reason}' AS reason, {key} AS key_value)")
            for reason, condition in reasons.items()
        ]
    return df.select(
        F.lit(table).alias("source_table"),
        F.col(id_col).alias("record_id"),
        F.inline(F.array(*violations)),
    ).filter("reason IS NOT NULL")


def _join_master_data(
    warehouse: Warehouse, df: DataFrame, key: str
) -> tuple[DataFrame, dict[str, str]]:
    """Join master data on ``key`` and return the result with a condition per quarantine reason."""
    if key == "retailer_id":
        retailers_df = warehouse["dim_retailer"]
        flagged_df = flag_orphans(
            df, "upper(retailer_id)", retailers_df, [key], "is_unknown"
        )
        return flagged_df, {"unknown_retailer": "retailer_id IS NULL OR is_unknown = 1"}
    if key == "campaign_id":
        campaigns_df = warehouse["dim_campaign"].selectExpr(
            key, "product_id IS NULL AS no_product"
        )
        return join_table(df, campaigns_df, [key]), {
            "unknown_campaign": "no_product IS NULL",
            "campaign_without_product": "no_product",
        }
    resolved_df = resolve_products(df, key, warehouse["stg_products"])
    return resolved_df, {"unresolvable_product": "product_id IS NULL"}
