"""Data quality summary produced after each build."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.metrics import sum_measures
from shelflift.models.sales import QUALITY_FLAGS
from shelflift.operators.reshape import union_all

# Flags counted in the summary, by staging table.
COUNTED_FLAGS = {
    "stg_products": ("dq_invalid_launch_date", "dq_was_duplicate"),
    "stg_retailers": ("dq_potential_duplicate_retailer",),
    "stg_campaigns": ("dq_product_key_is_sku", "dq_orphaned_product_key"),
    "stg_marketing_performance": ("dq_null_spend",),
    "stg_funnel_events": ("dq_null_event_count",),
    "stg_pos_weekly": ("is_return_adjustment", *QUALITY_FLAGS),
    "stg_pos_baseline": (
        "dq_null_avg_units",
        "dq_duplicate_baseline",
        "has_multiple_baseline_methods",
        "dq_product_key_is_sku",
    ),
    "stg_promo_calendar": ("dq_orphaned_retailer_id", "dq_null_discount_pct"),
    "stg_ai_taxonomy_suggestions": ("is_pending_review",),
}


def count_flags(table_name: str, df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count the rows with each flag set, in a single pass over the table."""
    counts = df.agg(*sum_measures(flags)).withColumn("source_table", F.lit(table_name))
    return counts.unpivot("source_table", list(flags), "dq_flag", "count_flagged")


def build_quality_summary(lift: DataFrame, *staged: DataFrame) -> DataFrame:
    """Count flagged rows by table and flag, and lift rows by confidence class. Omits zero counts.

    Args:
        staged: Staging tables, in the same order as ``COUNTED_FLAGS``.
    """
    flag_counts = [
        count_flags(table_name, df, COUNTED_FLAGS[table_name])
        for table_name, df in zip(COUNTED_FLAGS, staged, strict=True)
    ]
    confidence_counts = lift.groupBy(
        F.lit("fct_marketing_lift").alias("source_table"),
        F.concat(F.lit("lift_confidence_"), "lift_confidence").alias("dq_flag"),
    ).agg(F.count("*").alias("count_flagged"))
    summary = union_all([*flag_counts, confidence_counts]).filter("count_flagged > 0")
    return summary.orderBy("source_table", "dq_flag")
