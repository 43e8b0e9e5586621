"""Daily ad performance. Each day's spend is repeated for every attribution window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.calendar import ad_week
from shelflift.functions.logic import flag
from shelflift.functions.metrics import (
    AD_MEASURES,
    EFFICIENCY,
    record_efficiency_metrics,
    rounded_ratio,
    sum_measures,
)
from shelflift.functions.parsing import parse_columns
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.operators.dedupe import keep_first
from shelflift.operators.joins import join_table
from shelflift.operators.packing import apply_with_packed_strings
from shelflift.operators.taxonomy import normalize, build_raw_audit_column
from shelflift.sources.schemas import PERFORMANCE_FEED

COUNT_COLUMNS = (
    "impressions",
    "reach",
    "clicks",
    "link_clicks",
    "video_views",
    "engagements",
    "conversions",
)
MEASURES = ("spend", *COUNT_COLUMNS, "revenue_attributed")


def deduplicate_performance(feed: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the first loaded row per ``performance_id``, even if a later one is more complete."""
    keys = ["performance_id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_first(df, keys, ["load_seq"], copies=F.count("*"), **aggregates)

    # Skip packing for aggregates (they may read any column) and streams (the state schema is fixed).
    return (
        deduplicate(feed)
        if aggregates or feed.isStreaming
        else apply_with_packed_strings(feed, keys, deduplicate)
    )


def stage_performance(
    chosen: DataFrame, taxonomy: DataFrame, *, drop_repeated_performance: bool
) -> DataFrame:
    """Cast and normalize deduplicated performance rows. No currency conversion is applied."""
    if drop_repeated_performance:
        chosen = chosen.filter("copies = 1")
    typed = chosen.withColumns(
        parse_columns(
            numbers=["spend", "revenue_attributed"],
            whole_numbers=COUNT_COLUMNS,
            dates=["activity_date"],
        )
    )
    governed_columns = GOVERNED_COLUMNS[PERFORMANCE_FEED]
    return normalize(typed, taxonomy, governed_columns).select(
        "performance_id",
        "campaign_id",
        "platform",
        "platform_raw",
        "activity_date",
        *MEASURES,
        "attribution_window",
        "attribution_window_raw",
        "currency",
        flag("copies > 1").alias("dq_duplicate_record"),
        flag("spend IS NULL").alias("dq_null_spend"),
        F.col("loaded_at").alias("_loaded_at"),
        build_raw_audit_column(governed_columns),
    )


def build_performance_fact(
    staged: DataFrame, campaigns: DataFrame, *, attribution_window: str
) -> DataFrame:
    """Add campaign attributes and efficiency metrics. Rows with no matching campaign are kept."""
    campaign_attributes = campaigns.select(
        "campaign_id", "product_id", "funnel_stage", "campaign_type"
    )
    is_standard = flag(F.col("attribution_window") == attribution_window)
    return (
        join_table(staged, campaign_attributes, ["campaign_id"])
        .withColumns(record_efficiency_metrics())
        .select(
            "performance_id",
            "campaign_id",
            "product_id",
            "platform",
            "platform_raw",
            "activity_date",
            "attribution_window",
            "attribution_window_raw",
            "funnel_stage",
            "campaign_type",
            *MEASURES,
            "currency",
            *EFFICIENCY,
            is_standard.alias("is_standard_attribution_window"),
            "dq_null_spend",
        )
    )


def filter_standard_performance(
    staged: DataFrame, *, attribution_window: str
) -> DataFrame:
    """Filter to rows that are safe to sum: non-null spend in the standard attribution window."""
    is_standard = F.col("attribution_window") == attribution_window
    return staged.filter(is_standard & F.isnotnull("spend"))


def weekly_spend(standard: DataFrame, *, monday_ad_weeks: bool) -> DataFrame:
    """Aggregate standard-window rows by campaign and week. Null dates group under a null week."""
    week = ad_week("activity_date", monday_ad_weeks).alias("week_start_date")
    rates = {
        name: rounded_ratio(
            EFFICIENCY[name].numerator, EFFICIENCY[name].divisor, 2
        ).cast("double")
        for name in ("cpm", "roas")
    }
    return (
        standard.groupBy("campaign_id", week)
        .agg(*sum_measures(AD_MEASURES))
        .withColumns(rates)
        .withColumnsRenamed({name: f"weekly_{name}" for name in (*AD_MEASURES, *rates)})
    )
