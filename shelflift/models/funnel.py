"""Daily funnel event counts, mapped from platform-specific event names to canonical stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.calendar import ad_week
from shelflift.functions.logic import flag, sum_if
from shelflift.functions.parsing import to_date, to_whole_number
from shelflift.functions.text import clean_name
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.operators.joins import join_table
from shelflift.operators.taxonomy import normalize
from shelflift.sources.schemas import EVENT_FEED

EVENT_KEY = ("platform", "raw_event_name")

# Filter condition for each weekly total. Video views are awareness events but not impressions.
WEEKLY_TOTAL_CONDITIONS = {
    "weekly_awareness_impressions": (
        "canonical_stage = 'awareness' AND canonical_event_type = 'impression'"
    ),
    "weekly_consideration_events": "canonical_stage = 'consideration'",
    "weekly_conversion_events": "canonical_stage = 'conversion'",
}


def stage_events(feed: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Cast event counts and normalize names, preserving the originals. Does not deduplicate."""
    typed = feed.withColumn("event_count", to_whole_number("raw_event_count"))
    return normalize(typed, taxonomy, GOVERNED_COLUMNS[EVENT_FEED]).select(
        "event_id",
        "campaign_id",
        "platform",
        "platform_raw",
        to_date("event_date").alias("event_date"),
        clean_name("raw_event_name").alias("raw_event_name"),
        F.col("raw_event_name").alias("raw_event_name_original"),
        "event_count",
        flag("event_count IS NULL").alias("dq_null_event_count"),
        "platform_definition_note",
        F.col("loaded_at").alias("_loaded_at"),
    )


def map_events(
    staged: DataFrame, event_map: DataFrame, *, apply_unreviewed_events: bool
) -> DataFrame:
    """Map each event to its funnel stage and type. Unmapped events are kept and flagged."""
    if not apply_unreviewed_events:
        event_map = event_map.filter("requires_human_review = 0")
    return join_table(staged, event_map, EVENT_KEY).select(
        "event_id",
        "campaign_id",
        "platform",
        "platform_raw",
        "event_date",
        "canonical_stage",
        "canonical_event_type",
        "raw_event_name",
        "raw_event_name_original",
        "event_count",
        "platform_definition_note",
        flag("canonical_stage IS NULL").alias("dq_unmapped_event"),
        "dq_null_event_count",
        F.coalesce("requires_human_review", F.lit(0)).alias("requires_human_review"),
        "_loaded_at",
    )


def build_funnel_fact(mapped: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build the funnel fact table by adding the campaign's product ID to each event."""
    id_columns = ["event_id", "campaign_id", "product_id"]
    with_product = join_table(
        mapped, campaigns.select("campaign_id", "product_id"), ["campaign_id"]
    )
    return with_product.selectExpr(
        *id_columns, *[name for name in mapped.columns if name not in id_columns]
    )


def build_event_aggregates(conditions: dict[str, str]) -> list[Column]:
    """Return a sum of ``event_count`` for each named condition, or 0 where no events match."""
    return [
        sum_if(condition, "event_count").alias(name)
        for name, condition in conditions.items()
    ]


def aggregate_weekly_funnel(
    mapped: DataFrame,
    totals: dict[str, str] = WEEKLY_TOTAL_CONDITIONS,
    *,
    monday_ad_weeks: bool
) -> DataFrame:
    """Sum non-null event counts by campaign and week, with one column per funnel stage."""
    week = ad_week("event_date", monday_ad_weeks).alias("week_start_date")
    valid_events = mapped.filter("event_count IS NOT NULL")
    return valid_events.groupBy("campaign_id", week).agg(
        *build_event_aggregates(totals)
    )
