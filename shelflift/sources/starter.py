"""A default event map for teams that do not maintain their own yet."""

from pyspark.sql import DataFrame, SparkSession

from shelflift.operators.reshape import create_constant_table
from shelflift.sources.schemas import INPUT_SCHEMAS

# Event mappings for the major ad platforms: platform, event name, funnel stage, event type,
# and a review flag (1 if the mapping still needs approval).
STARTER_EVENTS = (
    ("Meta", "impression", "awareness", "impression", 0),
    ("Meta", "impressions", "awareness", "impression", 0),
    ("Meta", "link_click", "consideration", "click", 0),
    ("Meta", "landing_page_view", "consideration", "page_view", 0),
    ("Meta", "purchase", "conversion", "purchase", 0),
    ("Instagram", "impression", "awareness", "impression", 0),
    ("Instagram", "impressions", "awareness", "impression", 0),
    ("Instagram", "link_click", "consideration", "click", 0),
    ("Instagram", "landing_page_view", "consideration", "page_view", 0),
    ("Instagram", "purchase", "conversion", "purchase", 0),
    ("Google", "impressions", "awareness", "impression", 0),
    ("Google", "impression", "awareness", "impression", 0),
    ("Google", "click", "consideration", "click", 0),
    ("Google", "conversion", "conversion", "purchase", 0),
    ("YouTube", "views", "awareness", "video_view", 0),
    ("YouTube", "impressions", "awareness", "impression", 0),
    ("YouTube", "impression", "awareness", "impression", 0),
    ("YouTube", "engaged_view", "consideration", "engaged_view", 0),
    ("YouTube", "conversion", "conversion", "purchase", 0),
    ("TikTok", "impression", "awareness", "impression", 0),
    ("TikTok", "impressions", "awareness", "impression", 0),
    ("TikTok", "video_view", "awareness", "video_view", 0),
    ("TikTok", "click", "consideration", "click", 0),
    ("TikTok", "complete_payment", "conversion", "purchase", 1),
)


def build_starter_event_map(spark: SparkSession) -> DataFrame:
    """Return the starter mappings as a DataFrame with the ``funnel_event_map`` schema."""
    return create_constant_table(
        spark, STARTER_EVENTS, INPUT_SCHEMAS["funnel_event_map"].toDDL()
    )
