"""The declared schemas of the twelve input tables.

Business columns are strings because sources send invalid numbers and dates such as ``N/A``; staging
casts them. Column order matters: it is the final tie-breaker during deduplication.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES_FEED = "retail_pos_weekly_raw"
PERFORMANCE_FEED = "marketing_performance_raw"
EVENT_FEED = "platform_funnel_events_raw"

# The business date column of each feed.
FEED_DATES = {
    SALES_FEED: "week_start_date",
    PERFORMANCE_FEED: "activity_date",
    EVENT_FEED: "event_date",
}

_TYPED_COLUMNS = {
    "load_seq": LongType(),
    "loaded_at": TimestampNTZType(),
    "requires_human_review": IntegerType(),
}

_COLUMNS = {
    SALES_FEED: """
        pos_id retailer_id retailer_name product_key week_start_date units_sold gross_sales
        inventory_units regular_price promo_price promo_flag on_hand_status region country
        loaded_at
    """,
    PERFORMANCE_FEED: """
        load_seq performance_id campaign_id platform activity_date spend impressions reach clicks
        link_clicks video_views engagements conversions revenue_attributed attribution_window
        currency loaded_at
    """,
    EVENT_FEED: """
        event_id campaign_id platform event_date raw_event_name raw_event_count
        platform_definition_note loaded_at
    """,
    "pos_baseline_history_raw": """
        baseline_id retailer_id product_key baseline_period_start baseline_period_end
        avg_weekly_units avg_weekly_sales baseline_method seasonality_index
    """,
    "promo_calendar_raw": """
        promo_id retailer_id product_key promo_start_date promo_end_date promo_type
        expected_discount_pct funding_source
    """,
    "marketing_campaigns_raw": """
        campaign_id campaign_name campaign_code platform start_date end_date mapped_product_key
        funnel_stage campaign_type region
    """,
    "products_raw": """
        product_id sku product_name category franchise product_status launch_date age_grade
    """,
    "ai_taxonomy_suggestions_raw": """
        suggestion_id source_field raw_value suggested_taxonomy_type suggested_canonical_value
        model_confidence suggested_reason reviewed_flag reviewer_decision
    """,
    "retailers_raw": """
        retailer_id retailer_name channel region country retailer_tier
    """,
    "taxonomy_lookup_raw": """
        taxonomy_type raw_value canonical_value effective_start_date effective_end_date
        source_system confidence_score
    """,
    "taxonomy_supplement": """
        taxonomy_type raw_value canonical_value effective_start_date source_system
        confidence_score
    """,
    "funnel_event_map": """
        platform raw_event_name canonical_stage canonical_event_type requires_human_review
    """,
}

INPUT_SCHEMAS = {
    table: StructType(
        [
            StructField(name, _TYPED_COLUMNS.get(name, StringType()))
            for name in column_names.split()
        ]
    )
    for table, column_names in _COLUMNS.items()
}
