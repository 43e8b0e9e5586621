"""Governed taxonomy mappings and model-generated mapping suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import flag
from shelflift.functions.parsing import is_blank, parse_columns
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import get_audit_columns, union_all
from shelflift.operators.taxonomy import MAPPING_KEY
from shelflift.sources.schemas import EVENT_FEED, PERFORMANCE_FEED, SALES_FEED

# Columns normalized against the taxonomy, by source table.
GOVERNED_COLUMNS = {
    "products_raw": ("product_status",),
    "retailers_raw": ("channel", "region", "country", "retailer_tier"),
    "marketing_campaigns_raw": ("platform", "funnel_stage", "region"),
    PERFORMANCE_FEED: ("platform", "attribution_window", "currency"),
    EVENT_FEED: ("platform",),
    SALES_FEED: ("on_hand_status", "region", "country"),
}


def cast_supplement(supplement: DataFrame) -> DataFrame:
    """Cast the date and confidence score columns of the reviewed supplemental mappings."""
    return supplement.withColumns(
        parse_columns(numbers=["confidence_score"], dates=["effective_start_date"])
    )


def build_taxonomy(lookup: DataFrame, supplement: DataFrame) -> DataFrame:
    """Union the manually maintained lookup with typed supplement rows for values it lacks.

    Duplicate and conflicting mappings within a source are kept for review.
    """
    typed_lookup = lookup.withColumns(
        parse_columns(
            numbers=["confidence_score"],
            dates=["effective_start_date", "effective_end_date"],
        )
    )
    new_mappings = join_table(
        supplement, lookup.select(*MAPPING_KEY), MAPPING_KEY, "anti"
    )
    return union_all(
        [
            typed_lookup.withColumn("lookup_source", F.lit("raw")),
            new_mappings.drop(*get_audit_columns(new_mappings)).withColumn(
                "lookup_source", F.lit("seed")
            ),
        ]
    )


def stage_suggestions(suggestions: DataFrame) -> DataFrame:
    """Add review status flags. Approval requires a reviewer's decision, regardless of model score.

    Rows with an invalid combination of review flag and decision have none of the three flags set.
    """
    decision = F.expr("if(reviewed_flag = 'Y', lower(reviewer_decision), NULL)")
    return suggestions.withColumns(
        {
            **parse_columns(numbers=["model_confidence"]),
            "is_approved": flag(decision == "accepted"),
            "is_rejected": flag(decision == "rejected"),
            "is_pending_review": flag(
                F.expr("reviewed_flag = 'N'") | is_blank("reviewed_flag")
            ),
        }
    )
