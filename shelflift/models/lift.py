"""Retail sales lift over baseline during campaigns.

Lift is observational. There is no control group, so it shows correlation with a campaign, not
causation.
"""

from pyspark.sql import DataFrame

from shelflift.functions.logic import flag
from shelflift.functions.metrics import absolute_lift, lift_confidence, relative_lift
from shelflift.models.campaigns import FLIGHT_PERIOD
from shelflift.models.sales import (
    LISTING_KEY,
    filter_sales_by_periods,
    prefilter_sales_by_periods,
    expand_product_keys,
)
from shelflift.operators.intervals import Period, interval_join, prefilter_by_periods
from shelflift.operators.joins import join_table

LIFT_GRAIN = ("campaign_id", "product_id", "retailer_id", "week_start_date")
CAMPAIGN_WEEK_KEY = ("campaign_id", "week_start_date")

_FLIGHT_PERIOD = Period("campaign_start_date", "campaign_end_date")
_CAMPAIGN_COLUMNS = ("platform", "funnel_stage", "campaign_type")
_EXPOSURE_COLUMNS = (
    *LIFT_GRAIN,
    *_FLIGHT_PERIOD,
    *_CAMPAIGN_COLUMNS,
    "actual_units",
    "actual_sales",
)
_BASELINE_COLUMNS = ("expected_units", "expected_sales", "baseline_method")
_LIFT_COLUMNS = (
    "absolute_unit_lift",
    "pct_unit_lift",
    "absolute_sales_lift",
    "pct_sales_lift",
)
_PROMO_STOCK_COLUMNS = (
    "is_confirmed_promo_week",
    "is_oos",
    "is_low_stock",
    "promo_type",
    "expected_discount_pct",
)
_ORPHAN_FLAGS = ("dq_orphaned_retailer_id", "dq_orphaned_product_key")


def advertised_feed(
    feed: DataFrame, campaigns: DataFrame, products: DataFrame
) -> DataFrame:
    """Filter raw sales to rows that may be exposed to a campaign, matching on product ID or SKU."""
    flights = expand_product_keys(campaigns, products, FLIGHT_PERIOD)
    return filter_sales_by_periods(
        feed, flights, {"upper(product_key)": "folded_key"}, FLIGHT_PERIOD
    )


def filter_advertised_deduplicated_sales(
    chosen: DataFrame, campaigns: DataFrame, products: DataFrame
) -> DataFrame:
    """Filter deduplicated raw sales to rows that may be exposed to a campaign."""
    return prefilter_sales_by_periods(chosen, campaigns, products, FLIGHT_PERIOD)


def filter_advertised_staged_sales(
    staged: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Filter staged sales to rows that may be exposed to a campaign."""
    flights = campaigns.select("product_id", *FLIGHT_PERIOD)
    return prefilter_by_periods(
        staged, flights, {"_product_id": "product_id"}, "week_start_date", FLIGHT_PERIOD
    )


def join_sales_to_campaigns(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join each sales row, excluding returns, to every campaign in flight for its product.

    A week is exposed if its start date falls within the flight. Region is not part of the join.
    """
    flights = campaigns.selectExpr(
        "campaign_id",
        "product_id",
        f"start_date AS {_FLIGHT_PERIOD.start}",
        f"end_date AS {_FLIGHT_PERIOD.end}",
        *_CAMPAIGN_COLUMNS,
    )
    actuals = sales.filter("is_return_adjustment = 0").withColumnsRenamed(
        {"units_sold": "actual_units", "gross_sales": "actual_sales"}
    )
    join_keys = ["product_id"]
    exposed = interval_join(
        actuals, flights, join_keys, "week_start_date", _FLIGHT_PERIOD, sparse=True
    )
    return exposed.selectExpr(
        *_EXPOSURE_COLUMNS, *_PROMO_STOCK_COLUMNS, "on_hand_status", *_ORPHAN_FLAGS
    )


def compute_lift(exposed: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join each exposed week to its listing's baseline and compute lift and a confidence class."""
    # Use a sort-merge join: per-listing baselines are too large to broadcast, even if small on disk.
    return join_table(exposed, baselines.hint("merge"), LISTING_KEY).withColumns(
        {
            "absolute_unit_lift": absolute_lift("actual_units", "expected_units"),
            "pct_unit_lift": relative_lift("actual_units", "expected_units"),
            "absolute_sales_lift": absolute_lift("actual_sales", "expected_sales"),
            "pct_sales_lift": relative_lift("actual_sales", "expected_sales"),
            "lift_confidence": lift_confidence(),
            "dq_baseline_missing": flag("dq_null_avg_units IS NULL"),
        }
    )


def build_lift_fact(exposed: DataFrame, baselines: DataFrame) -> DataFrame:
    """Build the published lift fact table.

    Overlapping campaigns for a product are each attributed the full lift, so do not sum across
    campaigns.
    """
    return compute_lift(exposed, baselines).selectExpr(
        *_EXPOSURE_COLUMNS,
        *_BASELINE_COLUMNS,
        *_LIFT_COLUMNS,
        "seasonality_index",
        *_PROMO_STOCK_COLUMNS,
        "lift_confidence",
        "dq_baseline_missing",
        "dq_null_avg_units",
        "has_multiple_baseline_methods",
        *_ORPHAN_FLAGS,
    )


def build_effectiveness_report(
    lift: DataFrame,
    campaigns: DataFrame,
    products: DataFrame,
    retailers: DataFrame,
    spend: DataFrame,
    funnel: DataFrame,
) -> DataFrame:
    """Enrich lift rows with dimension attributes and weekly ad and funnel metrics.

    Weekly campaign metrics are repeated in full on each retailer's row, so do not sum them here.
    """
    product_columns = ["product_name", "category", "franchise", "product_status"]
    retailer_columns = [
        "retailer_name",
        "channel",
        "retailer_tier",
        "dq_potential_duplicate_retailer",
    ]
    # Each campaign has one product, so joining these first avoids an extra shuffle of the lift rows.
    campaign_products = join_table(campaigns, products, ["product_id"])
    joins = [
        (
            campaign_products.select("campaign_id", "campaign_name", *product_columns),
            ["campaign_id"],
        ),
        (retailers.select("retailer_id", *retailer_columns), ["retailer_id"]),
        (spend, CAMPAIGN_WEEK_KEY),
        (funnel, CAMPAIGN_WEEK_KEY),
    ]
    report = lift
    for table, join_keys in joins:
        report = join_table(report, table, join_keys)
    return report.selectExpr(
        *_EXPOSURE_COLUMNS,
        *report.columns[len(lift.columns) :],
        *_BASELINE_COLUMNS,
        *_LIFT_COLUMNS,
        *_PROMO_STOCK_COLUMNS,
        "lift_confidence",
        "dq_baseline_missing",
        *_ORPHAN_FLAGS,
    )
