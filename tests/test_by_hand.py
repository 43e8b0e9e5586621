"""Test queries on a small dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from shelflift.functions.parsing import to_number
from tests.compare import values
from tests.inputs import (
    delivery,
    make_event,
    make_promotion,
    make_sale,
    make_minimal_inputs,
    table,
)

MONDAY = date(2023, 10, 2)
COUNTS = dict(impressions="4000", clicks="80", conversions="2", revenue_attributed="25")


@pytest.fixture(scope="module")
def ask(queries_on):
    """Return a query runner for a small dataset with a weekly baseline of 10 units and $80."""
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=[
            make_sale("12", 0),
            make_sale("15", 0, pos_id="resent"),
            make_sale("13", 1, product_key="SKU-1"),
            make_sale("30", 2, gross_sales="200"),
            make_sale("-1", 3),
            make_sale("9", 6),
        ],
        promo_calendar_raw=[
            make_promotion("feature", 14, 20, expected_discount_pct="0.2")
        ],
        marketing_performance_raw=[
            delivery(1, "10", **COUNTS),
            delivery(2, "10", attribution_window="1d_click"),
            delivery(3, "500", activity_date="2025-01-03"),
            delivery(4, "7", activity_date="soon"),
            delivery(5, "3", campaign_id="C9"),
            delivery(6, "N/A"),
        ],
        platform_funnel_events_raw=[
            make_event(name, name, count)
            for name, count in (
                ("Seen", "1000"),
                ("tap", "50"),
                ("buy", "5"),
                ("new", "9"),
            )
        ],
        funnel_event_map=[
            dict(
                platform="Alpha",
                raw_event_name=name,
                canonical_stage=stage,
                canonical_event_type=event_type,
                requires_human_review=0,
            )
            for name, stage, event_type in (
                ("seen", "awareness", "impression"),
                ("tap", "consideration", "click"),
                ("buy", "conversion", "purchase"),
            )
        ],
    )
    return queries_on(**tables)


def test_to_number_rounds_up_to_one_trillion_without_overflow(spark):
    numbers_df = table(spark, "text string", [("999999999999.9999995",)])
    assert numbers_df.select(to_number("text")).first()[0] == Decimal(10**12)


def test_spend_calendar_preserves_total_spend(ask):
    daily_spend_df = ask("daily_spend_calendar").filter("spend > 0")
    assert values(
        daily_spend_df, "date_day", "fiscal_year", "spend", "off_flight_spend"
    ) == [
        (None, None, 7, 7),
        (date(2023, 10, 3), 2023, 13, 3),
        (date(2025, 1, 3), 2025, 500, 500),
    ]
    assert values(ask("weekly_campaign_spend"), "weekly_spend") == [
        (3,),
        (7,),
        (10,),
        (500,),
    ]


def test_computes_efficiency_metrics_per_record(ask):
    performance_df = ask("fct_marketing_performance").filter("performance_id = 'A1'")
    metrics = values(performance_df, "product_id", "cpm", "cpc", "ctr", "cvr", "roas")
    assert metrics == [("P1", 2.5, 0.125, 0.02, 0.025, 2.5)]


def test_aggregates_lift_by_confidence(ask):
    assert values(ask("lift_by_confidence")) == [
        ("C1", "clean", 2, 1, 25, 20, 5, 0.25, 40, 0.25),
        ("C1", "confounded", 1, 1, 30, 10, 20, 2, 120, 1.5),
    ]


def test_data_quality_summary_counts_flags(ask):
    assert values(ask("mart_data_quality_summary")) == [
        ("fct_marketing_lift", "lift_confidence_clean", 2),
        ("fct_marketing_lift", "lift_confidence_confounded", 1),
        ("stg_marketing_performance", "dq_null_spend", 1),
        ("stg_pos_baseline", "has_multiple_baseline_methods", 2),
        ("stg_pos_weekly", "dq_duplicate_grain", 1),
        ("stg_pos_weekly", "dq_product_key_is_sku", 1),
        ("stg_pos_weekly", "dq_units_sales_sign_mismatch", 1),
        ("stg_pos_weekly", "is_return_adjustment", 1),
    ]


def test_computes_funnel_counts_and_conversion_rates(ask):
    assert values(ask("weekly_campaign_funnel")) == [("C1", MONDAY, 1000, 50, 5)]
    rates = values(
        ask("funnel_conversion_rates"), "consideration_rate", "conversion_rate"
    )
    assert rates == [(0.05, 0.1)]


def test_compares_attributed_revenue_to_pos_lift(ask):
    columns = [
        "spend",
        "revenue_attributed",
        "clean_sales_lift",
        "confounded_sales_lift",
    ]
    campaign_df = ask("attributed_revenue_vs_pos_lift").filter("campaign_id = 'C1'")
    assert values(campaign_df, *columns) == [(517, 25, 40, 120)]


def test_demand_excludes_returns_and_duplicate_with_higher_units(ask):
    weekly_demand = values(
        ask("pos_weekly_demand"), "units_sold", "is_confirmed_promo_week"
    )
    assert weekly_demand == [(9, 0), (12, 0), (13, 0), (30, 1)]


def test_duplicate_conflicts_reports_only_resubmitted_week(ask):
    assert values(ask("duplicate_conflicts"), "copies", "min_value", "max_value") == [
        (2, 12, 15)
    ]


def test_quarantines_only_unknown_campaign(ask):
    quarantined = values(ask("orphan_key_quarantine"))
    assert quarantined == [
        ("stg_marketing_performance", "A5", "unknown_campaign", "C9")
    ]
