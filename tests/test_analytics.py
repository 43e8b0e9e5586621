"""Test analytics reports on small inputs against hand-calculated results."""

from datetime import date

from shelflift.analytics import baselines, demand, lift, promotions
from tests.compare import values
from tests.inputs import (
    day,
    make_mapping,
    make_promotion,
    make_sale,
    make_minimal_inputs,
    write_inputs,
)


def make_campaign(campaign_id: str, first: int, last: int) -> dict:
    flight_dates = {"start_date": day(first), "end_date": day(last)}
    return {"campaign_id": campaign_id, "mapped_product_key": "P1", **flight_dates}


def test_overlapping_promo_calendar_rows_do_not_double_count_weeks(spark, tmp_path):
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=[make_sale("15", week) for week in range(4)],
        promo_calendar_raw=[
            make_promotion("Flyer", 0, 7),
            make_promotion("Flyer", 7, 14),
        ],
    )
    report_df = promotions.promo_effectiveness(spark, write_inputs(tmp_path, **tables))
    assert values(report_df, "sales_rows", "unit_lift", "pct_unit_lift") == [
        (3, 15, 0.5)
    ]


def test_allocated_lift_sums_to_weekly_lift_without_double_counting(spark, tmp_path):
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=[
            make_sale("14", 0),
            make_sale("16", 1),
            make_sale("30", 1, product_key="SKU-1"),
        ],
        marketing_campaigns_raw=[
            make_campaign("both", 0, 7),
            make_campaign("second", 7, 7),
        ],
    )
    report_df = lift.shared_lift_allocation(spark, write_inputs(tmp_path, **tables))
    assert values(report_df) == [("both", 2, 1, 10, 7), ("second", 1, 1, 6, 3)]


def test_stockouts_end_at_missing_weeks_and_match_campaigns_on_mondays_only(
    spark, tmp_path
):
    units_by_week = {0: "3", 1: "12", 3: "0"}
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=[
            make_sale(units, week, on_hand_status="none")
            for week, units in units_by_week.items()
        ],
        marketing_campaigns_raw=[
            make_campaign("long", 0, 7),
            make_campaign("between mondays", 1, 6),
        ],
        taxonomy_supplement=[make_mapping("on_hand_status", "none", "out_of_stock")],
    )
    report_df = demand.stockout_spells(spark, write_inputs(tmp_path, **tables))
    assert values(
        report_df, "first_week", "weeks", "lost_units", "campaigns_affected"
    ) == [
        (date(2023, 10, 2), 2, 7, 1),
        (date(2023, 10, 23), 1, 10, 0),
    ]


def test_net_lift_subtracts_pre_campaign_lift(spark, tmp_path):
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=[
            make_sale("15", -1),
            make_sale("20", 0),
            make_sale("5", 4),
        ]
    )
    report_df = baselines.campaign_lift_phases(spark, write_inputs(tmp_path, **tables))
    phases = values(report_df, "lift_before", "lift_during", "lift_after", "net_lift")
    assert phases == [(0.5, 1, -0.5, 0.5)]
