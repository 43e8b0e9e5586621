"""Check sales, baseline and lift queries on synthetic data against hand-calculated values."""

from datetime import date

import pytest

from tests.compare import values
from tests.inputs import (
    make_campaign,
    delivery,
    make_promotion,
    make_sale,
    make_minimal_inputs,
    make_baseline,
)

FIRST_WEEK = date(2023, 10, 2)
SECOND_WEEK = date(2023, 10, 9)


@pytest.fixture(scope="module")
def ask(queries_on):
    """Return a query runner: C1 runs two weeks, R1 has sales history, R2 has week-one promotions."""
    r2_fields = dict(retailer_id="R2")
    return queries_on(
        products_raw=[
            dict(product_id="P1", sku="SKU-1", category="Games", franchise="Orbit")
        ],
        retailers_raw=[
            dict(retailer_id="R1", channel="mass"),
            dict(r2_fields, channel="online"),
        ],
        marketing_campaigns_raw=[
            make_campaign("C1", "P1", 0, 13),
            make_campaign("C2", None, 0, 13),
            make_campaign("C3", "P1", 707, 700),
            make_campaign("C4", "P1", 700, 707),
        ],
        pos_baseline_history_raw=[
            make_baseline("B1", "prior_8_weeks", "10"),
            make_baseline("B2", "prior_12_weeks", "6"),
            make_baseline(
                "B3", "manual_override", "10", seasonality_index="2", **r2_fields
            ),
        ],
        retail_pos_weekly_raw=[
            *[
                make_sale(units, week)
                for units, week in (("6", -52), ("4", -10), ("9", -2), ("11", -1))
            ],
            make_sale("12", 0),
            make_sale("13", 1, promo_flag="Y", product_key="SKU-1"),
            make_sale("30", 0, gross_sales="200", promo_flag="yes", **r2_fields),
            make_sale("25", 1, gross_sales="240", promo_flag="N", **r2_fields),
        ],
        promo_calendar_raw=[
            make_promotion(promo_type, 0, 6, **r2_fields)
            for promo_type in ("coupon", "feature")
        ],
        marketing_performance_raw=[
            delivery(1, "30", 1, revenue_attributed="90"),
            delivery(2, "20", 8),
            delivery(3, "7", 0),
            delivery(4, "5", campaign_id="C2"),
        ],
    )


def test_campaign_weeks_fan_out_per_promotion(ask):
    columns = [
        "campaign_id",
        "retailer_id",
        "week_start_date",
        "actual_units",
        "promo_type",
    ]
    assert values(ask("campaign_pos_weeks"), *columns, "is_confirmed_promo_week") == [
        ("C1", "R1", FIRST_WEEK, 12, None, 0),
        ("C1", "R1", SECOND_WEEK, 13, None, 1),
        ("C1", "R2", FIRST_WEEK, 30, "coupon", 1),
        ("C1", "R2", FIRST_WEEK, 30, "feature", 1),
        ("C1", "R2", SECOND_WEEK, 25, None, 0),
    ]


def test_effectiveness_report_repeats_weekly_spend_on_every_row(ask):
    columns = [
        "week_start_date",
        "weekly_spend",
        "absolute_sales_lift",
        "lift_confidence",
    ]
    assert values(ask("rpt_marketing_effectiveness"), "channel", *columns) == [
        ("mass", FIRST_WEEK, 30, 20, "clean"),
        ("mass", SECOND_WEEK, 20, 20, "confounded"),
        ("online", FIRST_WEEK, 30, 40, "confounded"),
        ("online", FIRST_WEEK, 30, 40, "confounded"),
        ("online", SECOND_WEEK, 20, 80, "clean"),
    ]


def test_franchise_summary_does_not_double_count_spend(ask):
    summary = values(ask("franchise_quarter_effectiveness"))
    assert summary == [("Orbit", 2023, "Q4", 1, 1, 50, 90, 100, 2)]


def test_promotion_fan_out_is_reported_as_grain_violation(ask):
    assert values(ask("grain_violations")) == [
        ("fct_funnel_performance", 0, 0, 0, 0, 0, 0),
        ("fct_marketing_lift", 5, 0, 4, 1, 2, 1),
        ("fct_marketing_performance", 4, 4, 0, 0, 0, 0),
        ("fct_pos_baseline", 3, 0, 3, 0, 1, 0),
        ("fct_pos_weekly", 9, 0, 8, 1, 2, 1),
    ]


def test_cleanest_retailer_tiebreak_prefers_least_confounded(ask):
    assert values(ask("retailer_lift_signal")) == [
        ("C1", "R1", "prior_8_weeks", 1, 1, 0, 0.2, 0.3, 1),
        ("C1", "R2", "manual_override", 1, 2, 0, 0.25, 0.5, 0),
    ]


def test_lift_coverage_gaps_reports_reason_per_campaign(ask):
    assert values(ask("lift_coverage_gaps")) == [
        ("C1", "measurable", 2, 2, 57, 7),
        ("C2", "no_product", 0, 0, 5, 5),
        ("C3", "bad_dates", 0, 0, 0, 0),
        ("C4", "no_sales", 0, 0, 0, 0),
    ]


def test_missing_preferred_baseline_method_falls_back_to_first_available(ask):
    assert values(ask("baseline_method_sensitivity")) == [
        ("C1", "manual_override", 2, 1, 26, 11, pytest.approx(11 / 26)),
        ("C1", "prior_12_weeks", 2, 1, 26, 11, pytest.approx(11 / 26)),
        ("C1", "prior_8_weeks", 2, 1, 30, 7, pytest.approx(7 / 30)),
        ("C1", "same_period_last_year", 2, 0, 26, 11, pytest.approx(11 / 26)),
    ]


def test_recomputed_baselines_do_not_count_missing_weeks_as_zero(ask):
    assert values(ask("baseline_recompute")) == [
        ("C1", "R1", "prior_12_weeks", "P1", 3, 8, 100, 6, 0.75),
        ("C1", "R1", "prior_8_weeks", "P1", 2, 10, 100, 10, 1),
        ("C1", "R1", "same_period_last_year", "P1", 1, 6, 100, None, None),
    ]


def test_backtest_scores_methods_on_weeks_without_campaigns_or_promotions(ask):
    assert values(ask("baseline_backtest")) == [
        ("prior_12_weeks", 1, 4, 0.25, pytest.approx(10 / 24)),
        ("prior_8_weeks", 1, 4, -0.25, 0.3),
    ]


def test_channel_rollup_aggregates_each_level(ask):
    rollup_df = ask("channel_sales_rollup").filter(
        "year_month = '2023-10' OR level = 'total'"
    )
    assert values(rollup_df) == [
        ("category", "2023-10", "mass", "Games", 1, 1, 25, 200, 8, 0),
        ("category", "2023-10", "online", "Games", 1, 1, 55, 440, 8, 0),
        ("channel", "2023-10", "mass", None, 1, 1, 25, 200, 8, 0),
        ("channel", "2023-10", "online", None, 1, 1, 55, 440, 8, 0),
        ("month", "2023-10", None, None, 2, 1, 80, 640, 8, 0),
        ("total", None, None, None, 2, 1, 110, 1040, pytest.approx(1040 / 110), 0),
    ]


def test_week_with_two_promotions_is_reconciled_once(ask):
    assert values(ask("promo_flag_reconciliation")) == [
        ("R1", 6, 0, 1, 0, 0, 5, 0),
        ("R2", 2, 1, 0, 0, 1, 0, 1),
    ]


def test_promotions_overlap_when_sharing_at_least_one_day(queries_on):
    periods = [
        ("a", 0, 14),
        ("a", 0, 14),
        ("b", 5, 16),
        ("c", 16, 20),
        ("reversed", 9, 2),
    ]
    run_query = queries_on(
        **make_minimal_inputs(
            promo_calendar_raw=[make_promotion(*period) for period in periods]
        )
    )
    assert values(run_query("promo_overlaps")) == [
        ("R1", "P1", "a", "b", date(2023, 10, 7), date(2023, 10, 16), 2),
        ("R1", "P1", "b", "c", date(2023, 10, 18), date(2023, 10, 18), 0),
    ]


def test_baseline_quality_flags_use_raw_keys(queries_on):
    baselines = [
        make_baseline("B1", "prior_8_weeks", "10"),
        make_baseline("B2", "prior_8_weeks", "unknown"),
        make_baseline(
            "B3", "prior_12_weeks", "8", retailer_id="r1", seasonality_index="1.5"
        ),
        make_baseline("B4", "prior_8_weeks", "9", product_key="sku-1"),
    ]
    run_query = queries_on(**make_minimal_inputs(pos_baseline_history_raw=baselines))
    flags = [
        "dq_null_avg_units",
        "dq_duplicate_baseline",
        "has_multiple_baseline_methods",
    ]
    assert values(
        run_query("stg_pos_baseline"), "baseline_id", "seasonality_index", *flags
    ) == [
        ("B1", 1, 0, 1, 1),
        ("B2", 1, 1, 1, 1),
        ("B3", 1.5, 0, 0, 1),
        ("B4", 1, 0, 0, 0),
    ]
    columns = ["baseline_id", "retailer_id", "product_id", "is_preferred_method"]
    assert values(
        run_query("fct_pos_baseline").filter("dq_duplicate_baseline = 0"), *columns
    ) == [
        ("B3", "R1", "P1", 0),
        ("B4", "R1", "P1", 1),
    ]


@pytest.fixture(scope="module")
def ask_dirty(queries_on):
    sales_rows = [
        *[make_sale(units) for units in ("12", "12", "15")],
        make_sale("-1", 1),
        make_sale("-2", 2, gross_sales="-20", product_key="sku-1"),
        make_sale("N/A", 3),
        *[
            make_sale("3", week, product_key=key)
            for week, key in enumerate(["p1", "p1", "", None])
        ],
    ]
    return queries_on(**make_minimal_inputs(retail_pos_weekly_raw=sales_rows))


def test_every_raw_sale_has_exactly_one_outcome(ask_dirty):
    assert values(ask_dirty("pos_sales_reconciliation")) == [
        ("R1", "discarded_duplicate", 2, 27, 200),
        ("R1", "return", 1, -2, -20),
        ("R1", "return_sign_mismatch", 1, -1, 100),
        ("R1", "unreadable", 1, None, 100),
        ("R1", "unresolved_product", 4, 12, 400),
        ("R1", "usable", 1, 12, 100),
    ]


def test_key_resolution_is_case_sensitive_for_product_ids_but_not_skus(ask_dirty):
    assert values(ask_dirty("int_product_key_resolution")) == [
        (None, None, "unresolvable", 0),
        ("", None, "unresolvable", 0),
        ("P1", "P1", "product_id_match", 1),
        ("p1", None, "unresolvable", 0),
        ("sku-1", "P1", "sku_match", 1),
    ]


def test_orphan_keys_include_empty_strings_but_not_nulls(ask_dirty):
    assert values(ask_dirty("approx_frequent_orphan_keys")) == [
        ("", 1, 3),
        ("p1", 2, 3),
    ]
