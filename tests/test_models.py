"""Tests for business rules, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from shelflift.operators.reshape import format_output
from shelflift.plans.warehouse import Warehouse
from tests.compare import values
from tests.inputs import (
    delivery,
    make_mapping,
    make_promotion,
    make_sale,
    make_minimal_inputs,
    write_inputs,
)


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a helper that collects columns of a relation built from minimal inputs plus overrides."""

    def collect_rows(
        name: str, columns: str, settings: dict | None = None, **overrides
    ) -> list[tuple]:
        input_dir = write_inputs(tmp_path, **make_minimal_inputs(**overrides))
        warehouse = Warehouse.open(spark, input_dir, **settings or {})
        return values(format_output(warehouse[name]), *columns.split())

    return collect_rows


def test_sales_deduplication_keeps_lowest_units_with_nulls_first(rows_of):
    sales = [
        make_sale("10"),
        make_sale("9", retailer_id="r1"),
        make_sale("5", 1),
        make_sale("N/A", 1),
        make_sale("7", 2),
    ]
    staged_rows = rows_of(
        "stg_pos_weekly",
        "pos_id units_sold dq_duplicate_grain",
        retail_pos_weekly_raw=sales,
    )
    assert staged_rows == [("S0", 9, 1), ("S1", None, 1), ("S2", 7, 0)]


def test_lift_and_confidence_for_each_weekly_scenario(rows_of):
    sales = [
        make_sale("12", 0, on_hand_status="few"),
        make_sale("20", 1, promo_flag="y"),
        make_sale("1", 2, on_hand_status="none"),
        make_sale("13", 3, product_key="sku-1"),
        make_sale("14", 3, retailer_id="R2"),
        make_sale("-4", 3),
        make_sale("99", 4),
    ]
    lift_rows = rows_of(
        "fct_marketing_lift",
        "actual_units absolute_unit_lift pct_unit_lift pct_sales_lift lift_confidence",
        retail_pos_weekly_raw=sales,
        retailers_raw=[{"retailer_id": "R1"}, {"retailer_id": "R2"}],
        taxonomy_supplement=[
            make_mapping("on_hand_status", "none", "out_of_stock"),
            make_mapping("on_hand_status", "few", "low_stock"),
        ],
    )
    assert lift_rows == [
        (1, -9, -0.9, 0.25, "confounded"),
        (12, 2, 0.2, 0.25, "clean"),
        (13, 3, 0.3, 0.25, "unresolvable"),
        (14, None, None, None, "incomplete"),
        (20, 10, 1, 0.25, "confounded"),
    ]


@pytest.mark.parametrize(
    "method, expected",
    [("prior_8_weeks", 10), ("prior_12_weeks", 8), ("manual_override", 8)],
)
def test_preferred_baseline_method_is_configurable(rows_of, method, expected):
    selected_baselines = rows_of(
        "baseline_selection", "expected_units", {"baseline_method": method}
    )
    assert selected_baselines == [(expected,)]


def test_baseline_ties_are_broken_by_raw_retailer_id(rows_of):
    common_fields = {
        "baseline_id": "B",
        "product_key": "P1",
        "seasonality_index": "0.5",
    }
    history = [
        dict(common_fields, retailer_id="r1", avg_weekly_units="1"),
        dict(common_fields, retailer_id="R1", avg_weekly_units="2.01"),
    ]
    selected_baselines = rows_of(
        "baseline_selection", "expected_units", pos_baseline_history_raw=history
    )
    assert selected_baselines == [(1.01,)]


@pytest.mark.parametrize(
    "only_one, types", [(False, ["early", "late"]), (True, ["early"])]
)
def test_overlapping_promotions_fan_out_sales_unless_one_promo_per_week(
    rows_of, only_one, types
):
    promotions = [
        make_promotion("early", 0, 7),
        make_promotion("late", 7, 9),
        make_promotion("over", 0, 6),
    ]
    promotions.append(make_promotion("by sku", 0, 9, product_key="SKU-1"))
    fact_rows = rows_of(
        "fct_pos_weekly",
        "promo_type is_confirmed_promo_week",
        {"one_promo_per_week": only_one},
        retail_pos_weekly_raw=[make_sale("5", 1)],
        promo_calendar_raw=promotions,
    )
    assert fact_rows == [(promo_type, 1) for promo_type in types]


@pytest.mark.parametrize(
    "settings, weeks",
    [
        ({}, [(date(2023, 10, 2), 3)]),
        ({"monday_ad_weeks": True}, [(date(2023, 10, 2), 1), (date(2023, 10, 9), 2)]),
        ({"drop_repeated_performance": True}, [(date(2023, 10, 2), 2)]),
        ({"attribution_window": "1d_click"}, [(date(2023, 10, 2), 8)]),
    ],
)
def test_weekly_spend_respects_settings(rows_of, settings, weeks):
    performance_rows = [
        delivery(1, "1", offset=1),
        delivery(2, "2", offset=7),
        delivery(3, "4", performance_id="A1"),
        delivery(4, "8", attribution_window="1d_click"),
    ]
    columns = "week_start_date weekly_spend"
    spend_rows = rows_of(
        "weekly_campaign_spend",
        columns,
        settings,
        marketing_performance_raw=performance_rows,
    )
    assert spend_rows == weeks


@pytest.mark.parametrize(
    "apply, outcome", [(True, ("conversion", 0, 1)), (False, (None, 1, 0))]
)
def test_unreviewed_event_mappings_can_be_disabled(rows_of, apply, outcome):
    event = {"platform": "Alpha", "raw_event_name": "paid"}
    mapped_rows = rows_of(
        "int_funnel_event_mapping",
        "canonical_stage dq_unmapped_event requires_human_review",
        {"apply_unreviewed_events": apply},
        platform_funnel_events_raw=[dict(event, raw_event_name=" PAID ")],
        funnel_event_map=[
            dict(event, canonical_stage="conversion", requires_human_review=1)
        ],
    )
    assert mapped_rows == [outcome]


@pytest.mark.parametrize("suspects, flagged", [((), 0), (("r1",), 1)])
def test_suspect_retailers_are_configurable(rows_of, suspects, flagged):
    settings = {"suspect_retailers": suspects}
    assert rows_of("dim_retailer", "dq_potential_duplicate_retailer", settings) == [
        (flagged,)
    ]
