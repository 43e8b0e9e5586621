"""Test campaign, spend and funnel queries on synthetic rows against hand-calculated results."""

from datetime import date

import pytest

from tests.compare import values
from tests.inputs import make_campaign, day, delivery, make_event, make_mapping

SUM_COLUMNS = ("spend", "impressions", "clicks", "conversions", "revenue_attributed")


def make_platform_metrics(platform, *metrics):
    return dict(zip(SUM_COLUMNS[1:], map(str, metrics)), platform=platform)


@pytest.fixture(scope="module")
def ask(queries_on):
    awareness = dict(funnel_stage="awareness")
    event_mapping = dict(
        platform="Alpha", raw_event_name="seen", canonical_stage="awareness"
    )
    return queries_on(
        products_raw=[dict(product_id="P1", sku="SKU-1")],
        taxonomy_lookup_raw=[make_mapping("platform", "alpha", "Alpha")],
        marketing_campaigns_raw=[
            make_campaign(
                "C1",
                "P1",
                0,
                21,
                platform="alpha",
                campaign_code="Fall-Toy Ad",
                **awareness,
            ),
            make_campaign("C2", "sku-1", 7, 0, platform="Beta", **awareness),
            make_campaign("C3", None, 0, 0, end_date="open"),
            make_campaign("C4", "P9", 0, 0),
        ],
        marketing_performance_raw=[
            delivery(
                1, "100", 0, **make_platform_metrics("Alpha", 10_000, 200, 10, 300)
            ),
            delivery(
                2, "100", 1, **make_platform_metrics("alpha", 30_000, 200.9, 10, 100)
            ),
            delivery(
                3,
                "100",
                1,
                **make_platform_metrics("Alpha", 1, 1, 4, 50),
                attribution_window="1d_click",
            ),
            delivery(
                4,
                "200",
                2,
                **make_platform_metrics("Beta", 10_000, 100, 5, 800),
                campaign_id="C2",
            ),
            delivery(5, "600", 2, **make_platform_metrics("Beta", 0), campaign_id="C9"),
            delivery(6, "N/A", 3, **make_platform_metrics("Alpha", 999)),
            delivery(
                7, "70", 3, **make_platform_metrics("Alpha", 999), performance_id="A6"
            ),
        ],
        platform_funnel_events_raw=[
            *[make_event("E1", " Seen ", "12.6", platform="alpha")] * 2,
            make_event("E2", "Swipe", "unknown"),
            make_event("E3", "swipe ", "7", campaign_id="C9"),
            make_event("E4", "SWIPE", "3", event_date=day(-2)),
        ],
        funnel_event_map=[
            dict(
                event_mapping,
                canonical_event_type="impression",
                requires_human_review=1,
            )
        ],
    )


def test_standardizes_campaigns_without_dropping_rows(ask):
    columns = ["campaign_id", "campaign_code", "platform", "duration_days"]
    flags = ["dq_product_key_is_sku", "dq_orphaned_product_key"]
    assert values(ask("stg_campaigns"), *columns, *flags) == [
        ("C1", "fall_toy_ad", "Alpha", 21, 0, 0),
        ("C2", None, "Beta", -7, 1, 1),
        ("C3", None, None, None, 0, 0),
        ("C4", None, None, 0, 0, 1),
    ]


def test_null_product_key_has_null_resolution_status(ask):
    resolution_columns = [
        "product_id",
        "product_key_resolution_method",
        "product_key_is_resolvable",
    ]
    assert values(ask("dim_campaign"), "campaign_id", *resolution_columns) == [
        ("C1", "P1", "product_id_match", 1),
        ("C2", "P1", "sku_match", 1),
        ("C3", None, None, None),
        ("C4", None, "unresolvable", 0),
    ]


def test_deduplication_keeps_first_load_over_more_complete_record(ask):
    staged_df = ask("stg_marketing_performance").filter(
        "performance_id IN ('A2', 'A6')"
    )
    columns = ["platform", "spend", "clicks", "dq_duplicate_record", "dq_null_spend"]
    assert values(staged_df, "performance_id", *columns) == [
        ("A2", "Alpha", 100, 200, 0, 0),
        ("A6", "Alpha", None, None, 1, 1),
    ]


def test_scorecard_ranks_ties_equally_and_keeps_inactive_campaigns(ask):
    metric_columns = [
        "cpm",
        "cpc",
        "ctr",
        "cvr",
        "roas",
        "spend_rank",
        "roas_rank_in_stage",
    ]
    assert values(
        ask("campaign_efficiency_scorecard"),
        "campaign_id",
        *SUM_COLUMNS,
        *metric_columns,
    ) == [
        ("C1", 200, 40_000, 400, 20, 400, 5, 0.5, 0.01, 0.05, 2, 1, 2),
        ("C2", 200, 10_000, 100, 5, 800, 20, 2, 0.01, 0.05, 4, 1, 1),
        ("C3", *[None] * 12),
        ("C4", *[None] * 12),
    ]


def test_distinguishes_subtotals_from_null_funnel_stage(ask):
    columns = ["level", "platform", "funnel_stage", "campaigns", "spend", "cpm", "roas"]
    assert values(ask("platform_stage_efficiency"), *columns) == [
        ("platform", "Alpha", None, 1, 200, 5, 2),
        ("platform", "Beta", None, 2, 800, 80, 1),
        ("platform_stage", "Alpha", "awareness", 1, 200, 5, 2),
        ("platform_stage", "Beta", None, 1, 600, None, None),
        ("platform_stage", "Beta", "awareness", 1, 200, 20, 4),
        ("stage", None, None, 1, 600, None, None),
        ("stage", None, "awareness", 2, 400, 8, 3),
        ("total", None, None, 3, 1000, 20, 1.2),
    ]


def test_compares_each_attribution_window_to_standard_window(ask):
    assert values(ask("attribution_window_comparison")) == [
        ("C1", "1d_click", 1, 100, 4, 50, 0.5, 2, 0.25),
        ("C1", "7d_click", 2, 200, 20, 400, 2, 2, 1),
        ("C2", "7d_click", 1, 200, 5, 800, 4, 4, 1),
        ("C9", "7d_click", 1, 600, None, None, None, None, None),
    ]


def test_week_alignment_shifts_only_monday_spend(ask):
    assert values(ask("week_alignment_gap")) == [
        ("C1", date(2023, 9, 25), 100, 0, -100),
        ("C1", date(2023, 10, 2), 100, 200, 100),
        ("C2", date(2023, 10, 2), 200, 200, 0),
        ("C9", date(2023, 10, 2), 600, 600, 0),
    ]


def test_staged_events_preserve_duplicates_and_original_names(ask):
    staged_df = ask("stg_funnel_events").filter("event_id < 'E3'")
    columns = [
        "raw_event_name",
        "raw_event_name_original",
        "event_count",
        "dq_null_event_count",
    ]
    assert values(staged_df, "platform", *columns) == [
        ("Alpha", "seen", " Seen ", 12, 0),
        ("Alpha", "seen", " Seen ", 12, 0),
        ("Alpha", "swipe", "Swipe", None, 1),
    ]


def test_enriches_events_with_funnel_stage_and_campaign_product(ask):
    columns = [
        "product_id",
        "canonical_stage",
        "dq_unmapped_event",
        "requires_human_review",
    ]
    assert values(ask("fct_funnel_performance"), "event_id", *columns) == [
        ("E1", "P1", "awareness", 0, 1),
        ("E1", "P1", "awareness", 0, 1),
        ("E2", "P1", None, 1, 0),
        ("E3", None, None, 1, 0),
        ("E4", "P1", None, 1, 0),
    ]


def test_reports_unmapped_events_per_quarter_with_overall_first_seen_date(ask):
    assert values(ask("unmapped_event_review")) == [
        ("2023-Q3", "Alpha", "swipe", 1, 3, 1, 1, date(2023, 9, 30)),
        ("2023-Q4", "Alpha", "swipe", 2, 7, 2, 0.5, date(2023, 9, 30)),
    ]
