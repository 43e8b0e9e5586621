"""Tests for jobs that apply reviewer decisions or compare versions, using hand-computed results."""

from datetime import date

import pytest

from shelflift.analytics.lift import consolidated_retailer_lift
from shelflift.governance.events import EVENT_MAP_TABLE, event_mapping_promotion
from shelflift.governance.repairs import orphan_key_release
from tests.compare import values
from tests.inputs import delivery, make_sale, make_minimal_inputs, write_inputs

WEEKS = date(2023, 10, 2), date(2023, 10, 9)


@pytest.fixture
def business(tmp_path):
    return lambda **overrides: write_inputs(
        tmp_path, **make_minimal_inputs(**overrides)
    )


def make_approvals(field: str, *mappings: tuple[str, str]) -> list[dict]:
    decision = dict(
        source_field=field,
        suggested_taxonomy_type=field,
        reviewed_flag="Y",
        reviewer_decision="accepted",
    )
    return [
        dict(
            decision,
            suggestion_id=f"G{n}",
            raw_value=value,
            suggested_canonical_value=target,
        )
        for n, (value, target) in enumerate(mappings)
    ]


def test_lift_is_consolidated_across_confirmed_duplicate_retailers(
    spark, business, store
):
    baseline = dict(product_key="P1", avg_weekly_units="10", avg_weekly_sales="80")
    input_dir = business(
        retailers_raw=[
            dict(retailer_id=f"R{n}", retailer_name=f"Shop {n}") for n in (1, 2)
        ],
        retail_pos_weekly_raw=[
            make_sale("12"),
            make_sale("13", retailer_id="R2"),
            make_sale("1", retailer_id="R9"),
        ],
        pos_baseline_history_raw=[
            dict(baseline, retailer_id=f"R{n}", baseline_method=f"method {n}")
            for n in (1, 2)
        ],
        ai_taxonomy_suggestions_raw=make_approvals(
            "retailer_name", ("Shop 1", "Shop 2")
        ),
    )
    assert values(consolidated_retailer_lift(spark, input_dir, store.root)) == [
        ("C1", "R1", "clean", "Shop 1", 2, "mixed", 2, 25, 20, 5, 0.25, 40, 0.25),
        ("C1", "R9", "unresolvable", None, 1, None, 1, *[None] * 6),
    ]
    assert values(store.read("retailer_id_map")) == [("R2", "R1")]


def test_promotes_approved_event_mappings_and_flags_invalid_ones_for_review(
    spark, business, store
):
    def make_event_mapping(name, needs_review):
        canonical_fields = dict(
            canonical_stage="consideration", canonical_event_type="click"
        )
        return dict(
            canonical_fields,
            platform="Alpha",
            raw_event_name=name,
            requires_human_review=needs_review,
        )

    raw_events = [
        ("Alpha", "Buy"),
        ("Alpha", "buy"),
        ("Other", "buy"),
        ("Alpha", "odd"),
    ]
    approved_mappings = [
        (" BUY", "purchase"),
        ("tap", "click"),
        ("hit", "purchase"),
        ("x", "conversion"),
    ]
    input_dir = business(
        funnel_event_map=[make_event_mapping("tap", 1), make_event_mapping("hit", 1)],
        platform_funnel_events_raw=[
            dict(platform=platform, raw_event_name=name, raw_event_count="3")
            for platform, name in raw_events
        ],
        ai_taxonomy_suggestions_raw=make_approvals(
            "funnel_event", *approved_mappings, ("odd", "click"), ("odd", "purchase")
        ),
    )
    assert values(event_mapping_promotion(spark, input_dir, store.root)) == [
        ("Alpha", "buy", "conversion", "purchase", 0, "added", 2, 6),
        ("Alpha", "hit", "consideration", "click", 1, "kept", 0, None),
        ("Alpha", "tap", "consideration", "click", 0, "signed_off", 0, None),
    ]
    assert set(
        values(store.read("event_mapping_review"), "raw_event_name", "reason")
    ) == {
        ("hit", "contradicts_map"),
        ("odd", "approvals_disagree"),
        ("x", "not_an_event_type"),
    }
    assert (
        store.read("fct_funnel_performance").filter("dq_unmapped_event = 0").count()
        == 2
    )
    event_mapping_promotion(spark, input_dir, store.root)
    assert values(store.read(EVENT_MAP_TABLE)) == values(
        store.read(EVENT_MAP_TABLE, version=1)
    )


def test_repaired_key_is_deduplicated_in_staging_and_released_from_quarantine(
    spark, business, store
):
    key_mappings = [
        ("OLD", "P1"),
        ("OLD", "P404"),
        ("TORN", "P1"),
        ("TORN", "P2"),
        ("sku-1", "P2"),
    ]
    input_dir = business(
        products_raw=[{"product_id": "P1", "sku": "SKU-1"}, {"product_id": "P2"}],
        retail_pos_weekly_raw=[
            make_sale("12"),
            make_sale("11", product_key="OLD", gross_sales="90"),
            make_sale("12", 1, product_key="OLD"),
            make_sale("12", 2, product_key="TORN"),
        ],
        ai_taxonomy_suggestions_raw=make_approvals("product_key", *key_mappings),
    )
    released_df = orphan_key_release(spark, input_dir, store.root)
    assert values(released_df) == [("P1", 1, 0, 2, 0, 1, 2, 20, 30)]
    assert values(store.read("orphan_key_quarantine"), "key_value") == [("TORN",)]
    assert (
        values(store.read("product_key_conflicts"), "raw_key", "target")
        == key_mappings[2:4]
    )
