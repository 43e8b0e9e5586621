"""Tests for mappings and master data, using small synthetic inputs and hand-computed results."""

from datetime import date

import pytest

from tests.compare import values
from tests.inputs import day, make_mapping, make_sale


def make_suggestion(suggestion_id, raw_value, confidence, reviewed="N", decision=None):
    return dict(
        suggestion_id=suggestion_id,
        suggested_taxonomy_type="region",
        raw_value=raw_value,
        suggested_canonical_value="West",
        model_confidence=confidence,
        reviewed_flag=reviewed,
        reviewer_decision=decision,
    )


@pytest.fixture(scope="module")
def ask(queries_on):
    regions = ["n", "n", "n", "w", "w", None]
    return queries_on(
        retail_pos_weekly_raw=[
            make_sale("1", week, region=name) for week, name in enumerate(regions)
        ],
        taxonomy_lookup_raw=[
            make_mapping("region", "n", "north", effective_start_date=day(14)),
            make_mapping("region", "north", "North"),
            make_mapping("region", "x", "y"),
        ],
        taxonomy_supplement=[
            make_mapping("region", "n", "Nordic"),
            make_mapping("region", "y", "x"),
        ],
        ai_taxonomy_suggestions_raw=[
            make_suggestion("G1", "wst", "0.9"),
            make_suggestion("G2", "w", "0.9", " "),
            make_suggestion("G3", "w", "0.5", "N", "accepted"),
            make_suggestion("G4", "w", "1", "Y", "Rejected"),
            make_suggestion("G5", "wes", "high"),
            make_suggestion("G6", "west", "0.1", "Y", "ACCEPTED"),
            make_suggestion("G7", "wset", "1", "y", "accepted"),
        ],
    )


def test_lookup_takes_precedence_over_supplement(ask):
    assert values(
        ask("stg_taxonomy_lookup"), "raw_value", "canonical_value", "lookup_source"
    ) == [
        ("n", "north", "raw"),
        ("north", "North", "raw"),
        ("x", "y", "raw"),
        ("y", "x", "seed"),
    ]


def test_normalization_is_not_transitive(ask):
    regions_df = ask("taxonomy_normalize_values").filter("column_name = 'region'")
    assert values(
        regions_df, "raw_value", "normalized_value", "is_mapped", "row_count"
    ) == [
        (None, None, 0, 1),
        ("n", "north", 1, 3),
        ("w", "w", 0, 2),
    ]


def test_alias_closure_resolves_chains_and_detects_cycles(ask):
    assert values(ask("taxonomy_alias_closure")) == [
        ("region", "n", "north", "North", 2, 0, 3),
        ("region", "north", "North", "North", 1, 0, 0),
        ("region", "x", "y", None, None, 1, 0),
        ("region", "y", "x", None, None, 1, 0),
    ]


def test_rows_before_mapping_effective_date_are_reported_as_drift(ask):
    first_date = date(2023, 10, 2)
    last_date = date(2023, 10, 9)
    drift_rows = values(ask("taxonomy_as_of_drift"))
    assert drift_rows == [
        ("retail_pos_weekly_raw", "region", "n", "n", "north", 2, first_date, last_date)
    ]


def test_reviewer_decision_requires_exact_reviewed_flag(ask):
    status_columns = ["is_approved", "is_rejected", "is_pending_review"]
    assert values(
        ask("stg_ai_taxonomy_suggestions"), "suggestion_id", *status_columns
    ) == [
        ("G1", 0, 0, 1),
        ("G2", 0, 0, 1),
        ("G3", 0, 0, 1),
        ("G4", 0, 1, 0),
        ("G5", 0, 0, 1),
        ("G6", 1, 0, 0),
        ("G7", 0, 0, 0),
    ]


def test_review_queue_ranks_by_confidence_then_affected_rows(ask):
    assert values(ask("suggestion_review_queue")) == [
        ("region", "w", "West", "G2", 2, 0.9, 1, 2, 1),
        ("region", "wes", "West", "G5", 1, None, 0, 0, 3),
        ("region", "wst", "West", "G1", 1, 0.9, 0, 0, 2),
    ]


def test_column_profile_distinguishes_nulls_blanks_and_variants(queries_on):
    sales = [
        make_sale(text) for text in (None, " ", "12", " 12", "N/A", "n/a", "2023-02-28")
    ]
    profile_df = queries_on(retail_pos_weekly_raw=sales)("raw_column_profile")
    assert values(profile_df.filter("column_name IN ('units_sold', 'sku')")) == [
        ("products_raw", "sku", 0, 0, 0, 0, 0, 0, 0, None),
        ("retail_pos_weekly_raw", "units_sold", 7, 1, 1, 2, 1, 6, 4, 10),
    ]


def test_product_deduplication_prefers_well_formed_row(queries_on):
    products = [
        dict(product_id="P1", sku="sku-1", category="Games", launch_date="2020-01-01"),
        dict(
            product_id="P1",
            sku="SKU-1",
            category="CREATIVITY",
            launch_date="2021/03/04",
        ),
        dict(product_id="P2", sku="sku-2", launch_date="bad-date", age_grade="N/A"),
    ]
    assert values(queries_on(products_raw=products)("dim_product")) == [
        ("P1", "SKU-1", None, "Creative", None, None, date(2021, 3, 4), None, 0, 1),
        ("P2", "SKU-2", None, None, None, None, None, None, 1, 0),
    ]


def test_products_cluster_transitively_by_sku_and_name(queries_on):
    rows = [
        ("P1", "SKU-1", "Moon Base", "Orbit"),
        ("P2", "SKU-2", "moon-bases", "Orbit"),
        ("P3", "sku-2", "Rover", None),
        ("P4", " ", "Moon Base", "Castle"),
        ("P5", " ", "Rover", None),
    ]
    products = [
        dict(zip(["product_id", "sku", "product_name", "franchise"], row))
        for row in rows
    ]
    assert values(queries_on(products_raw=products)("product_duplicate_clusters")) == [
        ("P1", "P1", 3),
        ("P2", "P1", 3),
        ("P3", "P1", 3),
        ("P4", "P4", 1),
        ("P5", "P5", 1),
    ]


def test_retailers_with_similar_names_are_paired_but_not_merged(queries_on):
    names = {"r1": "Toy Barn", "R006": "TOY-BARNS 2", "R3": "Boy Farm", "R4": None}
    run_query = queries_on(
        retailers_raw=[
            dict(retailer_id=key, retailer_name=name) for key, name in names.items()
        ],
        retail_pos_weekly_raw=[make_sale("5"), make_sale("-1", 1, gross_sales="-20")],
    )
    pairs = values(run_query("retailer_duplicate_candidates"))
    assert pairs == [("R006", "R1", "TOY-BARNS 2", "Toy Barn", 2, None, 80)]
    retailers = values(
        run_query("dim_retailer"), "retailer_id", "dq_potential_duplicate_retailer"
    )
    assert retailers == [("R006", 1), ("R1", 0), ("R3", 0), ("R4", 0)]
