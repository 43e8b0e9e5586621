"""Test governance job outputs and their behaviour on reruns and failures."""

import shutil
from datetime import date

import pytest

from shelflift.governance import entities, history
from tests.compare import values
from tests.inputs import make_mapping, write_inputs


def make_suggestion(
    number: int, raw_value: str, canonical_value: str, decision: str, **overrides
) -> dict:
    return {
        "suggestion_id": f"G{number}",
        "suggested_taxonomy_type": "region",
        "raw_value": raw_value,
        "suggested_canonical_value": canonical_value,
        "reviewed_flag": "Y",
        "reviewer_decision": decision,
        **overrides,
    }


def test_history_merge_breaks_ties_by_latest_end_date(spark, tmp_path):
    end_dates = {"closed": ["2024-01-31", "2024-03-31"], "open": ["2024-01-31", None]}
    lookup = [
        make_mapping("region", k, "N", effective_end_date=end)
        for k in end_dates
        for end in end_dates[k]
    ]
    input_dir = write_inputs(tmp_path, taxonomy_lookup_raw=lookup)
    versions = values(
        history.taxonomy_history_merge(spark, input_dir), "raw_value", "valid_to"
    )
    assert versions == [("closed", date(2024, 3, 31)), ("open", None)]


def test_retailers_merge_only_on_approved_matches_between_existing_names(
    spark, tmp_path, store
):
    names = ["Oak", "Elm", "Elm", "Fir", "Ash", "Ash", "Yew"]
    approved_pairs = [
        ("Oak", "Elm"),
        ("Fir", "Elm"),
        ("Ash", "Nobody"),
        ("Nobody", "Yew"),
    ]
    input_dir = write_inputs(
        tmp_path,
        retailers_raw=[
            {"retailer_id": f"r{n}", "retailer_name": name}
            for n, name in enumerate(names)
        ],
        ai_taxonomy_suggestions_raw=[
            make_suggestion(n, *pair, "accepted", source_field="retailer_name")
            for n, pair in enumerate(approved_pairs)
        ],
    )
    entities.retailer_consolidation(spark, input_dir, store.root)
    assert values(store.read("retailer_id_map")) == [
        ("R1", "R0"),
        ("R2", "R0"),
        ("R3", "R0"),
    ]
