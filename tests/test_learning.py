"""Tests that the models outperform their baselines on held-out data without label leakage."""

import random

import numpy as np

from shelflift.learning import acceptance, meaning, sales_model, spellings
from tests.compare import values
from tests.inputs import (
    delivery,
    make_mapping,
    make_sale,
    make_minimal_inputs,
    write_inputs,
)

SUGGESTIONS_TABLE = "stg_ai_taxonomy_suggestions"


def test_confidence_tracks_similarity_and_is_null_without_training_examples(
    spark, tmp_path
):
    retailers = [
        {"region": name} for name in ("north wst", "The Northern Lands", "xyz")
    ]
    input_dir = write_inputs(
        tmp_path,
        retailers_raw=[*retailers, {"channel": "web"}],
        taxonomy_lookup_raw=[
            make_mapping("region", "North West", "NW"),
            make_mapping("region", "East", "E"),
        ],
    )
    suggestions_df = spellings.taxonomy_mapping_classifier(spark, input_dir)
    ranked_rows = values(
        suggestions_df, "model_confidence", "raw_value", "suggested_canonical_value"
    )
    assert [row[1:] for row in ranked_rows] == [
        ("web", None),
        ("xyz", "E"),
        ("The Northern Lands", "NW"),
        ("north wst", "NW"),
    ]


def test_semantic_mapping_uses_context_and_excludes_rejected_suggestions(
    spark, tmp_path
):
    rejected_suggestion = {
        "suggested_taxonomy_type": "platform",
        "raw_value": "qqq",
        "suggested_canonical_value": "Alpha",
        "reviewed_flag": "Y",
        "reviewer_decision": "rejected",
    }
    stock_levels = [("gone", "0"), ("full", "50"), ("agotado", "0")]
    input_dir = write_inputs(
        tmp_path,
        retail_pos_weekly_raw=[
            make_sale("5", on_hand_status=status, inventory_units=units)
            for status, units in stock_levels
        ],
        marketing_performance_raw=[
            *[
                delivery(1, "1", platform=platform)
                for platform in ("Alpha", "zzz", "qqq")
            ],
            delivery(2, "1", attribution_window="28d_click", currency="CAD"),
            delivery(3, "1", currency="USD"),
        ],
        marketing_campaigns_raw=[
            {
                "campaign_id": "C2",
                "campaign_code": "winter-push-2",
                "campaign_type": "Holiday",
            },
            {"campaign_id": "C3", "campaign_code": "WINTER_3"},
        ],
        retailers_raw=[{"channel": "no context"}],
        taxonomy_lookup_raw=[
            make_mapping("on_hand_status", "gone", "out_of_stock"),
            make_mapping("on_hand_status", "full", "in_stock"),
            make_mapping("platform", "Alpha", "Alpha"),
            make_mapping("attribution_window", "7d_click", "7d_click"),
            make_mapping("currency", "USD", "USD"),
        ],
        ai_taxonomy_suggestions_raw=[rejected_suggestion],
    )
    suggestions_df = meaning.semantic_mapping_suggestions(spark, input_dir)
    matched_df = suggestions_df.filter("suggested_canonical_value IS NOT NULL")
    assert values(matched_df, "raw_value") == [("WINTER_3",), ("agotado",), ("zzz",)]
    assert values(suggestions_df, "raw_value", "suggested_reason") == [
        ("28d_click", "The likeliest meaning has other numbers."),
        ("CAD", "No known value resembles it."),
        ("WINTER_3", "Known values with the word 'winter' mostly mean Holiday."),
        (
            "agotado",
            "It comes with stock cover 'none', where known values mostly mean out_of_stock.",
        ),
        ("no context", "No known value resembles it."),
        ("qqq", "The likeliest meaning was already rejected."),
        ("zzz", "It comes with campaign 'C1', where known values mostly mean Alpha."),
    ]


def test_acceptance_model_outperforms_raw_confidence_without_label_leakage(
    spark, tmp_path
):
    rng = random.Random(8)

    def make_suggestion(index: int) -> dict:
        confidence = rng.random()
        has_strong_reason = rng.random() < 0.5
        is_accepted = rng.random() < 0.4 * confidence + 0.55 * has_strong_reason
        return {
            "suggestion_id": f"G{index:04}",
            "model_confidence": f"{confidence:.2f}",
            "suggested_reason": (
                "Same apart from case." if has_strong_reason else "A guess."
            ),
            "reviewed_flag": "Y" if index % 7 else None,
            "reviewer_decision": "accepted" if is_accepted else "rejected",
        }

    def score_suggestions(run_name: str, rows: list[dict]) -> list:
        input_dir = write_inputs(tmp_path / run_name, ai_taxonomy_suggestions_raw=rows)
        return sorted(
            acceptance.suggestion_acceptance_model(spark, input_dir).collect()
        )

    rows = [make_suggestion(index) for index in range(2000)]
    scored = score_suggestions("honest", rows)
    test_set = [
        (score, row)
        for score, row in zip(scored, rows, strict=True)
        if score.split == "test"
    ]
    model_mse = np.mean(
        [(score.accept_probability - score.label) ** 2 for score, _ in test_set]
    )
    baseline_mse = np.mean(
        [(float(row["model_confidence"]) - s.label) ** 2 for s, row in test_set]
    )
    assert model_mse < 0.8 * baseline_mse

    for _, row in test_set:
        row["reviewer_decision"] = "rejected"
    rescored = score_suggestions("tampered", rows)
    assert [s.accept_probability for s in rescored] == [
        s.accept_probability for s in scored
    ]


def test_acceptance_probability_defaults_to_half_without_training_data(spark, tmp_path):
    labeled_row = {
        "suggestion_id": "G5",
        "reviewed_flag": "Y",
        "reviewer_decision": "accepted",
    }
    rows = [{"suggestion_id": "G1"}, labeled_row]
    input_dir = write_inputs(tmp_path, ai_taxonomy_suggestions_raw=rows)
    scored_df = acceptance.suggestion_acceptance_model(spark, input_dir)
    assert values(scored_df) == [("G1", "unlabeled", None, 0.5), ("G5", "test", 1, 0.5)]


def test_anomaly_model_flags_injected_anomalies_but_not_peaks_or_promotions(
    spark, tmp_path
):
    rng = random.Random(9)
    injected_anomalies = {
        ("R0", 3): (6, 10),
        ("R1", 20): (0.1, 10),
        ("R2", 25): (1, 100),
    }
    injected_anomalies |= {("R3", 5): (1, 0), ("R4", 6): (1, -10)}
    sales = []
    for retailer in (f"R{n}" for n in range(150)):
        for week in range(30):
            is_promo = rng.random() < 0.1
            normal_units = (
                rng.uniform(90, 110) * (3 if week == 10 else 1) * (2 if is_promo else 1)
            )
            factor, price = injected_anomalies.get((retailer, week), (1, 10))
            units = round(normal_units * factor)
            gross_sales = str(units * price)
            overrides = dict(
                retailer_id=retailer, promo_flag="NY"[is_promo], gross_sales=gross_sales
            )
            sales.append(make_sale(str(units), week, **overrides))
    input_dir = write_inputs(
        tmp_path, **make_minimal_inputs(retail_pos_weekly_raw=sales)
    )

    scored_df = sales_model.pos_anomaly_model(spark, input_dir)

    assert scored_df.count() == len(sales)
    assert values(scored_df.filter("is_anomaly = 1"), "retailer_id", "anomaly") == [
        ("R0", "unit_spike"),
        ("R1", "unit_drop"),
        ("R2", "price_shift"),
        ("R3", "price_shift"),
        ("R4", "price_shift"),
    ]
