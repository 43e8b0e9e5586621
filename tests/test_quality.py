"""Tests for the persisted outputs and thresholds of the data quality jobs."""

from datetime import date, datetime

from shelflift.quality import anomalies, feeds, validation
from shelflift.sources.schemas import PERFORMANCE_FEED
from tests.compare import values
from tests.inputs import delivery, make_sale, make_minimal_inputs, write_inputs


def test_quarantined_row_lists_all_rule_violations(spark, tmp_path, store):
    metrics = dict(
        impressions="1", clicks="1", conversions="many", revenue_attributed="1"
    )
    row = delivery(1, "-1", platform="Alpha", currency=" ", **metrics)
    input_dir = write_inputs(tmp_path, marketing_performance_raw=[row])
    validation.source_contract_validation(spark, input_dir, store.root)
    violations_df = store.read(f"{PERFORMANCE_FEED}_quarantined").selectExpr(
        "inline(broken_rules)"
    )
    assert values(violations_df) == [
        ("conversions", "not_a_number"),
        ("currency", "missing"),
        ("spend", "negative"),
    ]


def test_anomaly_thresholds_are_exclusive(spark, tmp_path):
    weekly_totals = [("10", "1")] * 6 + [("20", "6"), ("21", "6.51")]
    sales = [
        make_sale(units, week, gross_sales=amount)
        for week, (units, amount) in enumerate(weekly_totals)
    ]
    input_dir = write_inputs(
        tmp_path, **make_minimal_inputs(retail_pos_weekly_raw=sales)
    )
    anomalies_df = anomalies.pos_sales_anomalies(spark, input_dir)
    assert values(anomalies_df, "anomaly", "observed", "typical") == [
        ("price_divergence", 0.31, 0.1),
        ("unit_spike", 21, 10),
    ]
    assert anomalies.pos_sales_anomalies(spark, input_dir, min_weeks=9).isEmpty()


def test_minimum_dropout_duration_is_configurable(spark, tmp_path):
    sales = [make_sale("1", 0), make_sale("1", 2), make_sale("1", 5, retailer_id="R2")]
    input_dir = write_inputs(tmp_path, retail_pos_weekly_raw=sales)
    assert values(feeds.retailer_dropouts(spark, input_dir, min_weeks=1)) == [
        ("R1", date(2023, 10, 9), date(2023, 10, 9), 1, 1, 0),
        ("R1", date(2023, 10, 23), date(2023, 11, 6), 3, 1, 1),
    ]


def test_freshness_thresholds_are_configurable(spark, tmp_path):
    sales = [
        make_sale("1", retailer_id=f"R{n}", loaded_at=datetime(2024, 1, n, 23))
        for n in (1, 2, 3)
    ]
    input_dir = write_inputs(tmp_path, retail_pos_weekly_raw=sales)
    report_df = feeds.source_freshness(
        spark, input_dir, warn_after_days=0, error_after_days=1
    )
    assert values(report_df, "age_days", "status") == [
        (0, "pass"),
        (1, "warn"),
        (2, "error"),
    ]


def test_non_null_name_is_reported_as_drift_when_master_name_is_null(spark, tmp_path):
    sales = [make_sale("1", retailer_name="Oak"), make_sale("1")]
    input_dir = write_inputs(
        tmp_path, **make_minimal_inputs(retail_pos_weekly_raw=sales)
    )
    drift_df = feeds.retailer_name_drift(spark, input_dir)
    assert values(drift_df, "pos_name", "master_name", "is_cosmetic") == [
        ("Oak", None, 0)
    ]
