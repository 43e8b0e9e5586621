"""Data tests run on every build. They report failures but never drop rows or stop the build."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelflift.functions.metrics import CONFIDENCE_CLASSES
from shelflift.operators.checks import (
    Check,
    accepted_values,
    not_null,
    primary_key,
    relationship,
    run_checks,
)
from shelflift.operators.keys import RESOLUTION_METHODS
from shelflift.plans.catalog import TAXONOMY
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.store import TableStore

TEST_RESULTS = "data_test_results"

# The canonical values that each governed column is expected to hold.
PRODUCT_STATUSES = ("Active", "Discontinued", "Inactive")
RETAILER_TIERS = ("Tier 1", "Tier 2", "Tier 3")
COUNTRIES = ("US",)
CURRENCIES = ("USD",)
ATTRIBUTION_WINDOWS = ("1d_click", "7d_click", "view_through_1d", "platform_default")
STOCK_STATUSES = ("in_stock", "out_of_stock", "low_stock", "unknown")

STAGING_CHECKS = (
    *primary_key("stg_products", "product_id"),
    not_null("stg_products", "sku"),
    accepted_values("stg_products", "product_status", PRODUCT_STATUSES),
    *primary_key("stg_retailers", "retailer_id"),
    accepted_values("stg_retailers", "retailer_tier", RETAILER_TIERS, severity="warn"),
    accepted_values("stg_retailers", "country", COUNTRIES, severity="warn"),
    *primary_key("stg_campaigns", "campaign_id"),
    not_null("stg_campaigns", "platform"),
    *primary_key("stg_marketing_performance", "performance_id"),
    not_null("stg_marketing_performance", "campaign_id"),
    accepted_values("stg_marketing_performance", "currency", CURRENCIES),
    accepted_values(
        "stg_marketing_performance", "attribution_window", ATTRIBUTION_WINDOWS
    ),
    *primary_key("stg_funnel_events", "event_id"),
    not_null("stg_funnel_events", "campaign_id"),
    *primary_key("stg_pos_weekly", "pos_id"),
    accepted_values("stg_pos_weekly", "on_hand_status", STOCK_STATUSES),
    not_null("stg_pos_baseline", "baseline_id"),
    not_null("stg_promo_calendar", "promo_id"),
    *primary_key("stg_ai_taxonomy_suggestions", "suggestion_id"),
)

MART_CHECKS = (
    *primary_key("int_product_key_resolution", "raw_key"),
    accepted_values(
        "int_product_key_resolution", "resolution_method", RESOLUTION_METHODS
    ),
    *primary_key("int_funnel_event_mapping", "event_id"),
    *primary_key("int_date_spine", "date_day"),
    *primary_key("dim_product", "product_id"),
    *primary_key("dim_retailer", "retailer_id"),
    *primary_key("dim_campaign", "campaign_id"),
    *primary_key("dim_date", "date_day"),
    *primary_key("fct_marketing_performance", "performance_id"),
    not_null("fct_marketing_performance", "campaign_id"),
    relationship(
        "fct_marketing_performance", "campaign_id", "dim_campaign", "campaign_id"
    ),
    *primary_key("fct_funnel_performance", "event_id"),
    *primary_key("fct_pos_weekly", "pos_id"),
    not_null("fct_pos_baseline", "baseline_id"),
    accepted_values("fct_marketing_lift", "lift_confidence", CONFIDENCE_CLASSES),
    not_null("mart_data_quality_summary", "source_table"),
    not_null("mart_data_quality_summary", "dq_flag"),
)

ALL_CHECKS = STAGING_CHECKS + MART_CHECKS


def staging_data_tests(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the 26 staging tests, then store and return the status of each: pass, warn or fail."""
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    return store_test_results(warehouse, STAGING_CHECKS, store, "staging_test_results")


def mart_data_tests(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the 27 intermediate and mart tests, then store and return the status of each."""
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    warehouse = warehouse.with_sales_chosen().with_pinned(
        "stg_products", "dim_campaign", TAXONOMY
    )
    return store_test_results(warehouse, MART_CHECKS, store, "mart_test_results")


def store_test_results(
    warehouse: Warehouse, checks: Sequence[Check], store: TableStore, table: str
) -> DataFrame:
    """Run checks on the warehouse's tables and overwrite the stored results."""
    return store.replace(table, run_checks(checks, lambda name: warehouse[name]))


def has_errors(results_df: DataFrame) -> bool:
    """Return whether any test with severity ``error`` failed. Warnings are ignored."""
    return not results_df.filter("status = 'fail'").isEmpty()
