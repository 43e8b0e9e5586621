"""Retail promotion reports: effectiveness, overlaps and promotion flag reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.calendar import count_mondays_between
from shelflift.functions.logic import flag
from shelflift.functions.metrics import ratio, sum_measures
from shelflift.models.campaigns import flag_advertised
from shelflift.models.promotions import (
    PROMO_KEY,
    PROMO_PERIOD,
    filter_applicable_promotions,
    flag_promoted,
)
from shelflift.models.sales import LISTING_KEY
from shelflift.operators.intervals import interval_join, trim_overlaps
from shelflift.operators.joins import join_table
from shelflift.operators.keys import resolve_products
from shelflift.operators.reshape import format_output, repartition_by_key
from shelflift.plans.warehouse import Source, Warehouse


def promo_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each promotion's sales with the baseline and count its weeks with advertising.

    Each sales row is counted once per promotion, even if multiple calendar rows share a promo id.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse = warehouse.with_sales_subset(lambda wh: wh["promoted_feed"])
    key_cols = ["promo_id", *PROMO_KEY]
    calendar = filter_applicable_promotions(warehouse["stg_promo_calendar"])
    periods = trim_overlaps(
        calendar.select(*key_cols, *PROMO_PERIOD), key_cols, PROMO_PERIOD
    )
    resolved = resolve_products(periods, "product_key", warehouse["stg_products"])
    baselines = warehouse["baseline_selection"].select(*LISTING_KEY, "expected_units")
    promo_weeks = interval_join(
        warehouse["stg_pos_weekly"].filter("units_sold >= 0"),
        join_table(resolved, baselines, LISTING_KEY),
        PROMO_KEY,
        "week_start_date",
        PROMO_PERIOD,
    )
    return format_output(
        flag_advertised(promo_weeks, warehouse["dim_campaign"])
        .groupBy("promo_id")
        .agg(
            F.count("*").alias("sales_rows"),
            F.sum("is_oos").alias("oos_rows"),
            F.sum("is_advertised").alias("campaign_rows"),
            *sum_measures(["units_sold", "expected_units"]),
            F.expr("sum(units_sold - expected_units)").alias("unit_lift"),
        )
        .withColumn("pct_unit_lift", ratio("unit_lift", "expected_units"))
    )


def promo_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlapping promotion pairs per retailer and product, which fan out sales rows in joins.

    Two periods overlap if and only if one contains the other's start date. Joining on start dates
    keeps the cost roughly proportional to the number of overlaps, regardless of promotion count.
    """
    calendar = filter_applicable_promotions(
        Warehouse.open(spark, source)["stg_promo_calendar"]
    )
    periods = calendar.select(*PROMO_KEY, "promo_id", *PROMO_PERIOD).distinct()
    other_periods = periods.toDF(*PROMO_KEY, "other_id", "overlap_start", "other_end")
    period_starts = repartition_by_key(
        other_periods.filter("overlap_start <= other_end"), "other_id"
    )
    pairs = interval_join(
        period_starts, periods, PROMO_KEY, "overlap_start", PROMO_PERIOD
    )
    return (
        pairs.filter("promo_id <> other_id")
        .select(
            *PROMO_KEY,
            F.least("promo_id", "other_id").alias("promo_id_a"),
            F.greatest("promo_id", "other_id").alias("promo_id_b"),
            "overlap_start",
            F.least(PROMO_PERIOD.end, "other_end").alias("overlap_end"),
        )
        .distinct()
        .withColumn(
            "shared_weeks", count_mondays_between("overlap_start", "overlap_end")
        )
    )


def promo_flag_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between each retailer's promotion flag and the promotion calendar."""
    warehouse = Warehouse.open(spark, source)
    cases = {
        "flag_and_calendar": "is_promo_week = 1 AND is_covered = 1",
        "flag_only": "is_promo_week = 1 AND is_covered = 0",
        "calendar_only": "is_promo_week = 0 AND is_covered = 1",
        "neither": "is_promo_week = 0 AND is_covered = 0",
        "flag_unknown": "is_promo_week IS NULL",
    }
    counts = [F.sum(flag(condition)).alias(name) for name, condition in cases.items()]
    agreement = ratio(
        "flag_and_calendar", "flag_and_calendar + flag_only + calendar_only"
    )
    return (
        flag_promoted(
            warehouse["stg_pos_weekly"], warehouse["stg_promo_calendar"], "is_covered"
        )
        .groupBy("retailer_id")
        .agg(F.count("*").alias("sales_rows"), *counts)
        .withColumn("agreement", agreement)
    )
