"""Queries that expose the warehouse's shared intermediate models for analysts to build on."""

from pyspark.sql import DataFrame, SparkSession

from shelflift.operators.reshape import format_output
from shelflift.plans.warehouse import Source, Warehouse


def baseline_selection(
    spark: SparkSession, source: Source, *, baseline_method: str | None = None
) -> DataFrame:
    """Return the selected baseline per retailer and product, with expected units and sales."""
    warehouse = Warehouse.open(spark, source, baseline_method=baseline_method)
    return format_output(warehouse["baseline_selection"])


def campaign_pos_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales weeks exposed to each campaign, per retailer."""
    return format_output(Warehouse.open(spark, source)["campaign_pos_weeks"])


def weekly_campaign_spend(
    spark: SparkSession, source: Source, *, attribution_window: str | None = None
) -> DataFrame:
    """Return weekly ad performance per campaign for one attribution window, with CPM and ROAS."""
    warehouse = Warehouse.open(spark, source, attribution_window=attribution_window)
    return format_output(warehouse["weekly_campaign_spend"])


def weekly_campaign_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return funnel events per campaign and week, pivoted to one column per stage."""
    return format_output(Warehouse.open(spark, source)["weekly_campaign_funnel"])


def pos_weekly_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return demand and average selling price per retailer, product and week, excluding returns."""
    return format_output(Warehouse.open(spark, source)["pos_weekly_demand"])
