"""Reports on campaign spend and platform-reported performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.calendar import (
    ad_week,
    calendar_attributes,
    calendar_week,
    report_week,
)
from shelflift.functions.logic import sum_if
from shelflift.functions.metrics import (
    AD_MEASURES,
    EFFICIENCY,
    efficiency_metrics,
    ratio,
    rounded_ratio,
    sum_measures,
)
from shelflift.models.campaigns import FLIGHT_PERIOD
from shelflift.models.funnel import build_event_aggregates
from shelflift.operators.joins import join_table
from shelflift.operators.ranking import rank_descending
from shelflift.operators.reshape import format_output, union_all
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize


def campaign_efficiency_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return campaign totals and efficiency metrics, ranked by spend overall and ROAS per stage.

    ROAS is ranked within each funnel stage because awareness campaigns are not meant to convert.
    """
    warehouse = Warehouse.open(spark, source)
    campaigns = warehouse["stg_campaigns"].select(
        "campaign_id", "platform", "funnel_stage", "campaign_type"
    )
    totals = (
        warehouse["standard_performance"]
        .groupBy("campaign_id")
        .agg(*sum_measures(AD_MEASURES))
    )
    rounded_roas = rounded_ratio(*EFFICIENCY["roas"]).cast("decimal(38, 6)")
    metrics = {**efficiency_metrics(), "_roas": rounded_roas}
    scorecard = materialize(
        join_table(campaigns, totals, ["campaign_id"]).withColumns(metrics)
    )
    rank_inputs = union_all(
        [
            scorecard.selectExpr("'spend' AS measure", "spend AS value"),
            scorecard.selectExpr(
                "'roas' AS measure", "_roas AS value", "funnel_stage AS stage"
            ),
        ]
    )
    ranks = rank_descending(rank_inputs, ["measure", "stage"], "value", "rank")
    spend_ranks = ranks.filter("measure = 'spend'").selectExpr(
        "value", "rank AS spend_rank"
    )
    roas_ranks = ranks.filter("measure = 'roas'").selectExpr(
        "stage", "value", "rank AS roas_rank_in_stage"
    )
    ranked = join_table(scorecard, spend_ranks, {"spend": "value"})
    ranked = join_table(
        ranked,
        roas_ranks,
        {"funnel_stage": "stage", "_roas": "value"},
        nulls_match=True,
    )
    return format_output(ranked)


def platform_stage_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend and efficiency by platform and funnel stage, with subtotals and a grand total.

    ``level`` distinguishes subtotal rows from rows with a null platform or stage in the data.
    """
    warehouse = Warehouse.open(spark, source)
    totals = (
        warehouse["standard_performance"]
        .groupBy("campaign_id", "platform")
        .agg(*sum_measures(AD_MEASURES))
    )
    stages = warehouse["stg_campaigns"].select("campaign_id", "funnel_stage")
    levels = F.lit(["platform_stage", "platform", "stage", "total"])
    return format_output(
        join_table(totals, stages, ["campaign_id"])
        .cube("platform", "funnel_stage")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.count_distinct("campaign_id").alias("campaigns"),
            *sum_measures(AD_MEASURES),
        )
        .select("level", "platform", "funnel_stage", "campaigns", *AD_MEASURES)
        .withColumns(efficiency_metrics())
    )


def attribution_window_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each campaign's results under every attribution window with the standard window."""
    warehouse = Warehouse.open(spark, source)
    window_metrics = materialize(
        warehouse["stg_marketing_performance"]
        .filter("spend IS NOT NULL")
        .groupBy("campaign_id", "attribution_window")
        .agg(
            F.count_distinct("activity_date").alias("active_days"),
            *sum_measures(["spend", "conversions", "revenue_attributed"]),
        )
        .withColumn("roas", efficiency_metrics()["roas"])
    )
    is_standard = F.col("attribution_window") == warehouse.settings.attribution_window
    standard_roas = window_metrics.filter(is_standard).selectExpr(
        "campaign_id", "roas AS standard_roas"
    )
    comparison = join_table(window_metrics, standard_roas, ["campaign_id"])
    return format_output(
        comparison.withColumn("roas_vs_standard", ratio("roas", "standard_roas"))
    )


def week_alignment_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in weekly spend from aligning ad weeks to Monday-Sunday sales weeks."""
    daily = (
        Warehouse.open(spark, source)["standard_performance"]
        .filter("activity_date IS NOT NULL")
        .withColumn("report_week", report_week("activity_date"))
        .withColumn("calendar_week", calendar_week("activity_date"))
    )
    return format_output(
        daily.selectExpr(
            "campaign_id",
            "inline(array((report_week AS week, spend AS reported, 0 AS aligned),"
            " (calendar_week AS week, 0 AS reported, spend AS aligned)))",
        )
        .groupBy("campaign_id", F.col("week").alias("week_start_date"))
        .agg(
            F.sum("reported").alias("report_week_spend"),
            F.sum("aligned").alias("calendar_week_spend"),
        )
        .withColumn("spend_gap", F.expr("calendar_week_spend - report_week_spend"))
    )


def funnel_conversion_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return funnel metrics by campaign and platform, and conversions from unreviewed mappings."""
    event_conditions = {
        "awareness_events": "canonical_stage = 'awareness'",
        "consideration_events": "canonical_stage = 'consideration'",
        "conversion_events": "canonical_stage = 'conversion'",
        "unmapped_events": "dq_unmapped_event = 1",
        "unreviewed_conversions": "canonical_stage = 'conversion' AND requires_human_review = 1",
    }
    return (
        Warehouse.open(spark, source)["int_funnel_event_mapping"]
        .filter("event_count IS NOT NULL")
        .groupBy("campaign_id", "platform")
        .agg(*build_event_aggregates(event_conditions))
        .withColumn(
            "consideration_rate", ratio("consideration_events", "awareness_events")
        )
        .withColumn(
            "conversion_rate", ratio("conversion_events", "consideration_events")
        )
    )


def daily_spend_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily spend with calendar attributes, including ``dim_date`` days with no spend.

    Dates outside the dimension and null dates are kept so that totals reconcile with the weekly
    report. ``off_flight_spend`` is spend not covered by a known flight.
    """
    warehouse = Warehouse.open(spark, source)
    flights = warehouse["stg_campaigns"].select("campaign_id", *FLIGHT_PERIOD)
    is_off_flight = "(activity_date BETWEEN start_date AND end_date) IS NOT TRUE"
    agg_exprs = {
        "campaigns": F.count_distinct("campaign_id"),
        "spend": F.sum("spend"),
        "off_flight_spend": sum_if(is_off_flight, "spend"),
    }
    daily = (
        join_table(warehouse["standard_performance"], flights, ["campaign_id"])
        .groupBy(F.col("activity_date").alias("date_day"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    week_start = ad_week("date_day", warehouse.settings.monday_ad_weeks)
    calendar_cols = {"week_start_date": week_start, **calendar_attributes("date_day")}
    all_days = warehouse["dim_date"].select("date_day").join(daily, "date_day", "full")
    enriched = all_days.withColumns(calendar_cols).select(
        "date_day", *calendar_cols, *agg_exprs
    )
    return format_output(enriched).fillna(0, list(agg_exprs))
