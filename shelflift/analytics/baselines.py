"""Validation reports for the supplied baselines, on which lift accuracy depends."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import flag, only_if
from shelflift.functions.metrics import expected_value, ratio
from shelflift.models.campaigns import flag_advertised
from shelflift.models.sales import LISTING_KEY, prefilter_sales_by_periods
from shelflift.operators.intervals import Period, interval_join
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import format_output
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.schemas import SALES_FEED

# Inclusive bounds of each baseline method's lookback period, relative to the campaign dates.
HISTORY_PERIODS = {
    "prior_8_weeks": ("start_date - 56", "start_date - 1"),
    "prior_12_weeks": ("start_date - 84", "start_date - 1"),
    "same_period_last_year": ("start_date - 364", "end_date - 364"),
}
IS_BASELINE_ELIGIBLE = "is_confirmed_promo_week = 0 AND is_oos = 0"

_PERIOD_BOUNDS = Period("first_day", "last_day")


def baseline_recompute(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute campaign baselines from sales history and compare them with the supplied values.

    The calculation behind the supplied baselines is unknown, so a ``supplied_ratio`` far from 1
    should be investigated. Unreported weeks are excluded rather than treated as zero.
    """
    warehouse = Warehouse.open(spark, source)
    campaigns = warehouse["dim_campaign"]
    demand = _get_demand_for_periods(warehouse, campaigns, HISTORY_PERIODS)
    recomputed = (
        _join_weeks_to_periods(demand, campaigns, "baseline_method", HISTORY_PERIODS)
        .groupBy("campaign_id", "retailer_id", "baseline_method", "product_id")
        .agg(
            F.count("*").alias("weeks_used"),
            ratio("sum(units_sold)", "count(units_sold)").alias("avg_weekly_units"),
            ratio("sum(gross_sales)", "count(gross_sales)").alias("avg_weekly_sales"),
        )
    )
    supplied = _get_supplied_baselines(warehouse).drop("expected_units")
    comparison = join_table(recomputed, supplied, [*LISTING_KEY, "baseline_method"])
    supplied_ratio = ratio("supplied_units", "avg_weekly_units")
    return format_output(comparison.withColumn("supplied_ratio", supplied_ratio))


def baseline_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest each baseline method on control weeks to inform method selection.

    A control week has no campaign, promotion or stock-out, so it should show no lift. ``bias`` is
    the mean signed error (spurious lift) and ``error`` is the mean absolute error, both as
    fractions of expected units.
    """
    warehouse = Warehouse.open(spark, source)
    eligible_weeks = warehouse["pos_weekly_demand"].filter(IS_BASELINE_ELIGIBLE)
    control_weeks = flag_advertised(eligible_weeks, warehouse["dim_campaign"]).filter(
        "is_advertised = 0"
    )
    return (
        join_table(
            control_weeks,
            _get_supplied_baselines(warehouse).filter("expected_units > 0"),
            LISTING_KEY,
            "inner",
        )
        .groupBy("baseline_method")
        .agg(
            F.count_distinct(*LISTING_KEY).alias("listings"),
            F.count("*").alias("quiet_weeks"),
            ratio("sum(units_sold - expected_units)", "sum(expected_units)").alias(
                "bias"
            ),
            ratio("sum(abs(units_sold - expected_units))", "sum(expected_units)").alias(
                "error"
            ),
        )
    )


def campaign_lift_phases(
    spark: SparkSession, source: Source, *, weeks: int = 8
) -> DataFrame:
    """Compute each campaign's percent lift before, during and after its flight.

    Pre-campaign lift is baseline error, so ``net_lift`` subtracts it. Post-campaign lift shows
    whether the effect persisted or only pulled purchases forward. Weeks with a promotion or
    stock-out are excluded, as are weeks outside the flight in which another campaign ran.
    """
    warehouse = Warehouse.open(spark, source)
    phases = {
        "before": (f"start_date - {7 * weeks}", "start_date - 1"),
        "during": ("start_date", "end_date"),
        "after": ("end_date + 1", f"end_date + {7 * weeks}"),
    }
    campaigns = warehouse["dim_campaign"].filter("start_date <= end_date")
    demand = _get_demand_for_periods(warehouse, campaigns, phases)
    eligible_weeks = flag_advertised(demand.filter(IS_BASELINE_ELIGIBLE), campaigns)
    phase_weeks = _join_weeks_to_periods(eligible_weeks, campaigns, "phase", phases)
    agg_exprs = []
    for phase in phases:
        in_phase = f"phase = '{phase}'"
        lift = F.sum(only_if(in_phase, "units_sold - expected_units"))
        agg_exprs += [
            F.sum(flag(in_phase)).alias(f"rows_{phase}"),
            ratio(lift, F.sum(only_if(in_phase, "expected_units"))).alias(
                f"lift_{phase}"
            ),
        ]
    return (
        join_table(phase_weeks, warehouse["baseline_selection"], LISTING_KEY, "inner")
        .filter("expected_units > 0 AND (phase = 'during' OR is_advertised = 0)")
        .groupBy("campaign_id")
        .agg(*agg_exprs)
        .withColumn("net_lift", F.expr("lift_during - lift_before"))
    )


def _get_demand_for_periods(
    warehouse: Warehouse, campaigns: DataFrame, periods: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return weekly demand for ``_join_weeks_to_periods``, complete within the campaign periods.

    Sales well outside all of their product's periods are filtered out before staging.
    """
    campaign_periods = _explode_campaign_periods(campaigns, "period", periods)
    return warehouse.with_sales_subset(
        lambda wh: prefilter_sales_by_periods(
            wh[SALES_FEED], campaign_periods, wh["stg_products"], _PERIOD_BOUNDS
        )
    )["pos_weekly_demand"]


def _join_weeks_to_periods(
    weeks: DataFrame,
    campaigns: DataFrame,
    label_col: str,
    periods: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Range join weeks to their product's campaign periods, with period names in ``label_col``."""
    campaign_periods = _explode_campaign_periods(campaigns, label_col, periods)
    return interval_join(
        weeks, campaign_periods, ["product_id"], "week_start_date", _PERIOD_BOUNDS
    )


def _explode_campaign_periods(
    campaigns: DataFrame, label_col: str, periods: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per campaign and period, with the period name in ``label_col``."""
    period_structs = [
        F.expr(f"('{name}' AS {label_col}, {start} AS first_day, {end} AS last_day)")
        for name, (start, end) in periods.items()
    ]
    return campaigns.select(
        "campaign_id", "product_id", F.inline(F.array(*period_structs))
    )


def _get_supplied_baselines(warehouse: Warehouse) -> DataFrame:
    """Return the minimum valid baseline for each listing and method."""
    return (
        warehouse["fct_pos_baseline"]
        .filter("dq_duplicate_baseline = 0")
        .groupBy(*LISTING_KEY, "baseline_method")
        .agg(
            F.min("avg_weekly_units").alias("supplied_units"),
            F.min(expected_value("avg_weekly_units")).alias("expected_units"),
        )
    )
