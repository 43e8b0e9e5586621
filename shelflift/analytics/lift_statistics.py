"""Lift statistics: quantiles, confidence intervals and adjustment for known confounders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.metrics import IS_CLEAN, IS_MEASURABLE
from shelflift.operators.bootstrap import bootstrap_ratio
from shelflift.operators.regression import fit_least_squares
from shelflift.plans.warehouse import Source, Warehouse

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_lift_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of weekly percent lift with a fixed-size sketch.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    group_cols = ["platform", "baseline_method", "lift_confidence"]
    quantiles = F.percentile_approx(
        "pct_unit_lift", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _get_non_null_lift(spark, source, IS_MEASURABLE)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("lift_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def lift_bootstrap_interval(
    spark: SparkSession,
    source: Source,
    *,
    min_retailers: int = 5,
    coverage: float = 0.9,
    resamples: int = 2000,
) -> DataFrame:
    """Compute a cluster bootstrap confidence interval for each campaign's clean percent lift.

    Retailers are resampled instead of weeks because a retailer's weeks share a baseline error.
    """
    retailer_totals = (
        _get_non_null_lift(spark, source, IS_CLEAN)
        .groupBy("campaign_id", "retailer_id")
        .agg(
            F.sum("absolute_unit_lift").alias("lift"),
            F.sum("expected_units").alias("expected"),
        )
    )
    intervals = bootstrap_ratio(
        retailer_totals,
        "campaign_id",
        "lift",
        "expected",
        min_units=min_retailers,
        coverage=coverage,
        resamples=resamples,
    )
    return intervals.toDF(
        "campaign_id", "retailers", "pct_unit_lift", "lift_low", "lift_high"
    )


def discount_adjusted_lift(
    spark: SparkSession, source: Source, *, min_rows: int = 30
) -> DataFrame:
    """Estimate lift per platform, controlling for promotions, discount depth and stock-outs.

    ``adjusted_lift`` is the intercept of a linear regression of weekly percent lift on these
    covariates. Like all lift estimates in this package, it is observational, not causal.
    """
    covariates = {
        "promo_effect": "is_confirmed_promo_week",
        "discount_effect": "coalesce(expected_discount_pct, 0)",
        "oos_effect": "is_oos",
    }
    lift = _get_non_null_lift(spark, source, IS_MEASURABLE)
    fits = fit_least_squares(
        lift, ["platform"], "pct_unit_lift", covariates, min_rows=min_rows
    )
    return fits.withColumnsRenamed(
        {"row_count": "lift_rows", "intercept": "adjusted_lift"}
    )


def _get_non_null_lift(
    spark: SparkSession, source: Source, confidence: str
) -> DataFrame:
    lift = Warehouse.open(spark, source)["fct_marketing_lift"]
    return lift.filter(f"{confidence} AND pct_unit_lift IS NOT NULL")
