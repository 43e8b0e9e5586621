"""A model of expected weekly sales, used for forecasting and anomaly detection.

Units are modeled as a per-listing level multiplied by a week-of-year factor and a factor for each
covariate, such as a promotion. The factors are pooled across listings, so even a short history
gets a seasonal curve. The model is fitted on log units, where the effects are additive.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.logic import first_match, flag, only_if
from shelflift.functions.metrics import ratio
from shelflift.models.campaigns import flag_advertised
from shelflift.models.sales import LISTING_KEY
from shelflift.operators.joins import join_table
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.store import TableStore

PROMO_STOCK_FLAGS = ("is_confirmed_promo_week", "is_oos")
WEEKS_IN_YEAR = 53
# Ridge penalty: shrinks each effect toward 0, equivalent to this many weeks with no effect.
PRIOR_WEEKS = 10
# Half-life, in reported weeks, of the recency weights used to estimate a listing's level.
HALF_LIFE = 13
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Lower bound on the relative spread used to score price changes, since prices are often constant.
MIN_PRICE_SPREAD = 0.15
# Substituted for non-positive prices, whose logarithm is undefined.
NEAR_ZERO_PRICE = 1e-6


def demand_baseline_forecast(
    spark: SparkSession,
    source: Source,
    *,
    held_out_weeks: int = 4,
    naive_weeks: int = 8
) -> DataFrame:
    """Forecast each listing's most recent weeks, alongside actual units and a naive baseline.

    ``naive_units`` is the mean of the weeks just before the holdout. The model uses the promotions,
    stock-outs and campaigns of the held-out weeks, but not their sales.
    """
    warehouse = Warehouse.open(spark, source)
    recency_window = Window.partitionBy(*LISTING_KEY).orderBy(F.desc("week_start_date"))
    weeks = (
        warehouse["pos_weekly_demand"]
        .select(*LISTING_KEY, "week_start_date", "units_sold", *PROMO_STOCK_FLAGS)
        .withColumn("age", F.row_number().over(recency_window) - held_out_weeks)
        .transform(_with_log_units, only_if("age > 0", "units_sold"))
    )
    weeks = TableStore(spark).replace(
        "weeks", flag_advertised(weeks, warehouse["dim_campaign"])
    )
    history = weeks.filter("age > 0")
    effect = fit_effects(history, [*PROMO_STOCK_FLAGS, "is_advertised"])
    recency_weight = F.pow(0.5, F.col("age") / HALF_LIFE)
    recent_units = only_if(F.col("age") <= naive_weeks, "units_sold")
    levels = (
        history.groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("known_weeks"),
            ratio(F.sum(recent_units), F.count(recent_units)).alias("naive_units"),
            ratio(
                F.sum(recency_weight * (F.col("log_units") - effect)),
                F.sum(recency_weight),
            ).alias("level"),
        )
        .filter(F.col("known_weeks") >= naive_weeks)
    )
    return join_table(weeks.filter("age <= 0"), levels, LISTING_KEY, "inner").select(
        *LISTING_KEY,
        "week_start_date",
        F.col("units_sold").cast("double").alias("actual_units"),
        "naive_units",
        _to_units(F.col("level") + effect).alias("predicted_units"),
    )


def pos_anomaly_model(
    spark: SparkSession, source: Source, *, threshold: float = 4.5, min_weeks: int = 8
) -> DataFrame:
    """Score each sales week against the expected values for its listing, season and promotion.

    Unlike fixed rules, this tolerates holiday peaks and flags drops that no stock-out explains.
    Scores are robust z-scores, and are null for listings with fewer than ``min_weeks`` weeks.
    ``anomaly`` holds the anomaly type where a score exceeds ``threshold``.
    """
    demand = Warehouse.open(spark, source)["pos_weekly_demand"].drop("gross_sales")
    weeks = TableStore(spark).replace(
        "weeks", _with_log_units(demand, F.col("units_sold"))
    )
    listing_window = Window.partitionBy(*LISTING_KEY)
    effect = fit_effects(weeks, PROMO_STOCK_FLAGS)
    price = F.col("average_selling_price")
    log_price = F.ln(F.when(price <= 0, NEAR_ZERO_PRICE).otherwise(price))
    residuals = weeks.withColumns(
        {
            "normal": F.median(F.col("log_units") - effect).over(listing_window)
            + effect,
            "price_gap": log_price - F.median(log_price).over(listing_window),
            "is_judged": F.count("*").over(listing_window) >= min_weeks,
        }
    ).withColumn("units_gap", F.expr("log_units - normal"))

    def robust_z_score(residual_col: str, min_spread: Column) -> Column:
        spread = F.greatest(
            MAD_TO_SIGMA * F.median(F.abs(residual_col)).over(listing_window),
            min_spread,
        )
        return only_if("is_judged", F.round(F.col(residual_col) / spread, 3))

    # Small counts have Poisson noise of about 1 / sqrt(count) on the log scale.
    poisson_noise = F.exp(-0.5 * F.greatest("normal", F.lit(0)))
    anomaly_type = first_match(
        {
            "price_shift": "abs(price_score) > abs(units_score)",
            "unit_spike": "units_score > 0",
        },
        otherwise="unit_drop",
    )
    return (
        residuals.select(
            *LISTING_KEY,
            "week_start_date",
            F.col("units_sold").cast("double").alias("units_sold"),
            _to_units(F.col("normal")).alias("expected_units"),
            "average_selling_price",
            robust_z_score("units_gap", poisson_noise).alias("units_score"),
            robust_z_score("price_gap", F.lit(MIN_PRICE_SPREAD)).alias("price_score"),
        )
        .withColumn(
            "anomaly_score", F.greatest(F.abs("units_score"), F.abs("price_score"))
        )
        .withColumn("is_anomaly", flag(F.col("anomaly_score") > threshold))
        .withColumn("anomaly", only_if("is_anomaly = 1", anomaly_type))
    )


def fit_effects(weeks: DataFrame, flag_cols: Sequence[str]) -> Column:
    """Regress ``deviation`` on the week of year and the flags, and return the fitted expression.

    Spark aggregates the data to one row per feature combination, a few hundred rows at any scale.
    Ridge regression on these sufficient statistics is equivalent to fitting on every row.
    """
    week_of_year = F.weekofyear("week_start_date")
    group_stats = (
        weeks.groupBy(week_of_year, *flag_cols)
        .agg(F.count("*"), F.sum("deviation"))
        .collect()
    )
    num_features = WEEKS_IN_YEAR + len(flag_cols)
    gram = PRIOR_WEEKS * np.eye(num_features)
    moments = np.zeros(num_features)
    for week, *flag_values, count, total in sorted(group_stats):
        features = np.concatenate(
            [np.arange(1, WEEKS_IN_YEAR + 1) == week, flag_values]
        )
        gram += count * np.outer(features, features)
        moments += total * features
    # Round so that the result does not depend on Spark's floating-point summation order.
    weights = np.linalg.solve(gram, moments).round(6).tolist()
    effect = F.element_at(F.lit(weights[:WEEKS_IN_YEAR]), week_of_year)
    for name, weight in zip(flag_cols, weights[WEEKS_IN_YEAR:]):
        effect += weight * F.col(name)
    return effect


def _with_log_units(weeks: DataFrame, units: Column) -> DataFrame:
    """Add ``log_units`` and its ``deviation`` from the listing mean."""
    listing_mean = F.avg("log_units").over(Window.partitionBy(*LISTING_KEY))
    log_transformed = weeks.withColumn("log_units", F.log1p(units))
    return log_transformed.withColumn("deviation", F.col("log_units") - listing_mean)


def _to_units(log_units: Column) -> Column:
    return F.round(F.greatest(F.expm1(log_units), F.lit(0.0)), 3)
