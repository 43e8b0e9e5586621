"""Weekly sales anomaly detection using robust statistics. Anomalies need manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import only_if
from shelflift.functions.metrics import rounded_ratio
from shelflift.models.sales import LISTING_KEY
from shelflift.plans.warehouse import Source, Warehouse


def pos_sales_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    min_weeks: int = 8,
    spike_spreads: float = 10,
    price_factor: float = 3,
) -> DataFrame:
    """Detect weeks with a unit spike or price divergence relative to the listing's medians.

    A listing has at most one row per week, so its full history fits in one array and its medians
    are exact.

    Args:
        min_weeks: Listings with fewer weeks of history are skipped.
        spike_spreads: How far units must exceed their median, in median absolute deviations.
        price_factor: The factor by which a price must be above or below its median.
    """
    week_struct = F.struct(
        "week_start_date",
        F.col("units_sold").alias("units"),
        rounded_ratio("gross_sales", "units_sold", 2)
        .cast("decimal(21, 2)")
        .alias("price"),
    )
    weekly_df = (
        Warehouse.open(spark, source)["pos_weekly_demand"]
        .groupBy(*LISTING_KEY)
        .agg(F.collect_list(week_struct).alias("weeks"))
        .filter(F.size("weeks") >= min_weeks)
        .transform(_with_median, "weeks.units", "typical_units")
        .transform(_with_median, "array_compact(weeks.price)", "typical_price")
        .transform(
            _with_median,
            "transform(weeks.units, u -> abs(u - typical_units))",
            "spread",
        )
        .select(
            *LISTING_KEY, "typical_units", "typical_price", "spread", F.inline("weeks")
        )
    )
    is_spike = f"units - typical_units > {spike_spreads} * greatest(spread, 1)"
    is_divergent = f"price > {price_factor} * typical_price OR {price_factor} * price < typical_price"
    anomalies = F.array(
        _build_anomaly_struct("unit_spike", "units", is_spike),
        _build_anomaly_struct(
            "price_divergence", "price", f"typical_price > 0 AND ({is_divergent})"
        ),
    )
    exploded_df = weekly_df.select(*LISTING_KEY, "week_start_date", F.inline(anomalies))
    return exploded_df.filter("anomaly IS NOT NULL")


def _with_median(rows: DataFrame, values: str, name: str) -> DataFrame:
    middle_sum = "(get(_sorted, int((size(_sorted) - 1) / 2)) + get(_sorted, int(size(_sorted) / 2)))"
    return (
        rows.withColumn("_sorted", F.sort_array(F.expr(values)))
        .withColumn(name, F.expr(f"{middle_sum} * 0.5"))
        .drop("_sorted")
    )


def _build_anomaly_struct(anomaly_type: str, measure: str, condition: str) -> Column:
    value_fields = (
        f"double({measure}) AS observed, double(typical_{measure}) AS typical"
    )
    return only_if(condition, f"('{anomaly_type}' AS anomaly, {value_fields})")
