"""The date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.calendar import ad_week, calendar_attributes


def build_date_spine(
    spark: SparkSession,
    *,
    calendar_start: str,
    calendar_end: str,
    monday_ad_weeks: bool
) -> DataFrame:
    """Return one row per day with its advertising reporting week and calendar attributes."""
    days = F.sequence(
        F.lit(calendar_start).cast("date"), F.lit(calendar_end).cast("date")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(days).alias("date_day"))
        .withColumn("week_start_date", ad_week("date_day", monday_ad_weeks))
        .withColumns(calendar_attributes("date_day"))
    )
