"""Data quality flag trends. A rising count is often the first sign that a source has changed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.calendar import calendar_week
from shelflift.functions.logic import flag
from shelflift.functions.metrics import sum_measures
from shelflift.models.summary import COUNTED_FLAGS
from shelflift.operators.reshape import union_all
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.store import TableStore

MONITORED_FLAGS = {
    "stg_pos_weekly": COUNTED_FLAGS["stg_pos_weekly"],
    "stg_marketing_performance": ("dq_null_spend", "dq_duplicate_record"),
    "fct_funnel_performance": ("dq_null_event_count", "dq_unmapped_event"),
}


def dq_flag_weekly_alerts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count each monitored flag by load week and alert on week-over-week increases.

    Writes the history to ``dq_flag_history`` and the alerts to ``dq_flag_alerts``. Both are fully
    overwritten, because a late-arriving duplicate changes the flags of rows loaded much earlier.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    window = Window.partitionBy("source_table", "dq_flag").orderBy("load_week")
    gap_days = F.datediff("load_week", F.lag("load_week").over(window))
    prev_count = F.when(gap_days == 7, F.lag("count_flagged").over(window)).when(
        gap_days > 7, 0
    )
    history_df = store.replace(
        "dq_flag_history",
        union_all(
            _count_flags_by_week(table, warehouse[table]) for table in MONITORED_FLAGS
        )
        .select("source_table", "dq_flag", "load_week", "row_count", "count_flagged")
        .withColumn("previous_count", prev_count)
        .withColumn("is_alert", flag("count_flagged > previous_count")),
    )
    store.replace("dq_flag_alerts", history_df.filter("is_alert = 1"))
    return history_df


def _count_flags_by_week(table: str, df: DataFrame) -> DataFrame:
    flags = list(MONITORED_FLAGS[table])
    return (
        df.groupBy(calendar_week("date(_loaded_at)").alias("load_week"))
        .agg(F.count("*").alias("row_count"), *sum_measures(flags))
        .unpivot(["load_week", "row_count"], flags, "dq_flag", "count_flagged")
        .withColumn("source_table", F.lit(table))
    )
