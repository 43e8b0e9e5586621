"""Streaming lift and data quality aggregates over the retail sales feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflift.functions.logic import flag, only_if
from shelflift.functions.metrics import IS_CLEAN, IS_CONFOUNDED, sum_measures
from shelflift.functions.parsing import to_date
from shelflift.incremental.patches import (
    get_affected_campaign_weeks,
    compute_lift_for_weeks,
    get_affected_product_weeks,
)
from shelflift.models.lift import CAMPAIGN_WEEK_KEY
from shelflift.models.sales import cast_and_flag_sales, with_units
from shelflift.operators.reshape import union_all
from shelflift.plans.warehouse import Warehouse
from shelflift.sources.schemas import SALES_FEED
from shelflift.sources.store import TableStore
from shelflift.streaming.runner import LandingZone, IncrementalAggregate, start_stream

WEEKLY_LIFT = "live_weekly_lift"
DAILY_FAULTS = "live_sales_faults"

FAULT_CONDITIONS = {
    "orphaned_product_rows": "dq_orphaned_product_key = 1",
    "orphaned_retailer_rows": "dq_orphaned_retailer_id = 1",
    "sign_mismatch_rows": "dq_units_sales_sign_mismatch = 1",
    "unreadable_rows": " OR ".join(
        f"{name} IS NULL"
        for name in (
            "retailer_id",
            "product_key",
            "week_start_date",
            "units_sold",
            "gross_sales",
        )
    ),
}
COUNT_CONDITIONS = {
    "row_count": "true",
    **FAULT_CONDITIONS,
    "faulty_rows": " OR ".join(FAULT_CONDITIONS.values()),
}


def start_lift_stream(
    warehouse: Warehouse, landing: LandingZone, store: TableStore
) -> StreamingQuery:
    """Start the ``live_weekly_lift`` stream: lift row counts and clean lift per campaign and week.

    Product weeks affected by a micro-batch are restaged and recomputed from all their raw rows
    received so far, so a restated week replaces the contribution of its earlier row.
    """

    def recompute_lift(
        history_df: DataFrame, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        current = warehouse.refreshed()
        affected_weeks = store.replace(
            f"{WEEKLY_LIFT}_last_batch", get_affected_product_weeks(current, batch_df)
        )
        lift = compute_lift_for_weeks(current, history_df.drop("_day"), affected_weeks)
        return aggregate_weekly_lift(lift), get_affected_campaign_weeks(
            current, affected_weeks
        )

    aggregate = IncrementalAggregate(
        store, WEEKLY_LIFT, to_date("week_start_date"), recompute_lift, gather=False
    )
    stream_df = landing.read(warehouse.spark, SALES_FEED)
    return start_stream(WEEKLY_LIFT, stream_df, aggregate.add, landing, store)


def start_sales_faults_stream(
    warehouse: Warehouse,
    landing: LandingZone,
    store: TableStore,
    *,
    alert_share: float = 0.1,
) -> StreamingQuery:
    """Start the ``live_sales_faults`` stream: faulty raw row counts and alerts per load date.

    Each micro-batch's counts are merged into the stored totals (one row per day). The stream
    itself is stateless, so Spark can still split skewed keys in the joins to master data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metadata = {"batch": str(batch_id)}
        if store.has(DAILY_FAULTS, batch_metadata):
            return
        current = warehouse.refreshed()
        flagged_df = cast_and_flag_sales(
            with_units(batch_df), current["products_raw"], current["retailers_raw"]
        )
        counts_df = flagged_df.select(
            F.to_date("loaded_at").alias("load_date"),
            *[
                flag(condition).alias(name)
                for name, condition in COUNT_CONDITIONS.items()
            ],
        )
        if store.has(DAILY_FAULTS):
            counts_df = union_all([counts_df, store.read(DAILY_FAULTS)])
        daily_df = counts_df.groupBy("load_date").agg(*sum_measures(COUNT_CONDITIONS))
        is_alert = flag(f"faulty_rows > {alert_share} * row_count")
        store.replace(
            DAILY_FAULTS, daily_df.withColumn("is_alert", is_alert), batch_metadata
        )

    stream_df = landing.read(warehouse.spark, SALES_FEED)
    return start_stream(DAILY_FAULTS, stream_df, process_batch, landing, store)


def aggregate_weekly_lift(lift: DataFrame) -> DataFrame:
    """Aggregate lift rows by campaign and week."""
    return lift.groupBy(*CAMPAIGN_WEEK_KEY).agg(
        F.count("*").alias("lift_rows"),
        F.sum(flag(IS_CLEAN)).alias("clean_rows"),
        F.sum(flag(IS_CONFOUNDED)).alias("confounded_rows"),
        F.sum(only_if(IS_CLEAN, "absolute_unit_lift")).alias("clean_unit_lift"),
        F.sum(only_if(IS_CLEAN, "absolute_sales_lift")).alias("clean_sales_lift"),
    )
