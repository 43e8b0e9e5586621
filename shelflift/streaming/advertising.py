"""Streaming jobs for weekly spend, weekly funnel and impression reconciliation of the ad feeds."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflift.functions.calendar import ad_week
from shelflift.functions.logic import first_match
from shelflift.functions.metrics import AD_MEASURES
from shelflift.functions.parsing import to_date
from shelflift.incremental.months import append_by_month, get_month_partitions
from shelflift.models.funnel import WEEKLY_TOTAL_CONDITIONS, aggregate_weekly_funnel
from shelflift.models.performance import deduplicate_performance, weekly_spend
from shelflift.operators.dedupe import keep_first
from shelflift.operators.joins import join_table, filter_by_keys
from shelflift.operators.reshape import union_all
from shelflift.plans.warehouse import Warehouse
from shelflift.sources.schemas import EVENT_FEED, PERFORMANCE_FEED
from shelflift.sources.store import TableStore
from shelflift.streaming.runner import LandingZone, IncrementalAggregate, start_stream

WEEKLY_SPEND = "live_weekly_spend"
WEEKLY_FUNNEL = "live_weekly_funnel"
UNMAPPED_EVENTS = "live_unmapped_events"
RECONCILIATION = "live_impression_reconciliation"


def start_spend_stream(
    warehouse: Warehouse, landing: LandingZone, store: TableStore
) -> StreamingQuery:
    """Start the ``live_weekly_spend`` stream, keeping the earliest loaded row per performance id."""
    monday_ad_weeks = warehouse.settings.monday_ad_weeks

    def aggregate_log(log_df: DataFrame) -> DataFrame:
        return weekly_spend(
            _get_active_entries(log_df), monday_ad_weeks=monday_ad_weeks
        )

    week_expr = ad_week("activity_date", monday_ad_weeks)
    aggregate = _build_campaign_aggregate(
        store, WEEKLY_SPEND, "week_start_date", week_expr, aggregate_log
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = _materialize_batch(batch_df, aggregate)
        aggregate.add(
            _build_performance_changelog(warehouse, deduplicated_df, batch_id), batch_id
        )

    performance_stream = _deduplicate_performance_stream(warehouse, landing)
    return start_stream(
        WEEKLY_SPEND, performance_stream, process_batch, landing, store, "update"
    )


def start_funnel_stream(
    warehouse: Warehouse, landing: LandingZone, store: TableStore
) -> StreamingQuery:
    """Start the ``live_weekly_funnel`` stream, deduplicating redelivered events.

    Duplicates share an event date, so they are removed when their week is aggregated, without
    tracking all event ids. If the event map changed between deliveries, the later mapping applies.
    Unmapped events are also written, once each, to ``live_unmapped_events`` for review.
    """
    monday_ad_weeks = warehouse.settings.monday_ad_weeks
    total_conditions = {
        **WEEKLY_TOTAL_CONDITIONS,
        "weekly_unmapped_events": "canonical_stage IS NULL",
    }
    canonical_cols = ["canonical_stage", "canonical_event_type"]
    log_cols = ["event_id", "campaign_id", "event_date", *canonical_cols, "event_count"]

    def aggregate_log(log_df: DataFrame) -> DataFrame:
        latest_df = keep_first(log_df, ["event_id"], ["-entered_in"])
        return aggregate_weekly_funnel(
            latest_df, total_conditions, monday_ad_weeks=monday_ad_weeks
        )

    week_expr = ad_week("event_date", monday_ad_weeks)
    aggregate = _build_campaign_aggregate(
        store, WEEKLY_FUNNEL, "week_start_date", week_expr, aggregate_log
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = _map_event_batch(warehouse, batch_df)
        aggregate.add(
            events_df.selectExpr(*log_cols, f"{batch_id}L AS entered_in"), batch_id
        )
        _queue_for_review(
            store, events_df.filter("dq_unmapped_event = 1").distinct(), batch_id
        )

    event_stream = landing.read(warehouse.spark, EVENT_FEED)
    return start_stream(WEEKLY_FUNNEL, event_stream, process_batch, landing, store)


def start_impression_reconciliation_stream(
    warehouse: Warehouse,
    landing: LandingZone,
    store: TableStore,
    *,
    tolerance: float = 0.05,
) -> StreamingQuery:
    """Start the ``live_impression_reconciliation`` stream, comparing both feeds per campaign and day.

    A day is a ``match`` if impressions differ by at most ``tolerance`` times the performance feed's
    count. Until both feeds report a day, its status is ``performance_only`` or ``funnel_only``.
    """

    def aggregate_log(log_df: DataFrame) -> DataFrame:
        return _reconcile_impressions(_get_active_entries(log_df).distinct(), tolerance)

    aggregate = _build_campaign_aggregate(
        store, RECONCILIATION, "activity_date", F.col("activity_date"), aggregate_log
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = _materialize_batch(batch_df, aggregate)
        performance_df = batch_df.filter("performance IS NOT NULL").select(
            "performance.*"
        )
        events_df = _map_event_batch(
            warehouse, batch_df.filter("event IS NOT NULL").select("event.*")
        )
        impressions_df = events_df.filter(
            "canonical_event_type = 'impression'"
        ).selectExpr(
            "event_id", "campaign_id", "event_date AS activity_date", "event_count"
        )
        entries_df = union_all(
            [
                _build_performance_changelog(warehouse, performance_df, batch_id),
                impressions_df,
            ]
        )
        aggregate.add(entries_df.filter("activity_date IS NOT NULL"), batch_id)

    combined_stream = union_all(
        [
            _deduplicate_performance_stream(warehouse, landing).selectExpr(
                "struct(*) AS performance"
            ),
            landing.read(warehouse.spark, EVENT_FEED).selectExpr("struct(*) AS event"),
        ]
    )
    return start_stream(
        RECONCILIATION, combined_stream, process_batch, landing, store, "update"
    )


def _build_campaign_aggregate(
    store: TableStore,
    table: str,
    date_col: str,
    date_expr: Column,
    aggregate_log: Callable[[DataFrame], DataFrame],
) -> IncrementalAggregate:
    """Build an aggregate by campaign and ``date_col``; ``aggregate_log`` recomputes affected keys."""

    def recompute(
        log_df: DataFrame, new_entries_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        keys_df = new_entries_df.select("campaign_id", "_day").distinct()
        return aggregate_log(
            filter_by_keys(log_df, keys_df).drop("_day")
        ), keys_df.withColumnRenamed("_day", date_col)

    return IncrementalAggregate(store, table, date_expr, recompute)


def _queue_for_review(store: TableStore, unmapped_df: DataFrame, batch_id: int) -> None:
    """Append events not yet queued. Duplicates share a date, so only matching months are checked."""
    if store.has(UNMAPPED_EVENTS):
        months = get_month_partitions(unmapped_df, "event_date")
        if not months:
            return
        unmapped_df = join_table(
            unmapped_df, store.read(UNMAPPED_EVENTS, months), ["event_id"], "anti"
        )
    append_by_month(
        store, UNMAPPED_EVENTS, unmapped_df, "event_date", {"batch": str(batch_id)}
    )


def _reconcile_impressions(entries_df: DataFrame, tolerance: float) -> DataFrame:
    abs_diff = "abs(funnel_impressions - performance_impressions)"
    status = first_match(
        {
            "performance_only": "funnel_impressions IS NULL",
            "funnel_only": "performance_impressions IS NULL",
            "match": f"{abs_diff} <= {tolerance} * abs(performance_impressions)",
        },
        otherwise="mismatch",
    )
    return (
        entries_df.filter("impressions IS NOT NULL OR event_count IS NOT NULL")
        .groupBy("campaign_id", "activity_date")
        .agg(
            F.sum("impressions").alias("performance_impressions"),
            F.sum("event_count").alias("funnel_impressions"),
        )
        .withColumn("status", status)
    )


def _deduplicate_performance_stream(
    warehouse: Warehouse, landing: LandingZone
) -> DataFrame:
    """Deduplicate the performance stream, re-emitting the retained row whenever a duplicate arrives.

    Duplicates may differ in campaign and date. ``days_seen`` collects every combination, so that
    superseded entries can be found without scanning the whole log.
    """
    performance_stream = landing.read(warehouse.spark, PERFORMANCE_FEED)
    campaign_day = F.struct(
        "campaign_id", to_date("activity_date").alias("activity_date")
    )
    return deduplicate_performance(
        performance_stream, days_seen=F.collect_set(campaign_day)
    )


def _build_performance_changelog(
    warehouse: Warehouse, deduplicated_df: DataFrame, batch_id: int
) -> DataFrame:
    """Build log entries for standardized performance rows, plus retractions of earlier versions."""
    batch_warehouse = warehouse.refreshed().with_rows(
        "chosen_performance", deduplicated_df
    )
    entries_df = batch_warehouse["standard_performance"].selectExpr(
        "performance_id",
        "campaign_id",
        "activity_date",
        *AD_MEASURES,
        f"{batch_id}L AS entered_in",
    )
    retractions_df = deduplicated_df.filter("copies > 1").selectExpr(
        "performance_id", "inline(days_seen)", f"{batch_id}L AS withdrawn_in"
    )
    return union_all([entries_df, retractions_df])


def _get_active_entries(log_df: DataFrame) -> DataFrame:
    """Return the log entries that have not been retracted by a later micro-batch."""
    retractions_df = log_df.select("performance_id", "withdrawn_in").filter(
        "withdrawn_in IS NOT NULL"
    )
    entries_df = log_df.filter("withdrawn_in IS NULL").drop("withdrawn_in")
    is_retracted = "entered_in < withdrawn_in"
    performance_df = entries_df.filter("performance_id IS NOT NULL")
    active_df = join_table(
        performance_df, retractions_df, ["performance_id"], "anti", where=is_retracted
    )
    # Funnel entries have a null performance_id. They bypass the join to avoid skew on that key.
    return union_all([active_df, entries_df.filter("performance_id IS NULL")]).drop(
        "entered_in"
    )


def _map_event_batch(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    return warehouse.refreshed().with_rows(EVENT_FEED, events_df)[
        "int_funnel_event_mapping"
    ]


def _materialize_batch(
    batch_df: DataFrame, aggregate: IncrementalAggregate
) -> DataFrame:
    """Write a stateful micro-batch to the store and read it back.

    Otherwise each action on the batch would update the state again and run without adaptive execution.
    """
    return aggregate.store.replace(f"{aggregate.table}_last_batch", batch_df)
