"""Promote approved event mappings to the event map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import first_match
from shelflift.functions.text import clean_name
from shelflift.models.funnel import EVENT_KEY
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import create_constant_table, union_all
from shelflift.plans.tables import publish
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize
from shelflift.sources.schemas import INPUT_SCHEMAS
from shelflift.sources.store import TableStore

EVENT_MAP_TABLE = "funnel_event_map"
# Maps each event type to its funnel stage.
EVENT_STAGES = {
    "impression": "awareness",
    "video_view": "awareness",
    "click": "consideration",
    "page_view": "consideration",
    "engaged_view": "consideration",
    "purchase": "conversion",
}


def event_mapping_promotion(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge approved event names into the stored map so that renamed events are counted again.

    A name is confirmed if its approvals agree on one type. It is ``added`` for each known platform
    that sends it unmapped, and a mapping of the same type pending review is marked ``signed_off``.
    Existing mappings keep their type and stage; invalid approvals are written to
    ``event_mapping_review``. The funnel tables are then republished using the merged map, which is
    returned with event counts for each mapping.
    """
    store = TableStore(spark, output_dir)
    warehouse = Warehouse.open(spark, source).with_store(store)
    event_map_df = warehouse[EVENT_MAP_TABLE]
    approvals_df = _get_approvals(warehouse)
    approved_types_df = _collect_types_by_name(
        approvals_df.filter("stage IS NOT NULL"), "event_type"
    )
    confirmed_df = join_table(
        approved_types_df.filter("size(types) = 1").selectExpr(
            "raw_event_name", "types[0] AS event_type"
        ),
        _build_stage_lookup(spark),
        ["event_type"],
    )
    usage_df = materialize(
        warehouse["stg_funnel_events"]
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("event_rows"), F.sum("event_count").alias("event_count")
        )
    )
    merged_df = materialize(
        _merge_event_map(event_map_df, confirmed_df, usage_df.select(*EVENT_KEY))
    )

    columns = INPUT_SCHEMAS[EVENT_MAP_TABLE].names
    store.replace(
        "event_mapping_review",
        _get_invalid_approvals(approvals_df, approved_types_df, event_map_df),
    )
    store.replace(EVENT_MAP_TABLE, merged_df.select(columns))
    publish(
        warehouse.refreshed(),
        store,
        "int_funnel_event_mapping",
        "fct_funnel_performance",
    )
    return join_table(merged_df.select(*columns, "action"), usage_df, EVENT_KEY).fillna(
        {"event_rows": 0}
    )


def _build_stage_lookup(spark: SparkSession) -> DataFrame:
    return create_constant_table(
        spark, list(EVENT_STAGES.items()), "event_type string, stage string"
    )


def _get_approvals(warehouse: Warehouse) -> DataFrame:
    approved_df = (
        warehouse["stg_ai_taxonomy_suggestions"]
        .filter("is_approved = 1 AND suggested_taxonomy_type = 'funnel_event'")
        .select(
            "suggestion_id",
            clean_name("raw_value").alias("raw_event_name"),
            F.col("suggested_canonical_value").alias("event_type"),
        )
    )
    return join_table(
        approved_df.filter("raw_event_name <> ''"),
        _build_stage_lookup(warehouse.spark),
        ["event_type"],
    )


def _collect_types_by_name(df: DataFrame, event_type_col: str) -> DataFrame:
    return df.groupBy("raw_event_name").agg(
        F.collect_set(event_type_col).alias("types")
    )


def _merge_event_map(
    event_map_df: DataFrame, confirmed_df: DataFrame, observed_events_df: DataFrame
) -> DataFrame:
    sign_off_condition = (
        "requires_human_review = 1 AND canonical_event_type = event_type"
    )
    existing_df = join_table(
        event_map_df, confirmed_df, ["raw_event_name"]
    ).withColumns(
        {
            "action": first_match({"signed_off": sign_off_condition}, otherwise="kept"),
            "requires_human_review": F.expr(
                f"if({sign_off_condition}, 0, requires_human_review)"
            ),
        }
    )
    known_platform_events_df = join_table(
        observed_events_df, event_map_df.select("platform"), ["platform"], "semi"
    )
    unmapped_df = join_table(known_platform_events_df, event_map_df, EVENT_KEY, "anti")
    added_df = join_table(
        unmapped_df, confirmed_df, ["raw_event_name"], "inner"
    ).selectExpr(
        *EVENT_KEY,
        "stage AS canonical_stage",
        "event_type AS canonical_event_type",
        "0 AS requires_human_review",
        "'added' AS action",
    )
    return union_all([existing_df, added_df])


def _get_invalid_approvals(
    approvals_df: DataFrame, approved_types_df: DataFrame, event_map_df: DataFrame
) -> DataFrame:
    mapped_types_df = _collect_types_by_name(
        event_map_df, "canonical_event_type"
    ).withColumnRenamed("types", "mapped")
    reason = first_match(
        {
            "not_an_event_type": "stage IS NULL",
            "approvals_disagree": "size(types) > 1",
            "contradicts_map": "exists(mapped, known -> known <> event_type)",
        }
    )
    joined_df = join_table(
        join_table(approvals_df, approved_types_df, ["raw_event_name"]),
        mapped_types_df,
        ["raw_event_name"],
    )
    return joined_df.select(*approvals_df.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
