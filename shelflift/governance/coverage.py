"""Mapping coverage reports and review queues for unmapped raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.calendar import quarter_label
from shelflift.functions.logic import only_if
from shelflift.functions.metrics import ratio, sum_measures
from shelflift.models.funnel import EVENT_KEY
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.operators.graph import resolve_chains
from shelflift.operators.joins import join_table
from shelflift.operators.ranking import add_row_number
from shelflift.operators.reshape import count_values
from shelflift.operators.taxonomy import (
    MAPPING_KEY,
    get_canonical_values,
    normalize_values,
)
from shelflift.plans.catalog import TAXONOMY
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize


def taxonomy_normalize_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw value in a governed column with its normalized value, mapped flag and row count."""
    warehouse = Warehouse.open(spark, source)
    value_counts_df = count_values(
        {
            table: warehouse[table].select(*columns)
            for table, columns in GOVERNED_COLUMNS.items()
        }
    )
    mappings_df = warehouse[TAXONOMY].filter(
        "taxonomy_type <> 'product_status' OR lookup_source = 'raw'"
    )
    return normalize_values(value_counts_df, mappings_df).selectExpr(
        "* EXCEPT (row_count)", "row_count"
    )


def get_value_usage(warehouse: Warehouse) -> DataFrame:
    """Return ``is_mapped`` and ``source_rows`` per ``taxonomy_type`` and ``raw_value`` in the inputs."""
    return (
        taxonomy_normalize_values(warehouse.spark, warehouse)
        .groupBy(F.col("column_name").alias("taxonomy_type"), "raw_value")
        .agg(
            F.max("is_mapped").alias("is_mapped"),
            F.sum("row_count").alias("source_rows"),
        )
    )


def taxonomy_alias_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each mapping transitively and count the source rows that use it.

    Staging applies only one hop, so multi-hop values are only partially normalized, and values
    in a cycle never resolve.
    """
    warehouse = Warehouse.open(spark, source)
    edges_df = get_canonical_values(warehouse[TAXONOMY]).toDF(
        *MAPPING_KEY, "first_value"
    )
    chains_df = resolve_chains(edges_df, ["taxonomy_type"], "raw_value", "first_value")
    return join_table(chains_df, get_value_usage(warehouse), MAPPING_KEY).selectExpr(
        *chains_df.columns,
        "int(hops IS NULL) AS is_cyclic",
        "coalesce(source_rows, 0) AS source_rows",
    )


def suggestion_review_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Rank pending suggestions for review, with unmapped row counts and prior rejections.

    Suggestions are ranked per taxonomy type by confidence, then unmapped rows, both descending.
    """
    warehouse = Warehouse.open(spark, source)
    suggestion_key = [
        "suggested_taxonomy_type",
        "raw_value",
        "suggested_canonical_value",
    ]
    is_pending = "is_pending_review = 1"
    pending_df = (
        warehouse["stg_ai_taxonomy_suggestions"]
        .dropna(subset=suggestion_key)
        .groupBy(*suggestion_key)
        .agg(
            F.min(only_if(is_pending, "suggestion_id")).alias("suggestion_id"),
            F.sum("is_pending_review").alias("pending_count"),
            F.max(only_if(is_pending, "model_confidence"))
            .cast("double")
            .alias("top_confidence"),
            F.sum("is_rejected").alias("times_rejected"),
        )
        .filter("pending_count > 0")
    )
    unmapped_df = get_value_usage(warehouse).filter("is_mapped = 0")
    queue_df = join_table(
        pending_df, unmapped_df, dict(zip(suggestion_key, MAPPING_KEY))
    ).selectExpr(*pending_df.columns, "coalesce(source_rows, 0) AS unmapped_rows")
    order_by = [
        F.desc_nulls_last("top_confidence"),
        F.desc("unmapped_rows"),
        F.asc("suggestion_id"),
    ]
    return add_row_number(
        queue_df, ["suggested_taxonomy_type"], order_by, "queue_position"
    )


def unmapped_event_review(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the volume of each unmapped event name by quarter, for the quarterly funnel review."""
    is_unmapped = "dq_unmapped_event = 1"
    quarter = F.concat(F.year("event_date"), F.lit("-"), quarter_label("event_date"))
    event_stats_df = materialize(
        Warehouse.open(spark, source)["int_funnel_event_mapping"]
        .groupBy(quarter.alias("quarter"), *EVENT_KEY, "dq_unmapped_event")
        .agg(
            F.count("*").alias("event_rows"),
            *sum_measures(["event_count"]),
            F.count_distinct(only_if(is_unmapped, "campaign_id")).alias("campaigns"),
            F.min("event_date").alias("first_date"),
        )
    )
    unmapped_df = event_stats_df.filter(is_unmapped)
    totals_df = event_stats_df.groupBy("quarter", "platform").agg(
        F.sum("event_rows").alias("all_rows")
    )
    first_seen_df = unmapped_df.groupBy(*EVENT_KEY).agg(
        F.min("first_date").alias("first_seen")
    )
    with_totals_df = join_table(
        unmapped_df, totals_df, ["quarter", "platform"], nulls_match=True
    )
    return join_table(
        with_totals_df, first_seen_df, EVENT_KEY, nulls_match=True
    ).select(
        "quarter",
        *EVENT_KEY,
        "event_rows",
        "event_count",
        "campaigns",
        ratio("event_rows", "all_rows").alias("row_share"),
        "first_seen",
    )
