"""SCD Type 2 history of the taxonomy, with one version per mapping change."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.parsing import to_date
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.operators.dedupe import keep_first
from shelflift.operators.intervals import Period, interval_join
from shelflift.operators.reshape import count_values, format_output, union_all
from shelflift.operators.taxonomy import (
    MAPPING_KEY,
    normalize_values,
    get_fallback_value,
)
from shelflift.plans.catalog import TAXONOMY
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.schemas import FEED_DATES
from shelflift.sources.store import TableStore

HISTORY_TABLE = "taxonomy_history"
FIRST_DAY = "DATE '1900-01-01'"
LAST_DAY = "DATE '9999-12-31'"


def taxonomy_history_merge(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Merge the mappings that start before ``cutoff``, then the rest, and return the stored history.

    The second batch closes the stored versions that it supersedes. Versions no longer present in
    the sources are retained.
    """
    taxonomy_df = Warehouse.open(spark, source)[TAXONOMY]
    store = TableStore(spark, output_dir)
    on_or_after_cutoff = (
        F.col("effective_start_date") >= F.lit(cutoff).cast("date")
    ).eqNullSafe(True)
    for batch_filter in (~on_or_after_cutoff, on_or_after_cutoff):
        merge_changes(store, taxonomy_df.filter(batch_filter))
    return format_output(store.read(HISTORY_TABLE))


def taxonomy_as_of_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find feed values whose point-in-time mapping differs from the undated mapping used in staging."""
    warehouse = Warehouse.open(spark, source)
    feed_dfs = {
        feed: warehouse[feed].select(
            F.col(date_col).alias("day"), *GOVERNED_COLUMNS[feed]
        )
        for feed, date_col in FEED_DATES.items()
    }
    daily_counts_df = count_values(feed_dfs, by=["day"]).withColumn(
        "day", to_date("day")
    )
    history_df = build_scd2_versions(
        _to_change_records(warehouse[TAXONOMY])
    ).selectExpr(
        "taxonomy_type AS column_name",
        "raw_value",
        "canonical_value",
        "valid_from",
        f"coalesce(valid_to, {LAST_DAY}) AS valid_to",
    )
    validity_period = Period("valid_from", "valid_to")
    as_of_value = F.coalesce(
        "canonical_value", get_fallback_value("column_name", "raw_value")
    )
    as_of_df = (
        interval_join(
            daily_counts_df,
            history_df,
            ["column_name", "raw_value"],
            "day",
            validity_period,
            "left",
        )
        .withColumn("as_of_value", as_of_value)
        .drop("canonical_value")
    )
    return (
        normalize_values(as_of_df, warehouse[TAXONOMY])
        .withColumnRenamed("normalized_value", "undated_value")
        .filter("day IS NOT NULL AND as_of_value <> undated_value")
        .groupBy(
            "source_table", "column_name", "raw_value", "as_of_value", "undated_value"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def merge_changes(store: TableStore, mappings_df: DataFrame) -> None:
    """Merge a batch of taxonomy rows into the stored history. Idempotent and order-independent."""
    changes_df = _to_change_records(mappings_df)
    if store.has(HISTORY_TABLE):
        changes_df = union_all(
            [store.read(HISTORY_TABLE).select(*changes_df.columns), changes_df]
        )
    store.replace(HISTORY_TABLE, build_scd2_versions(changes_df))


def build_scd2_versions(changes_df: DataFrame) -> DataFrame:
    """Build numbered versions per mapping, each ending no later than the day before the next starts.

    The declared end date is retained alongside the effective one because a late-arriving change
    may fall between two stored versions.
    """
    end_date_desc = F.expr("-unix_date(_declared_end)")
    deduped_df = keep_first(
        changes_df, [*MAPPING_KEY, "valid_from"], ["canonical_value", end_date_desc]
    )
    version_window = Window.partitionBy(*MAPPING_KEY).orderBy("valid_from")
    day_before_next_version = F.date_sub(F.lead("valid_from").over(version_window), 1)
    return deduped_df.select(
        *MAPPING_KEY,
        "valid_from",
        F.least("_declared_end", day_before_next_version).alias("valid_to"),
        "canonical_value",
        F.row_number().over(version_window).alias("version"),
        "_declared_end",
    )


def _to_change_records(mappings_df: DataFrame) -> DataFrame:
    return mappings_df.dropna(subset=[*MAPPING_KEY, "canonical_value"]).selectExpr(
        *MAPPING_KEY,
        f"coalesce(effective_start_date, {FIRST_DAY}) AS valid_from",
        "canonical_value",
        "effective_end_date AS _declared_end",
    )
