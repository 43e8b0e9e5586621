"""Incrementally refresh the stored lift table for the product weeks affected by new sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.incremental.patches import (
    compute_lift_for_weeks,
    get_affected_product_weeks,
)
from shelflift.models.lift import LIFT_GRAIN
from shelflift.operators.joins import filter_by_keys_with_hint
from shelflift.operators.reshape import format_output, union_all
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.schemas import SALES_FEED
from shelflift.sources.store import TableStore

LIFT_TABLE = "fct_marketing_lift"
PUBLISHED_COLUMNS = (
    *LIFT_GRAIN,
    "actual_units",
    "actual_sales",
    "absolute_unit_lift",
    "lift_confidence",
)


def lift_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cutoff: datetime | str = "2024-01-01 00:00:00",
) -> DataFrame:
    """Update the stored lift table with sales loaded since ``cutoff`` and return a change report.

    If ``output_dir`` has no lift table managed by this job, one is first built from the sales
    loaded before the cutoff. The report lists each combination of values whose row count changed,
    so a restated week appears as one deletion and one insertion. The job is idempotent: rerunning
    it produces the same table and report.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    is_new = F.col("loaded_at") >= F.lit(str(cutoff)).cast("timestamp_ntz")
    refresh_metadata = {"kept by": "refreshes", **warehouse.settings_mark(LIFT_TABLE)}
    if not store.has(LIFT_TABLE, refresh_metadata):
        initial_warehouse = warehouse.with_rows(
            SALES_FEED, warehouse[SALES_FEED].filter(~is_new)
        )
        store.replace(LIFT_TABLE, initial_warehouse[LIFT_TABLE], refresh_metadata)

    commit = store.latest(LIFT_TABLE)
    version_key = f"version before {cutoff}"
    version_before = commit.marks.get(version_key, str(commit.version))
    sales = warehouse[SALES_FEED]
    weeks = TableStore(spark).replace(
        "weeks", get_affected_product_weeks(warehouse, sales.filter(is_new))
    )
    store.upsert(
        LIFT_TABLE,
        compute_lift_for_weeks(warehouse, sales, weeks),
        weeks,
        {version_key: version_before},
    )

    before = filter_by_keys_with_hint(
        store.read(LIFT_TABLE, version=int(version_before)), weeks
    )
    after = filter_by_keys_with_hint(store.read(LIFT_TABLE), weeks)
    return format_output(
        union_all(
            [before.withColumn("old", F.lit(1)), after.withColumn("new", F.lit(1))]
        )
        .groupBy(*PUBLISHED_COLUMNS)
        .agg(F.count("old").alias("rows_before"), F.count("new").alias("rows_after"))
        .filter("rows_before <> rows_after")
    )
