"""Identify and recompute only the rows of each table that new feed rows can affect.

A patch runs the table's regular model on inputs filtered to the affected keys, so it applies the
same logic as a full build, even for late-arriving or duplicate rows.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.calendar import ad_week
from shelflift.functions.logic import Expression
from shelflift.functions.parsing import to_date
from shelflift.models.campaigns import FLIGHT_PERIOD
from shelflift.models.lift import CAMPAIGN_WEEK_KEY
from shelflift.operators.intervals import interval_join
from shelflift.operators.joins import join_table, filter_by_keys_with_hint
from shelflift.operators.keys import resolve_products
from shelflift.operators.packing import apply_with_packed_strings
from shelflift.operators.reshape import union_all
from shelflift.operators.sieve import split_by_bloom_filter
from shelflift.plans.warehouse import Warehouse
from shelflift.sources.schemas import (
    EVENT_FEED,
    FEED_DATES,
    PERFORMANCE_FEED,
    SALES_FEED,
)
from shelflift.sources.store import TableStore

WEEK_COLUMN = "week_start_date"

# Tables where each row derives from one feed record, mapped to (feed, ID column, upstream table).
RECORD_TABLES = {
    "stg_marketing_performance": (PERFORMANCE_FEED, "performance_id", PERFORMANCE_FEED),
    "fct_marketing_performance": (
        PERFORMANCE_FEED,
        "performance_id",
        "stg_marketing_performance",
    ),
    "stg_funnel_events": (EVENT_FEED, "event_id", EVENT_FEED),
    "int_funnel_event_mapping": (EVENT_FEED, "event_id", "stg_funnel_events"),
    "fct_funnel_performance": (EVENT_FEED, "event_id", "int_funnel_event_mapping"),
}

# A table's affected keys and, for each input to filter, the expressions that derive those keys.
RefreshScope = tuple[DataFrame, Mapping[str, Mapping[str, Expression]]]


def apply_pending_deliveries(warehouse: Warehouse, table: str) -> bool:
    """Patch a table that is stale only due to new deliveries. Return whether it was patched."""
    stored_metadata = warehouse.store.latest(table).marks
    current_metadata = warehouse.marks(table)
    if {
        key
        for key in current_metadata
        if stored_metadata.get(key) != current_metadata[key]
    } != {"deliveries"}:
        return False
    offsets = json.loads(stored_metadata["deliveries"])
    pending = {
        feed: warehouse.delivered(feed, offset) for feed, offset in offsets.items()
    }
    if table == "stg_pos_weekly":
        warehouse.store.upsert(
            table,
            *_build_staged_sales_patch(warehouse, offsets[SALES_FEED]),
            current_metadata,
        )
        return True
    scope = _get_refresh_scope(
        warehouse, table, {feed: df for feed, df in pending.items() if df is not None}
    )
    if scope is None:
        return False
    # Materialize the keys so they are computed once and are cheap to count.
    keys = TableStore(warehouse.spark).replace("keys", scope[0].distinct())
    filtered_warehouse = warehouse
    for source, key_exprs in scope[1].items():
        affected = filter_by_keys_with_hint(warehouse[source], keys, **key_exprs)
        filtered_warehouse = filtered_warehouse.with_rows(source, affected)
    updates = filtered_warehouse.compute(table)
    if table == "int_product_key_resolution":
        # This is the only table that also gets rows from unfiltered inputs.
        updates = filter_by_keys_with_hint(updates, keys)
    warehouse.store.upsert(table, updates, keys, current_metadata)
    return True


def get_affected_product_weeks(
    warehouse: Warehouse, sales: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the resolved product IDs and weeks in raw sales, plus any extra key columns."""
    keys = (
        sales.withColumns(_sales_key())
        .select("product_key", WEEK_COLUMN, *extra_cols)
        .distinct()
    )
    resolved = resolve_products(keys, "product_key", warehouse["stg_products"])
    return resolved.select("product_id", WEEK_COLUMN, *extra_cols).dropna(
        subset=["product_id", WEEK_COLUMN]
    )


def get_affected_campaign_weeks(
    warehouse: Warehouse, product_weeks: DataFrame
) -> DataFrame:
    """Return the campaign weeks whose lift depends on the given product weeks."""
    flights = warehouse["dim_campaign"].select(
        "campaign_id", "product_id", *FLIGHT_PERIOD
    )
    return interval_join(
        product_weeks, flights, ["product_id"], WEEK_COLUMN, FLIGHT_PERIOD
    ).select(*CAMPAIGN_WEEK_KEY)


def compute_lift_for_weeks(
    warehouse: Warehouse, sales: DataFrame, product_weeks: DataFrame
) -> DataFrame:
    """Compute lift for the given product weeks, staging only the raw sales they depend on."""
    flights = warehouse["dim_campaign"].select("product_id", *FLIGHT_PERIOD)
    weeks_with_sku = join_table(
        product_weeks.hint("merge"), warehouse["stg_products"], ["product_id"], "inner"
    )
    keys = interval_join(
        weeks_with_sku, flights, ["product_id"], WEEK_COLUMN, FLIGHT_PERIOD, "semi"
    ).selectExpr(
        "explode(array(upper(product_id), sku)) AS folded_key",
        f"string({WEEK_COLUMN}) AS week",
    )
    keys = TableStore(warehouse.spark).replace("keys", keys.distinct())
    join_keys = {"upper(product_key)": "folded_key", WEEK_COLUMN: "week"}
    candidates, _ = split_by_bloom_filter(sales, keys, join_keys)
    matched_sales = apply_with_packed_strings(
        candidates,
        ["product_key", WEEK_COLUMN],
        lambda df: join_table(df, keys.hint("merge"), join_keys, "inner"),
    )
    staged = warehouse.with_rows(SALES_FEED, matched_sales)["stg_pos_weekly"]
    lift = warehouse.with_rows("stg_pos_weekly", staged)["fct_marketing_lift"]
    return filter_by_keys_with_hint(lift, product_weeks)


def _sales_key() -> dict[str, Column]:
    return {"retailer_id": F.upper("retailer_id"), WEEK_COLUMN: to_date(WEEK_COLUMN)}


def _build_staged_sales_patch(
    warehouse: Warehouse, offset: int
) -> tuple[DataFrame, DataFrame]:
    """Stage new sales with earlier rows for the same keys. Return the result and keys to replace.

    Staging keeps a row for every key, so only keys already stored can have earlier versions. New
    rows therefore need no join, and readers of the patch look up only the restated keys.
    """
    new_sales = warehouse.delivered(SALES_FEED, offset)
    key_cols = ["retailer_id", "product_key", WEEK_COLUMN]
    stored_keys = warehouse.store.read("stg_pos_weekly").select(key_cols)
    restated_keys = filter_by_keys_with_hint(
        stored_keys, new_sales.withColumns(_sales_key()).select(key_cols)
    )
    keys = TableStore(warehouse.spark).replace("keys", restated_keys.distinct())
    prior_sales = warehouse.before_deliveries(SALES_FEED, offset)
    prior_versions = filter_by_keys_with_hint(prior_sales, keys, **_sales_key())
    return (
        warehouse.with_rows(SALES_FEED, prior_versions.unionByName(new_sales)).compute(
            "stg_pos_weekly"
        ),
        keys,
    )


def _get_refresh_scope(
    warehouse: Warehouse, table: str, pending: Mapping[str, DataFrame]
) -> RefreshScope | None:
    """Return the refresh scope, or None for the health check, which recomputes full-table totals."""

    def select_sales_keys(product_key_alias: str) -> DataFrame:
        normalized = pending[SALES_FEED].withColumns(_sales_key())
        return normalized.selectExpr(
            "retailer_id", f"product_key AS {product_key_alias}", WEEK_COLUMN
        )

    if table in RECORD_TABLES:
        feed, id_col, source = RECORD_TABLES[table]
        return pending[feed].select(id_col), {source: {}}
    match table:
        case "int_product_key_resolution":
            keys = select_sales_keys("raw_key").select("raw_key")
            return keys, {"stg_pos_weekly": {"raw_key": "product_key"}}
        case "fct_pos_weekly":
            keys = select_sales_keys("product_key_raw")
            return keys, {"stg_pos_weekly": {"product_key_raw": "product_key"}}
        case "fct_marketing_lift":
            return get_affected_product_weeks(
                warehouse, pending[SALES_FEED], "retailer_id"
            ), {"fct_pos_weekly": {}}
        case "rpt_marketing_effectiveness":
            return _get_report_refresh_scope(warehouse, pending)
    return None


def _get_report_refresh_scope(
    warehouse: Warehouse, pending: Mapping[str, DataFrame]
) -> RefreshScope:
    def build_week_key(date_expr: Expression) -> dict[str, Column]:
        return {WEEK_COLUMN: ad_week(date_expr, warehouse.settings.monday_ad_weeks)}

    def get_affected_keys(feed: str, df: DataFrame) -> DataFrame:
        if feed == SALES_FEED:
            return get_affected_campaign_weeks(
                warehouse, get_affected_product_weeks(warehouse, df)
            )
        if feed == PERFORMANCE_FEED:
            # A new version of a record may supersede one from a different campaign or week.
            df = filter_by_keys_with_hint(warehouse[feed], df.select("performance_id"))
        return df.withColumns(build_week_key(to_date(FEED_DATES[feed]))).select(
            *CAMPAIGN_WEEK_KEY
        )

    return union_all(get_affected_keys(feed, df) for feed, df in pending.items()), {
        "fct_marketing_lift": {},
        "stg_marketing_performance": build_week_key("activity_date"),
        "int_funnel_event_mapping": build_week_key("event_date"),
    }
