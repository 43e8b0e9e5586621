"""Duplicate record audits: source conflicts, staging reconciliation and fact table grain checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import first_match, flag, only_if
from shelflift.functions.parsing import parse_columns, to_number
from shelflift.models.lift import LIFT_GRAIN
from shelflift.models.sales import LISTING_KEY, SALES_DEDUP_KEY
from shelflift.operators.checks import check_grain
from shelflift.operators.keys import resolve_products
from shelflift.operators.reshape import format_output, union_all
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.schemas import PERFORMANCE_FEED, SALES_FEED

# The columns expected to uniquely identify a row in each fact table.
FACT_GRAINS = {
    "fct_marketing_performance": (
        "campaign_id",
        "platform",
        "activity_date",
        "attribution_window",
    ),
    "fct_funnel_performance": ("event_id",),
    "fct_pos_weekly": (*LISTING_KEY, "week_start_date"),
    "fct_pos_baseline": (*LISTING_KEY, "baseline_method"),
    "fct_marketing_lift": LIFT_GRAIN,
}

_AMOUNT_COLUMNS = ("units_sold", "gross_sales")


def grain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each fact table is unique at its documented grain. Run this before aggregating."""
    warehouse = Warehouse.open(spark, source).with_pinned("stg_pos_weekly")
    return union_all(
        check_grain(warehouse[name], grain).select(F.lit(name).alias("model"), "*")
        for name, grain in FACT_GRAINS.items()
    )


def duplicate_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate performance, sales and baseline records with min, max and kept values."""
    warehouse = Warehouse.open(spark, source)

    def find_duplicates(
        table: str, keys: tuple[str, ...], value_col: str, kept_value: Column
    ) -> DataFrame:
        padded_keys = [*keys, "string(NULL)", "string(NULL)"][:3]
        is_conflict = "min(value) < max(value) OR count(value) NOT IN (0, count(*))"
        return (
            warehouse[table]
            .withColumn("value", to_number(value_col))
            .groupBy(
                *[F.expr(f"{key} AS key_{i}") for i, key in enumerate(padded_keys, 1)]
            )
            .agg(
                F.count("*").alias("copies"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                flag(is_conflict).alias("is_conflict"),
                kept_value.alias("kept_value"),
            )
            .filter("copies > 1")
            .select(F.lit(table).alias("source_table"), "*")
        )

    min_nulls_first = only_if("count(value) = count(*)", "min(value)")
    baseline_key = ("retailer_id", "product_key", "baseline_method")
    duplicate_dfs = [
        find_duplicates(
            PERFORMANCE_FEED,
            ("performance_id",),
            "spend",
            F.min_by("value", "load_seq"),
        ),
        find_duplicates(SALES_FEED, SALES_DEDUP_KEY, "units_sold", min_nulls_first),
        find_duplicates(
            "pos_baseline_history_raw", baseline_key, "avg_weekly_units", F.lit(None)
        ),
    ]
    return format_output(union_all(duplicate_dfs))


def pos_sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw sales rows by retailer and staging outcome. Totals match the raw table.

    Discarded duplicates are not identified individually: their totals are the raw totals minus
    the staged totals, which decimal arithmetic keeps exact.
    """
    warehouse = Warehouse.open(spark, source)
    outcome = first_match(
        {
            "return_sign_mismatch": "dq_units_sales_sign_mismatch = 1",
            "return": "is_return_adjustment = 1",
            "unresolved_product": "product_id IS NULL",
            "unreadable": "units_sold IS NULL OR week_start_date IS NULL",
        },
        otherwise="usable",
    )
    staged_df = resolve_products(
        warehouse["stg_pos_weekly"], "product_key", warehouse["stg_products"]
    )
    raw_df = warehouse[SALES_FEED].withColumns(parse_columns(numbers=_AMOUNT_COLUMNS))
    signed_totals_df = union_all(
        [
            _aggregate_by_outcome(raw_df, F.lit("discarded_duplicate")).withColumn(
                "sign", F.lit(1)
            ),
            _aggregate_by_outcome(staged_df, outcome).selectExpr(
                "* EXCEPT (outcome)",
                "stack(2, outcome, 1, 'discarded_duplicate', -1) AS (outcome, sign)",
            ),
        ]
    )
    net_amounts = [
        only_if(
            f"sum(sign * known_{name}) > 0", f"sum(if(sign > 0, {name}, -{name}))"
        ).alias(name)
        for name in _AMOUNT_COLUMNS
    ]
    return format_output(
        signed_totals_df.groupBy("retailer_id", "outcome")
        .agg(F.expr("sum(sign * row_count)").alias("row_count"), *net_amounts)
        .filter("row_count > 0")
    )


def _aggregate_by_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    return df.groupBy(
        F.upper("retailer_id").alias("retailer_id"), outcome.alias("outcome")
    ).agg(
        F.count("*").alias("row_count"),
        *[F.sum(name).alias(name) for name in _AMOUNT_COLUMNS],
        *[F.count(name).alias(f"known_{name}") for name in _AMOUNT_COLUMNS],
    )
