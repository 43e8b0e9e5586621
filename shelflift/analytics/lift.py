"""Reports on campaign lift and measurement confidence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.calendar import quarter_label
from shelflift.functions.logic import first_match, flag, only_if, sum_if
from shelflift.functions.metrics import (
    IS_CLEAN,
    IS_CONFOUNDED,
    IS_MEASURABLE,
    ratio,
    sum_measures,
)
from shelflift.governance.entities import (
    SURVIVOR_ID_COLUMN,
    store_retailer_id_map,
    with_survivor_id,
)
from shelflift.models.baselines import select_baselines
from shelflift.models.lift import CAMPAIGN_WEEK_KEY, compute_lift
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import format_output, union_all
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize
from shelflift.settings import BASELINE_METHODS
from shelflift.sources.store import TableStore

HAS_UNIT_LIFT = "absolute_unit_lift IS NOT NULL"


def lift_by_confidence(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lift by campaign and confidence class, so clean weeks are reported separately.

    Actual and expected values are summed only where both are non-null, so they stay comparable.
    """
    return format_output(
        Warehouse.open(spark, source)["fct_marketing_lift"]
        .groupBy("campaign_id", "lift_confidence")
        .agg(
            F.count("*").alias("lift_rows"),
            F.count_distinct("retailer_id").alias("retailers"),
            *_lift_aggregates(),
        )
    )


def consolidated_retailer_lift(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Aggregate lift by campaign, confidence and retailer, merging confirmed duplicate accounts.

    Each weekly row keeps its original account's baseline and confidence class, so totals match
    ``lift_by_confidence``. The weekly rows are written to ``consolidated_marketing_lift`` with
    both the original and survivor ids.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    weekly_lift = with_survivor_id(
        warehouse["fct_marketing_lift"], store_retailer_id_map(warehouse, store)
    )
    method_expr = (
        "if(min(baseline_method) < max(baseline_method), 'mixed', min(baseline_method))"
    )
    group_cols = ["campaign_id", SURVIVOR_ID_COLUMN, "lift_confidence"]
    totals = (
        store.replace("consolidated_marketing_lift", weekly_lift)
        .groupBy(*group_cols)
        .agg(
            F.count_distinct("retailer_id").alias("accounts"),
            F.expr(method_expr).alias("baseline_method"),
            F.count("*").alias("lift_rows"),
            *_lift_aggregates(),
        )
    )
    retailer_names = warehouse["dim_retailer"].select("retailer_id", "retailer_name")
    enriched = join_table(totals, retailer_names, {SURVIVOR_ID_COLUMN: "retailer_id"})
    return format_output(
        enriched.select(
            *group_cols, "retailer_name", *totals.columns[len(group_cols) :]
        )
    )


def attributed_revenue_vs_pos_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare platform-attributed revenue with point-of-sale lift for each campaign.

    Both measure the same effect, so they must not be added together.
    """
    warehouse = Warehouse.open(spark, source)
    platform_totals = (
        warehouse["standard_performance"]
        .groupBy("campaign_id")
        .agg(*sum_measures(["spend", "revenue_attributed"]))
    )
    pos_lift = (
        warehouse["fct_marketing_lift"]
        .groupBy("campaign_id")
        .agg(
            F.sum(only_if(IS_CLEAN, "absolute_sales_lift")).alias("clean_sales_lift"),
            F.sum(only_if(IS_CONFOUNDED, "absolute_sales_lift")).alias(
                "confounded_sales_lift"
            ),
        )
    )
    campaigns = warehouse["dim_campaign"].select("campaign_id", "product_id")
    comparison = join_table(
        join_table(campaigns, platform_totals, ["campaign_id"]),
        pos_lift,
        ["campaign_id"],
    )
    return format_output(
        comparison.withColumns(
            {
                "platform_roas": ratio("revenue_attributed", "spend"),
                "lift_per_dollar": ratio("clean_sales_lift", "spend"),
                "claim_gap": F.expr("revenue_attributed - clean_sales_lift"),
            }
        )
    )


def retailer_lift_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize confounders by campaign and retailer and flag each campaign's cleanest retailer."""
    per_retailer = (
        Warehouse.open(spark, source)["fct_marketing_lift"]
        .filter(IS_MEASURABLE)
        .groupBy("campaign_id", "retailer_id", "baseline_method")
        .agg(
            F.sum(flag(IS_CLEAN)).alias("clean_rows"),
            F.sum("is_confirmed_promo_week").alias("promo_rows"),
            F.sum("is_oos").alias("oos_rows"),
            _pct_unit_lift(IS_CLEAN).alias("clean_pct_unit_lift"),
            _pct_unit_lift(IS_CONFOUNDED).alias("confounded_pct_unit_lift"),
            F.sum(flag(IS_CONFOUNDED)).alias("_confounded_rows"),
        )
    )
    # Each window partition has at most one row per account in the retailer master.
    campaign_window = Window.partitionBy("campaign_id").orderBy(
        F.desc("clean_rows"), "_confounded_rows", "retailer_id"
    )
    is_cleanest = (F.row_number().over(campaign_window) == 1) & F.expr("clean_rows > 0")
    return format_output(per_retailer.withColumn("is_cleanest", flag(is_cleanest)))


def baseline_method_sensitivity(
    spark: SparkSession, source: Source, *, methods: Sequence[str] = BASELINE_METHODS
) -> DataFrame:
    """Compute clean lift per campaign for each choice of preferred baseline method.

    Only baseline selection is repeated per method; sales are read and joined once.
    """
    warehouse = Warehouse.open(spark, source)
    scenarios = (
        warehouse["fct_pos_baseline"]
        .withColumn("preferred_method", F.explode(F.lit(list(methods))))
        .withColumn("is_preferred_method", flag("baseline_method = preferred_method"))
    )
    baselines = select_baselines(scenarios, ["preferred_method"])
    return format_output(
        compute_lift(warehouse["campaign_pos_weeks"], baselines)
        .filter(f"{IS_CLEAN} AND {HAS_UNIT_LIFT}")
        .groupBy("campaign_id", "preferred_method")
        .agg(
            F.count("*").alias("clean_rows"),
            F.sum(flag("baseline_method = preferred_method")).alias(
                "rows_on_preferred"
            ),
            F.sum("expected_units").alias("expected_units"),
            F.sum("absolute_unit_lift").alias("unit_lift"),
        )
        .withColumn("pct_unit_lift", ratio("unit_lift", "expected_units"))
    )


def shared_lift_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate clean lift evenly across overlapping campaigns to avoid double counting.

    A cell is a (product, retailer, week) combination. If a cell has duplicate records, the minimum
    lift is used.
    """
    cell_key = ["product_id", "retailer_id", "week_start_date"]
    campaign_cells = materialize(
        Warehouse.open(spark, source)["fct_marketing_lift"]
        .filter(f"{IS_CLEAN} AND {HAS_UNIT_LIFT}")
        .groupBy(*cell_key, "campaign_id")
        .agg(F.min("absolute_unit_lift").alias("claimed"))
    )
    cell_stats = campaign_cells.groupBy(*cell_key).agg(
        F.min("claimed").alias("lift"), F.count("*").alias("claimants")
    )
    return format_output(
        join_table(campaign_cells, cell_stats, cell_key)
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("cells"),
            F.sum(flag("claimants > 1")).alias("shared_cells"),
            F.sum("lift").alias("claimed_unit_lift"),
            F.sum(ratio("lift", "claimants")).alias("allocated_unit_lift"),
        )
    )


def franchise_quarter_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spend and clean sales lift by franchise and quarter without double counting.

    The denormalized report repeats spend per retailer and lift per campaign. Grouping sets
    deduplicate both in one pass: spend at campaign-week grain and lift at retailer-week grain.
    """
    week_key = ["franchise", "product_id", "week_start_date"]
    deduplicated = (
        Warehouse.open(spark, source)["rpt_marketing_effectiveness"]
        .groupingSets(
            [[*week_key, "campaign_id"], [*week_key, "retailer_id"]],
            *week_key,
            "campaign_id",
            "retailer_id",
        )
        .agg(
            F.min("weekly_spend").alias("spend"),
            F.min("weekly_revenue_attributed").alias("revenue"),
            F.min(only_if(IS_CLEAN, "absolute_sales_lift")).alias("lift"),
        )
    )
    return format_output(
        deduplicated.groupBy(
            "franchise",
            F.year("week_start_date").alias("fiscal_year"),
            quarter_label("week_start_date").alias("fiscal_quarter"),
        )
        .agg(
            F.count_distinct("campaign_id").alias("campaigns"),
            F.count_distinct("product_id").alias("products"),
            F.sum(only_if("campaign_id IS NOT NULL", "spend")).alias("spend"),
            F.sum(only_if("campaign_id IS NOT NULL", "revenue")).alias(
                "revenue_attributed"
            ),
            F.sum(only_if("campaign_id IS NULL", "lift")).alias("clean_sales_lift"),
        )
        .withColumn("lift_per_dollar", ratio("clean_sales_lift", "spend"))
    )


def lift_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's measurability status and its spend in weeks with no lift rows."""
    warehouse = Warehouse.open(spark, source)
    lift = warehouse["fct_marketing_lift"].select(*CAMPAIGN_WEEK_KEY, "lift_confidence")
    spend = warehouse["weekly_campaign_spend"].select(
        *CAMPAIGN_WEEK_KEY, "weekly_spend"
    )
    coverage = (
        union_all([lift, spend])
        .groupBy(*CAMPAIGN_WEEK_KEY)
        .agg(
            F.max(flag("lift_confidence IS NOT NULL")).alias("is_measured"),
            F.max(flag(IS_CLEAN)).alias("is_clean"),
            F.max(flag(IS_CONFOUNDED)).alias("is_confounded"),
            F.sum("weekly_spend").alias("spend"),
        )
        .groupBy("campaign_id")
        .agg(
            F.sum("is_measured").alias("measured_weeks"),
            F.sum("is_clean").alias("clean_weeks"),
            F.sum("is_confounded").alias("confounded_weeks"),
            F.sum("spend").alias("total_spend"),
            sum_if("is_measured = 0", "spend").alias("unreported_spend"),
        )
    )
    status = first_match(
        {
            "no_product": "product_id IS NULL",
            "bad_dates": "(start_date <= end_date) IS NOT TRUE",
            "no_sales": "coalesce(measured_weeks, 0) = 0",
            "measurable": "clean_weeks > 0",
            "confounded_only": "confounded_weeks > 0",
        },
        otherwise="incomplete_data",
    )
    metric_cols = ["measured_weeks", "clean_weeks", "total_spend", "unreported_spend"]
    campaigns = join_table(warehouse["dim_campaign"], coverage, ["campaign_id"])
    return format_output(
        campaigns.select("campaign_id", status.alias("status"), *metric_cols)
    ).fillna(0)


def _lift_aggregates() -> list[Column]:
    """Build unit and lift aggregates over rows where actual and expected are both non-null."""
    expected_sales = F.sum(only_if("absolute_sales_lift IS NOT NULL", "expected_sales"))
    return [
        F.sum(only_if(HAS_UNIT_LIFT, "actual_units")).alias("actual_units"),
        F.sum(only_if(HAS_UNIT_LIFT, "expected_units")).alias("expected_units"),
        F.sum("absolute_unit_lift").alias("unit_lift"),
        _pct_unit_lift().alias("pct_unit_lift"),
        F.sum("absolute_sales_lift").alias("sales_lift"),
        ratio(F.sum("absolute_sales_lift"), expected_sales).alias("pct_sales_lift"),
    ]


def _pct_unit_lift(condition: str = "true") -> Column:
    """Return total lift divided by total expected units for matching rows with non-null lift."""
    predicate = f"{condition} AND {HAS_UNIT_LIFT}"
    return ratio(
        F.sum(only_if(predicate, "absolute_unit_lift")),
        F.sum(only_if(predicate, "expected_units")),
    )
