"""Retail demand reports: sales totals, assortment breadth and stock-outs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.calendar import year_month
from shelflift.functions.logic import only_if
from shelflift.functions.metrics import ratio, sum_measures
from shelflift.functions.parsing import to_date, to_number
from shelflift.models.campaigns import FLIGHT_PERIOD
from shelflift.models.sales import LISTING_KEY
from shelflift.operators.intervals import interval_join
from shelflift.operators.joins import join_table
from shelflift.operators.keys import resolve_products
from shelflift.operators.reshape import format_output
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.schemas import SALES_FEED


def channel_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up demand by month, channel and category, with subtotals and average selling price.

    Distinct counts are not additive, so demand is pre-aggregated to one row per retailer and one
    per product at the finest rollup grain. The rollup then only has to expand this small result.
    """
    warehouse = Warehouse.open(spark, source)
    measures = ["weeks", "units_sold", "gross_sales", "priced_units", "is_oos"]
    monthly = (
        warehouse["pos_weekly_demand"]
        .withColumn("weeks", F.lit(1))
        .withColumn("priced_units", only_if("gross_sales IS NOT NULL", "units_sold"))
        .groupBy(*LISTING_KEY, year_month("week_start_date").alias("year_month"))
        .agg(*sum_measures(measures))
    )
    channels = warehouse["dim_retailer"].select("retailer_id", "channel")
    categories = warehouse["dim_product"].select("product_id", "category")
    group_cols = ["year_month", "channel", "category"]
    preaggregated = (
        join_table(
            join_table(monthly, channels, ["retailer_id"]), categories, ["product_id"]
        )
        .groupingSets(
            [[*group_cols, key] for key in LISTING_KEY], *group_cols, *LISTING_KEY
        )
        .agg(*sum_measures(measures))
    )
    sum_exprs = {name: F.sum(only_if("product_id IS NULL", name)) for name in measures}
    levels = F.lit(["category", "channel", "month", "total"])
    rollup = preaggregated.rollup(*group_cols).agg(
        F.count_distinct("retailer_id").alias("retailers"),
        F.count_distinct("product_id").alias("products"),
        sum_exprs["units_sold"].alias("units_sold"),
        sum_exprs["gross_sales"].alias("gross_sales"),
        ratio(sum_exprs["gross_sales"], sum_exprs["priced_units"]).alias(
            "average_selling_price"
        ),
        ratio(sum_exprs["is_oos"], sum_exprs["weeks"]).alias("oos_share"),
        F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
    )
    return format_output(rollup.select("level", *rollup.columns[:-1]))


def approx_assortment_breadth(
    spark: SparkSession, source: Source, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct retailers, products and listings with sales by month, by year and overall.

    Tasks shuffle monthly HyperLogLog sketches instead of raw keys, and these are merged for the
    yearly and overall counts. The standard error is under 1 percent with the default of 14 bits.
    """
    warehouse = Warehouse.open(spark, source)
    sales = (
        warehouse[SALES_FEED]
        .filter(to_number("units_sold") > 0)
        .filter(to_date("week_start_date").isNotNull() & F.isnotnull("retailer_id"))
        .selectExpr(
            "upper(retailer_id) AS retailer_id",
            "product_key",
            "left(week_start_date, 7) AS month",
        )
    )
    sketch_keys = {
        "retailers": ["retailer_id"],
        "products": ["product_id"],
        "listings": LISTING_KEY,
    }
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*keys), sketch_bits).alias(name)
        for name, keys in sketch_keys.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketch_keys
    ]
    return (
        resolve_products(sales, "product_key", warehouse["stg_products"])
        .filter("product_id IS NOT NULL")
        .groupBy("month")
        .agg(F.count("*").alias("row_count"), *sketches)
        .withColumn("period", F.expr("explode(array(month, left(month, 4), 'all'))"))
        .groupBy("period")
        .agg(*sum_measures(["row_count"]), *estimates)
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Group consecutive stock-out weeks into spells, with lost units and affected campaign counts.

    An unreported week ends a spell. Lost units are estimated as the shortfall against the baseline.
    """
    warehouse = Warehouse.open(spark, source)
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("week_start_date")
    is_consecutive = F.datediff(
        "week_start_date", F.lag("week_start_date").over(listing_window)
    ).eqNullSafe(7)
    oos_weeks = (
        warehouse["pos_weekly_demand"]
        .filter("is_oos = 1")
        .withColumn("spell_start", only_if(~is_consecutive, "week_start_date"))
        .withColumn("first_week", F.max("spell_start").over(listing_window))
    )
    baselines = warehouse["baseline_selection"].select(*LISTING_KEY, "expected_units")
    shortfall = only_if(
        "expected_units IS NOT NULL", "greatest(expected_units - units_sold, 0)"
    )
    spells = (
        join_table(oos_weeks, baselines, LISTING_KEY)
        .groupBy(*LISTING_KEY, "first_week")
        .agg(
            F.max("week_start_date").alias("last_week"),
            F.count("*").alias("weeks"),
            F.sum("units_sold").alias("units_sold"),
            F.sum(shortfall).alias("lost_units"),
        )
    )
    spell_weeks = spells.withColumn(
        "offset", F.expr("explode(sequence(0, int(weeks) - 1))")
    )
    flights = warehouse["dim_campaign"].select(
        "campaign_id", "product_id", *FLIGHT_PERIOD
    )
    return format_output(
        interval_join(
            spell_weeks,
            flights,
            ["product_id"],
            "first_week + 7 * offset",
            FLIGHT_PERIOD,
            "left",
        )
        .groupBy(*spells.columns)
        .agg(F.count_distinct("campaign_id").alias("campaigns_affected"))
    )
