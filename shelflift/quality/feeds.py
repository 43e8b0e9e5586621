"""Feed monitoring: source freshness, reporting gaps and retailer name drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflift.functions.calendar import calendar_week
from shelflift.functions.logic import first_match, flag
from shelflift.functions.parsing import to_date
from shelflift.functions.text import lower_without_spaces
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import union_all
from shelflift.operators.taxonomy import normalize
from shelflift.plans.catalog import TAXONOMY
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize
from shelflift.sources.schemas import FEED_DATES, SALES_FEED


def source_freshness(
    spark: SparkSession,
    source: Source,
    *,
    late_after_days: int = 14,
    warn_after_days: int = 14,
    error_after_days: int = 28,
) -> DataFrame:
    """Report data freshness and late-arriving row counts for each retailer and platform.

    Age is relative to the latest load of any feed, not the current date, so reruns are
    deterministic.
    """
    warehouse = Warehouse.open(spark, source)
    senders_df = materialize(
        union_all(_deliveries(warehouse, feed) for feed in FEED_DATES)
        .groupBy("source_table", "sender")
        .agg(
            F.count("*").alias("row_count"),
            F.max("load_date").alias("last_load_date"),
            F.max("data_date").alias("latest_data_date"),
            F.count_if(F.datediff("load_date", "data_date") > late_after_days).alias(
                "late_rows"
            ),
        )
    )
    max_load_date = senders_df.agg(F.max("last_load_date")).scalar()
    age = F.col("age_days")
    status = first_match(
        {"error": age > error_after_days, "warn": age > warn_after_days}, "pass"
    )
    freshness_df = senders_df.withColumn(
        "age_days", F.datediff(max_load_date, "last_load_date")
    )
    return freshness_df.withColumn("status", status)


def retailer_dropouts(
    spark: SparkSession, source: Source, *, min_weeks: int = 2
) -> DataFrame:
    """Find gaps of consecutive unreported weeks per retailer, flagging those still ongoing.

    The observation period ends at the latest week reported by any retailer.
    """
    weekly_df = materialize(
        Warehouse.open(spark, source)[SALES_FEED]
        .groupBy(
            F.upper("retailer_id").alias("retailer_id"),
            calendar_week(to_date("week_start_date")).alias("week"),
        )
        .agg(F.count_distinct("product_key").alias("products_before"))
    ).dropna()
    end_exclusive = weekly_df.agg(F.date_add(F.max("week"), 7)).scalar()
    next_report = F.lead("week").over(Window.partitionBy("retailer_id").orderBy("week"))
    return (
        weekly_df.withColumn("next_report", next_report)
        .withColumn(
            "last_dark_week", F.date_sub(F.coalesce("next_report", end_exclusive), 7)
        )
        .select(
            "retailer_id",
            F.date_add("week", 7).alias("first_dark_week"),
            "last_dark_week",
            F.expr("datediff(last_dark_week, week) DIV 7").alias("dark_weeks"),
            "products_before",
            flag("next_report IS NULL").alias("is_ongoing"),
        )
        .filter(F.col("dark_weeks") >= max(min_weeks, 1))
    )


def retailer_name_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find retailer names in the sales feed that differ from the master data.

    Names that differ only in case or spaces are flagged as cosmetic.
    """
    warehouse = Warehouse.open(spark, source)
    names_df = (
        warehouse[SALES_FEED]
        .filter("retailer_name IS NOT NULL")
        .select(
            F.upper("retailer_id").alias("retailer_id"),
            F.col("retailer_name").alias("pos_name"),
            to_date("week_start_date").alias("week"),
        )
        .groupBy("retailer_id", "pos_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
    )
    master_df = warehouse["stg_retailers"].selectExpr(
        "retailer_id", "retailer_name AS master_name"
    )
    return (
        join_table(
            names_df,
            master_df,
            ["retailer_id"],
            "inner",
            where="NOT pos_name <=> master_name",
        )
        .select(
            "retailer_id",
            "pos_name",
            "master_name",
            "row_count",
            "first_week",
            "last_week",
        )
        .withColumn(
            "is_cosmetic",
            flag(
                lower_without_spaces("pos_name") == lower_without_spaces("master_name")
            ),
        )
    )


def _deliveries(warehouse: Warehouse, feed: str) -> DataFrame:
    df = warehouse[feed]
    sender = F.upper("retailer_id")
    if feed != SALES_FEED:
        df = normalize(df, warehouse[TAXONOMY], ["platform"])
        sender = F.col("platform")
    return df.select(
        F.lit(feed).alias("source_table"),
        sender.alias("sender"),
        F.to_date("loaded_at").alias("load_date"),
        to_date(FEED_DATES[feed]).alias("data_date"),
    )
