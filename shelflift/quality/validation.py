"""Validate the three feeds against their data contracts: required fields, types and ranges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.calendar import is_monday
from shelflift.functions.logic import first_match
from shelflift.functions.parsing import is_blank, is_number, to_date, to_number
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import union_all
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.inputs import validate_inputs
from shelflift.sources.schemas import EVENT_FEED, PERFORMANCE_FEED, SALES_FEED
from shelflift.sources.store import TableStore

# Maps each rule name for a field to its failure condition, in evaluation order.
Rules = dict[str, Column]
Fields = dict[str, Callable[[str], Rules]]


def text(name: str) -> Rules:
    """Return the rules for a non-blank text column."""
    return {"missing": is_blank(name)}


def day(name: str) -> Rules:
    """Return the rules for a date column."""
    return {**text(name), "not_a_date": to_date(name).isNull()}


def monday(name: str) -> Rules:
    """Return the rules for a week start date column, which must fall on a Monday."""
    return {**day(name), "not_monday": ~is_monday(to_date(name))}


def number(name: str) -> Rules:
    """Return the rules for a numeric column that allows negative values."""
    return {**text(name), "not_a_number": ~is_number(name)}


def quantity(name: str) -> Rules:
    """Return the rules for a non-negative numeric column."""
    return {
        **number(name),
        "negative": F.col(name).contains("-") & (to_number(name) < 0),
    }


CONTRACT_FIELDS: dict[str, Fields] = {
    SALES_FEED: {
        "retailer_id": text,
        "product_key": text,
        "week_start_date": monday,
        "units_sold": number,
        "gross_sales": number,
    },
    PERFORMANCE_FEED: {
        "platform": text,
        "activity_date": day,
        "spend": quantity,
        "impressions": quantity,
        "clicks": quantity,
        "conversions": quantity,
        "revenue_attributed": quantity,
        "attribution_window": text,
        "currency": text,
    },
    EVENT_FEED: {
        "platform": text,
        "event_date": day,
        "raw_event_name": text,
        "raw_event_count": quantity,
    },
}


def source_contract_validation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split each feed into accepted and quarantined rows, and count the failures per rule.

    The tables ``<feed>_accepted`` and ``<feed>_quarantined`` together contain every input row
    unchanged. The quarantine table adds a ``broken_rules`` column.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    validate_inputs(spark, warehouse.input_dir, warehouse.inputs_read(CONTRACT_FIELDS))
    tables = {}
    for feed, fields in CONTRACT_FIELDS.items():
        tables[f"{feed}_accepted"], tables[f"{feed}_quarantined"] = split(
            warehouse[feed], fields
        )
    stored_tables = store.replace_all(tables)
    violations_df = union_all(
        stored_tables[f"{feed}_quarantined"].select(
            F.lit(feed).alias("source_table"), F.inline("broken_rules")
        )
        for feed in CONTRACT_FIELDS
    )
    failure_counts_df = violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("failed_rows")
    )
    feeds_df = union_all(
        warehouse[feed].select(F.lit(feed).alias("feed")) for feed in CONTRACT_FIELDS
    )
    return (
        join_table(
            failure_counts_df,
            feeds_df.groupBy("feed").count(),
            {"source_table": "feed"},
        )
        .withColumn("failed_share", F.expr("failed_rows / count"))
        .drop("count")
    )


def split(df: DataFrame, fields: Fields) -> tuple[DataFrame, DataFrame]:
    """Return valid and invalid rows; the latter list each field's first failure in ``broken_rules``."""
    failed_rules = {
        name: first_match(build_rules(name)) for name, build_rules in fields.items()
    }
    is_valid = F.coalesce(*failed_rules.values()).isNull()
    field_results = [
        F.struct(F.lit(name).alias("column_name"), failed_rule.alias("rule"))
        for name, failed_rule in failed_rules.items()
    ]
    violations = F.filter(
        F.array(*field_results), lambda result: result["rule"].isNotNull()
    )
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "broken_rules", violations
    )
