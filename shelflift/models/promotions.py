"""Retail promotion calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import flag
from shelflift.functions.parsing import parse_columns
from shelflift.models.retailers import flag_unknown_retailers
from shelflift.operators.intervals import Period, flag_covered

# Promotions join on the raw product key, not the resolved product ID.
PROMO_KEY = ("retailer_id", "product_key")
PROMO_PERIOD = Period("promo_start_date", "promo_end_date")


def stage_promotions(calendar: DataFrame, raw_retailers: DataFrame) -> DataFrame:
    """Cast columns and flag null discounts and unknown retailers. Keeps duplicates and overlaps."""
    typed = calendar.withColumns(
        parse_columns(numbers=["expected_discount_pct"], dates=PROMO_PERIOD)
    )
    staged = typed.select(
        "promo_id",
        F.upper("retailer_id").alias("retailer_id"),
        "product_key",
        *PROMO_PERIOD,
        "promo_type",
        "expected_discount_pct",
        flag("expected_discount_pct IS NULL").alias("dq_null_discount_pct"),
        "funding_source",
    )
    return flag_unknown_retailers(staged, raw_retailers)


def filter_applicable_promotions(staged: DataFrame) -> DataFrame:
    """Drop promotions with an orphaned retailer ID, since they cannot apply to sales."""
    return staged.filter("dq_orphaned_retailer_id = 0").drop("dq_orphaned_retailer_id")


def flag_promoted(sales: DataFrame, promotions: DataFrame, flag_name: str) -> DataFrame:
    """Flag staged sales rows covered by at least one promotion."""
    applicable = filter_applicable_promotions(promotions)
    return flag_covered(
        sales, applicable, PROMO_KEY, "week_start_date", PROMO_PERIOD, flag_name
    )
