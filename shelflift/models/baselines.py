"""Weekly sales baselines supplied by the commercial team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import flag
from shelflift.functions.metrics import expected_value
from shelflift.functions.parsing import parse_columns, to_number
from shelflift.functions.text import is_sku
from shelflift.models.products import add_product_id
from shelflift.models.sales import LISTING_KEY
from shelflift.operators.dedupe import flag_duplicates, flag_multi_valued, keep_first

PERIOD_COLUMNS = ("baseline_period_start", "baseline_period_end")
AVERAGE_COLUMNS = ("avg_weekly_units", "avg_weekly_sales")
BASELINE_VALUE_COLUMNS = (
    *PERIOD_COLUMNS,
    *AVERAGE_COLUMNS,
    "baseline_method",
    "seasonality_index",
)


def stage_baselines(history: DataFrame) -> DataFrame:
    """Cast baseline columns and flag null averages, duplicates and multiple methods.

    No rows are dropped. The duplicate check uses the raw retailer id, while the multiple-method
    check uses the upper-cased id.
    """
    parsed = history.withColumns(
        {
            "_retailer_id_raw": F.col("retailer_id"),
            "retailer_id": F.upper("retailer_id"),
            "seasonality_index": F.coalesce(to_number("seasonality_index"), F.lit(1)),
            **parse_columns(numbers=AVERAGE_COLUMNS, dates=PERIOD_COLUMNS),
        }
    )
    flagged = flag_multi_valued(
        parsed,
        ["retailer_id", "product_key"],
        "baseline_method",
        "has_multiple_baseline_methods",
    )
    flagged = flag_duplicates(
        flagged,
        ["_retailer_id_raw", "product_key", "baseline_method"],
        "dq_duplicate_baseline",
    )
    return flagged.select(
        "baseline_id",
        "retailer_id",
        "product_key",
        *BASELINE_VALUE_COLUMNS,
        flag(is_sku("product_key")).alias("dq_product_key_is_sku"),
        flag("avg_weekly_units IS NULL").alias("dq_null_avg_units"),
        flag("avg_weekly_sales IS NULL").alias("dq_null_avg_sales"),
        "dq_duplicate_baseline",
        "has_multiple_baseline_methods",
        "_retailer_id_raw",
    )


def build_baseline_fact(
    staged: DataFrame, products: DataFrame, *, baseline_method: str
) -> DataFrame:
    """Resolve the product id of every baseline variant and flag the preferred method."""
    return add_product_id(staged, "product_key", products).select(
        "baseline_id",
        *LISTING_KEY,
        F.col("product_key").alias("product_key_raw"),
        "product_key_resolution_method",
        "product_key_is_resolvable",
        *BASELINE_VALUE_COLUMNS,
        flag(F.col("baseline_method") == baseline_method).alias("is_preferred_method"),
        "dq_null_avg_units",
        "dq_duplicate_baseline",
        "has_multiple_baseline_methods",
        "dq_product_key_is_sku",
        "_retailer_id_raw",
    )


def select_baselines(fact: DataFrame, scenario: Sequence[str] = ()) -> DataFrame:
    """Select one baseline per listing and compute its expected units and sales.

    Duplicate baselines are excluded and methods are never blended. The preferred method is selected
    even if its units are null, so that missing data stays visible instead of being silently filled.

    Args:
        scenario: Additional grouping columns. One baseline is selected per listing and scenario.
    """
    baseline_cols = [
        "baseline_id",
        "baseline_method",
        *AVERAGE_COLUMNS,
        "seasonality_index",
    ]
    flag_cols = ["dq_null_avg_units", "has_multiple_baseline_methods"]
    sort_key = F.struct(
        1 - F.col("is_preferred_method"),
        "dq_null_avg_units",
        "baseline_method",
        "baseline_id",
        "_retailer_id_raw",
        "product_key_raw",
    )
    candidates = fact.filter(
        "product_id IS NOT NULL AND dq_duplicate_baseline = 0"
    ).select(
        *LISTING_KEY,
        *scenario,
        sort_key.alias("preference"),
        *baseline_cols,
        *flag_cols,
    )
    return keep_first(candidates, [*LISTING_KEY, *scenario]).select(
        *LISTING_KEY,
        *scenario,
        *baseline_cols,
        expected_value("avg_weekly_units").alias("expected_units"),
        expected_value("avg_weekly_sales").alias("expected_sales"),
        *flag_cols,
    )
