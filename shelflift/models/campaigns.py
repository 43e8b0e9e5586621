"""Advertising campaign models. Each campaign promotes a single product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import flag
from shelflift.functions.parsing import parse_columns
from shelflift.functions.text import is_sku, to_snake_case
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.models.products import add_product_id
from shelflift.operators.intervals import Period, flag_covered
from shelflift.operators.keys import flag_orphans
from shelflift.operators.taxonomy import normalize

FLIGHT_PERIOD = Period("start_date", "end_date")


def stage_campaigns(
    campaigns: DataFrame, raw_products: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Standardize campaigns and flag raw product keys that are SKUs or match no product."""
    flagged = flag_orphans(
        campaigns.withColumns(parse_columns(dates=FLIGHT_PERIOD)),
        "mapped_product_key",
        raw_products,
        ["product_id", "sku", "upper(sku)"],
        "dq_orphaned_product_key",
    )
    return normalize(
        flagged, taxonomy, GOVERNED_COLUMNS["marketing_campaigns_raw"]
    ).select(
        "campaign_id",
        "campaign_name",
        to_snake_case("campaign_code").alias("campaign_code"),
        F.col("campaign_code").alias("campaign_code_raw"),
        "platform",
        "platform_raw",
        *FLIGHT_PERIOD,
        F.datediff(FLIGHT_PERIOD.end, FLIGHT_PERIOD.start).alias("duration_days"),
        "funnel_stage",
        "funnel_stage_raw",
        "campaign_type",
        "region",
        "mapped_product_key",
        flag(is_sku("mapped_product_key")).alias("dq_product_key_is_sku"),
        "dq_orphaned_product_key",
    )


def build_campaign_dimension(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve each campaign's product id, keeping campaigns with invalid keys or dates."""
    resolved = add_product_id(staged, "mapped_product_key", products)
    ordered_cols = sorted(resolved.columns, key=lambda name: name.startswith("dq_"))
    return resolved.selectExpr(*ordered_cols)


def flag_advertised(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``is_advertised``, marking the sales weeks in which any campaign ran for the product."""
    join_keys = ["product_id"]
    return flag_covered(
        sales, campaigns, join_keys, "week_start_date", FLIGHT_PERIOD, "is_advertised"
    )
