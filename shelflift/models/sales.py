"""Weekly point-of-sale (POS) data by retailer and product. This is by far the largest table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.calendar import is_monday
from shelflift.functions.logic import flag, only_if
from shelflift.functions.metrics import ratio
from shelflift.functions.parsing import parse_columns, to_date, to_number, to_yes_no
from shelflift.functions.text import is_sku
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.models.products import deduplicate_products
from shelflift.models.promotions import (
    PROMO_KEY,
    PROMO_PERIOD,
    filter_applicable_promotions,
    flag_promoted,
)
from shelflift.models.retailers import flag_unknown_retailers
from shelflift.operators.dedupe import keep_first
from shelflift.operators.intervals import (
    Period,
    interval_join,
    prefilter_by_periods,
    trim_overlaps,
)
from shelflift.operators.joins import JoinKeys, join_table, normalize_join_keys
from shelflift.operators.keys import resolve_products
from shelflift.operators.packing import apply_with_packed_strings
from shelflift.operators.taxonomy import normalize, build_raw_audit_column
from shelflift.sources.schemas import SALES_FEED

# Deduplication key, as SQL expressions over the raw string columns.
SALES_DEDUP_KEY = ("upper(retailer_id)", "product_key", "week_start_date")
# A listing is one product at one retailer.
LISTING_KEY = ("retailer_id", "product_id")

MEASURES = (
    "units_sold",
    "gross_sales",
    "inventory_units",
    "regular_price",
    "promo_price",
)
QUALITY_FLAGS = (
    "dq_product_key_is_sku",
    "dq_orphaned_product_key",
    "dq_orphaned_retailer_id",
    "dq_units_sales_sign_mismatch",
    "dq_duplicate_grain",
)


def with_units(feed: DataFrame) -> DataFrame:
    """Prepend a numeric ``units`` column parsed from ``units_sold``."""
    return feed.select(to_number("units_sold").alias("units"), "*")


def deduplicate_sales(feed: DataFrame) -> DataFrame:
    """Deduplicate by retailer, product key and week, conservatively keeping the lowest ``units``."""
    keyed = with_units(feed).withColumn("retailer_key", F.upper("retailer_id"))
    # Rows enter the shuffle in key order, so leading with the retailer gives the best compression.
    keys = ["retailer_key", "product_key", "week_start_date"]
    deduplicated = apply_with_packed_strings(
        keyed, keys, lambda df: keep_first(df, keys, copies=F.count("*"))
    )
    return deduplicated.drop("retailer_key")


def filter_sales_by_periods(
    feed: DataFrame, periods: DataFrame, join_keys: JoinKeys, period: Period
) -> DataFrame:
    """Filter raw sales to weeks within a period for their key, to avoid staging the other rows.

    Args:
        join_keys: Join keys based on the retailer ID, the product key or both.
    """
    with_week = feed.withColumn("week", to_date("week_start_date"))
    period_keys = list(normalize_join_keys(join_keys).values())
    disjoint_periods = trim_overlaps(
        periods.select(*period_keys, *period), period_keys, period
    )
    return apply_with_packed_strings(
        with_week,
        PROMO_KEY,
        lambda df: interval_join(
            df, disjoint_periods, join_keys, "week", period, sparse=True
        ),
    ).select(feed.columns)


def expand_product_keys(
    periods: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Explode each period into two rows, with the uppercase product ID and SKU as ``folded_key``."""
    product_periods = join_table(
        periods.select("product_id", *period), products, ["product_id"], "inner"
    )
    return product_periods.selectExpr(
        *period, "explode(array(upper(product_id), sku)) AS folded_key"
    )


def prefilter_sales_by_periods(
    feed: DataFrame, periods: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Prefilter raw sales by their product's periods without a shuffle. May keep false positives."""
    with_week = feed.withColumn("week", to_date("week_start_date"))
    keyed_periods = expand_product_keys(periods, products, period)
    join_keys = {"upper(product_key)": "folded_key"}
    return prefilter_by_periods(
        with_week, keyed_periods, join_keys, "week", period
    ).drop("week")


def filter_promoted_raw_sales(feed: DataFrame, promotions: DataFrame) -> DataFrame:
    """Filter raw sales to rows that may be covered by a promotion."""
    periods = promotions.select(*PROMO_KEY, *PROMO_PERIOD)
    return filter_sales_by_periods(
        feed, periods, dict(zip(SALES_DEDUP_KEY, PROMO_KEY)), PROMO_PERIOD
    )


def cast_and_flag_sales(
    df: DataFrame, raw_products: DataFrame, raw_retailers: DataFrame
) -> DataFrame:
    """Cast raw sales and add row-level quality flags. Requires ``units`` from ``with_units``."""
    typed = df.withColumns(
        {
            "retailer_id": F.upper("retailer_id"),
            "units_sold": F.col("units"),
            "is_promo_week": to_yes_no("promo_flag"),
            **parse_columns(
                numbers=["gross_sales", "regular_price", "promo_price"],
                whole_numbers=["inventory_units"],
                dates=["week_start_date"],
            ),
        }
    )
    # Add these flags before the joins so that counting flags does not shuffle the amount columns.
    with_sign_flags = typed.withColumns(
        {
            "is_return_adjustment": flag("units_sold < 0"),
            "dq_units_sales_sign_mismatch": flag("units_sold < 0 AND gross_sales > 0"),
        }
    )
    listed_keys = raw_products.selectExpr(
        "explode(array(product_id, upper(sku))) AS listed_key"
    )
    resolved = resolve_products(
        with_sign_flags, "product_key", deduplicate_products(raw_products), listed_keys
    )
    return flag_unknown_retailers(resolved, raw_retailers).withColumns(
        {
            "dq_orphaned_product_key": flag(
                "product_key IS NOT NULL AND NOT is_listed"
            ),
            "dq_product_key_is_sku": flag(is_sku("product_key")),
        }
    )


def stage_sales(
    chosen: DataFrame,
    raw_products: DataFrame,
    raw_retailers: DataFrame,
    taxonomy: DataFrame,
) -> DataFrame:
    """Cast, normalize and flag deduplicated sales, keeping returns and rows with orphaned keys.

    Product keys are validated and resolved in one join, so downstream tables need not repeat it.
    """
    flagged = cast_and_flag_sales(chosen, raw_products, raw_retailers)
    flagged = flagged.withColumn("dq_duplicate_grain", flag("copies > 1"))
    governed_columns = GOVERNED_COLUMNS[SALES_FEED]
    return normalize(flagged, taxonomy, governed_columns).select(
        "pos_id",
        "retailer_id",
        "product_key",
        "week_start_date",
        *MEASURES,
        "is_promo_week",
        "on_hand_status",
        "on_hand_status_raw",
        flag("on_hand_status = 'out_of_stock'").alias("is_oos"),
        flag("on_hand_status = 'low_stock'").alias("is_low_stock"),
        "region",
        "country",
        "is_return_adjustment",
        *QUALITY_FLAGS,
        F.col("loaded_at").alias("_loaded_at"),
        build_raw_audit_column(governed_columns),
        F.col("product_id").alias("_product_id"),
        only_if("product_key IS NOT NULL", "resolution_method").alias(
            "_resolution_method"
        ),
    )


def build_sales_fact(
    staged: DataFrame,
    promotions: DataFrame,
    is_stored: bool = False,
    *,
    one_promo_per_week: bool,
) -> DataFrame:
    """Build the sales fact table with resolved product IDs and the promotions covering each week.

    Overlapping promotions fan out the sales row unless ``one_promo_per_week`` is set.

    Args:
        is_stored: Whether ``staged`` is cheap to scan twice. If so, rows that are not near any
            promotion period bypass the join.
    """
    promo_columns = ["promo_type", "expected_discount_pct", "funding_source"]
    promo_periods = filter_applicable_promotions(promotions).select(
        *PROMO_KEY, *PROMO_PERIOD, *promo_columns
    )
    if one_promo_per_week:
        promo_periods = trim_overlaps(promo_periods, PROMO_KEY, PROMO_PERIOD)
    resolved = staged.withColumnsRenamed(
        {
            "_product_id": "product_id",
            "_resolution_method": "product_key_resolution_method",
        }
    )
    joined = interval_join(
        resolved,
        promo_periods,
        PROMO_KEY,
        "week_start_date",
        PROMO_PERIOD,
        "left",
        sparse=is_stored,
    )
    return joined.select(
        "pos_id",
        *LISTING_KEY,
        F.col("product_key").alias("product_key_raw"),
        "product_key_resolution_method",
        F.expr(
            "int(product_key_resolution_method <> 'unresolvable') AS product_key_is_resolvable"
        ),
        "week_start_date",
        *MEASURES,
        "is_promo_week",
        "on_hand_status",
        "is_oos",
        "is_low_stock",
        "is_return_adjustment",
        "region",
        "country",
        *promo_columns,
        _is_confirmed_promotion(f"{PROMO_PERIOD.start} IS NOT NULL"),
        *QUALITY_FLAGS,
    )


def build_weekly_demand(staged: DataFrame, promotions: DataFrame) -> DataFrame:
    """Build one row per listing and Monday-start week, with the average selling price.

    Returns are excluded. If a week is reported under both the product ID and the SKU, the row with
    fewer units is kept.

    The output is partitioned by listing, so per-listing time series operations need no further
    shuffle. Staging has already deduplicated, so the number of weeks bounds each listing's size.
    """
    valid_sales = staged.filter("retailer_id IS NOT NULL AND units_sold >= 0")
    resolved = valid_sales.withColumnRenamed("_product_id", "product_id")
    eligible_sales = resolved.filter(
        is_monday("week_start_date") & F.isnotnull("product_id")
    )
    weekly_sales = flag_promoted(eligible_sales, promotions, "is_covered").select(
        *LISTING_KEY,
        "week_start_date",
        "units_sold",
        "product_key",
        "gross_sales",
        _is_confirmed_promotion("is_covered = 1"),
        "is_oos",
    )
    return keep_first(
        weekly_sales.repartition(*LISTING_KEY), [*LISTING_KEY, "week_start_date"]
    ).select(
        *LISTING_KEY,
        "week_start_date",
        "units_sold",
        "gross_sales",
        ratio("gross_sales", "units_sold").alias("average_selling_price"),
        "is_confirmed_promo_week",
        "is_oos",
    )


def _is_confirmed_promotion(is_covered: str) -> Column:
    """Flag weeks marked as promoted by either the retailer's flag or the promotion calendar."""
    return flag(f"is_promo_week = 1 OR {is_covered}").alias("is_confirmed_promo_week")
