"""Product master staging and resolution of the product keys used by other tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import flag, only_if
from shelflift.functions.parsing import to_date
from shelflift.functions.text import normalize_spellings
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.operators.dedupe import keep_first
from shelflift.operators.keys import get_distinct_keys, resolve_products
from shelflift.operators.taxonomy import normalize

# Canonical category names mapped to their spelling variants in the master, in lowercase.
CATEGORY_SPELLINGS = {"Creative": ("creative", "creativity")}
# Sentinel values the master uses for unknown launch dates and age grades.
INVALID_DATE = "bad-date"
NO_AGE_GRADE = "N/A"


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate by product ID, preferring a well-formed SKU, then a well-formed launch date."""
    malformed_flags = [
        1 - flag("sku = upper(sku)"),
        1 - flag("length(launch_date) = 10 AND NOT contains(launch_date, '/')"),
    ]
    deduplicated = keep_first(
        products, ["product_id"], malformed_flags, copies=F.count("*")
    )
    return deduplicated.withColumn("sku", F.upper("sku"))


def stage_products(best: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalize deduplicated products. Status is mapped using only the manually maintained lookup."""
    return normalize(best, lookup, GOVERNED_COLUMNS["products_raw"]).select(
        "product_id",
        "sku",
        "product_name",
        normalize_spellings("category", CATEGORY_SPELLINGS).alias("category"),
        "franchise",
        "product_status",
        to_date("replace(launch_date, '/', '-')").alias("launch_date"),
        F.nullif("age_grade", F.lit(NO_AGE_GRADE)).alias("age_grade"),
        flag(F.col("launch_date") == INVALID_DATE).alias("dq_invalid_launch_date"),
        flag("copies > 1").alias("dq_was_duplicate"),
    )


def resolve_product_keys(
    campaigns: DataFrame, sales: DataFrame, baselines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build an audit table mapping every product key in use to its resolved product ID."""
    keys = get_distinct_keys(
        [
            (campaigns, "mapped_product_key"),
            (sales, "product_key"),
            (baselines, "product_key"),
        ]
    )
    resolved = resolve_products(keys, "raw_key", products)
    return resolved.withColumnRenamed("product_id", "resolved_product_id")


def add_product_id(df: DataFrame, key_column: str, products: DataFrame) -> DataFrame:
    """Add ``product_id`` and its resolution metadata. Both are null when the key is null."""
    has_key = f"{key_column} IS NOT NULL"
    resolution_columns = {
        "product_key_resolution_method": only_if(has_key, "resolution_method"),
        "product_key_is_resolvable": only_if(has_key, "is_resolvable"),
    }
    resolved = resolve_products(df, key_column, products)
    return resolved.withColumns(resolution_columns).drop(
        "resolution_method", "is_resolvable"
    )
