"""Normalization of raw values to canonical values using a governed mapping table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import first_match, flag
from shelflift.operators.joins import join_table, add_lookup_columns

MAPPING_KEY = ("taxonomy_type", "raw_value")

# Taxonomy types with a closed vocabulary, and the default for their unmapped values.
FALLBACKS = {"on_hand_status": "unknown"}


def get_canonical_values(taxonomy: DataFrame) -> DataFrame:
    """Return one ``canonical_value`` per type and raw value, taking the minimum on conflict."""
    return (
        taxonomy.dropna(subset=[*MAPPING_KEY, "canonical_value"])
        .groupBy(*MAPPING_KEY)
        .agg(F.min("canonical_value").alias("canonical_value"))
    )


def get_fallback_value(type_col: str, value_col: str) -> Column:
    """Return the fallback for an unmapped value's type, or the value itself if there is none."""
    fallback = first_match(
        {default: f"{type_col} = '{name}'" for name, default in FALLBACKS.items()}
    )
    return F.coalesce(fallback, value_col)


def normalize(df: DataFrame, taxonomy: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize each column using the mappings whose taxonomy type is the column's name.

    Matching is exact and non-transitive, and ignores validity dates and confidence. The original
    value is kept in ``<column>_raw``. All columns share the same lookup table, so Spark builds it
    only once.
    """
    canonical_exprs = [
        f"min(canonical_value) FILTER (WHERE taxonomy_type = '{name}')"
        for name in columns
    ]
    lookup_df = (
        taxonomy.filter(F.col("taxonomy_type").isin(*columns))
        .groupBy("raw_value")
        .agg(F.expr(f"array({', '.join(canonical_exprs)}) AS _targets"))
    )
    for index, name in enumerate(columns):
        fallback = f"'{FALLBACKS[name]}'" if name in FALLBACKS else name
        column_exprs = {
            name: f"coalesce(_targets[{index}], {fallback})",
            f"{name}_raw": name,
        }
        df = add_lookup_columns(df, lookup_df, {name: "raw_value"}, column_exprs)
    return df


def build_raw_audit_column(columns: Sequence[str]) -> Column:
    """Build the ``_raw`` audit struct of each column's original value. Use after ``normalize``."""
    return F.expr(
        f"struct({', '.join(f'{name}_raw AS {name}' for name in columns)}) AS _raw"
    )


def normalize_values(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``normalized_value`` and ``is_mapped`` to rows of ``column_name`` and ``raw_value``."""
    join_keys = {"column_name": "taxonomy_type", "raw_value": "raw_value"}
    normalized = F.coalesce(
        "canonical_value", get_fallback_value("column_name", "raw_value")
    )
    return (
        join_table(df, get_canonical_values(taxonomy), join_keys)
        .withColumn("normalized_value", normalized)
        .withColumn("is_mapped", flag("canonical_value IS NOT NULL"))
        .drop("canonical_value")
    )
