"""Deduplication and duplicate flagging by key.

These operators use aggregations instead of window functions to handle skew. Partial aggregation
reduces each key to one row per task before the shuffle, so a hot key with billions of duplicates
never ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import Expression, column
from shelflift.operators.joins import add_lookup_columns


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Expression] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key in ascending order. Null keys group together and nulls sort first.

    Ties in ``order_by`` are broken by the remaining columns from left to right, so the result is
    deterministic regardless of file or partition layout.

    Args:
        aggregates: Extra aggregate columns computed over all rows for the key, such as a row count.
    """
    value_columns = [name for name in df.columns if name not in keys]
    sort_columns = [
        column(expr).alias(f"_rank_{index}") for index, expr in enumerate(order_by)
    ]
    grouped = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_columns, *value_columns)).alias("_first"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    output_columns = [name if name in keys else f"_first.{name}" for name in df.columns]
    return grouped.selectExpr(*output_columns, *aggregates)


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_name: str) -> DataFrame:
    """Flag rows whose key occurs more than once, using null-safe equality."""
    return _flag_groups(df, keys, "count(*) > 1", flag_name, nulls_match=True)


def flag_multi_valued(
    df: DataFrame, keys: Sequence[str], value_column: str, flag_name: str
) -> DataFrame:
    """Flag rows whose non-null key has more than one distinct non-null value."""
    return _flag_groups(
        df,
        keys,
        f"min({value_column}) < max({value_column})",
        flag_name,
        nulls_match=False,
    )


def _flag_groups(
    df: DataFrame, keys: Sequence[str], having: str, flag_name: str, nulls_match: bool
) -> DataFrame:
    flagged_groups = (
        df.groupBy(*keys).agg(F.expr(f"{having} AS _flagged")).filter("_flagged")
    )
    return add_lookup_columns(
        df,
        flagged_groups,
        keys,
        {flag_name: "if(_flagged, 1, 0)"},
        nulls_match=nulls_match,
    )
