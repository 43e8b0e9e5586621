"""Equi-join helpers used throughout the library."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import Expression, column

# Key columns common to both sides, or a mapping from left expressions to right key columns.
JoinKeys = Sequence[str] | Mapping[str, str]

MAX_BROADCAST_KEYS = 100_000


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return the join keys as a mapping from left expressions to right columns."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def join_table(
    left_df: DataFrame,
    right_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: str | None = None,
) -> DataFrame:
    """Join ``right_df`` to ``left_df`` and drop the right-side join keys.

    No broadcast is forced: Spark broadcasts a side only if it estimates it to be small, and
    otherwise shuffles both sides and splits skewed partitions.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        nulls_match: Compare keys with null-safe equality.
        where: An additional SQL join condition.
    """
    joined = _join(left_df, right_df, normalize_join_keys(on), how, nulls_match, where)
    return joined.drop(*map(_join_key_alias, normalize_join_keys(on).values()))


def add_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    columns: Mapping[str, str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add or replace columns using SQL expressions over each row and its match in ``lookup_df``.

    This is a left ``join_table`` that keeps no other columns from ``lookup_df``.
    """
    joined = _join(df, lookup_df, normalize_join_keys(on), "left", nulls_match)
    expressions = {name: name for name in df.columns} | dict(columns)
    return joined.selectExpr(
        *[
            name if expr == name else f"{expr} AS {name}"
            for name, expr in expressions.items()
        ]
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, **expressions: Expression
) -> DataFrame:
    """Keep rows that match ``keys_df`` on all of its columns, using a null-safe semi join.

    Args:
        expressions: Expressions that derive keys from ``df``. By default, each key is read from
            the column of the same name.
    """
    join_keys = {f"_restricted_{name}": name for name in keys_df.columns}
    key_exprs = {
        alias: column(expressions.get(name, name)) for alias, name in join_keys.items()
    }
    return join_table(
        df.withColumns(key_exprs), keys_df, join_keys, "semi", nulls_match=True
    ).drop(*join_keys)


def with_join_hint(keys_df: DataFrame, key_count: int | None) -> DataFrame:
    """Hint a broadcast join if the key count is known to be small, and a sort-merge otherwise.

    Spark would estimate from file size, but millions of keys can take only a few megabytes on disk.
    """
    return keys_df.hint(
        "broadcast"
        if key_count is not None and key_count <= MAX_BROADCAST_KEYS
        else "merge"
    )


def filter_by_keys_with_hint(
    df: DataFrame, keys_df: DataFrame, **expressions: Expression
) -> DataFrame:
    """Run ``filter_by_keys`` with file-backed keys, counting them eagerly to pick a join strategy.

    If a shuffle is needed, rows are prefiltered on the date keys, whose cardinality is bounded.
    """
    key_count = keys_df.count()
    if key_count > MAX_BROADCAST_KEYS:
        for date_col in [name for name, dtype in keys_df.dtypes if dtype == "date"]:
            df = filter_by_keys(
                df, F.broadcast(keys_df.select(date_col).distinct()), **expressions
            )
    return filter_by_keys(df, with_join_hint(keys_df, key_count), **expressions)


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: dict[str, str],
    how: str,
    nulls_match: bool,
    where: str | None = None,
) -> DataFrame:
    operator = "<=>" if nulls_match else "="
    conditions = [
        f"{left} {operator} {_join_key_alias(right)}"
        for left, right in join_keys.items()
    ]
    if not nulls_match:
        # Spark's skew join optimization needs both sides to come directly from a shuffle, which a
        # table just grouped by the join key does not. This redundant key forces that shuffle.
        left, right = next(iter(join_keys.items()))
        conditions.append(f"isnull({left}) = isnull({_join_key_alias(right)})")
    if where:
        conditions.append(f"({where})")
    renamed = right_df.withColumnsRenamed(
        {name: _join_key_alias(name) for name in join_keys.values()}
    )
    return left_df.join(renamed, F.expr(" AND ".join(conditions)), how)


def _join_key_alias(key: str) -> str:
    return f"_joined_{key}"
