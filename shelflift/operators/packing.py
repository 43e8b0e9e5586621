"""Packing of short string columns into a single column to reduce shuffle size.

Spark's row format uses 8 bytes per column and pads each string to a multiple of 8, which accounts
for most of a raw feed row. Packing is lossless and preserves the multi-column sort order, with
nulls first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

# SQL for the field delimiter and the escape sequences. Null is encoded as an empty field.
_DIVIDER, _ESCAPE = "chr(0)", "chr(1)"
_EMPTY, _ESCAPED_DIVIDER, _ESCAPED_ESCAPE = (
    f"{_ESCAPE} || chr({code})" for code in (1, 2, 3)
)


def apply_with_packed_strings(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the string columns into one, apply a transformation and unpack the result.

    To filter by another table, use an inner join: Spark pushes a semi join below the packing.

    Args:
        keys: The string columns that the transformation reads. The other string columns are
            packed at the position of the first of them.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    if not string_cols:
        return transform(df)
    pack_expr = (
        f"concat_ws({_DIVIDER}, {', '.join(map(_encode_expr, string_cols))}) AS _texts"
    )
    projection = [
        pack_expr if name in string_cols else name
        for name in df.columns
        if name not in string_cols[1:]
    ]
    result = transform(df.selectExpr(*projection))
    unpack_exprs = {
        name: f"{_decode_expr(position)} AS {name}"
        for position, name in enumerate(string_cols, start=1)
    }
    added_cols = [
        name for name in result.columns if name not in (*df.columns, "_texts")
    ]
    return result.selectExpr(
        *[unpack_exprs.get(name, name) for name in df.columns], *added_cols
    )


def _encode_expr(name: str) -> str:
    escaped = f"replace(replace({name}, {_ESCAPE}, {_ESCAPED_ESCAPE}), {_DIVIDER}, {_ESCAPED_DIVIDER})"
    return f"if({name} = '', {_EMPTY}, coalesce({escaped}, ''))"


def _decode_expr(position: int) -> str:
    encoded = f"substring_index(substring_index(_texts, {_DIVIDER}, {position}), {_DIVIDER}, -1)"
    unescaped = (
        f"replace(replace({encoded}, {_EMPTY}, ''), {_ESCAPED_DIVIDER}, {_DIVIDER})"
    )
    return (
        f"if({encoded} = '', NULL, replace({unescaped}, {_ESCAPED_ESCAPE}, {_ESCAPE}))"
    )
