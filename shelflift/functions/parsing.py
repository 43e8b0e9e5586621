"""Strict parsers for string columns in raw feeds.

Each takes a column name or SQL expression. Values that do not match the expected format parse to
null. They are never defaulted to zero or coerced, and never fail the job, regardless of ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,12}(\.[0-9]+)? *\z"
DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"

# Allow 13 integer digits, since a 12-digit value can gain one when rounded up.
NUMBER_TYPE = "decimal(19, 6)"

# Yes/no codes sent by retailers, in uppercase.
YES_CODES = ("Y", "YES", "1")
NO_CODES = ("N", "NO", "0")


def to_number(expr: str) -> Column:
    """Parse a plain decimal, rounded to 6 places. ``N/A``, ``1,260`` and ``1e3`` parse to null."""
    return _parse_if_matches(expr, NUMBER_PATTERN, f"try_cast({expr} AS {NUMBER_TYPE})")


def to_whole_number(expr: str) -> Column:
    """Parse a number and truncate it toward zero, e.g. ``12.6`` becomes 12."""
    truncate_sql = f"cast(try_cast({expr} AS {NUMBER_TYPE}) AS bigint)"
    parse_sql = f"if(contains({expr}, '.'), {truncate_sql}, try_cast({expr} AS bigint))"
    return _parse_if_matches(expr, NUMBER_PATTERN, parse_sql)


def to_date(expr: str) -> Column:
    """Parse a valid date from 1900 onward in strict ``yyyy-MM-dd`` format."""
    return _parse_if_matches(expr, DATE_PATTERN, f"try_cast({expr} AS date)")


def to_yes_no(expr: str) -> Column:
    """Parse a case-insensitive yes/no code as 1 or 0."""
    code = F.expr(f"upper({expr})")
    return F.when(code.isin(*YES_CODES), 1).when(code.isin(*NO_CODES), 0)


def is_number(expr: str) -> Column:
    """Check whether a non-null string is a valid number. Cheaper than parsing it."""
    return F.expr(_rlike_sql(expr, NUMBER_PATTERN))


def is_blank(expr: str) -> Column:
    """Return true if the value is null, empty or contains only spaces."""
    return F.expr(f"coalesce(trim({expr}), '') = ''")


def parse_columns(
    *,
    numbers: Sequence[str] = (),
    whole_numbers: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> dict[str, Column]:
    """Return parsing expressions keyed by column name, for use with ``DataFrame.withColumns``."""
    return {
        **{name: to_number(name) for name in numbers},
        **{name: to_whole_number(name) for name in whole_numbers},
        **{name: to_date(name) for name in dates},
    }


def _parse_if_matches(expr: str, pattern: str, parse_sql: str) -> Column:
    return F.expr(f"CASE WHEN {_rlike_sql(expr, pattern)} THEN {parse_sql} END")


def _rlike_sql(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE r'{pattern}'"
