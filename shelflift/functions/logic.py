"""Flags and conditional expressions. Null conditions are treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def column(expr: Expression) -> Column:
    """Convert a column name or SQL expression to a Column. Columns are returned unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def flag(condition: Expression) -> Column:
    """Return 1 if the condition is true and 0 otherwise, so that flags can be summed."""
    return F.when(column(condition), 1).otherwise(0)


def only_if(condition: Expression, value: Expression) -> Column:
    """Return the value if the condition is true, otherwise null, which aggregates ignore."""
    return F.when(column(condition), column(value))


def first_match(
    cases: Mapping[str, Expression], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching case, or ``otherwise`` if none match."""
    labels = [F.when(column(condition), label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def sum_if(condition: Expression, value: Expression) -> Column:
    """Sum the value over rows matching the condition, returning 0 if there are none."""
    return F.coalesce(F.sum(only_if(condition, value)), F.lit(0))
