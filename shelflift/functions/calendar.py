"""Week and calendar attribute expressions. Each week is identified by a Monday date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflift.functions.logic import Expression, column, flag


def calendar_week(date_col: Expression) -> Column:
    """Return the Monday on or before the date. Used for retail sales weeks."""
    return F.trunc(column(date_col), "week")


def report_week(date_col: Expression) -> Column:
    """Return the Monday strictly before the date, so that weeks run from Tuesday to Monday."""
    return calendar_week(F.date_sub(column(date_col), 1))


def ad_week(date_col: Expression, monday_ad_weeks: bool) -> Column:
    """Return the reporting week for an advertising date."""
    return calendar_week(date_col) if monday_ad_weeks else report_week(date_col)


def is_monday(date_col: Expression) -> Column:
    """Return true if the date is a Monday."""
    return F.weekday(column(date_col)) == 0


def count_mondays_between(start_date: Expression, end_date: Expression) -> Column:
    """Count the Mondays in an inclusive date range."""
    return (F.datediff(calendar_week(end_date), report_week(start_date)) / 7).cast(
        "bigint"
    )


def quarter_label(date_col: Expression) -> Column:
    """Return the quarter label, ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(column(date_col)))


def year_month(date_col: Expression) -> Column:
    """Format the date as ``yyyy-MM``, independent of the session time zone."""
    return F.substring(column(date_col).cast("date").cast("string"), 1, 7)


def calendar_attributes(date_col: Expression) -> dict[str, Column]:
    """Return the date dimension columns. The fiscal year is the calendar year.

    ``week_of_year`` is the year-to-date count of Mondays, so dates before the first Monday fall in
    week 0. It often differs from ``iso_week``.
    """
    date_col = column(date_col)
    return {
        "week_of_year": count_mondays_between(F.trunc(date_col, "year"), date_col).cast(
            "int"
        ),
        "iso_week": F.weekofyear(date_col),
        "month_num": F.month(date_col),
        "year_month": year_month(date_col),
        "fiscal_quarter": quarter_label(date_col),
        "fiscal_year": F.year(date_col),
        "day_of_week": F.weekday(date_col) + 1,
        "is_week_start": flag(is_monday(date_col)),
    }
