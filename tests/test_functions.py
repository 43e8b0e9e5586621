"""Test column expressions. The malformed strings in this file are synthetic test data."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from shelflift.functions import calendar, text
from shelflift.functions.logic import first_match, flag
from shelflift.functions.metrics import ratio, rounded_ratio
from shelflift.functions.parsing import (
    is_blank,
    to_date,
    to_number,
    to_whole_number,
    to_yes_no,
)
from tests.inputs import table

UNPARSEABLE_NUMBERS = [
    None,
    "",
    "7\n",
    "\t7",
    *"N/A 1,260 12k 1e3 NaN 12. .5 １２".split(),
]
UNPARSEABLE_DATES = [
    None,
    "2023-02-29",
    "2024/01/01",
    "2024-1-1",
    "1899-12-31",
    "2024-01-01\n",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts an expression's result for each value of string column ``x``."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_results(expression, cases: dict) -> None:
        df = table(spark, "x string", [(case,) for case in cases])
        assert dict(df.select("x", expression).collect()) == cases

    return assert_results


def test_parses_numbers(check):
    valid_cases = {
        " +7 ": 7,
        "-1.5": -1.5,
        "0.0000005": Decimal("0.000001"),
        "9" * 12: 10**12 - 1,
    }
    check(
        to_number("x"),
        {**valid_cases, **dict.fromkeys([*UNPARSEABLE_NUMBERS, "9" * 13])},
    )


def test_boundary_numbers_do_not_overflow(check):
    boundary_cases = {"999999999999.9999999": 1e12, "-999999999999.9999995": -1e12}
    check(to_number("x").cast("double"), boundary_cases)


def test_whole_numbers_are_rounded_to_six_places_then_truncated(check):
    valid_cases = {
        "12.6": 12,
        "-12.6": -12,
        "2.9999995": 3,
        " +5 ": 5,
        "999999999999.9999999": 10**12,
    }
    check(to_whole_number("x"), {**valid_cases, **dict.fromkeys(UNPARSEABLE_NUMBERS)})


def test_parses_dates(check):
    valid_cases = {"2024-02-29": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)}
    check(to_date("x"), {**valid_cases, **dict.fromkeys(UNPARSEABLE_DATES)})


def test_parses_yes_no_flags_and_detects_blanks(check):
    check(
        to_yes_no("x"),
        {"y": 1, "Yes": 1, "1": 1, "no": 0, "0": 0, " Y": None, None: None},
    )
    check(is_blank("x"), {None: True, "": True, "  ": True, "\t": False, "a": False})


def test_normalizes_text(check):
    check(text.to_snake_case("x"), {"Spring-Launch  2": "spring_launch__2", None: None})
    check(text.name_key("x"), {"Élm & Sons 2": "lmsons2"})
    check(text.lower_without_spaces("x"), {" Élm & Sons": "élm&sons"})
    check(
        text.extract_distinct_words("x"),
        {"Win-back_win 7d 2 n/a Été": ["win", "back", "7d", "2", "été"]},
    )
    check(
        text.normalize_spellings("x", {"Art": ("art", "arts")}),
        {"ARTS": "Art", "Toy": "Toy"},
    )


def test_null_conditions_count_as_false(check):
    check(flag("x = 'a'"), {"a": 1, "b": 0, None: 0})
    labels = first_match({"first": "x = 'a'", "second": "x <= 'b'"}, otherwise="rest")
    check(labels, {"a": "first", "b": "second", None: "rest"})


def test_calendar_functions_match_python_datetime(spark):
    days = [date(2020, 12, 1) + timedelta(offset) for offset in range(1600)]
    calendar_df = table(spark, "day date", zip(days)).withColumns(
        {
            **calendar.calendar_attributes("day"),
            "calendar_week": calendar.calendar_week("day"),
            "report_week": calendar.report_week("day"),
            "mondays": calendar.count_mondays_between("day", "day + 9"),
        }
    )
    for row in calendar_df.collect():
        assert row.calendar_week == row.day - timedelta(row.day.weekday())
        assert row.report_week == row.day - timedelta(row.day.weekday() or 7)
        assert row.week_of_year == int(row.day.strftime("%W"))
        assert row.day_of_week == row.day.isoweekday()
        assert row.mondays == sum(
            (row.day + timedelta(n)).weekday() == 0 for n in range(10)
        )


def test_ratios_are_null_unless_divisor_is_positive(check):
    check(ratio("1", to_number("x")), {"4": 0.25, "0": None, "-2": None, None: None})
    check(
        rounded_ratio("-1", to_number("x"), 2),
        {"8": Decimal("-0.13"), "0": None, "-2": None},
    )


def test_rounded_ratio_is_exact_near_midpoints_and_for_large_values(spark):
    rng, cent = random.Random(1), Decimal("0.01")
    cases = [(Decimal(10**23), cent)]
    for _ in range(500):
        divisor = rng.randint(1, 10**9) * cent
        midpoint = (rng.randint(-20000, 20000) + Decimal("0.5")) / 10000
        cases.append(((midpoint * divisor).quantize(cent), divisor))
    df = table(spark, "a decimal(33, 6), b decimal(28, 2)", cases)
    with localcontext(prec=60):
        for a, b, rounded in df.select("a", "b", rounded_ratio("a", "b", 4)).collect():
            assert rounded == (a / b).quantize(Decimal("0.0001"), ROUND_HALF_UP)
