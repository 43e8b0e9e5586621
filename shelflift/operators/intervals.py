"""Range joins between dates and the periods that contain them.

Period bounds are inclusive. A period is empty if either bound is null or it ends before it starts.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflift.functions.logic import flag
from shelflift.operators.dedupe import keep_first
from shelflift.operators.joins import JoinKeys, join_table, normalize_join_keys
from shelflift.operators.reshape import union_all
from shelflift.operators.sieve import split_by_bloom_filter

BIN_DAYS = 28
BIN_COUNT = 64


class Period(NamedTuple):
    """The names of a period's start and end date columns."""

    start: str
    end: str


def interval_join(
    df: DataFrame,
    periods: DataFrame,
    on: JoinKeys,
    date_col: str,
    period: Period,
    how: str = "inner",
    *,
    sparse: bool = False,
) -> DataFrame:
    """Join each row to every period that has the same keys and contains its date.

    Dates are grouped into four-week bins, and the bin is an extra join key. Each row is therefore
    compared only with nearby periods, and a skewed key is spread over many tasks. Bin numbers wrap
    around, so even a period that ends in the year 9999 is replicated at most ``BIN_COUNT`` times.

    Spark estimates the size of the periods before they are exploded, and could broadcast a thousand
    times what it expects. The join is thus always a sort-merge, which can spill and handle skew.

    Args:
        sparse: Set when most rows match no period, to drop them with a Bloom filter before the
            shuffle. A join that keeps unmatched rows then scans ``df`` twice.
    """
    binned_periods, join_keys = _explode_period_bins(periods, on, date_col, period)
    range_condition = f"{date_col} >= {period.start} AND {date_col} <= {period.end}"
    candidates, unmatched = (
        split_by_bloom_filter(df, binned_periods, join_keys) if sparse else (df, None)
    )
    joined = join_table(
        candidates, binned_periods.hint("merge"), join_keys, how, where=range_condition
    )
    return (
        union_all([joined, unmatched]) if sparse and how in ("left", "anti") else joined
    )


def prefilter_by_periods(
    df: DataFrame, periods: DataFrame, on: JoinKeys, date_col: str, period: Period
) -> DataFrame:
    """Return a superset of the rows that ``interval_join`` would match, without shuffling them."""
    return split_by_bloom_filter(
        df, *_explode_period_bins(periods, on, date_col, period)
    )[0]


def trim_overlaps(periods: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Trim or drop periods so that each key's periods cover the same dates without overlapping.

    Each date is assigned to the period that starts first, with ties going to the longest. Periods
    are first deduplicated by start date, which bounds a window partition to one row per date.
    """
    start, end = period
    longest = keep_first(
        periods.filter(f"{start} <= {end}"), [*keys, start], [-F.unix_date(end)]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_date = F.date_add(F.max(end).over(preceding_window), 1)
    return longest.withColumn(start, F.greatest(start, first_uncovered_date)).filter(
        f"{start} <= {end}"
    )


def flag_covered(
    df: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    date_col: str,
    period: Period,
    output_col: str,
) -> DataFrame:
    """Flag rows whose date falls within any period for their key, without duplicating rows."""
    disjoint = trim_overlaps(periods.select(*on, *period), on, period)
    joined = interval_join(df, disjoint, on, date_col, period, "left")
    return joined.withColumn(output_col, flag(f"{period.start} IS NOT NULL")).drop(
        *period
    )


def _explode_period_bins(
    periods: DataFrame, on: JoinKeys, date_col: str, period: Period
) -> tuple[DataFrame, JoinKeys]:
    """Return one row per period and overlapping bin, and the join keys extended with the bin."""
    first_bin = _bin_expr(period.start)
    last_bin = _bin_expr(period.end)
    bins = F.expr(
        f"explode(sequence({first_bin}, least({last_bin}, {first_bin} + {BIN_COUNT - 1})))"
    )
    binned_periods = (
        periods.filter(f"{period.start} <= {period.end}")
        .withColumn("_slot", bins)
        .withColumn("_slot", F.expr(f"pmod(_slot, {BIN_COUNT})"))
    )
    return binned_periods, {
        **normalize_join_keys(on),
        f"pmod({_bin_expr(date_col)}, {BIN_COUNT})": "_slot",
    }


def _bin_expr(date_col: str) -> str:
    return f"floor(unix_date({date_col}) / {BIN_DAYS})"
