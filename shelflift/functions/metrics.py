"""Metric definitions shared by all reports."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflift.functions.logic import Expression, column, first_match, only_if

AD_MEASURES = ("spend", "impressions", "clicks", "conversions", "revenue_attributed")
CONFIDENCE_CLASSES = ("clean", "confounded", "incomplete", "unresolvable")

IS_CLEAN = "lift_confidence = 'clean'"
IS_CONFOUNDED = "lift_confidence = 'confounded'"
IS_MEASURABLE = "lift_confidence IN ('clean', 'confounded')"


class Metric(NamedTuple):
    """A decimal ratio of two measures and the number of decimal places to report."""

    numerator: str
    divisor: str
    digits: int


EFFICIENCY = {
    "cpm": Metric("1000 * spend", "impressions", 4),
    "cpc": Metric("spend", "clicks", 4),
    "ctr": Metric("cast(clicks AS decimal(19))", "impressions", 6),
    "cvr": Metric("cast(conversions AS decimal(19))", "clicks", 6),
    "roas": Metric("revenue_attributed", "spend", 4),
}


def ratio(numerator: Expression, denominator: Expression) -> Column:
    """Return the unrounded ratio, or null if the denominator is not positive."""
    denominator = column(denominator)
    return F.when(denominator > 0, column(numerator).cast("double") / denominator)


def rounded_ratio(numerator: Expression, denominator: Expression, scale: int) -> Column:
    """Return the decimal ratio rounded half away from zero, or null if the denominator is not positive.

    Spark reduces the scale of a quotient as the numerator's precision grows, and the resulting
    double rounding can be off by one in the last decimal place. To avoid this, the numerator is
    first cast to a narrower type whenever its value fits.
    """
    numerator = column(numerator)
    denominator = column(denominator)
    precise_ratio = F.round(numerator.try_cast("decimal(22, 6)") / denominator, scale)
    fallback_ratio = F.round(numerator.cast("decimal(38, 6)") / denominator, scale)
    return F.when(denominator > 0, F.coalesce(precise_ratio, fallback_ratio))


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each measure, aliased to the measure name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def efficiency_metrics() -> dict[str, Column]:
    """Return unrounded CPM, CPC, CTR, CVR and ROAS expressions over aggregated ad measures."""
    return {
        name: ratio(metric.numerator, metric.divisor)
        for name, metric in EFFICIENCY.items()
    }


def record_efficiency_metrics() -> dict[str, Column]:
    """Return rounded row-level efficiency metrics. The input types need no further narrowing."""
    return {
        name: only_if(
            f"{denominator} > 0", f"double(round({numerator} / {denominator}, {scale}))"
        )
        for name, (numerator, denominator, scale) in EFFICIENCY.items()
    }


def expected_value(baseline_avg: str) -> Column:
    """Return the seasonally adjusted weekly baseline average, rounded to 2 decimal places.

    Spark preserves the full scale of the product only if a factor has at most 12 integer digits.
    The only possible value with more has no fractional part, so the fallback loses no precision.
    """
    precise_sql = (
        f"round(try_cast({baseline_avg} AS decimal(18, 6)) * seasonality_index, 2)"
    )
    return F.expr(
        f"coalesce({precise_sql}, round({baseline_avg} * seasonality_index, 2))"
    )


def absolute_lift(actual: str, expected: str) -> Column:
    """Return actual minus expected, rounded to 2 decimal places."""
    return F.expr(f"round({actual} - {expected}, 2)")


def relative_lift(actual: str, expected: str) -> Column:
    """Return lift as a fraction of the expected value, rounded to 4 decimal places."""
    return only_if(f"{expected} > 0", f"double(round({actual} / {expected} - 1, 4))")


def lift_confidence() -> Column:
    """Classify the reliability of weekly lift. Only ``clean`` weeks belong in headline metrics.

    Promotions and stockouts mark a week as confounded. Low stock does not.
    """
    return first_match(
        {
            "unresolvable": "1 IN (dq_orphaned_retailer_id, dq_orphaned_product_key)",
            "incomplete": "expected_units IS NULL",
            "confounded": "1 IN (is_confirmed_promo_week, is_oos)",
        },
        otherwise="clean",
    )
