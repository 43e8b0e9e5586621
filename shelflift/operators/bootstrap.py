"""Percentile bootstrap of a ratio of sums."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.metrics import ratio
from shelflift.operators.reshape import repartition_by_key

# Limits the number of draws a task holds in memory at once.
MAX_DRAWS_PER_BATCH = 2_000_000


def bootstrap_ratio(
    sampling_units: DataFrame,
    group_key: str,
    numerator: str,
    divisor: str,
    *,
    min_units: int,
    coverage: float,
    resamples: int,
) -> DataFrame:
    """Return each group's ``units`` count, ``ratio`` of sums and ``low``/``high`` confidence bounds.

    Each resample draws as many units as the group has, with replacement. Sampling is seeded by the
    group key, so reruns and task retries after executor loss produce the same interval.

    Args:
        sampling_units: One row per unit, with a positive divisor. Each group is resampled in one
            task, so rows must be pre-aggregated to a bounded set of units, such as retailers.
    """
    pair = F.expr(f"(double({numerator}) AS a, double({divisor}) AS b)")
    pairs = F.sort_array(F.collect_list(pair))
    groups = sampling_units.groupBy(group_key).agg(
        F.count("*").alias("units"),
        ratio(F.sum(numerator), F.sum(divisor)).alias("ratio"),
        pairs.alias("pairs"),
    )
    interval = _make_bootstrap_udf(coverage, resamples)(
        F.xxhash64(group_key), "pairs.a", "pairs.b"
    )
    return (
        repartition_by_key(groups.where(F.col("units") >= min_units), group_key)
        .withColumn("interval", interval)
        .select(group_key, "units", "ratio", "interval.*")
    )


def _make_bootstrap_udf(coverage: float, resamples: int) -> Callable[..., Column]:
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]

    def compute_interval(
        seed: int, numerators: np.ndarray, divisors: np.ndarray
    ) -> np.ndarray:
        rng = np.random.default_rng(seed % 2**64)
        sample_size = len(numerators)
        batch_size = max(1, MAX_DRAWS_PER_BATCH // sample_size)
        ratios = []
        for offset in range(0, resamples, batch_size):
            indices = rng.integers(
                sample_size, size=(min(batch_size, resamples - offset), sample_size)
            )
            ratios.append(
                numerators[indices].sum(axis=1) / divisors[indices].sum(axis=1)
            )
        bounds = np.quantile(np.concatenate(ratios), quantiles, method="inverted_cdf")
        # Clip so that floating-point error cannot push a bound outside the range of unit ratios.
        unit_ratios = numerators / divisors
        return bounds.clip(unit_ratios.min(), unit_ratios.max())

    @F.pandas_udf("low double, high double")
    def compute_intervals(
        seeds: pd.Series, numerators: pd.Series, divisors: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_interval, seeds, numerators, divisors), columns=["low", "high"]
        )

    return compute_intervals
