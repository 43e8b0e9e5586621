"""Per-group linear regression, using moments aggregated in a single pass."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A term is constant or collinear if its residual variance is at most this share of its mean square.
COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    target: str,
    terms: Mapping[str, str],
    *,
    min_rows: int,
) -> DataFrame:
    """Fit an ordinary least squares model with an intercept and a few terms for each group.

    Returns ``row_count``, ``intercept``, one coefficient per term and ``rmse``. The fit is null for
    a group with too few rows or without a unique solution, such as when a term is constant.

    Each group is aggregated to its means and covariances, regardless of size. Gaussian elimination
    on those few columns then yields the coefficients and the target's residual variance.

    Args:
        terms: Maps each coefficient name to its predictor's SQL expression, which must not be null.
    """
    variables = [f"double({expression})" for expression in (*terms.values(), target)]
    num_terms = len(terms)
    pairs = list(combinations_with_replacement(range(num_terms + 1), 2))
    fit = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        *[
            F.expr(f"avg({variable}) AS mean_{i}")
            for i, variable in enumerate(variables)
        ],
        *[
            F.expr(f"covar_pop({variables[i]}, {variables[j]}) AS cov_{i}_{j}")
            for i, j in pairs
        ],
    )
    fit = fit.withColumns(
        {
            f"size_{i}": F.expr(f"cov_{i}_{i} + mean_{i} * mean_{i}")
            for i in range(num_terms)
        }
    )
    for k in range(num_terms):
        is_valid_pivot = f"row_count >= {min_rows} AND cov_{k}_{k} > {COLLINEARITY_TOLERANCE} * size_{k}"
        residual_covariances = {
            f"cov_{i}_{j}": F.expr(
                f"cov_{i}_{j} - cov_{k}_{i} * cov_{k}_{j} / pivot_{k}"
            )
            for i, j in pairs
            if i > k
        }
        fit = fit.withColumn(
            f"pivot_{k}", F.expr(f"if({is_valid_pivot}, cov_{k}_{k}, NULL)")
        )
        fit = fit.withColumns(residual_covariances)
    coef_names = list(terms)
    for k in reversed(range(num_terms)):
        solved_terms = "".join(
            f" - cov_{k}_{j} * {coef_names[j]}" for j in range(k + 1, num_terms)
        )
        fit = fit.withColumn(
            coef_names[k], F.expr(f"(cov_{k}_{num_terms}{solved_terms}) / pivot_{k}")
        )
    mean_contribution = " + ".join(
        f"{name} * mean_{k}" for k, name in enumerate(coef_names)
    )
    return fit.selectExpr(
        *group_cols,
        "row_count",
        f"mean_{num_terms} - ({mean_contribution}) AS intercept",
        *coef_names,
        f"sqrt(abs(cov_{num_terms}_{num_terms})) AS rmse",
    )
