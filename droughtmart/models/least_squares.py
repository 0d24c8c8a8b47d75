"""Least squares for any number of groups at once, from one pass of mergeable aggregates."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

# A feature is treated as collinear when the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10
_ZERO_VARIANCE_TOLERANCE = 1e-18


def _covariance_column_name(i: int, j: int) -> str:
    return f"_cov_{min(i, j)}_{max(i, j)}"


def _moment_expressions(variables: Sequence[str]) -> dict[str, str]:
    values = [f"double({name})" for name in variables]
    pairs = combinations_with_replacement(range(len(values)), 2)
    return {
        **{f"_mean_{i}": f"avg({value})" for i, value in enumerate(values)},
        **{
            _covariance_column_name(i, j): f"covar_pop({values[i]}, {values[j]})"
            for i, j in pairs
        },
    }


def _solve(moments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run Gaussian elimination on each row's covariance matrix, using one projection per step.

    The target is the last variable, so its residual variance is the mean squared error. A collinear
    feature gets a null pivot, which propagates to every result.
    """
    target_index = len(features)
    steps = [
        {f"_variance_{k}": _covariance_column_name(k, k) for k in range(target_index)}
    ]
    for k in range(target_index):
        residual_variance = _covariance_column_name(k, k)
        steps.append(
            {
                f"_pivot_{k}": f"IF({residual_variance} > _variance_{k} * {_COLLINEARITY_TOLERANCE} + {_ZERO_VARIANCE_TOLERANCE}, {residual_variance}, NULL)"
            }
        )
        steps.append(
            {
                _covariance_column_name(
                    i, j
                ): f"{_covariance_column_name(i, j)} - {_covariance_column_name(k, i)} * {_covariance_column_name(k, j)} / _pivot_{k}"
                for i, j in combinations_with_replacement(
                    range(k + 1, target_index + 1), 2
                )
            }
        )
    for k in reversed(range(target_index)):
        solved_terms = "".join(
            f" - {_covariance_column_name(k, j)} * coef_{features[j]}"
            for j in range(k + 1, target_index)
        )
        steps.append(
            {
                f"coef_{features[k]}": f"({_covariance_column_name(k, target_index)}{solved_terms}) / _pivot_{k}"
            }
        )
    mean_terms = "".join(
        f" - _mean_{k} * coef_{name}" for k, name in enumerate(features)
    )
    steps.append(
        {
            "intercept": f"_mean_{target_index}{mean_terms}",
            "rmse": f"sqrt(abs({_covariance_column_name(target_index, target_index)}))",
        }
    )
    for step in steps:
        moments = moments.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return moments.drop(*(name for name in moments.columns if name.startswith("_")))


def fit(
    df: DataFrame, features: Sequence[str], target: str, *group_cols: str
) -> DataFrame:
    """Fit least squares and return one row per group with ``examples``, ``coef_<feature>``, ``intercept`` and ``rmse``.

    The input must not contain nulls. All results except ``examples`` are null where the best fit is not unique.
    """
    aggregates = {"examples": "count(*)", **_moment_expressions([*features, target])}
    return _solve(
        df.groupBy(*group_cols).agg(
            *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        features,
    )


def fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, penalty: float
) -> DataFrame:
    """Fit a ridge regression and return one row with ``coef_<feature>`` and ``intercept``.

    The L2 ``penalty`` also applies to the intercept. The fit is always unique: it is all zeros for empty input
    and smoothly approaches the ordinary least squares fit as the row count grows.
    """
    values = [f"double({name})" for name in (*features, target)]
    weight = f"(count(*) + double({penalty}))"
    means = [f"(coalesce(sum({value}), 0) / {weight})" for value in values]
    moments = {f"_mean_{i}": mean for i, mean in enumerate(means)}
    for i, j in combinations_with_replacement(range(len(values)), 2):
        products = f"coalesce(sum({values[i]} * {values[j]}), 0) + {penalty if i == j < len(features) else 0}"
        moments[_covariance_column_name(i, j)] = (
            f"({products}) / {weight} - {means[i]} * {means[j]}"
        )
    return _solve(
        df.agg(*(F.expr(sql).alias(name) for name, sql in moments.items())), features
    ).drop("rmse")


def with_fit(
    df: DataFrame, features: Sequence[str], target: str, window: WindowSpec
) -> DataFrame:
    """Add the columns of ``fit`` to every row of each window partition, which must therefore be bounded in size."""
    aggregates = {"examples": "count(*)", **_moment_expressions([*features, target])}
    return _solve(
        df.withColumns(
            {name: F.expr(sql).over(window) for name, sql in aggregates.items()}
        ),
        features,
    )
