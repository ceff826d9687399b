"""Compute and pool moments, the sufficient statistics for simple linear regression.

With ``feature`` as x and ``label`` as y, each row of moments follows ``MOMENTS_SCHEMA``.
Variances are population variances, stored centred to avoid losing precision on large values.
Partial moments of several subsets can be pooled without rescanning the points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOMENTS_SCHEMA = (
    "n bigint, mean_x double, mean_y double, var_x double, var_y double, cov double, "
    "min_x double, max_x double, min_y double, max_y double"
)

# Floating-point sums depend on summation order. Such rounding differences must not count as variance.
ROUNDING_TOLERANCE = 1e-14

# Aggregates for pooling partial moments. Shifting by an origin near the mean keeps the sums
# small, which avoids catastrophic cancellation when the squared mean is subtracted.
_POOLING_AGGREGATES = {
    "n": "sum(n)",
    "origin_x": "min(origin_x)",
    "origin_y": "min(origin_y)",
    "dx": "sum(n * (mean_x - origin_x))",
    "dy": "sum(n * (mean_y - origin_y))",
    "dxx": "sum(n * (var_x + (mean_x - origin_x) * (mean_x - origin_x)))",
    "dyy": "sum(n * (var_y + (mean_y - origin_y) * (mean_y - origin_y)))",
    "dxy": "sum(n * (cov + (mean_x - origin_x) * (mean_y - origin_y)))",
    "min_x": "min(min_x)",
    "max_x": "max(max_x)",
    "min_y": "min(min_y)",
    "max_y": "max(max_y)",
}


def moment_aggregates(x: Column | str, y: Column | str) -> list[Column]:
    """Return the aggregate expressions for the ``MOMENTS_SCHEMA`` columns."""
    return [
        F.count("*").alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("cov"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    ]


def compute_moments(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute one row of moments per non-empty group. Features and labels must be finite."""
    return (
        points.groupBy(*group_cols)
        .agg(*moment_aggregates("feature", "label"))
        .where("n > 0")
    )


def has_nonzero_range(min_expr: str, max_expr: str) -> Column:
    """Check whether the min and max SQL expressions differ by more than rounding error."""
    return F.expr(
        f"{max_expr} - {min_expr} > {ROUNDING_TOLERANCE} * greatest(abs({min_expr}), abs({max_expr}))"
    )


def has_variance(axis: str) -> Column:
    """Check whether ``axis`` (``x`` or ``y``) is non-constant in a row of moments."""
    return has_nonzero_range(f"min_{axis}", f"max_{axis}") & F.expr(f"var_{axis} > 0")


def correlation() -> Column:
    """Return the Pearson correlation for a row of moments, or null if either variable is constant."""
    return F.when(
        has_variance("x") & has_variance("y"),
        F.expr("greatest(least(cov / sqrt(var_x) / sqrt(var_y), 1), -1)"),
    )


def with_origin(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``origin_x`` and ``origin_y`` for ``pool_around_origin``: each group's weighted median of partial means.

    Unlike the mean, the median also stays close to subsets that exclude an extreme outlier.
    """
    window = Window.partitionBy(*group_cols)
    return partials.withColumns(
        {
            f"origin_{a}": F.expr(f"percentile(mean_{a}, 0.5, n)").over(window)
            for a in "xy"
        }
    )


def pool_around_origin(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pool each group's partial moments, which must share an origin near their mean."""
    sums = partials.groupBy(*group_cols).agg(
        *(F.expr(sql).alias(name) for name, sql in _POOLING_AGGREGATES.items())
    )
    return _moments_from_sums(sums, group_cols)


def pool_moments(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pool partial moments into one row per group. Each group should have only a few input rows."""
    return pool_around_origin(with_origin(partials, group_cols), group_cols)


def pool_preceding(
    partials: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """For each row except a group's first, pool the moments of the preceding rows, ordered by ``order_col``."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_origins = partials.withColumns(
        {f"origin_{axis}": F.first(f"mean_{axis}").over(window) for axis in "xy"}
    )
    sums = [
        F.expr(sql).over(preceding_window).alias(name)
        for name, sql in _POOLING_AGGREGATES.items()
    ]
    return _moments_from_sums(
        with_origins.select(*group_cols, order_col, *sums), [*group_cols, order_col]
    )


def _moments_from_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    moment_exprs = [
        "origin_x + dx / n AS mean_x",
        "origin_y + dy / n AS mean_y",
        "(dxx - dx * dx / n) / n AS var_x",
        "(dyy - dy * dy / n) / n AS var_y",
        "(dxy - dx * dy / n) / n AS cov",
    ]
    return sums.where("n > 0").select(
        *keys, "n", *map(F.expr, moment_exprs), "min_x", "max_x", "min_y", "max_y"
    )
