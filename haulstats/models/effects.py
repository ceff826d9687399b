"""Ridge regression with one fixed effect per route and one per date.

The number of routes grows with the data, but there are at most 3.7 million calendar dates. Given the
date effects, each route's effect is a shrunken mean of its residuals. Substituting that into the normal
equations leaves a system in the dates alone, which is solved by conjugate gradients. Only the vector of date
effects is held on the driver and broadcast, and each iteration is one distributed pass over the route-days.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY
from haulstats.functions.values import as_date
from haulstats.operators.execution import estimate_num_partitions
from haulstats.operators.joins import broadcast_within_limit
from haulstats.storage.scratch import materialize


def fit_effects(
    df: DataFrame, ridge: float, max_error: float, max_passes: int = 500
) -> DataFrame:
    """Fit effects on the mean-centred ``label``, returning ``kind`` (route or date), ``name``, ``n`` and ``effect``.

    The effects minimize the squared residuals plus ``ridge`` times the squared effects, and each is guaranteed
    to be within ``max_error`` of its exact value. Raises ``RuntimeError`` if that takes more than ``max_passes``.
    Rows without a route or a valid date are excluded.
    """
    valid_df = df.where(
        F.col("route").isNotNull() & as_date(F.col("stop_date")).isNotNull()
    )
    route_days = valid_df.groupBy(*ROUTE_DAY).agg(
        F.count("*").alias("n"), F.avg("label").alias("label")
    )
    # Partition by route once, so the route-days are not reshuffled on every pass.
    route_days = route_days.repartition(estimate_num_partitions(valid_df), "route")
    route_days = route_days.withColumn(
        "damped_n", F.sum("n").over(Window.partitionBy("route")) + ridge
    ).persist()
    try:
        mean, date_effects = _fit_date_effects(route_days, ridge, max_error, max_passes)
        n = F.col("n")
        route_effect = F.sum(n * (F.col("label") - mean - F.col("effect"))) / (
            F.sum(n) + ridge
        )
        route_effects = (
            _join_date_effects(route_days, date_effects)
            .groupBy("route")
            .agg(F.sum(n), route_effect)
        )
        all_effects = route_effects.select(F.lit("route"), "*").union(
            df.sparkSession.createDataFrame(date_effects).select(F.lit("date"), "*")
        )
        return materialize(all_effects.toDF("kind", "name", "n", "effect"), "effects")
    finally:
        route_days.unpersist()


def _fit_date_effects(
    route_days: DataFrame, ridge: float, max_error: float, max_passes: int
) -> tuple[float, pa.Table]:
    """Return the overall mean and a table of ``stop_date``, ``n`` and fitted ``effect``."""
    one, label = F.lit(1), F.col("label")
    sums = _sums_by_date(
        route_days,
        n=one,
        total=label,
        ones=_subtract_route_effect(one),
        labels=_subtract_route_effect(label),
    )
    counts, totals, ones, labels = (
        sums[name].to_numpy() for name in ("n", "total", "ones", "labels")
    )
    mean = float(totals.sum() / max(counts.sum(), 1))

    def to_table(effects: np.ndarray) -> pa.Table:
        return sums.select(["stop_date", "n"]).append_column("effect", [effects])

    def matvec(effects: np.ndarray) -> np.ndarray:
        product = _sums_by_date(
            _join_date_effects(route_days, to_table(effects)),
            image=_subtract_route_effect(F.col("effect")),
        )
        return product["image"].to_numpy() + ridge * effects

    # The matrix has no positive off-diagonal entries, so the residuals divided by their row sums bound the error.
    tolerance = max_error * (ones + ridge)
    return mean, to_table(
        _solve_conjugate_gradient(
            matvec, labels - mean * ones, counts + ridge, tolerance, max_passes
        )
    )


def _join_date_effects(route_days: DataFrame, date_effects: pa.Table) -> DataFrame:
    effects_df = route_days.sparkSession.createDataFrame(date_effects.drop_columns("n"))
    return route_days.join(
        broadcast_within_limit(effects_df, date_effects.nbytes), "stop_date"
    )


def _subtract_route_effect(value: Column) -> Column:
    """Subtract the ridge-shrunken route mean from ``value``."""
    return value - F.sum(F.col("n") * value).over(Window.partitionBy("route")) / F.col(
        "damped_n"
    )


def _sums_by_date(route_days: DataFrame, **values: Column) -> pa.Table:
    """Sum each value per date, weighted by the row count ``n``, and collect the result sorted by date."""
    weighted = route_days.select(
        "stop_date",
        *((F.col("n") * value).alias(name) for name, value in values.items()),
    )
    sums = weighted.groupBy("stop_date").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    return sums.toArrow().sort_by("stop_date")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to an element-wise ``tolerance``, using ``diagonal`` as the preconditioner."""
    x, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    rho = residual @ direction
    passes = 0
    while (np.abs(residual) > tolerance).any():
        if (passes := passes + 1) > max_passes:
            raise RuntimeError(
                f"the route and date effects did not settle in {max_passes} passes"
            )
        product = matvec(direction)
        step = rho / (direction @ product)
        x = x + step * direction
        residual = residual - step * product
        rho, prev_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / prev_rho * direction
    return x
