"""Unpenalized Huber and quantile regression for all groups at once, with a bounded optimality gap.

These losses have no closed-form solution, and gradient methods need dozens of passes over the data.
This algorithm usually needs three. In each pass Spark bins a group's points into cells by feature and
by residual under the current model; the cells are spaced logarithmically, so their number grows
slowly with the data. A task then fits the best line to the cell centroids.

The loss is convex, so it is never higher on the centroids than on the points. The minimum loss on the
centroids is therefore a lower bound on the true minimum, and a group has converged when its model's
exact loss is within the tolerance of that bound. Based on Park and Klabjan, "An Aggregate
and Iterative Disaggregate Algorithm with Proven Optimality in Machine Learning", 2016.
"""

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.models.elastic_net import BY_TYPE, Penalty, predict_at, solve
from haulstats.models.moments import compute_moments, has_variance
from haulstats.models.solvers import minimize_in_plane
from haulstats.operators.joins import join_lookup, load_lookup, save_lookup
from haulstats.storage.scratch import materialize, scratch_folder


@dataclass(frozen=True)
class Loss:
    """A loss function of the residual whose derivative increases from ``low`` to ``high``.

    If ``smooth``, the derivative equals the residual between those limits; otherwise it jumps at zero.
    """

    low: float
    high: float
    smooth: bool

    def of(self, residual: Column) -> Column:
        if not self.smooth:
            return F.greatest(self.low * residual, self.high * residual)
        derivative = F.least(F.greatest(residual, F.lit(self.low)), F.lit(self.high))
        return derivative * (residual - derivative / 2)


def huber_loss(threshold: float) -> Loss:
    """Return the Huber loss: half the squared residual up to ``threshold``, then linear to limit outlier influence."""
    return Loss(-threshold, threshold, smooth=True)


def quantile_loss(quantile: float) -> Loss:
    """Return the pinball loss, whose optimal line has a fraction ``quantile`` of the points on or below it."""
    return Loss(quantile - 1, quantile, smooth=False)


def fit_lines(
    points: DataFrame,
    loss: Loss,
    tolerance: float,
    min_points: int = 1,
    group_cols: Sequence[str] = BY_TYPE,
    max_passes: int = 30,
) -> DataFrame:
    """Fit a line per group and return ``n``, ``slope``, ``intercept`` and the mean ``loss``.

    The loss is guaranteed to be within the relative ``tolerance`` of the minimum. Raises
    ``RuntimeError`` if any group has not converged after ``max_passes``.
    """
    points = materialize(points.select(*group_cols, "feature", "label"), "points")
    folder = scratch_folder(points.sparkSession, "lines")
    models = _init_least_squares(points, group_cols).where(F.col("n") >= min_points)
    schema = models.schema
    save_lookup(models, folder / "0")
    converged = []
    for i in range(max_passes):
        unconverged = load_lookup(folder / str(i), schema).where(~F.col("settled"))
        cells = _cells(points, unconverged, group_cols, loss, tolerance, fineness=i + 1)
        save_lookup(
            cells.groupBy(*group_cols).applyInArrow(
                _make_update_step(loss, tolerance), schema
            ),
            folder / str(i + 1),
        )
        models = (folder / str(i + 1)).read_table(schema)
        converged.append(
            models.where("settled").select(
                *group_cols, "n", "slope", "intercept", "loss"
            )
        )
        if models.where(~F.col("settled")).isEmpty():
            return reduce(DataFrame.unionByName, converged)
    raise RuntimeError(
        f"some lines are not within {tolerance} of the least loss after {max_passes} passes"
    )


def _init_least_squares(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's initial least-squares fit, with binning scales and placeholder ``loss`` and ``bound``."""
    # Residuals below this threshold are rounding error, so a model with no larger residuals is an exact fit.
    noise_floor = 1e-13 * F.greatest(
        F.abs("min_y"), F.abs("max_y"), F.abs("intercept"), F.lit(1.0)
    )
    return solve(compute_moments(points, group_cols), Penalty(0.0, 0.0)).select(
        *group_cols,
        "n",
        "slope",
        "intercept",
        "mean_x",
        F.when(has_variance("x"), F.try_divide(F.lit(1.0), F.sqrt("var_x")))
        .otherwise(0.0)
        .alias("per_sd_x"),
        noise_floor.alias("noise"),
        F.col("rmse").alias("typical_residual"),
        F.lit(0.0).alias("loss"),
        F.lit(0.0).alias("bound"),
        F.lit(False).alias("settled"),
    )


def _cells(
    points: DataFrame,
    models: DataFrame,
    group_cols: Sequence[str],
    loss: Loss,
    tolerance: float,
    fineness: int,
) -> DataFrame:
    """Bin the points and return each cell's count, centroid and total loss, joined to its group's model."""
    with_residuals = join_lookup(points, models, group_cols).withColumns(
        {
            "z": (F.col("feature") - F.col("mean_x")) * F.col("per_sd_x"),
            "residual": F.col("label") - predict_at("feature"),
        }
    )
    # For a curved loss, a cell of relative width w has an approximation error of about w*w, hence the square root.
    bins_per_log_unit = 0.7 / tolerance**0.5
    min_bin_width = F.col("typical_residual") * (tolerance / fineness) + F.col("noise")
    residual_bin = F.floor(
        bins_per_log_unit
        * F.asinh(F.col("residual") / (bins_per_log_unit * min_bin_width))
    )
    # The first term separates values of different magnitudes; the second, large values that are close together.
    feature_bin = F.floor(3 * fineness * (F.asinh("feature") + F.asinh("z")))
    cells = with_residuals.groupBy(*group_cols, residual_bin, feature_bin).agg(
        F.count("*").alias("size"),
        F.avg("z").alias("z"),
        F.avg("residual").alias("residual"),
        F.sum(loss.of(F.col("residual"))).alias("summed_loss"),
    )
    return join_lookup(
        cells.select(*group_cols, "size", "z", "residual", "summed_loss"),
        models,
        group_cols,
    )


def _make_update_step(loss: Loss, tolerance: float) -> Callable[[pa.Table], pa.Table]:
    """Return a function that takes a group's cells and either marks its model as converged or updates it."""
    low, high, smooth = astuple(loss)
    cell_columns = ["size", "z", "residual", "summed_loss"]

    def update_model(cells: pa.Table) -> pa.Table:
        size, z, residual, summed_loss = (
            cells[name].to_numpy() for name in cell_columns
        )
        model_table = cells.drop_columns(cell_columns).slice(0, 1)
        model = model_table.to_pylist()[0]
        weights = size / model["n"]

        def loss_and_gradient(step: np.ndarray) -> tuple[float, np.ndarray]:
            new_residual = residual - step[0] - step[1] * z
            derivative = (
                np.clip(new_residual, low, high)
                if smooth
                else np.where(new_residual > 0, high, low)
            )
            weighted_derivative = weights * derivative
            value = (
                weighted_derivative
                * (new_residual - derivative / 2 if smooth else new_residual)
            ).sum()
            return value, -np.array(
                [weighted_derivative.sum(), (weighted_derivative * z).sum()]
            )

        model["loss"] = summed_loss.sum() / model["n"]
        # A step beyond this radius gives a larger mean residual than any better model can have.
        radius = (
            2
            * np.sqrt(model["n"])
            * (model["loss"] / min(-low, high) + max(-low, high))
        )
        step, lower_bound = minimize_in_plane(loss_and_gradient, radius, tolerance / 20)
        model["bound"] = max(model["bound"], lower_bound)
        needs_update = (
            model["loss"] > (1 + tolerance) * model["bound"]
            and np.abs(residual).max() > model["noise"]
        )
        model["settled"] = not needs_update
        if needs_update:
            slope_delta = step[1] * model["per_sd_x"]
            model["slope"] += slope_delta
            model["intercept"] += step[0] - slope_delta * model["mean_x"]
            model["typical_residual"] = (
                weights * np.abs(residual - step[0] - step[1] * z)
            ).sum()
        return pa.Table.from_pylist([model], model_table.schema)

    return update_model
