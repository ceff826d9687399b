"""Single-feature elastic-net regression, fitted for any number of groups in one aggregation.

The objective matches MLlib's ``LinearRegression`` with an intercept and standardization. With
one feature it has a closed-form solution by soft thresholding (Friedman, Hastie and Tibshirani,
"Regularization Paths for Generalized Linear Models via Coordinate Descent", 2010). No iteration is
needed, and a skewed group with a third of all points costs no more than any other.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.models.moments import ROUNDING_TOLERANCE, compute_moments, has_variance
from haulstats.operators.joins import broadcast_if_small, join_lookup
from haulstats.storage.scratch import materialize


class Penalty(NamedTuple):
    """``strength`` is MLlib's ``regParam``; ``mixing`` is its ``elasticNetParam``, from 0 (ridge) to 1 (lasso)."""

    strength: float | Column
    mixing: float | Column

    @property
    def lasso(self) -> float | Column:
        return self.strength * self.mixing

    @property
    def ridge(self) -> float | Column:
        return self.strength * (1 - self.mixing)


DEFAULT_PENALTY = Penalty(strength=0.3, mixing=0.8)
BY_TYPE = ("vehicle_type",)
MODEL_COLUMNS = ("n", "slope", "intercept", "rmse", "r2")
MODEL_SCHEMA = "vehicle_type string, n bigint, slope double, intercept double, rmse double, r2 double"


def solve(group_moments: DataFrame, penalty: Penalty = DEFAULT_PENALTY) -> DataFrame:
    """Add ``slope``, ``intercept``, ``rmse`` and ``r2`` to each group's moments.

    The slope is 0 if x or y is constant, and ``r2`` is null if y is constant.
    """
    temp_cols = {
        "x_varies": has_variance("x"),
        "y_varies": has_variance("y"),
        "lasso": F.lit(penalty.lasso),
        "ridge": F.lit(penalty.ridge),
    }
    slope = """CASE WHEN x_varies AND y_varies AND abs(cov) > lasso * sqrt(var_x)
        THEN (cov - sign(cov) * lasso * sqrt(var_x)) / (var_x * (1 + ridge / sqrt(var_y))) ELSE 0 END"""
    # The MSE is the OLS error plus the error added by shrinkage. Computing them separately preserves the
    # second term when the first is zero up to rounding error, as with two distant points.
    ols_slope = "if(x_varies, try_divide(cov, var_x), 0)"
    ols_mse = f"var_y - {ols_slope} * cov"
    shrinkage_error = f"var_x * pow({ols_slope} - slope, 2)"
    mse = f"if({ols_mse} > {ROUNDING_TOLERANCE} * var_y, {ols_mse}, 0) + {shrinkage_error}"
    return (
        group_moments.withColumns(temp_cols)
        .withColumn("slope", F.expr(slope))
        .withColumns(
            {
                "intercept": F.expr("if(y_varies, mean_y - slope * mean_x, min_y)"),
                "rmse": F.expr(f"if(y_varies, sqrt({mse}), 0)"),
                "r2": F.expr(
                    "if(y_varies, abs(slope * (2 * cov - slope * var_x)) / var_y, NULL)"
                ),
            }
        )
        .drop(*temp_cols)
    )


def fit(
    points: DataFrame, by: Sequence[str] = BY_TYPE, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit one model per non-empty group, or a single global model if ``by`` is empty."""
    return solve(compute_moments(points, by), penalty).select(*by, *MODEL_COLUMNS)


def predict_at(feature_col: str) -> Column:
    """Return the model's prediction for the values in ``feature_col``."""
    return F.col("intercept") + F.col("slope") * F.col(feature_col)


def predict(df: DataFrame, models: DataFrame, by: Sequence[str] = BY_TYPE) -> DataFrame:
    """Add each row's model columns and its ``prediction`` for ``feature``. They are null if no model matches."""
    if by:
        with_model = join_lookup(df, models, by, "left")
    else:
        global_model = models.select(F.struct("*")).scalar()
        with_model = df.withColumn("_model", global_model).select(
            *df.columns, "_model.*"
        )
    return with_model.withColumn("prediction", predict_at("feature"))


def residuals(
    points: DataFrame, models: DataFrame, by: Sequence[str] = BY_TYPE
) -> DataFrame:
    """Run ``predict`` and add a ``residual`` column: label minus prediction."""
    return predict(points, models, by).withColumn(
        "residual", F.col("label") - F.col("prediction")
    )


def training_residuals(
    points: DataFrame, by: Sequence[str] = BY_TYPE, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit the models and return their in-sample ``residuals``. ``points`` is materialized to avoid recomputation."""
    points = materialize(points, "points")
    return residuals(points, broadcast_if_small(fit(points, by, penalty), "models"), by)


def line_endpoints(
    points: DataFrame, by: Sequence[str] = BY_TYPE, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Return each group's fitted line as ``(x0, y0)`` at its minimum feature value and ``(x1, y1)`` at its maximum."""
    return solve(compute_moments(points, by), penalty).select(
        *by,
        F.col("min_x").alias("x0"),
        predict_at("min_x").alias("y0"),
        F.col("max_x").alias("x1"),
        predict_at("max_x").alias("y1"),
    )


def objective_history(
    points: DataFrame, by: Sequence[str] = BY_TYPE, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Return the standardized ``objective`` of each group's fit per ``iteration``.

    Iteration 0 is the intercept-only model. The soft-thresholding step is exact, so iteration 1 is the minimum;
    a fit whose slope stays 0 has only iteration 0. A constant label has objective 0.
    """
    sd_y = F.sqrt("var_y")
    scaled_slope = F.try_divide(F.col("slope") * F.sqrt("var_x"), sd_y)
    penalty_term = (
        F.abs(scaled_slope) * penalty.lasso
        + scaled_slope * scaled_slope * penalty.ridge / 2
    )
    initial = F.when(has_variance("y"), 0.5).otherwise(0.0)
    minimum = (1 - F.col("r2")) / 2 + F.try_divide(penalty_term, sd_y)
    history = F.when(
        F.col("slope") != 0, F.array(initial, F.least(minimum, initial))
    ).otherwise(F.array(initial))
    return solve(compute_moments(points, by), penalty).select(
        *by, F.posexplode(history).alias("iteration", "objective")
    )
