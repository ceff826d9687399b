"""Backtesting, cross-validation and bootstrap confidence intervals for the elastic-net models.

Each method refits many times from pooled moments, so the points are never duplicated per fit.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstats.functions.values import month_of
from haulstats.models.elastic_net import (
    BY_TYPE,
    DEFAULT_PENALTY,
    Penalty,
    residuals,
    solve,
)
from haulstats.models.moments import (
    correlation,
    moment_aggregates,
    compute_moments,
    pool_moments,
    pool_around_origin,
    pool_preceding,
    with_origin,
)
from haulstats.operators.execution import compute_once, filter_parseable
from haulstats.operators.joins import broadcast_if_small
from haulstats.storage.scratch import materialize


def backtest(
    points: DataFrame,
    min_training_points: int,
    group_cols: Sequence[str] = BY_TYPE,
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """For each group and month, fit a model on all earlier months and evaluate it on that month."""
    with_month = filter_parseable(points, month=month_of(F.col("stop_date")))
    with_month = materialize(
        with_month.select(*group_cols, "month", "feature", "label"), "points"
    )
    train_moments = pool_preceding(
        compute_moments(with_month, [*group_cols, "month"]), group_cols, "month"
    ).where(F.col("n") >= min_training_points)
    models = solve(train_moments, penalty).select(
        *group_cols, "month", F.col("n").alias("n_train"), "slope", "intercept"
    )
    error = F.col("residual")
    return (
        residuals(
            with_month, broadcast_if_small(models, "models"), [*group_cols, "month"]
        )
        .dropna(subset="n_train")
        .groupBy(*group_cols, "month")
        .agg(
            F.first("n_train").alias("n_train"),
            F.count("*").alias("n_test"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def cross_validate(
    points: DataFrame,
    penalties: Sequence[Penalty],
    num_folds: int = 5,
    group_cols: Sequence[str] = BY_TYPE,
) -> DataFrame:
    """Compute the cross-validated RMSE of each penalty, for each group that has points in every fold.

    A point's fold is its ``row_id`` modulo ``num_folds``. A fold's squared error under any linear model
    can be derived from its moments, so one pass over the data covers all folds and penalties.
    """
    return _fold_errors(
        _fold_moments(points, num_folds, group_cols), penalties, num_folds, group_cols
    )


def tune(
    points: DataFrame,
    penalties: Sequence[Penalty],
    num_folds: int = 5,
    group_cols: Sequence[str] = BY_TYPE,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Fit each group on all its points, using the ``penalty`` and ``mixing`` with the lowest ``cv_rmse``.

    Ties within ``tolerance`` of the minimum are broken by strongest penalty, then highest mixing.
    A group with an empty fold uses the default penalty and has a null ``cv_rmse``.
    """
    partials = _fold_moments(points, num_folds, group_cols)
    trials = _fold_errors(partials, penalties, num_folds, group_cols)
    trials = trials.withColumn(
        "least", F.min("cv_rmse").over(Window.partitionBy(*group_cols))
    )
    best_trial = F.max(F.struct("penalty", "mixing", "cv_rmse")).alias("best")
    best_params = (
        trials.where(F.col("cv_rmse") <= F.col("least") + tolerance)
        .groupBy(*group_cols)
        .agg(best_trial)
        .select(*group_cols, "best.*")
    )
    default_params = {
        "penalty": DEFAULT_PENALTY.strength,
        "mixing": DEFAULT_PENALTY.mixing,
    }
    with_params = (
        pool_moments(partials, group_cols)
        .join(best_params, list(group_cols), "left")
        .fillna(default_params)
    )
    models = solve(with_params, Penalty(F.col("penalty"), F.col("mixing")))
    return models.select(
        *group_cols,
        "n",
        "penalty",
        "mixing",
        "cv_rmse",
        "slope",
        "intercept",
        "rmse",
        "r2",
    )


def _fold_moments(
    points: DataFrame, num_folds: int, group_cols: Sequence[str]
) -> DataFrame:
    partials = compute_moments(
        points.withColumn("fold", F.pmod("row_id", F.lit(num_folds))),
        [*group_cols, "fold"],
    )
    return materialize(
        partials.withColumn(
            "folds", F.count("*").over(Window.partitionBy(*group_cols))
        ),
        "fold-moments",
    )


def _fold_errors(
    partials: DataFrame,
    penalties: Sequence[Penalty],
    num_folds: int,
    group_cols: Sequence[str],
) -> DataFrame:
    fold_keys = [*group_cols, "fold"]
    partials = partials.where(F.col("folds") == num_folds)
    other_folds = F.array_remove(
        F.sequence(F.lit(0).cast("bigint"), F.lit(num_folds - 1)), F.col("fold")
    )
    train_moments = pool_moments(
        partials.withColumn("fold", F.explode(other_folds)), fold_keys
    )
    param_grid = [
        F.struct(F.lit(float(p)).alias("penalty"), F.lit(float(m)).alias("mixing"))
        for p, m in penalties
    ]
    models = solve(
        train_moments.select("*", F.inline(F.array(*param_grid))),
        Penalty(F.col("penalty"), F.col("mixing")),
    )

    slope = F.col("slope")
    bias = F.col("mean_y") - F.col("intercept") - slope * F.col("mean_x")
    residual_variance = F.greatest(
        F.col("var_y") - slope * (2 * F.col("cov") - slope * F.col("var_x")), F.lit(0.0)
    )
    squared_error = F.sum(F.col("n") * (bias * bias + residual_variance))
    return (
        models.select(*fold_keys, "penalty", "mixing", "slope", "intercept")
        .join(partials, fold_keys)
        .groupBy(*group_cols, "penalty", "mixing")
        .agg(F.sum("n").alias("n"), F.sqrt(squared_error / F.sum("n")).alias("cv_rmse"))
    )


def bootstrap_slopes(
    points: DataFrame,
    min_points: int,
    group_cols: Sequence[str] = BY_TYPE,
    penalty: Penalty = DEFAULT_PENALTY,
    interval: tuple[float, float] = (0.05, 0.95),
    num_resamples: int = 1000,
    blocks: int = 1024,
) -> DataFrame:
    """Fit each group and estimate ``slope_low`` and ``slope_high`` with a Poisson bootstrap.

    Points are hashed into ``blocks`` blocks, and whole blocks are resampled (Chamandy,
    Muralidharan, Najmi and Naidu, "Estimating Uncertainty for Massive Data Streams", 2012). In a
    small group nearly every point has its own block, and in a large one the block sums have the same
    sampling variability as the points. All points are used, but the resampling cost is independent
    of data size. All randomness comes from hashes, so results are reproducible.
    """
    bucketed = points.withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(blocks)))
    partials = with_origin(
        compute_moments(bucketed, [*group_cols, "block"]), group_cols
    )
    partials = partials.withColumn(
        "total", F.sum("n").over(Window.partitionBy(*group_cols))
    ).where(F.col("total") >= min_points)
    partials = partials.repartition(
        points.sparkSession.sparkContext.defaultParallelism, *group_cols, "block"
    )

    # Resample 0 includes every block exactly once, which gives the full-sample fit.
    resample = F.col("resample")
    resampled = partials.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
    )
    resampled = compute_once(
        resampled,
        draws=F.when(resample == 0, 1).otherwise(_poisson(F.hash("block", resample))),
    )
    resampled = resampled.where(F.col("draws") > 0).withColumn(
        "n", F.col("n") * F.col("draws")
    )
    models = solve(pool_around_origin(resampled, [*group_cols, "resample"]), penalty)

    resampled_slope = F.when(resample > 0, F.col("slope"))
    return models.groupBy(*group_cols).agg(
        *(F.min_by(name, resample).alias(name) for name in ("n", "slope", "intercept")),
        F.percentile(resampled_slope, interval[0]).alias("slope_low"),
        F.percentile(resampled_slope, interval[1]).alias("slope_high"),
    )


def correlations(
    df: DataFrame,
    measures: Sequence[str],
    labels: Mapping[str, Column],
    group_cols: Sequence[str] = BY_TYPE,
) -> DataFrame:
    """Compute the Pearson correlation of each measure with each label, over rows where that label is not null."""
    label_structs = [
        F.struct(F.lit(name).alias("label"), y.cast("double").alias("y"))
        for name, y in labels.items()
    ]
    unpivoted = df.select(
        *group_cols, *measures, F.inline(F.array(*label_structs))
    ).dropna(subset="y")
    measure_aggs = [
        F.struct(
            F.lit(name).alias("measure"),
            *moment_aggregates(F.col(name).cast("double"), F.col("y")),
        )
        for name in measures
    ]
    return (
        unpivoted.groupBy(*group_cols, "label")
        .agg(F.array(*measure_aggs).alias("measures"))
        .select(*group_cols, "label", F.inline("measures"))
        .select(
            *group_cols, "measure", "label", "n", correlation().alias("correlation")
        )
    )


def _poisson(random_int: Column) -> Column:
    """Convert a uniform 32-bit integer to a Poisson sample with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(9))
    return sum(
        (random_int >= int((probability - 0.5) * 2**32)).cast("int")
        for probability in cdf
    )
