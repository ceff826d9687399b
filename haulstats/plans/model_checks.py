"""Model validation jobs: backtesting, regularization tuning, bootstrapping and feature correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.values import as_minutes, as_number
from haulstats.models.elastic_net import Penalty
from haulstats.models.points import COST, DURATION
from haulstats.models.validation import (
    backtest,
    bootstrap_slopes,
    correlations,
    cross_validate,
    tune,
)
from haulstats.operators.joins import save_lookup
from haulstats.plans.inputs import (
    LOAD_COLUMNS,
    read_history_points,
    read_summaries_with_loads,
)
from haulstats.storage.scratch import output_folder

STRENGTHS = (0.03, 0.3, 3.0, 30.0)
MIXINGS = (0.0, 0.5, 0.8, 1.0)
PENALTIES = tuple(
    Penalty(strength, mixing) for strength in STRENGTHS for mixing in MIXINGS
)


def monthly_backtest(
    spark: SparkSession, data_dir: str, min_training_points: int = 10
) -> DataFrame:
    """Refit the duration models each month on prior months only, reporting drift and that month's error."""
    return backtest(read_history_points(spark, data_dir, DURATION), min_training_points)


def penalty_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration models' five-fold cross-validation error for sixteen penalty settings."""
    return cross_validate(read_history_points(spark, data_dir, DURATION), PENALTIES)


def tuned_duration_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a duration model per vehicle type, selecting each penalty by cross-validation.

    The saved table also includes each model's training RMSE and R squared, and ``score_log`` can load it.
    """
    folder = output_folder(spark, output_dir, "tuned-models").require_absent()
    models = tune(read_history_points(spark, data_dir, DURATION), PENALTIES)
    save_lookup(models, folder)
    return folder.read_table(models.schema).drop("rmse", "r2")


def slope_bootstrap(
    spark: SparkSession, data_dir: str, min_points: int = 30
) -> DataFrame:
    """Estimate each vehicle type's cost per parcel with a 90% bootstrap confidence interval."""
    return bootstrap_slopes(read_history_points(spark, data_dir, COST), min_points)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each stop measure and each summary label, per vehicle type."""
    labels = {
        name: as_number(F.col(name))
        for name in ("total_distance", "total_weight", "total_cost")
    }
    labels["total_time"] = as_minutes(F.col("total_time"))
    return correlations(
        read_summaries_with_loads(spark, data_dir), LOAD_COLUMNS, labels
    )
