"""Jobs for models other than the single-feature elastic net."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.values import as_date, as_minutes, as_number
from haulstats.models import full_duration, type_classifier
from haulstats.models.clusters import cluster_shares
from haulstats.models.effects import fit_effects
from haulstats.models.multivariate import fit_multivariate
from haulstats.models.points import DURATION
from haulstats.models.robust_lines import fit_lines, huber_loss, quantile_loss
from haulstats.operators.execution import filter_parseable
from haulstats.operators.route_days import ROUTE_DAY_TYPE_KEY
from haulstats.operators.weights import MIX_SHARE_BANDS, compute_weight_mixes
from haulstats.plans.inputs import (
    LOAD_COLUMNS,
    read_history_loads,
    read_history_points,
    read_summaries_with_loads,
)
from haulstats.sources.tables import read_table
from haulstats.storage.scratch import materialize, output_folder

FIRST_UNSEEN_DAY = date(2024, 1, 1)
COST_RATES = {"per_kg": "weight", "per_parcel": "parcels", "per_km": "distance"}


def cost_multi_feature_fit(
    spark: SparkSession, data_dir: str, min_points: int = 30
) -> DataFrame:
    """Fit an elastic net regression of cost on weight, parcels and distance for each vehicle type."""
    points = filter_parseable(
        read_summaries_with_loads(spark, data_dir),
        label=as_number(F.col("total_cost")),
        distance=as_number(F.col("total_distance")),
    )
    models = fit_multivariate(points, list(COST_RATES.values())).where(
        F.col("n") >= min_points
    )
    rates = [
        F.col("coefficients")[index].alias(name)
        for index, name in enumerate(COST_RATES)
    ]
    return models.select("vehicle_type", "n", "intercept", *rates, "objective")


def robust_duration_fit(
    spark: SparkSession,
    data_dir: str,
    threshold_minutes: float = 30.0,
    min_points: int = 30,
) -> DataFrame:
    """Fit a Huber regression of duration on weight for each vehicle type.

    The fit is robust to outliers such as vehicle breakdowns and data entry errors.
    """
    points = read_history_points(spark, data_dir, DURATION)
    return fit_lines(
        points, huber_loss(threshold_minutes), tolerance=8e-5, min_points=min_points
    )


def duration_quantile_fit(
    spark: SparkSession, data_dir: str, share: float = 0.9, min_points: int = 30
) -> DataFrame:
    """Fit a linear quantile regression of duration on weight for each vehicle type, at quantile ``share``."""
    points = read_history_points(spark, data_dir, DURATION)
    return fit_lines(
        points, quantile_loss(share), tolerance=2e-3, min_points=min_points
    )


def route_and_day_effects(
    spark: SparkSession, data_dir: str, ridge: float = 5.0
) -> DataFrame:
    """Jointly fit the additive effect of each route and each date on duration, in minutes."""
    rows = filter_parseable(
        read_table(spark, data_dir, "route_summary"),
        label=as_minutes(F.col("total_time")),
    )
    return fit_effects(rows, ridge, max_error=0.25)


def route_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_stops: int = 20
) -> DataFrame:
    """Cluster routes by their shares of light, medium and heavy stops."""
    weight_mixes = compute_weight_mixes(
        read_table(spark, data_dir, "stop_history"), min_stops
    )
    return cluster_shares(weight_mixes, list(MIX_SHARE_BANDS), clusters)


def vehicle_type_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_unseen_day: date = FIRST_UNSEEN_DAY,
) -> DataFrame:
    """Train a vehicle type classifier on load features and score route-days from ``first_unseen_day`` onward."""
    parsed = filter_parseable(
        read_history_loads(spark, data_dir), service_date=as_date(F.col("stop_date"))
    )
    route_days = materialize(parsed, "route-days")
    is_holdout = F.col("service_date") >= first_unseen_day
    model_dir = output_folder(spark, output_dir, "type-model")
    type_classifier.train(route_days.where(~is_holdout), model_dir)
    return type_classifier.predict(route_days.where(is_holdout), model_dir).select(
        *ROUTE_DAY_TYPE_KEY, "predicted_type"
    )


def duration_full_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_unseen_day: date = FIRST_UNSEEN_DAY,
) -> DataFrame:
    """Train and save a duration model on load, distance, vehicle type and weekday, then score the holdout period."""
    parsed = filter_parseable(
        read_summaries_with_loads(spark, data_dir),
        service_date=as_date(F.col("stop_date")),
        minutes=as_minutes(F.col("total_time")),
        distance=as_number(F.col("total_distance")),
    )
    columns = [
        "row_id",
        "vehicle_type",
        *LOAD_COLUMNS,
        "distance",
        "service_date",
        "minutes",
    ]
    points = materialize(parsed.select(*columns), "points")
    is_holdout = F.col("service_date") >= first_unseen_day
    model_dir = output_folder(spark, output_dir, "duration-model")
    full_duration.train(points.where(~is_holdout), model_dir)
    predictions = full_duration.predict(points.where(is_holdout), model_dir)
    return predictions.select("row_id", "vehicle_type", "minutes", "predicted_minutes")
