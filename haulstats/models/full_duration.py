"""Predict route-day duration from load, distance, vehicle type and weekday.

Speed and handling time vary by vehicle type and weekday, so a linear model is fitted for each
combination. Combinations with too few points fall back to the vehicle type's model across all
weekdays, and rare or unseen types fall back to the fleet-wide model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstats.models.multivariate import (
    SOLUTION_SCHEMA,
    fit_multivariate,
    linear_prediction,
)
from haulstats.operators.joins import join_lookup, load_lookup, save_lookup
from haulstats.storage.folders import Folder

FEATURES = ("stops", "weight", "parcels", "distance")

# In the saved table, a null weekday means all weekdays and a null vehicle type means all types.
_GROUP_COLUMNS = ("vehicle_type", "weekday")
_SCHEMA = f"vehicle_type string, weekday int, n bigint, {SOLUTION_SCHEMA}"


def train(
    points: DataFrame,
    folder: Folder,
    min_type_points: int = 30,
    min_weekday_points: int = 60,
) -> None:
    """Fit and save a model of ``minutes``. ``points`` must also contain ``FEATURES`` and ``service_date``."""
    wildcard = F.lit(None)
    grouping_sets = [
        F.struct("vehicle_type", F.weekday("service_date").alias("weekday")),
        F.struct("vehicle_type", wildcard.alias("weekday")),
        F.struct(wildcard.alias("vehicle_type"), wildcard.alias("weekday")),
    ]
    exploded = points.select(
        *FEATURES, F.col("minutes").alias("label"), F.inline(F.array(*grouping_sets))
    )
    min_points = (
        F.when(F.col("weekday").isNotNull(), min_weekday_points)
        .when(F.col("vehicle_type").isNotNull(), min_type_points)
        .otherwise(1)
    )
    save_lookup(
        fit_multivariate(exploded, FEATURES, _GROUP_COLUMNS).where(
            F.col("n") >= min_points
        ),
        folder,
    )


def predict(route_days: DataFrame, folder: Folder) -> DataFrame:
    """Add ``predicted_minutes`` from the saved model. It is null only if the training set was empty."""
    models = load_lookup(folder, _SCHEMA)
    model_params = F.struct("intercept", "coefficients")
    weekday_models = models.select(*_GROUP_COLUMNS, model_params.alias("_of_weekday"))
    type_models = models.where(F.col("weekday").isNull()).select(
        "vehicle_type", model_params.alias("_of_type")
    )
    fleet_model = (
        folder.read_table(_SCHEMA)
        .where(F.col("vehicle_type").isNull())
        .select(model_params)
        .scalar()
    )

    joined = join_lookup(
        route_days.withColumn("weekday", F.weekday("service_date")),
        weekday_models,
        _GROUP_COLUMNS,
        "left",
    )
    joined = join_lookup(joined, type_models, ["vehicle_type"], "left")
    prediction = linear_prediction(
        FEATURES, F.col("_model.intercept"), F.col("_model.coefficients")
    )
    return joined.withColumn(
        "_model", F.coalesce("_of_weekday", "_of_type", fleet_model)
    ).select(*route_days.columns, prediction.alias("predicted_minutes"))
