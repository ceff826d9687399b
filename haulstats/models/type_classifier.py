"""Predict a route-day's vehicle type from its load.

The features are stop count, kilograms per parcel and parcels per stop, all log-scaled. The feature
space is divided into nested grids, and the prediction is the most frequent vehicle type in the
smallest enclosing cell with enough training route-days. Training uses only counts, so it supports
any number of types and does not depend on row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.operators.joins import join_lookup, load_lookup, save_lookup
from haulstats.storage.folders import Folder

# The finest cells span 25% along each axis, and each coarser level doubles their width.
_CELL_WIDTH = 0.22
_GRID_LEVELS = 4
_ROOT_CELL = "everywhere"
_AXES = ("_stops_step", "_kg_step", "_parcels_step")
_SCHEMA = "cell string, predicted_type string"


def train(route_days: DataFrame, folder: Folder, min_days_per_cell: int = 3) -> None:
    """Save the most frequent type for the root cell and each cell with enough route-days. Ties are broken by name."""
    leaf_counts = (
        _with_grid_coordinates(route_days).groupBy(*_AXES, "vehicle_type").count()
    )
    cell_ids = F.array(*_enclosing_cells(), F.lit(_ROOT_CELL))
    type_counts = (
        leaf_counts.select(F.explode(cell_ids).alias("cell"), "vehicle_type", "count")
        .groupBy("cell", "vehicle_type")
        .agg(F.sum("count").alias("days"))
    )
    cells = type_counts.groupBy("cell").agg(
        F.min_by("vehicle_type", F.struct(-F.col("days"), "vehicle_type")).alias(
            "predicted_type"
        ),
        F.sum("days").alias("days"),
    )
    save_lookup(
        cells.where(
            (F.col("days") >= min_days_per_cell) | (F.col("cell") == _ROOT_CELL)
        ),
        folder,
    )


def predict(route_days: DataFrame, folder: Folder) -> DataFrame:
    """Add ``predicted_type`` from the saved model. It is null only if the training set was empty."""
    model = load_lookup(folder, _SCHEMA)
    fallback_type = (
        folder.read_table(_SCHEMA)
        .where(F.col("cell") == _ROOT_CELL)
        .select("predicted_type")
        .scalar()
    )
    binned = _with_grid_coordinates(route_days)
    prediction_cols = []
    for level, cell_id in enumerate(_enclosing_cells()):
        prediction_cols.append(f"_guess_{level}")
        lookup = model.withColumnRenamed("predicted_type", prediction_cols[-1])
        binned = join_lookup(
            binned.withColumn("cell", cell_id), lookup, ["cell"], "left"
        )
    return binned.select(
        *route_days.columns,
        F.coalesce(*prediction_cols, fallback_type).alias("predicted_type"),
    )


def _with_grid_coordinates(route_days: DataFrame) -> DataFrame:
    # asinh approximates a log scale but also accepts zero and negative totals caused by data entry errors.
    log_kg, log_parcels = (
        F.asinh(F.col(measure) / F.col("stops")) for measure in ("weight", "parcels")
    )
    coordinates = (F.log("stops"), log_kg - log_parcels, log_parcels)
    return route_days.withColumns(
        {axis: F.floor(c / _CELL_WIDTH) for axis, c in zip(_AXES, coordinates)}
    )


def _enclosing_cells() -> list[Column]:
    """Return the IDs of a row's enclosing cells, from finest to coarsest."""
    return [
        F.concat_ws("/", F.lit(level), *(F.shiftright(a, level) for a in _AXES))
        for level in range(_GRID_LEVELS)
    ]
