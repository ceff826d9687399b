"""The main job: from the raw stop log and the route summary to one elastic-net line per vehicle type.

A run parses the log once and leaves these tables in its output folder:

``models``                 slope, intercept, RMSE and R squared per group
``residuals``              every point's label, feature, prediction and residual
``loads``                  the usable records, summed per route-day and vehicle type
``quarantine``             the other records, with their reasons
``points``                 the summary rows that train, each with its route-day's feature
``rejected_summary_rows``  the other summary rows, with their reasons
``broken_summary_rows``    if the summary came as a file, its rows that are not sound CSV

Every job takes the elastic net's ``penalty``, from 0 up, and its ``mixing``, from 0 (ridge) to 1 (lasso).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.keys import ROUTE_DAY
from haulstats.models.elastic_net import (
    BY_TYPE,
    DEFAULT_PENALTY,
    Penalty,
    fit,
    residuals,
)
from haulstats.models.points import (
    COST,
    DURATION,
    POINT_COLUMNS,
    POINT_SCHEMA,
    TARGETS,
    TOTAL_WEIGHT,
    Target,
    validate_points,
)
from haulstats.operators.joins import load_lookup, save_lookup
from haulstats.operators.route_days import (
    ROUTE_DAY_TYPE_KEY,
    combine_loads,
    with_log_position,
    aggregate_loads_by_type,
)
from haulstats.operators.stop_log import reject_grouping_columns, route_reading
from haulstats.operators.summary import LABELS
from haulstats.plans.ingest import QUARANTINE_SCHEMA
from haulstats.sources.summary_files import (
    broken_rows,
    read_summary_csv,
    filter_valid_rows,
)
from haulstats.sources.tables import SCHEMAS, read_table
from haulstats.sources.text_files import read_numbered_lines
from haulstats.storage.checked_table import ValidatedTable
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import output_folder

WHOLE_FLEET = ()
LOAD_SCHEMA = "route string, stop_date string, vehicle_type string, stops bigint, feature double, position decimal(38,0)"
REJECTED_SUMMARY_SCHEMA = f"{SCHEMAS['route_summary']}, status string"


def train(
    log: DataFrame,
    summary: DataFrame,
    target: Target,
    folder: Folder,
    by: Sequence[str] = BY_TYPE,
    penalty: Penalty = DEFAULT_PENALTY,
    strict: bool = False,
) -> DataFrame:
    """Train the models, write the output tables to a new ``folder`` and return the saved models.

    With ``strict``, a malformed record, unparseable measure or invalid duration fails the job and
    nothing is written. Incomplete log records and summary rows are quarantined in either mode.
    """
    if not (penalty.strength >= 0 and 0 <= penalty.mixing <= 1):
        raise ValueError(
            f"the penalty must not be negative, and its mixing must lie from 0 to 1: {penalty}"
        )
    with folder.building() as staging:
        records = with_log_position(
            route_reading(log, [*ROUTE_DAY_TYPE_KEY, target.measure], strict=strict)
        )
        records = records.withColumn("feature", F.col(target.measure).cast("double"))
        loads_table = ValidatedTable(
            staging / "loads", LOAD_SCHEMA, staging / "quarantine", QUARANTINE_SCHEMA
        )
        loads_table.append(
            aggregate_loads_by_type(
                records, ["feature"], also_by=reject_grouping_columns()
            )
        )

        route_days = combine_loads(loads_table.accepted(), ["feature"])
        points_table = ValidatedTable(
            staging / "points",
            POINT_SCHEMA,
            staging / "rejected_summary_rows",
            REJECTED_SUMMARY_SCHEMA,
        )
        points_table.append(validate_points(route_days, summary, target.label, strict))

        points = points_table.accepted()
        models = fit(points, by, penalty)
        save_lookup(models, staging / "models")
        saved_models = (
            load_lookup(staging / "models", models.schema)
            if by
            else (staging / "models").read_table(models.schema)
        )
        residuals_df = residuals(points, saved_models, by).select(
            *POINT_COLUMNS, "prediction", "residual"
        )
        (staging / "residuals").write_table(residuals_df)
    return (folder / "models").read_table(models.schema)


def train_from_files(
    spark: SparkSession,
    log_path: str,
    summary_path: str,
    output_dir: str,
    target: str = DURATION.name,
    whole_fleet: bool = False,
    strict: bool = False,
    penalty: float = DEFAULT_PENALTY.strength,
    mixing: float = DEFAULT_PENALTY.mixing,
) -> DataFrame:
    """Train duration, total_weight or cost models from stop log text files and a summary CSV file."""
    targets_by_name = {spec.name: spec for spec in TARGETS}
    if target not in targets_by_name:
        raise ValueError(
            f"unknown target {target!r}; choose one of {', '.join(targets_by_name)}"
        )
    target_spec = targets_by_name[target]
    by = WHOLE_FLEET if whole_fleet else BY_TYPE
    label_column, _ = LABELS[target_spec.label]
    folder = Folder(spark, output_dir)
    with folder.building() as staging:
        summary = read_summary_csv(
            spark, summary_path, [*ROUTE_DAY, label_column], strict
        )
        log = read_numbered_lines(spark, log_path)
        models = train(
            log,
            filter_valid_rows(summary),
            target_spec,
            staging,
            by,
            Penalty(penalty, mixing),
            strict,
        )
        (staging / "broken_summary_rows").write_table(broken_rows(summary))
    return (folder / "models").read_table(models.schema)


def duration_by_weight(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    penalty: float = DEFAULT_PENALTY.strength,
    mixing: float = DEFAULT_PENALTY.mixing,
) -> DataFrame:
    """Regress route-day duration (in minutes) on total stop weight for each vehicle type."""
    return _train_on_tables(
        spark, data_dir, output_dir, DURATION, BY_TYPE, Penalty(penalty, mixing), strict
    )


def total_weight_by_weight(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    penalty: float = DEFAULT_PENALTY.strength,
    mixing: float = DEFAULT_PENALTY.mixing,
) -> DataFrame:
    """Regress reported route-day weight on total stop weight for each vehicle type."""
    return _train_on_tables(
        spark,
        data_dir,
        output_dir,
        TOTAL_WEIGHT,
        BY_TYPE,
        Penalty(penalty, mixing),
        strict,
    )


def cost_by_parcels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    penalty: float = DEFAULT_PENALTY.strength,
    mixing: float = DEFAULT_PENALTY.mixing,
) -> DataFrame:
    """Regress route-day cost on parcel count for each vehicle type."""
    return _train_on_tables(
        spark, data_dir, output_dir, COST, BY_TYPE, Penalty(penalty, mixing), strict
    )


def fit_global(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    penalty: float = DEFAULT_PENALTY.strength,
    mixing: float = DEFAULT_PENALTY.mixing,
) -> DataFrame:
    """Regress route-day duration on total stop weight with a single model for the whole fleet."""
    return _train_on_tables(
        spark,
        data_dir,
        output_dir,
        DURATION,
        WHOLE_FLEET,
        Penalty(penalty, mixing),
        strict,
    )


def _train_on_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    target: Target,
    by: Sequence[str],
    penalty: Penalty,
    strict: bool,
) -> DataFrame:
    log = read_table(spark, data_dir, "stop_log")
    summary = read_table(spark, data_dir, "route_summary")
    return train(
        log,
        summary,
        target,
        output_folder(spark, output_dir, f"{target.name}-training"),
        by,
        penalty,
        strict,
    )
