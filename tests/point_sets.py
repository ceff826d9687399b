"""Training points as NumPy arrays, for checking models by brute force."""

import numpy as np

from haulstats.plans.inputs_sql import HISTORY, points
from tests.support import frame, run_sql


def arrays_by_type(data_dir: str, sql: str) -> dict[str, np.ndarray]:
    """Group a query's rows by its first column and return the remaining columns as one float array per group."""
    pdf = run_sql(data_dir, sql).to_pandas()
    return {
        name: group.iloc[:, 1:].to_numpy(float).T
        for name, group in pdf.groupby(pdf.columns[0])
    }


def points_by_type(data_dir: str, target: tuple[str, str]) -> dict[str, np.ndarray]:
    return arrays_by_type(
        data_dir, f"SELECT vehicle_type, x, y FROM {points(HISTORY, target)}"
    )


def make_points_df(spark, groups):
    rows = [
        (name, float(x), float(y))
        for name, (xs, ys) in groups.items()
        for x, y in zip(xs, ys, strict=True)
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return frame(
        spark,
        "row_id bigint, vehicle_type string, feature double, label double",
        rows_with_ids,
    )
