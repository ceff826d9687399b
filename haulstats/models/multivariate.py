"""Multi-feature elastic-net regression, fitted for all groups in a single pass over the data.

Spark aggregates each group to a covariance matrix, and a task solves that small problem exactly.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstats.models.elastic_net import BY_TYPE, DEFAULT_PENALTY, Penalty
from haulstats.models.moments import has_nonzero_range
from haulstats.models.solvers import minimize_lasso

SOLUTION_SCHEMA = "intercept double, coefficients array<double>, objective double"


def fit_multivariate(
    points: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = BY_TYPE,
    penalty: Penalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit each group and return ``n``, ``intercept``, per-feature ``coefficients`` and the minimized ``objective``.

    The objective is half the mean squared residual of ``label`` plus the penalty on the
    standardized coefficients. A constant feature has coefficient 0, and a constant label gives all zeros.
    """
    columns = [*features, "label"]
    summaries = points.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(
            *(has_nonzero_range(f"min(`{name}`)", f"max(`{name}`)") for name in columns)
        ).alias("varying"),
        F.array(
            *(F.covar_pop(*pair) for pair in combinations_with_replacement(columns, 2))
        ).alias("covariances"),
    )
    schema = StructType(
        [
            *summaries.select(*group_cols, "n").schema,
            *StructType.fromDDL(SOLUTION_SCHEMA),
        ]
    )
    return summaries.where(F.col("n") > 0).mapInArrow(
        _make_batch_solver(penalty.lasso, penalty.ridge), schema
    )


def linear_prediction(
    features: Sequence[str], intercept: Column, coefficients: Column
) -> Column:
    """Build the prediction expression for a ``fit_multivariate`` model."""
    return sum(
        (coefficients[index] * F.col(name) for index, name in enumerate(features)),
        intercept,
    )


def _make_batch_solver(
    lasso: float, ridge: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    summary_columns = ["means", "varying", "covariances"]

    def solve_group(
        means: list[float], varying: list[bool], covariances: list[float]
    ) -> dict:
        cov = np.zeros((len(means), len(means)))
        cov[np.triu_indices(len(means))] = covariances
        cov += np.triu(cov, 1).T
        sd = np.sqrt(np.diag(cov)) * varying
        coefficients = np.zeros(len(means) - 1)
        objective = 0.0
        if sd[-1] > 0:
            active = np.flatnonzero(sd[:-1] > 0)
            gram = cov[np.ix_(active, active)] / np.outer(
                sd[active], sd[active]
            ) + ridge / sd[-1] * np.eye(len(active))
            target = cov[active, -1] / sd[active]
            beta = minimize_lasso(gram, target, lasso)
            coefficients[active] = beta / sd[active]
            objective = (
                cov[-1, -1] / 2
                + beta @ gram @ beta / 2
                - target @ beta
                + lasso * np.abs(beta).sum()
            )
        intercept = means[-1] - coefficients @ means[:-1]
        return {
            "intercept": intercept,
            "coefficients": coefficients,
            "objective": objective,
        }

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = pa.RecordBatch.from_pylist(
                [solve_group(**s) for s in batch.select(summary_columns).to_pylist()]
            )
            keys = batch.drop_columns(summary_columns)
            yield pa.record_batch(
                keys.columns + models.columns,
                names=keys.schema.names + models.schema.names,
            )

    return solve_batches
