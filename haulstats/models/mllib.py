"""MLlib adapters for callers that need feature vectors or a model object with its training summary."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from haulstats.models.elastic_net import DEFAULT_PENALTY, Penalty


def with_feature_vector(
    points: DataFrame, columns: Sequence[str] = ("feature",)
) -> DataFrame:
    """Replace ``columns`` with an unscaled ``features`` vector column."""
    return (
        VectorAssembler(inputCols=list(columns), outputCol="features")
        .transform(points)
        .drop(*columns)
    )


def fit_mllib_model(
    training_set: DataFrame,
    penalty: Penalty = DEFAULT_PENALTY,
    max_iterations: int = 10,
) -> LinearRegressionModel:
    """Fit a single MLlib elastic-net regression of ``label`` on ``features``.

    The model's ``summary`` holds the residuals, metrics and objective history. To fit every
    vehicle type, use ``elastic_net.fit``, which produces the same models in a single pass.
    """
    regression = LinearRegression(
        maxIter=max_iterations,
        regParam=penalty.strength,
        elasticNetParam=penalty.mixing,
    )
    return regression.fit(training_set)
