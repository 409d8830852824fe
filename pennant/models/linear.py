"""Linear models whose predictions are plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    training: DataFrame, features: Sequence[str], label: str, ridge: float = 0.001
) -> Column:
    """Fit a ridge regression in one distributed pass, and return its prediction; 0 without examples.

    As an expression, the model is applied inside generated code, with no vectors or UDFs.
    """
    if training.isEmpty():
        return F.lit(0.0)
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in features])
    )
    examples = training.select(
        vector.alias("features"), F.col(label).cast("double").alias("label")
    )
    model = LinearRegression(solver="normal", regParam=ridge).fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
