"""Generalised linear models, fitted with MLlib and scored as plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

Features = Mapping[str, Column]
Family = Literal["binomial", "poisson"]


@dataclass(frozen=True)
class LinearModel:
    """A GLM with one weight per feature. If ``family`` is None, no fit was possible and it predicts the intercept."""

    family: Family | None
    intercept: float
    weights: Mapping[str, float]

    def predict(self, features: Features) -> Column:
        """Return the expected label: a probability for the binomial family, or a count for the Poisson family."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        linear_predictor = sum(terms, lit(self.intercept))
        if self.family == "binomial":
            return 1 / (1 + exp(-linear_predictor))
        return exp(linear_predictor) if self.family == "poisson" else linear_predictor


def fit(
    df: DataFrame, features: Features, label: Column, family: Family, ridge: float
) -> LinearModel:
    """Fit a GLM by iteratively reweighted least squares, in a few passes that each aggregate one small matrix."""
    feature_vector = array_to_vector(
        array([feature.cast("double") for feature in features.values()])
    )
    train_df = df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    ).persist()
    try:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return LinearModel(None, min_label or 0.0, dict.fromkeys(features, 0.0))
        model = GeneralizedLinearRegression(
            family=family, regParam=ridge, tol=1e-4
        ).fit(train_df)
    finally:
        train_df.unpersist()
    return LinearModel(
        family,
        model.intercept,
        dict(zip(features, map(float, model.coefficients), strict=True)),
    )
