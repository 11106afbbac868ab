"""Logistic regression scored as a column expression, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps feature names to non-null numeric or boolean columns.
Features = Mapping[str, Column]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: an intercept and weights keyed by feature name."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, features: Features) -> LogisticModel:
        """Fit on the boolean ``label`` column. If either class is missing, every score is 0.5."""
        if not examples.agg(F.min("label") < F.max("label")).first()[0]:
            return cls(0.0, {})
        values = F.array(*(feature.cast("double") for feature in features.values()))
        # Collapse duplicate examples into one weighted row to speed up each optimizer iteration.
        training = (
            examples.groupBy(
                F.col("label").cast("double").alias("label"), values.alias("values")
            )
            .count()
            .withColumn("features", array_to_vector(F.col("values")))
        )
        model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
            training
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def score(self, features: Features) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (
            weight * features[name].cast("double")
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
