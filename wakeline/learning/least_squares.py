"""Linear regression for a small number of features, fitted by aggregation and applied as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wakeline.functions.aggregates import total


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature."""

    weights: tuple[float, ...]

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the weighted sum of the features."""
        return sum(
            (
                feature * weight
                for feature, weight in zip(features, self.weights, strict=True)
            ),
            lit(0.0),
        )

    def refit(
        self,
        examples: DataFrame,
        features: Sequence[Column],
        target: Column,
        importance: Column | float = 1.0,
    ) -> "LinearModel":
        """Fit least squares with light L2 regularization towards this model, which acts as a prior when data is scarce.

        Only the sums for the normal equations are collected to the driver. Features and target must be finite.
        """
        names = [f"x{index}" for index in range(len(features) + 1)]
        values = examples.select(lit(importance), *features, target).toDF(
            "importance", *names
        )
        sums = values.agg(
            *[
                total(col("importance") * col(a) * col(b))
                for a in names[:-1]
                for b in names
            ]
        )
        moments = np.array(sums.first(), dtype=float).reshape(len(features), len(names))
        weights = np.linalg.lstsq(
            moments[:, :-1] + np.eye(len(features)),
            moments[:, -1] + self.weights,
            rcond=None,
        )[0]
        return LinearModel(tuple(weights.tolist()))

    def refit_robustly(
        self,
        examples: DataFrame,
        features: Sequence[Column],
        target: Column,
        usual_miss: float,
        passes: int = 3,
    ) -> "LinearModel":
        """Fit all examples with Cauchy loss, downweighting residuals that are large relative to the scale `usual_miss`.

        Uses iteratively reweighted least squares (IRLS), starting from this model. Each pass rescans the examples.
        """
        model = self
        for _ in range(passes):
            scaled_residual = (target - model.predict(features)) / usual_miss
            model = self.refit(
                examples,
                features,
                target,
                importance=1 / (1 + scaled_residual * scaled_residual),
            )
        return model
