"""Shared features, MLlib fitting, model storage and evaluation for the three predictive models."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import (
    HUMIDITY_RANGE,
    RAINFALL_RANGE,
    TEMPERATURE_RANGE,
    WET_DAY_MM,
    null_if_out_of_range,
)
from gaugehouse.session import checkpoint_dataframe

Features = Mapping[str, Column]

YEAR_DAYS = 365.25
EPOCH = date(2022, 1, 1)

# Minimal regularisation to keep the fit well defined when features are collinear.
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. `target_mean` is the mean of the training target."""

    intercept: float
    weights: dict[str, float]
    target_mean: float | None

    @classmethod
    def least_squares(cls, df: DataFrame, features: Features, target: Column) -> Self:
        """Fit a linear regression of `target` using the normal equations, which need a single pass."""
        return cls._fit(GeneralizedLinearRegression(), df, features, target, F.lit(1))

    @classmethod
    def logistic(
        cls, df: DataFrame, features: Features, target: Column, sample_weight: Column
    ) -> Self:
        """Fit a logistic regression of a binary `target`.

        The solver makes many passes, so rows are pre-aggregated: each represents `sample_weight` identical rows.
        """
        return cls._fit(
            LogisticRegression(tol=1e-5, family="binomial"),
            checkpoint_dataframe(df),
            features,
            target,
            sample_weight,
        )

    @classmethod
    def _fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        features: Features,
        target: Column,
        sample_weight: Column,
    ) -> Self:
        """Fit `estimator` on rows with a non-null target. If there are none, return a model that always scores 0."""
        train_df = df.filter(target.isNotNull()).select(
            *(value.alias(name) for name, value in features.items()),
            target.alias("label"),
            sample_weight.alias("count"),
        )
        target_mean = train_df.agg(
            F.sum(F.col("label") * F.col("count")) / F.sum("count")
        ).first()[0]
        if target_mean is None:
            return cls(0.0, {}, None)
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = estimator.setParams(regParam=_L2_PENALTY, weightCol="count").fit(
            assembled
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist())),
            target_mean,
        )

    def score(self, features: Features) -> Column:
        """Return the linear predictor as a column expression, so scoring needs neither vectors nor a UDF."""
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def years_since_epoch() -> Column:
    """Return `obs_date` as fractional years since `EPOCH`."""
    return F.datediff("obs_date", F.lit(EPOCH)) / YEAR_DAYS


def seasonal_features() -> dict[str, Column]:
    """Encode the time of year of `obs_date` as cyclical sine and cosine features."""
    angle = years_since_epoch() * (2 * math.pi)
    return {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}


def with_missing_flags(raw_features: Features) -> dict[str, Column]:
    """Fill null features with 0 and add a missing-value indicator feature for each."""
    features = {}
    for name, value in raw_features.items():
        features[name] = F.coalesce(value.cast("double"), F.lit(0.0))
        features[f"{name}_missing"] = value.isNull().cast("double")
    return features


def report_features() -> dict[str, Column]:
    """Build features from a single fact row, excluding afternoon humidity. Out-of-range values become null."""
    high, low = (
        null_if_out_of_range(F.col(name), TEMPERATURE_RANGE)
        for name in ("max_temp", "min_temp")
    )
    rainfall = null_if_out_of_range(F.col("rainfall"), RAINFALL_RANGE)
    return {
        "morning_humidity": null_if_out_of_range(F.col("humidity9am"), HUMIDITY_RANGE),
        "high": high,
        "temp_range": high - low,
        "log_rainfall": F.log1p(rainfall),
        "is_wet": rainfall >= WET_DAY_MM,
    }


def evaluate_against_baseline(
    test_df: DataFrame, metric: str, model_error: Column, baseline_error: Column
) -> DataFrame:
    """Return one row with the mean model error, the mean baseline error and the relative improvement."""
    return test_df.agg(
        F.lit(metric).alias("metric"),
        F.count(model_error).alias("test_rows"),
        F.avg(model_error).alias("model_error"),
        F.avg(baseline_error).alias("baseline_error"),
        (1 - F.try_divide(F.avg(model_error), F.avg(baseline_error))).alias(
            "improvement"
        ),
    )
