"""Predictive models for next-day rain, the next-day high and missing afternoon humidity.

Each uses a time-based split to avoid data leakage: it is trained on dates before `test_from` and
evaluated on dates from `test_from` onwards.
"""

from dataclasses import dataclass
from datetime import date
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    null_if_out_of_range,
)
from gaugehouse.models.linear import (
    Features,
    LinearModel,
    evaluate_against_baseline,
    report_features,
    seasonal_features,
    with_missing_flags,
)
from gaugehouse.operators.daily import location_days, location_date_window


class Predictor(Protocol):
    """Model interface required by `plans.modelling.train_and_score`."""

    name: ClassVar[str]

    def train(self, df: DataFrame) -> LinearModel:
        """Fit the model on the training period."""

    def predict(self, model: LinearModel, df: DataFrame) -> DataFrame:
        """Return predictions for the rows not used in training."""

    def evaluate(self, model: LinearModel, predictions: DataFrame) -> DataFrame:
        """Compare the error of the predictions with that of a naive baseline."""


@dataclass(frozen=True)
class RainClassifier:
    """Logistic regression of the rain-tomorrow label on the same fact row's humidity and rainfall.

    Expects observations with a `label` (see `star.with_rain_label`). Readings are binned, so one pass
    aggregates any number of facts into a few thousand weighted rows for the solver to iterate over.
    The baseline always predicts the positive label rate in the training set.
    """

    test_from: date
    name: ClassVar[str] = "rain_tomorrow"

    def train(self, df: DataFrame) -> LinearModel:
        bins = self._bands()
        bin_counts = (
            df.filter(F.col("obs_date") < self.test_from)
            .withColumns(bins)
            .groupBy("label", *bins)
            .count()
        )
        features = with_missing_flags({name: F.col(name) for name in bins})
        return LinearModel.logistic(
            bin_counts, features, F.col("label"), F.col("count")
        )

    def predict(self, model: LinearModel, df: DataFrame) -> DataFrame:
        probability = 1 / (1 + F.exp(-model.score(with_missing_flags(self._bands()))))
        test_df = df.filter(F.col("obs_date") >= self.test_from)
        return test_df.select(
            "location_key", "obs_date", "label", probability.alias("probability")
        )

    def evaluate(self, model: LinearModel, predictions: DataFrame) -> DataFrame:
        label = F.col("label")
        errors = (label - F.col("probability")) ** 2, (label - model.target_mean) ** 2
        return evaluate_against_baseline(predictions, "brier_score", *errors)

    @staticmethod
    def _bands() -> dict[str, Column]:
        readings = {
            **report_features(),
            "afternoon_humidity": null_if_out_of_range(
                F.col("humidity3pm"), HUMIDITY_RANGE
            ),
        }
        bin_widths = {
            "afternoon_humidity": 2.0,
            "morning_humidity": 5.0,
            "log_rainfall": 0.5,
        }
        return {
            name: F.rint(readings[name] / width) for name, width in bin_widths.items()
        } | {"is_wet": readings["is_wet"]}


@dataclass(frozen=True)
class HumidityImputer:
    """Linear regression of afternoon humidity on the other readings in the same fact row.

    Uses only observations with a morning humidity. Imputes every missing afternoon value, and also
    predicts known values from `test_from` onwards for evaluation. The baseline is the training mean.
    """

    test_from: date
    name: ClassVar[str] = "afternoon_humidity"

    def train(self, df: DataFrame) -> LinearModel:
        train_df = df.filter(
            F.col("humidity9am").isNotNull() & (F.col("obs_date") < self.test_from)
        )
        return LinearModel.least_squares(
            train_df, self._features(), _clamp(F.col("humidity3pm"), HUMIDITY_RANGE)
        )

    def predict(self, model: LinearModel, df: DataFrame) -> DataFrame:
        is_unseen = F.col("humidity3pm").isNull() | (
            F.col("obs_date") >= self.test_from
        )
        estimate = _clamp(model.score(self._features()), HUMIDITY_RANGE)
        return df.filter(F.col("humidity9am").isNotNull() & is_unseen).select(
            "location_key",
            "obs_date",
            "humidity9am",
            "humidity3pm",
            estimate.alias("estimate"),
        )

    def evaluate(self, model: LinearModel, predictions: DataFrame) -> DataFrame:
        actual = F.col("humidity3pm")
        errors = F.abs(actual - F.col("estimate")), F.abs(actual - model.target_mean)
        return evaluate_against_baseline(predictions, "mean_absolute_error", *errors)

    @staticmethod
    def _features() -> Features:
        return with_missing_flags(report_features()) | seasonal_features()


@dataclass(frozen=True)
class HighForecaster:
    """Linear regression of the change in the daily high, which mostly captures reversion to the recent mean.

    Expects the output of `build_forecast_features`. The baseline predicts the previous day's high.
    """

    test_from: date
    name: ClassVar[str] = "next_day_high"

    def train(self, df: DataFrame) -> LinearModel:
        change = null_if_out_of_range(F.col("actual_high"), TEMPERATURE_RANGE) - F.col(
            "start"
        )
        return LinearModel.least_squares(
            df.filter(F.col("obs_date") < self.test_from), self._features(), change
        )

    def predict(self, model: LinearModel, df: DataFrame) -> DataFrame:
        predicted_high = F.col("start") + model.score(self._features())
        return df.filter(F.col("obs_date") >= self.test_from).select(
            "location_key",
            "obs_date",
            "actual_high",
            "previous_high",
            predicted_high.alias("predicted_high"),
        )

    def evaluate(self, model: LinearModel, predictions: DataFrame) -> DataFrame:
        errors = (
            F.abs(F.col("actual_high") - F.col(forecast_col))
            for forecast_col in ("predicted_high", "previous_high")
        )
        return evaluate_against_baseline(predictions, "mean_absolute_error", *errors)

    @staticmethod
    def _features() -> Features:
        deltas = {
            f"to_{name}": F.col(name) - F.col("start")
            for name in ("high_3d", "high_30d", "previous_low")
        }
        return with_missing_flags(deltas) | seasonal_features()


def build_forecast_features(observations: DataFrame) -> DataFrame:
    """Build lag and rolling features for each day where both it and the previous day have a high.

    Features use only earlier days. `start` is the previous high, or a recent mean if that high is out of range.
    """
    high, low = (
        null_if_out_of_range(F.col(name), TEMPERATURE_RANGE)
        for name in ("max_temp", "min_temp")
    )
    daily_df = location_days(
        observations, F.max(high).alias("sound_high"), F.min(low).alias("sound_low")
    )
    clamped_previous_high = _clamp(F.col("previous_high"), TEMPERATURE_RANGE)

    def lag_column(name: str) -> Column:
        return F.lag(name).over(location_date_window())

    return (
        daily_df.filter(F.col("high").isNotNull())
        .select(
            "location_key",
            "obs_date",
            F.col("high").alias("actual_high"),
            lag_column("high").alias("previous_high"),
            lag_column("sound_high").alias("start"),
            lag_column("sound_low").alias("previous_low"),
            F.datediff("obs_date", lag_column("obs_date")).alias("days_apart"),
            *(
                F.avg("sound_high")
                .over(location_date_window().rangeBetween(-lookback, -1))
                .alias(f"high_{lookback}d")
                for lookback in (3, 30)
            ),
        )
        .filter(F.col("days_apart") == 1)
        .withColumn(
            "start", F.coalesce("start", "high_3d", "high_30d", clamped_previous_high)
        )
        .drop("days_apart")
    )


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    lower, upper = bounds
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )
