"""Approximate queries based on sketches, and estimates from models fitted to the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.models.breaks import adjust_for_breaks
from gaugehouse.models.network_index import compute_network_index
from gaugehouse.models.peers import find_weather_peers
from gaugehouse.models.predictors import (
    HighForecaster,
    HumidityImputer,
    RainClassifier,
    build_forecast_features,
)
from gaugehouse.models.seasonal import fit_seasonal_trends
from gaugehouse.models.similarity import find_similar_locations
from gaugehouse.operators import sketches
from gaugehouse.operators.daily import compute_valid_mean_temps
from gaugehouse.operators.star import join_fact_dates
from gaugehouse.plans.exports import publish_location_sketches
from gaugehouse.plans.modelling import cluster_climates, train_and_score
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import DATES, FACTS, SITES
from gaugehouse.session import checkpoint_dataframe

TEST_FROM = date(2024, 1, 1)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide quantiles of each measure with sketches, which avoids sorting the facts.

    Returns five approximate percentiles per month and measure.
    """
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_monthly_quantiles(
        join_fact_dates(dataset.table(FACTS), dataset.table(DATES))
    )


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location counts from one compact persisted sketch per day.

    Returns the approximate number of active locations per day, month and year.
    """
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_distinct_locations(
        publish_location_sketches(dataset.warehouse(), dataset.observations())
    )


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter locations that skew joins and shuffles, using bounded memory.

    Returns the locations that account for at least 1% of the fact rows.
    """
    return sketches.find_heavy_hitter_locations(Dataset(spark, data_dir).table(FACTS))


def approx_similar_locations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find similar locations that can substitute for one that has stopped reporting.

    Returns each location's `count` nearest neighbours by its twelve monthly mean temperatures.
    """
    return find_similar_locations(Dataset(spark, data_dir).observations(), count)


def climate_zone_clusters(
    spark: SparkSession, data_dir: str, zones: int = 6
) -> DataFrame:
    """Cluster locations into climate zones and save the model for scoring new locations.

    Returns one row per location, with its four features, its zone and its distance from the cluster centroid.
    """
    dataset = Dataset(spark, data_dir)
    return cluster_climates(dataset.warehouse(), dataset.table(FACTS), zones)


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide temperature index that stays comparable as locations join and leave.

    Returns one row per month, with the unadjusted mean and an index adjusted for each location's baseline.
    """
    return compute_network_index(Dataset(spark, data_dir).observations())


def seasonal_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each location's temperature into trend and seasonality.

    Returns the coefficients and fit error for each location with at least a year of daily data.
    """
    return fit_seasonal_trends(Dataset(spark, data_dir).days())


def weather_peer_locations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each location, find the peers in its region whose daily temperature variations match most closely.

    Returns up to `count` peers each, strongest evidence first. A location with no region is compared in every region.
    """
    dataset = Dataset(spark, data_dir)
    return find_weather_peers(
        compute_valid_mean_temps(dataset.observations()), dataset.table(SITES), count
    )


def temperature_break_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each location's temperature series for level shifts caused by sensor changes.

    Returns one row per location and day, with the reported mean, the adjusted mean and any `shift` starting that day.
    """
    dataset = Dataset(spark, data_dir)
    return adjust_for_breaks(dataset.observations(), dataset.table(SITES))


def rain_tomorrow_classifier(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict next-day rain from a report's humidity and rainfall.

    Trains on dates before `test_from` and returns a probability for every fact on or after that date.
    """
    dataset = Dataset(spark, data_dir)
    return train_and_score(
        dataset.warehouse(), RainClassifier(test_from), dataset.labelled_observations()
    )


def next_day_high_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Forecast the next day's maximum temperature from a location's last few weeks of observations.

    Trains on dates before `test_from` and returns forecast and actual values per location and day from that date on.
    """
    dataset = Dataset(spark, data_dir)
    return train_and_score(
        dataset.warehouse(),
        HighForecaster(test_from),
        checkpoint_dataframe(build_forecast_features(dataset.observations())),
    )


def humidity_imputation(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Impute missing afternoon humidity, since reports without it are excluded from `avg_humidity`.

    Returns an estimate for every missing value and, for evaluation, for known values on or after `test_from`.
    """
    dataset = Dataset(spark, data_dir)
    return train_and_score(
        dataset.warehouse(), HumidityImputer(test_from), dataset.observations()
    )
