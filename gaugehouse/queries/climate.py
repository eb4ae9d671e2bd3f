"""Weather statistics per location: rollups, normals, trends, spells and record highs."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import (
    correlations,
    grid,
    indices,
    normals,
    spells,
    summary,
    trends,
)
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import FACTS, LOCATIONS, SITES


def location_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per location and day, without the daily summary's split by wind direction.

    `prevailing_wind_dir` is the most frequently reported direction.
    """
    return summary.build_location_day_summary(Dataset(spark, data_dir).scored())


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup for drilling down from the whole network to a single location and month.

    Returns the summary's measures at four levels: total, location, year and month.
    """
    return summary.build_calendar_rollup(Dataset(spark, data_dir).scored())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind direction distribution for a wind rose chart.

    Returns one row per location and direction, with its share of reports and its rainfall.
    """
    return summary.wind_rose(Dataset(spark, data_dir).scored())


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly climate normals for each location.

    Returns one row per location and month of the year, with daily means and percentiles of the daily high.
    """
    return normals.compute_monthly_normals(Dataset(spark, data_dir).days())


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies, which are comparable across locations and seasons.

    Returns one row per location and day, with the deviation from that location's monthly normal.
    """
    return normals.compute_temperature_anomalies(Dataset(spark, data_dir).days())


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the previous year.

    Returns one row per location and month, with mean temperature and year-to-date rainfall for both years.
    """
    return normals.compare_year_over_year(Dataset(spark, data_dir).days())


def daily_hottest_locations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank locations by daily high temperature.

    Returns the top `count` locations for each day, with their names.
    """
    dataset = Dataset(spark, data_dir)
    return trends.rank_hottest_locations(
        dataset.days(), dataset.table(LOCATIONS), count
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures at each location.

    Returns the Pearson coefficient for each location and each of the ten pairs of measures.
    """
    return correlations.compute_measure_correlations(
        Dataset(spark, data_dir).table(FACTS)
    )


def rain_label_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the labels used for `rain_probability` against observed rainfall.

    Returns one row per location, with label counts split by whether the next day was wet or dry.
    """
    return trends.verify_rain_labels(Dataset(spark, data_dir).labelled_observations())


def rolling_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the daily series with rolling windows for charting.

    Returns one row per location and day, with 7-day and 30-day mean temperature and 30-day rainfall.
    """
    return trends.compute_rolling_trend(Dataset(spark, data_dir).days())


def gap_filled_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the daily temperature series, so missed reports do not break chart lines.

    Returns one row per location and calendar day. Gaps of up to a week are interpolated and longer ones stay null.
    """
    return trends.fill_gaps(Dataset(spark, data_dir).days())


def heatwave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heatwaves using a per-location temperature threshold.

    Returns one row per spell of at least three consecutive days above the 90th percentile of the location's highs.
    """
    return spells.find_heatwaves(Dataset(spark, data_dir).days())


def longest_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest dry spell at each location.

    Returns one row per location, with its longest run of days with under 1 mm of rain and the number of dry spells.
    """
    return spells.find_longest_dry_spells(Dataset(spark, data_dir).days())


def record_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which each location set a record high temperature.

    Returns one row per record-setting day, with the previous record.
    """
    return spells.find_record_highs(Dataset(spark, data_dir).days())


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard yearly climate monitoring indices for each location.

    Returns one row per location and year, with frost, summer and wet days, rainfall maxima and degree days.
    Physically implausible readings, such as 99.9 degrees Celsius, are treated as missing.
    """
    return indices.compute_yearly_indices(Dataset(spark, data_dir).observations())


def temperature_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly temperatures and anomalies onto a half-degree grid for mapping.

    Returns one row per month and grid point that has a location within 100 km, estimated from the five nearest.
    """
    dataset = Dataset(spark, data_dir)
    return grid.interpolate_monthly_grid(
        normals.compute_temperature_anomalies(dataset.days()), dataset.table(SITES)
    )
