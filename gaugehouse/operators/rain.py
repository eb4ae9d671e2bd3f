"""Rainfall over sliding windows of calendar days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.daily import location_date_window
from gaugehouse.operators.sizing import Repartitioner, spread

WINDOW_DAYS = 3
HEAVY_RAIN_MM = 50.0

# Round sums before comparing, so a total exactly on the threshold qualifies regardless of summation order.
_DECIMALS = 6
_DAY_KEY = ("location_key", "date_key", "obs_date")


def aggregate_daily_rain(
    observations: DataFrame, repartitioner: Repartitioner = spread
) -> DataFrame:
    """Aggregate `total_rainfall` and the `readings` count per location and day, ignoring null rainfall."""
    readings = repartitioner(
        observations.filter(F.col("rainfall").isNotNull()), "date_key", "location_key"
    )
    return readings.groupBy(*_DAY_KEY).agg(
        F.sum("rainfall").alias("total_rainfall"), F.count("*").alias("readings")
    )


def add_daily_rain(parts: DataFrame) -> DataFrame:
    """Merge partial `aggregate_daily_rain` results into one total per location and day."""
    return _sum_rain_totals(parts, *_DAY_KEY)


def explode_sliding_windows(daily: DataFrame) -> DataFrame:
    """Explode each row into one per window containing its `obs_date`, adding `window_start` and `window_end`."""
    window_starts = F.array(
        *(F.date_sub("obs_date", offset) for offset in range(WINDOW_DAYS))
    )
    exploded = daily.withColumn("window_start", F.explode(window_starts))
    return exploded.withColumn(
        "window_end", F.date_add("window_start", WINDOW_DAYS - 1)
    )


def find_heavy_rain_windows(
    daily: DataFrame, threshold_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Return the windows in which a location's rainfall reaches a positive threshold. Windows slide by one day.

    A qualifying window must contain a day with at least `threshold_mm / WINDOW_DAYS`. Such days are rare, so only
    the days around them are aggregated. Windows truncated by this pre-filter remain below the threshold.
    """
    rolling_max = F.max("total_rainfall").over(
        location_date_window().rangeBetween(1 - WINDOW_DAYS, WINDOW_DAYS - 1)
    )
    with_max = spread(daily, "location_key").withColumn("wettest", rolling_max)
    candidate_days = with_max.filter(
        F.col("wettest") >= threshold_mm / WINDOW_DAYS - 10**-_DECIMALS
    )
    windows = _sum_rain_totals(
        explode_sliding_windows(candidate_days),
        "location_key",
        "window_start",
        "window_end",
    )
    return windows.filter(F.round("total_rainfall", _DECIMALS) >= threshold_mm)


def _sum_rain_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("total_rainfall", "readings"))
    )
