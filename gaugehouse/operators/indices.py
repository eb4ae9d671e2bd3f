"""Yearly climate indices computed from the observations (`star.observations`).

The day counts and rainfall maxima follow the definitions of Zhang et al. (2011), "Indices for
monitoring changes in extremes based on daily temperature and precipitation data".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import WET_DAY_MM
from gaugehouse.operators.cleaning import with_possible_readings
from gaugehouse.operators.daily import location_days, location_date_window

_FREEZING_TEMP = 0.0
_SUMMER_HIGH = 25.0
_TROPICAL_LOW = 20.0
_RAIN_WINDOW_DAYS = 5


def compute_yearly_indices(
    observations_df: DataFrame, base_temp: float = 18.0
) -> DataFrame:
    """Compute cold, warm and wet day counts, rainfall maxima and degree days per location and year.

    Physically impossible readings are error codes and are treated as missing.
    Daily rainfall is the day's maximum reading, so it is not inflated at locations with many gauges.
    Five-day totals are assigned to the year of their last day. Degree days sum the deviations of the daily means
    below or above `base_temp`. Results are not adjusted for missing days; `days` gives the coverage.
    """
    rain_5d = F.sum("peak_rain").over(
        location_date_window().rangeBetween(1 - _RAIN_WINDOW_DAYS, 0)
    )
    temp_diff = F.col("mean_temp") - base_temp
    return (
        location_days(with_possible_readings(observations_df))
        .withColumn("rain_5d", rain_5d)
        .groupBy("location_key", F.year("obs_date").alias("obs_year"))
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("low") < _FREEZING_TEMP).alias("frost_days"),
            F.count_if(F.col("high") < _FREEZING_TEMP).alias("ice_days"),
            F.count_if(F.col("high") > _SUMMER_HIGH).alias("summer_days"),
            F.count_if(F.col("low") > _TROPICAL_LOW).alias("tropical_nights"),
            F.count_if(F.col("peak_rain") >= WET_DAY_MM).alias("wet_days"),
            F.max("peak_rain").alias("max_1d_rain"),
            F.max("rain_5d").alias("max_5d_rain"),
            F.sum(_positive_part(-temp_diff)).alias("heating_degree_days"),
            F.sum(_positive_part(temp_diff)).alias("cooling_degree_days"),
        )
    )


def _positive_part(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)
