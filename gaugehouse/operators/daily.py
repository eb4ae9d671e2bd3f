"""Daily aggregates per location, the basis for all time-series analyses.

Facts are aggregated to one row per location and day before any sort or collect. A window partitioned
by location therefore has at most one row per calendar day, even if the data is so skewed that one
location accounts for a third of all reports.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from gaugehouse.functions.measures import TEMPERATURE_RANGE, mid_temp
from gaugehouse.operators.sizing import spread


def location_days(observations_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate facts to one row per location and day. A metric is null if the day has no reading for it.

    `high` and `low` are the maximum and minimum temperatures and `mean_temp` is the mean midpoint. `rain` is
    the sum and `peak_rain` the maximum of the rainfall readings. `extra_aggs` are additional aggregate expressions.
    Spark prunes any metrics that are not used downstream.
    """
    return _group_by_location_day(observations_df).agg(
        F.max("max_temp").alias("high"),
        F.min("min_temp").alias("low"),
        F.avg(mid_temp()).alias("mean_temp"),
        F.sum("rainfall").alias("rain"),
        F.max("rainfall").alias("peak_rain"),
        *extra_aggs,
    )


def select_daily_series(daily_df: DataFrame, metric: str) -> DataFrame:
    """Select `location_key`, `obs_date` and `metric` for the days on which the metric is not null."""
    return daily_df.select("location_key", "obs_date", metric).filter(
        F.col(metric).isNotNull()
    )


def compute_valid_mean_temps(observations_df: DataFrame) -> DataFrame:
    """Compute daily `mean_temp` using only facts whose minimum and maximum are physically possible."""
    is_valid = F.col("min_temp").between(*TEMPERATURE_RANGE) & F.col(
        "max_temp"
    ).between(*TEMPERATURE_RANGE)
    return _group_by_location_day(observations_df.filter(is_valid)).agg(
        F.avg(mid_temp()).alias("mean_temp")
    )


def _group_by_location_day(observations_df: DataFrame) -> GroupedData:
    return spread(observations_df, "location_key", "obs_date").groupBy(
        "location_key", "obs_date"
    )


def location_date_window() -> WindowSpec:
    """Return a window partitioned by location and ordered by date. Range frames are in calendar days."""
    return Window.partitionBy("location_key").orderBy(F.unix_date("obs_date"))


def with_spell_id(daily_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add the gaps-and-islands ID `spell`. Days sharing a location, `spell` and `group_cols` are consecutive."""
    row_number = F.row_number().over(
        Window.partitionBy("location_key").orderBy(*group_cols, "obs_date")
    )
    return spread(daily_df, "location_key").withColumn(
        "spell", F.unix_date("obs_date") - row_number
    )
