"""Rolling windows, gap filling, ranking and rain label checks on the daily series (`daily.location_days`)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.measures import WET_DAY_MM
from gaugehouse.operators.daily import (
    select_daily_series,
    location_days,
    location_date_window,
)


def compute_rolling_trend(daily_df: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 30-day mean temperature and 30-day rainfall. Windows span calendar days, not rows."""
    window_7d = location_date_window().rangeBetween(-6, 0)
    window_30d = location_date_window().rangeBetween(-29, 0)
    return daily_df.select(
        "location_key",
        "obs_date",
        "mean_temp",
        F.avg("mean_temp").over(window_7d).alias("temp_7d"),
        F.avg("mean_temp").over(window_30d).alias("temp_30d"),
        F.count("mean_temp").over(window_30d).cast("int").alias("days_30d"),
        F.sum("rain").over(window_30d).alias("rain_30d"),
    )


def fill_gaps(daily_df: DataFrame, max_gap: int = 7) -> DataFrame:
    """Return the mean temperature and its `source` for every day from a location's first observation to its last.

    Gaps of up to `max_gap` days are linearly `interpolated`. Days in longer gaps stay null and are marked `missing`.
    """
    day_offset = F.col("step")
    days_to_next = F.col("span")
    start_temp = F.col("mean_temp")
    is_short_gap = days_to_next - 1 <= max_gap
    interpolated_temp = (
        start_temp + (F.col("next_temp") - start_temp) * day_offset / days_to_next
    )
    return (
        select_daily_series(daily_df, "mean_temp")
        .withColumns(
            {
                "span": F.coalesce(
                    F.datediff(
                        F.lead("obs_date").over(location_date_window()), "obs_date"
                    ),
                    F.lit(1),
                ),
                "next_temp": F.lead("mean_temp").over(location_date_window()),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), days_to_next - 1)))
        .select(
            "location_key",
            F.date_add("obs_date", day_offset).alias("obs_date"),
            F.when(day_offset == 0, start_temp)
            .when(is_short_gap, interpolated_temp)
            .alias("mean_temp"),
            F.when(day_offset == 0, "observed")
            .when(is_short_gap, "interpolated")
            .otherwise("missing")
            .alias("source"),
        )
    )


def rank_hottest_locations(
    daily_df: DataFrame, locations_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` locations per day by high temperature, with their names. Ties go to the smaller key.

    Spark applies the limit within each task before the shuffle, so no task receives all locations for a day.
    The sort runs in the tasks of `daily.location_days`, whose size is bounded.
    """
    position = F.row_number().over(
        Window.partitionBy("obs_date").orderBy(F.desc("high"), "location_key")
    )
    return (
        select_daily_series(daily_df, "high")
        .withColumn("position", position)
        .filter(F.col("position") <= top_n)
        .join(locations_df, "location_key", "left")
        .select("obs_date", "position", "location_key", "location", "high")
    )


def verify_rain_labels(labelled_df: DataFrame) -> DataFrame:
    """Compare each location's rain-tomorrow labels with the rainfall measured there the next day.

    Expects observations with a `label` column (see `star.with_rain_label`). A label is `unverified` if the next
    calendar day has no rainfall reading.
    """
    yes_count = F.col("yes")
    no_count = F.col("no")
    is_wet = F.col("next_day_wet")
    daily_df = location_days(
        labelled_df,
        F.count_if(F.col("label") == 1).alias("yes"),
        F.count_if(F.col("label") == 0).alias("no"),
    )

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        daily_df.withColumn(
            "next_day_wet",
            F.max("peak_rain").over(location_date_window().rangeBetween(1, 1))
            >= WET_DAY_MM,
        )
        .filter(yes_count + no_count > 0)
        .groupBy("location_key")
        .agg(
            sum_if(yes_count, is_wet).alias("yes_wet"),
            sum_if(yes_count, ~is_wet).alias("yes_dry"),
            sum_if(no_count, is_wet).alias("no_wet"),
            sum_if(no_count, ~is_wet).alias("no_dry"),
            sum_if(yes_count + no_count, is_wet.isNull()).alias("unverified"),
            F.try_divide(
                sum_if(yes_count, is_wet) + sum_if(no_count, ~is_wet),
                sum_if(yes_count + no_count, is_wet.isNotNull()),
            ).alias("agreement"),
        )
    )
