"""Monthly climate normals per location, and daily deviations from them.

All functions take the daily series (`daily.location_days`). Each location and calendar month
has at most 31 rows per year, so these groups are safe to collect and sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.ranks import percentile_of_sorted
from gaugehouse.operators.daily import select_daily_series

_HIGH_PERCENTILES = (10, 50, 90)


def compute_monthly_normals(daily_df: DataFrame) -> DataFrame:
    """Compute mean high, low and daily rain, plus exact percentiles of the high, per location and calendar month."""
    return (
        daily_df.groupBy("location_key", F.month("obs_date").alias("obs_month"))
        .agg(
            F.count("*").alias("days"),
            F.avg("high").alias("mean_high"),
            F.avg("low").alias("mean_low"),
            F.avg("rain").alias("mean_daily_rain"),
            F.sort_array(F.collect_list("high")).alias("highs"),
        )
        .withColumns(
            {
                f"p{pct}_high": percentile_of_sorted(F.col("highs"), pct)
                for pct in _HIGH_PERCENTILES
            }
        )
        .drop("highs")
    )


def compute_temperature_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compute the deviation of each daily mean temperature from the location's normal for that calendar month."""
    month_window = Window.partitionBy("location_key", "obs_month")
    return (
        select_daily_series(daily_df, "mean_temp")
        .withColumn("obs_month", F.month("obs_date"))
        .withColumns(
            {
                "normal_temp": F.avg("mean_temp").over(month_window),
                "normal_days": F.count("*").over(month_window),
            }
        )
        .withColumn("anomaly", F.col("mean_temp") - F.col("normal_temp"))
        .drop("obs_month")
    )


def find_temperature_outliers(
    daily_df: DataFrame, min_days: int = 20, max_score: float = 6.0
) -> DataFrame:
    """Find daily highs more than `max_score` median absolute deviations from the median for their location and month.

    Medians are used because the outliers themselves would inflate a standard deviation. Months with
    fewer than `min_days` highs, or with a median absolute deviation of zero, are skipped.
    """
    abs_deviations = F.transform(
        "highs", lambda high: F.abs(high - F.col("median_high"))
    )
    score = F.try_divide(
        F.abs(F.col("high") - F.col("median_high")), "typical_distance"
    )
    return (
        select_daily_series(daily_df, "high")
        .groupBy("location_key", F.month("obs_date"))
        .agg(F.collect_list(F.struct("obs_date", "high")).alias("series"))
        .filter(F.array_size("series") >= min_days)
        .withColumn("highs", F.sort_array("series.high"))
        .withColumn("median_high", percentile_of_sorted(F.col("highs"), 50))
        .withColumn("distances", F.sort_array(abs_deviations))
        .withColumn("typical_distance", percentile_of_sorted(F.col("distances"), 50))
        .select("location_key", F.inline("series"), "median_high", "typical_distance")
        .withColumn("score", score)
        # Round to six decimals so floating-point error cannot push a score exactly at the threshold over it.
        .filter(F.round("score", 6) > max_score)
    )


def compare_year_over_year(daily_df: DataFrame) -> DataFrame:
    """Compare each location's monthly mean temperature and year-to-date rainfall with the prior year."""
    by_month = daily_df.groupBy(
        "location_key",
        F.year("obs_date").alias("obs_year"),
        F.month("obs_date").alias("obs_month"),
    )
    ytd_window = Window.partitionBy("location_key", "obs_year").orderBy("obs_month")
    prior_year_window = (
        Window.partitionBy("location_key", "obs_month")
        .orderBy("obs_year")
        .rangeBetween(-1, -1)
    )
    return (
        by_month.agg(F.avg("mean_temp").alias("mean_temp"), F.sum("rain").alias("rain"))
        # Repartition by location so both windows share one shuffle.
        .repartition("location_key")
        .withColumn("rain_to_date", F.sum("rain").over(ytd_window))
        .withColumns(
            {
                f"prior_{name}": F.max(name).over(prior_year_window)
                for name in ("mean_temp", "rain_to_date")
            }
        )
        .withColumn("temp_change", F.col("mean_temp") - F.col("prior_mean_temp"))
        .drop("rain")
    )
