"""Find locations with similar annual temperature profiles, for use as proxies and for comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import mid_temp
from gaugehouse.operators.nearest import find_nearest_neighbours


def build_temperature_profiles(observations: DataFrame) -> DataFrame:
    """Build a `profile` of monthly mean temperatures for each location with data for all twelve calendar months."""
    readings = observations.select(
        "location_key", F.month("obs_date").alias("month"), mid_temp().alias("temp")
    )
    monthly_means = (
        readings.groupBy("location_key")
        .pivot("month", list(range(1, 13)))
        .avg("temp")
        .dropna()
    )
    # Round off floating-point noise so identical series get identical profiles, which are searched only once.
    profile = F.array(*(F.round(month, 10) for month in monthly_means.columns[1:]))
    return monthly_means.select("location_key", profile.alias("profile"))


def find_similar_locations(
    observations: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Return the `num_neighbours` nearest neighbours by profile for each location with a complete profile."""
    points = build_temperature_profiles(observations).toDF("key", "vector")
    return find_nearest_neighbours(points, num_neighbours).toDF(
        "location_key", "position", "neighbour_key", "distance"
    )
