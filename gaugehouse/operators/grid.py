"""Interpolate monthly location temperatures onto a regular map grid using inverse-distance weighting.

Each site is exploded to the few grid points within its radius, which avoids a cross join of grid points and sites.
"""

from math import degrees, sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.lookup import lookup_join

POINTS_PER_DEGREE = 2
_EARTH_RADIUS_M = 6_371_000
# Distances are clamped to this minimum to cap the weight of very close sites.
_MIN_DISTANCE_M = 1000
_VALUE_COLUMNS = ("mean_temp", "anomaly")


def interpolate_monthly_grid(
    anomalies_df: DataFrame, sites_df: DataFrame, k: int = 5, radius_m: int = 100_000
) -> DataFrame:
    """Interpolate `mean_temp` and `anomaly` per month and grid point from the `k` nearest locations within `radius_m`.

    `anomalies_df` is the output of `normals.compute_temperature_anomalies`. `lat_index` and `lon_index` are in half
    degrees, and the poles are excluded. Weights are the inverse squared distance, ties are broken by the smaller key,
    and locations without valid coordinates are ignored. Even where sites are dense, each task keeps only `k` rows
    per grid point and month.
    """
    by_month = anomalies_df.groupBy(
        "location_key", F.trunc("obs_date", "month").alias("month_start")
    )
    monthly_df = by_month.agg(*(F.avg(name).alias(name) for name in _VALUE_COLUMNS))
    valid_sites_df = sites_df.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    geocoded_df = lookup_join(
        monthly_df,
        valid_sites_df.select("location_key", "latitude", "longitude"),
        ["location_key"],
    )

    grid_keys = ("month_start", "lat_index", "lon_index")
    weight = 1 / F.greatest("distance", F.lit(_MIN_DISTANCE_M)) ** 2
    return (
        _explode_nearby_grid_points(
            geocoded_df.filter(F.col("latitude").isNotNull()), radius_m
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*grid_keys).orderBy("distance", "location_key")
            ),
        )
        .filter(F.col("rank") <= k)
        .groupBy(*grid_keys)
        .agg(
            F.count("*").cast("int").alias("locations"),
            *(
                (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
                for name in _VALUE_COLUMNS
            ),
        )
    )


def _explode_nearby_grid_points(geocoded_df: DataFrame, radius_m: int) -> DataFrame:
    """Explode each row into one row per grid point within `radius_m`, with the `distance` in whole metres."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    angle = (radius_m + 1) / _EARTH_RADIUS_M
    # Meridians converge towards the poles, and a search radius that contains a pole spans all longitudes.
    lon_margin = F.when(
        F.abs(latitude) + degrees(angle) < 90,
        F.degrees(F.asin(sin(angle) / F.cos(F.radians(latitude)))),
    )
    lon_limit = 180 * POINTS_PER_DEGREE
    lon_indexes = F.coalesce(
        _grid_index_range(longitude, lon_margin),
        F.sequence(F.lit(-lon_limit), F.lit(lon_limit - 1)),
    )
    grid_coords = (
        F.col(index) / POINTS_PER_DEGREE for index in ("lat_index", "lon_index")
    )
    return (
        geocoded_df.withColumn(
            "lat_index", F.explode(_grid_index_range(latitude, F.lit(degrees(angle))))
        )
        .filter(F.abs("lat_index") < 90 * POINTS_PER_DEGREE)
        .withColumn("lon_index", F.explode(lon_indexes))
        .withColumn(
            "lon_index",
            F.pmod(F.col("lon_index") + lon_limit, F.lit(2 * lon_limit)) - lon_limit,
        )
        .withColumn(
            "distance",
            F.floor(_great_circle_m(latitude, longitude, *grid_coords) + 0.5),
        )
        .filter(F.col("distance") <= radius_m)
    )


def _grid_index_range(centre: Column, margin: Column) -> Column:
    first, last = (
        F.floor(bound * POINTS_PER_DEGREE).cast("int")
        for bound in (centre - margin, centre + margin)
    )
    return F.sequence(first, last)


def _great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    lat_term, lon_term = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return 2 * _EARTH_RADIUS_M * F.asin(F.sqrt(haversine))
