"""Cluster locations into climate zones using k-means on mean temperatures, humidity and rainfall."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each climate feature to the measure it averages.
_FEATURE_MEASURES = {
    "mean_min": "min_temp",
    "mean_max": "max_temp",
    "mean_humidity": "humidity3pm",
    "mean_rain": "rainfall",
}
_MAX_ITERATIONS = 300
# A standard deviation this small is floating-point noise caused by summation order.
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class ZoneModel:
    """Feature scaling parameters and zone centroids in standardised feature space, ordered from zone 1."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return a `build_climate_features` row as an array of standardised features."""
        return F.array(
            *(
                (F.col(feature) - mean) * scale
                for feature, mean, scale in zip(
                    _FEATURE_MEASURES, self.means, self.scales
                )
            )
        )

    def distances(self) -> Column:
        """Return the Euclidean distance from a standardised `build_climate_features` row to each centroid."""
        point = self.point()

        def distance_to(centroid: Column) -> Column:
            squared_diffs = F.zip_with(point, centroid, lambda x, y: (x - y) ** 2)
            return F.aggregate(
                squared_diffs, F.lit(0.0), lambda acc, x: acc + x, F.sqrt
            )

        return F.transform(F.lit(self.centres), distance_to)

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the nearest `zone` and the `distance` to it. Also works for locations not seen during fitting."""
        distance = F.array_min("distances")
        assignment_cols = {
            "zone": F.array_position("distances", distance).cast("int"),
            "distance": distance,
        }
        return (
            features_df.withColumn("distances", self.distances())
            .withColumns(assignment_cols)
            .drop("distances")
        )


def build_climate_features(facts: DataFrame) -> DataFrame:
    """Compute the four climate features per location, dropping locations that are missing any of them."""
    means = (
        F.avg(measure).alias(feature) for feature, measure in _FEATURE_MEASURES.items()
    )
    return facts.groupBy("location_key").agg(*means).dropna()


def fit_zones(
    features_df: DataFrame, num_zones: int = 6, tolerance: float = 0.01
) -> tuple[ZoneModel, DataFrame]:
    """Cluster locations into zones and return the model and the rows with `zone` and `distance` added.

    Expects checkpointed output of `build_climate_features`. No zone is empty, and there are fewer than
    `num_zones` only if there are fewer distinct feature vectors. Every centroid is the mean of its
    members, and the fraction of locations closer to another centroid is at most `tolerance`.
    Zones are numbered in order of their smallest location key.
    """
    model = _fit_scaler(features_df)
    if not model.means:
        return model, features_df.withColumns(
            {"zone": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
        )
    point = model.point()
    model = replace(model, centres=_init_centroids(features_df, model, num_zones))
    centroid = F.array(
        *(F.avg(point[index]) for index in range(len(_FEATURE_MEASURES)))
    ).alias("centre")

    # MLlib guarantees none of the properties above, so check its centroids and refine them as needed.
    for _ in range(_MAX_ITERATIONS):
        assigned = model.assign(features_df)
        clusters = (
            assigned.groupBy("zone")
            .agg(F.min("location_key").alias("first_key"), centroid)
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.first_key)
        model = replace(model, centres=[cluster.centre for cluster in clusters])
        zone_number = F.array_position(
            F.lit([cluster.zone for cluster in clusters]), F.col("zone")
        ).cast("int")
        assigned = assigned.withColumns(
            {"zone": zone_number, "distances": model.distances()}
        )
        assigned = assigned.withColumn(
            "distance", F.element_at("distances", F.col("zone"))
        )

        misassigned_fraction, max_distance, farthest_point = assigned.agg(
            F.avg((F.array_min("distances") < F.col("distance")).cast("int")),
            F.max("distance"),
            F.max_by(point, "distance"),
        ).first()
        if len(clusters) < num_zones and max_distance > _MIN_STDDEV:
            model = replace(model, centres=[*model.centres, farthest_point])
        elif misassigned_fraction <= tolerance:
            return model, assigned.drop("distances")
    raise RuntimeError(f"The zones did not settle in {_MAX_ITERATIONS} iterations.")


def _init_centroids(
    features_df: DataFrame, scaler: ZoneModel, num_zones: int
) -> list[list[float]]:
    if not any(scaler.scales):
        # MLlib fails when all points are identical.
        return [[0.0] * len(_FEATURE_MEASURES)]
    points = features_df.select(array_to_vector(scaler.point()).alias("features"))
    kmeans_model = KMeans(k=num_zones, maxIter=_MAX_ITERATIONS, tol=0.005, seed=0).fit(
        points
    )
    return [centroid.tolist() for centroid in kmeans_model.clusterCenters()]


def _fit_scaler(features_df: DataFrame) -> ZoneModel:
    means, stddevs = features_df.agg(
        F.array(*map(F.avg, _FEATURE_MEASURES)),
        F.array(*map(F.stddev_pop, _FEATURE_MEASURES)),
    ).first()
    if None in means:
        return ZoneModel([], [], [])
    return ZoneModel(
        means, [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs], []
    )
