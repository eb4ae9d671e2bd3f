"""Monthly network-wide temperature index that is robust to changes in which locations report.

Each location's monthly mean is modelled as `monthly index + location offset`. The number of
offsets is unbounded, so they are eliminated in Spark. That leaves one equation per calendar
month, a system small enough to solve exactly, with no iteration.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gaugehouse.functions.measures import mid_temp
from gaugehouse.session import checkpoint_dataframe, create_small_dataframe

_SCHEMA = "month_start date, locations bigint, plain_mean double, temp_index double"


def compute_network_index(observations: DataFrame) -> DataFrame:
    """Return each month's count of reporting `locations`, their `plain_mean` and the least-squares `temp_index`."""
    monthly_means = checkpoint_dataframe(
        observations.filter(mid_temp().isNotNull())
        .groupBy("location_key", F.trunc("obs_date", "month").alias("month_start"))
        .agg(F.avg(mid_temp()).alias("value"))
    )
    months = sorted(
        month
        for (month,) in monthly_means.select(F.unix_date("month_start"))
        .distinct()
        .collect()
    )
    equations = (
        sorted(
            _build_monthly_equations(monthly_means, months).collect(),
            key=lambda row: row.month_start,
        )
        if months
        else []
    )
    rows = [
        (row.month_start, row.locations, row.plain_mean, temp_index)
        for row, temp_index in zip(equations, _solve_equations(equations))
    ]
    return create_small_dataframe(observations.sparkSession, rows, _SCHEMA)


def _build_monthly_equations(monthly_means: DataFrame, months: list[int]) -> DataFrame:
    """Compute each month's terms of the equation `locations * index - dot(coupling, all indexes) = departure`.

    `months` holds the first day of every month, in days since the Unix epoch.
    """
    weight = 1 / F.array_size("cells")

    def month_weight(month: Column) -> Column:
        return F.when(
            F.array_contains("cells.month_start", F.date_from_unix_date(month)), weight
        ).otherwise(0.0)

    coverage = F.transform(F.lit(months), month_weight)
    return (
        monthly_means.groupBy("location_key")
        .agg(
            F.collect_list(F.struct("month_start", "value")).alias("cells"),
            F.avg("value").alias("own_mean"),
        )
        .withColumns({"weight": weight, "coverage": array_to_vector(coverage)})
        .select(F.inline("cells"), "own_mean", "weight", "coverage")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("locations"),
            F.avg("value").alias("plain_mean"),
            F.sum(F.col("value") - F.col("own_mean")).alias("departure"),
            Summarizer.sum(F.col("coverage")).alias("coupling"),
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("value")).alias("weighted_value"),
        )
    )


def _solve_equations(equations: list[Row]) -> list[float]:
    if not equations:
        return []
    coupling = np.array([row.coupling.toArray() for row in equations])
    location_counts, departure, weight, weighted_value = (
        np.array([row[name] for row in equations])
        for name in ("locations", "departure", "weight", "weighted_value")
    )
    # Find the months connected transitively by shared locations. Each component is only identified up to a constant.
    connected = coupling > 0
    while not np.array_equal(expanded := connected @ connected, connected):
        connected = expanded
    # Constrain the location offsets in each component to sum to zero, which makes the solution unique.
    system = np.diag(location_counts) - coupling + connected * weight
    return np.linalg.solve(system, departure + connected @ weighted_value).tolist()
