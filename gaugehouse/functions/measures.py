"""Business rules shared by all summaries: midpoints, the rain score and how they are averaged.

Means are stored as a sum and a count until the final step. These partial aggregates (*totals*) are mergeable,
so roll-ups, incremental refreshes and streams produce the same results as a single pass over all facts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.parsing import matches_any_word
from gaugehouse.functions.ranks import integer_divide

UNKNOWN_LABEL = "Unknown"
WET_DAY_MM = 1.0

# Valid sensor ranges, in degrees Celsius, percent relative humidity and millimetres per day.
TEMPERATURE_RANGE = (-90.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)
RAINFALL_RANGE = (0.0, 2000.0)

# The sixteen points of the compass, clockwise from north.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)

_PROBABILITY_SCALE = 10**5

_MERGE_AGGREGATES = {
    "joined_rows": F.sum,
    "temp_sum": F.sum,
    "temp_count": F.sum,
    "max_temp": F.max,
    "min_temp": F.min,
    "humidity_sum": F.sum,
    "humidity_count": F.sum,
    "total_rainfall": F.sum,
    "rain_score_sum": F.sum,
}


def mid_temp() -> Column:
    """Return the midpoint of a report's minimum and maximum temperature, or null if either is missing."""
    return (F.col("min_temp") + F.col("max_temp")) / 2


def mid_humidity() -> Column:
    """Return the midpoint of a report's morning and afternoon humidity, or null if either is missing."""
    return (F.col("humidity9am") + F.col("humidity3pm")) / 2


def null_if_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return F.when(value.between(*bounds), value)


def rain_label(rain_tomorrow: Column) -> Column:
    """Map Yes to 1, No to 0 and any other value to null."""
    return F.when(matches_any_word(rain_tomorrow, "Yes"), 1).when(
        matches_any_word(rain_tomorrow, "No"), 0
    )


def rain_score(rain_tomorrow: Column) -> Column:
    """Map a rain label to a probability: 1 for Yes, 0 for No and 0.5 for anything else."""
    return F.coalesce(rain_label(rain_tomorrow).cast("double"), F.lit(0.5))


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals for a group of scored facts."""
    return [
        F.count("*").alias("joined_rows"),
        F.sum(mid_temp()).alias("temp_sum"),
        F.count(mid_temp()).alias("temp_count"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.sum(mid_humidity()).alias("humidity_sum"),
        F.count(mid_humidity()).alias("humidity_count"),
        F.sum("rainfall").alias("total_rainfall"),
        F.sum("rain_score").alias("rain_score_sum"),
    ]


def merge_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple rows of totals into one."""
    return [agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()]


def summary_measures() -> dict[str, Column]:
    """Return the six published measures, computed from a row of totals."""
    return {
        "avg_temp": F.try_divide("temp_sum", "temp_count"),
        "max_temp": F.col("max_temp"),
        "min_temp": F.col("min_temp"),
        "avg_humidity": F.try_divide("humidity_sum", "humidity_count"),
        "total_rainfall": F.col("total_rainfall"),
        "rain_probability": rain_probability(
            F.col("rain_score_sum"), F.col("joined_rows")
        ),
    }


def rain_probability(score_sum: Column, row_count: Column) -> Column:
    """Round the mean score half up to five decimals. Scores are multiples of 0.5, so integer rounding is exact."""
    doubled_sum = (score_sum * 2).cast("bigint")
    return (
        integer_divide(doubled_sum * _PROBABILITY_SCALE + row_count, row_count * 2)
        / _PROBABILITY_SCALE
    )
