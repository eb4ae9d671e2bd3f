"""Network-wide statistics from fixed-size sketches, avoiding the sorts and per-key counts of exact methods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.schemas import MEASURES
from gaugehouse.session import checkpoint_dataframe

# The relative rank error is at most 1/2,000.
_QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers: about 16 kB a day, with a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_monthly_quantiles(
    dated_facts: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each measure per month. Every estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    distributions = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in MEASURES
    ]
    return (
        dated_facts.groupBy(F.trunc("obs_date", "month").alias("month_start"))
        .agg(F.array(*distributions).alias("distributions"))
        .select("month_start", F.inline("distributions"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "month_start",
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "value_count",
            "estimate",
        )
    )


def build_daily_location_sketches(observations: DataFrame) -> DataFrame:
    """Compute the exact `fact_rows` count and a HyperLogLog `sketch` of reporting locations per day."""
    return observations.groupBy("obs_date").agg(
        F.count("*").alias("fact_rows"),
        F.hll_sketch_agg("location_key", _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per day, month and year by merging `build_daily_location_sketches` output."""
    period_starts = {
        "day": F.col("obs_date"),
        "month": F.trunc("obs_date", "month"),
        "year": F.trunc("obs_date", "year"),
    }
    periods = [
        F.struct(F.lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "fact_rows", "sketch")
        .groupBy("level", "period_start")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations"),
        )
    )


def find_heavy_hitter_locations(
    facts: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Return the locations that account for at least `min_percent` of all facts with a non-null location.

    The first pass finds candidates with a fixed number of counters per task and has no false negatives.
    The second pass counts only those candidates, which removes false positives and makes the counts exact.
    """
    keys = facts.select("location_key").filter(F.col("location_key").isNotNull())
    (candidates,) = keys.freqItems(["location_key"], min_percent / 100 / 2).first()
    candidate_key = F.when(
        F.col("location_key").isin(candidates), F.col("location_key")
    ).alias("location_key")
    counts = checkpoint_dataframe(
        keys.groupBy(candidate_key).agg(F.count("*").alias("estimated_rows"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(
        F.col("location_key").isNotNull()
        & (F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)
    )
