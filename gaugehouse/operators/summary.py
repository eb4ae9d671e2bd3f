"""The daily summary, and other aggregations of the same measures.

The input is scored facts (`star.build_scored_facts`). Aggregations by location or month use map-side partial
aggregation. A daily group has only one or two facts, so large inputs are first repartitioned by day and
location, which also distributes a skewed location across all tasks.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.dates import timestamp_literal
from gaugehouse.functions.measures import (
    merge_total_aggregates,
    mid_temp,
    rain_probability,
    summary_measures,
    total_aggregates,
)
from gaugehouse.operators.sizing import Repartitioner, spread
from gaugehouse.schemas import SUMMARY_COLUMNS, SUMMARY_KEY

_ROLLUP_LEVELS = ["month", "year", "location", "total"]


def compute_summary_totals(
    scored_facts: DataFrame, repartitioner: Repartitioner = spread
) -> DataFrame:
    """Compute summary rows with their underlying sums and counts, so new facts can be merged incrementally."""
    direction = F.col("wind_gust_dir").alias("dominant_wind_dir")
    totals = (
        repartitioner(scored_facts, "date_key", "location_key")
        .groupBy("location_key", "date_key", direction)
        .agg(*total_aggregates())
    )
    return totals.withColumns(summary_measures())


def merge_summary_totals(parts: DataFrame, *others: Column) -> DataFrame:
    """Merge partial `compute_summary_totals` results. `others` are additional aggregate expressions."""
    return (
        parts.groupBy(*SUMMARY_KEY)
        .agg(*merge_total_aggregates(), *others)
        .withColumns(summary_measures())
    )


def build_daily_summary(
    scored_facts: DataFrame, repartitioner: Repartitioner = spread
) -> DataFrame:
    """Aggregate temperature, humidity, rainfall and rain probability per location, day and wind direction.

    `dominant_wind_dir` is part of the key: a day with two directions has two rows. For one row per
    day, see `build_location_day_summary`. Null locations and null directions form their own groups.
    Pass `sizing.spread_in_order` as the `repartitioner` to cluster the output by month.
    """
    return compute_summary_totals(scored_facts, repartitioner).select(*SUMMARY_COLUMNS)


def build_location_day_summary(scored_facts: DataFrame) -> DataFrame:
    """Return one row per location and day with the most frequent wind direction, breaking ties alphabetically."""
    direction = F.col("dominant_wind_dir")
    prevailing_direction = F.min_by(
        direction,
        F.when(direction.isNotNull(), F.struct(-F.col("joined_rows"), direction)),
    )
    return (
        compute_summary_totals(scored_facts)
        .groupBy("location_key", "date_key")
        .agg(
            *merge_total_aggregates(), prevailing_direction.alias("prevailing_wind_dir")
        )
        .select(
            "location_key",
            "date_key",
            "joined_rows",
            "prevailing_wind_dir",
            *_aliased_measures(),
        )
    )


def build_calendar_rollup(scored_facts: DataFrame) -> DataFrame:
    """Roll up the measures by location and month, by location and year, by location, and to a grand total.

    Coarser levels sum the monthly totals, which scans the facts once and avoids averaging averages.
    """
    keys = ("location_key", "obs_year", "obs_month")
    with_year_month = scored_facts.withColumns(
        {"obs_year": F.year("obs_date"), "obs_month": F.month("obs_date")}
    )
    level = F.get(F.lit(_ROLLUP_LEVELS), F.bit_count(F.grouping_id()))
    return (
        with_year_month.groupBy(*keys)
        .agg(*total_aggregates())
        .rollup(*keys)
        .agg(level.alias("level"), *merge_total_aggregates())
        .select("level", *keys, "joined_rows", *_aliased_measures())
    )


def wind_rose(scored_facts: DataFrame) -> DataFrame:
    """Compute the share of reports, total rainfall and rain probability for each wind direction at each location."""
    share = F.col("joined_rows") / F.sum("joined_rows").over(
        Window.partitionBy("location_key")
    )
    return (
        scored_facts.filter(F.col("location_key").isNotNull())
        .groupBy("location_key", "wind_gust_dir")
        .agg(*total_aggregates())
        .withColumns({"share": share, **summary_measures()})
        .select(
            "location_key",
            "wind_gust_dir",
            "joined_rows",
            "share",
            "total_rainfall",
            "rain_probability",
        )
    )


def find_restatements(scored_facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return summary rows for days before `cutoff` that were added or restated by facts received at or after it.

    The old and new values are computed in one scan and one shuffle.
    """
    is_late = F.col("received_at") >= timestamp_literal(cutoff)
    versions = {
        "old": _restated_measures(~is_late),
        "new": _restated_measures(F.lit(True)),
    }
    historical_facts = scored_facts.filter(
        F.col("date_key") < int(cutoff.strftime("%Y%m%d"))
    )
    return (
        spread(historical_facts, "date_key", "location_key")
        .groupBy(
            "location_key",
            "date_key",
            F.col("wind_gust_dir").alias("dominant_wind_dir"),
        )
        .agg(
            F.when(F.count_if(~is_late) == 0, "added")
            .otherwise("restated")
            .alias("change_kind"),
            F.count_if(is_late).alias("late_rows"),
            *(
                measures[name].alias(f"{version}_{name}")
                for name in versions["new"]
                for version, measures in versions.items()
            ),
        )
        .filter(F.col("late_rows") > 0)
    )


def _restated_measures(predicate: Column) -> dict[str, Column]:
    """Return conditional aggregates for three summary measures, over only the rows matching `predicate`."""
    return {
        "avg_temp": F.avg(F.when(predicate, mid_temp())),
        "total_rainfall": F.sum(F.when(predicate, F.col("rainfall"))),
        "rain_probability": rain_probability(
            F.sum(F.when(predicate, F.col("rain_score"))), F.count_if(predicate)
        ),
    }


def _aliased_measures() -> list[Column]:
    return [measure.alias(name) for name, measure in summary_measures().items()]
