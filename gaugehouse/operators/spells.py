"""Detect heatwaves, dry spells, reporting gaps, stuck sensors and record highs in `daily.location_days` output."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.measures import WET_DAY_MM
from gaugehouse.functions.ranks import percentile_of_sorted
from gaugehouse.operators.daily import (
    select_daily_series,
    location_date_window,
    with_spell_id,
)


def _spell_aggregates() -> list[Column]:
    return [
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
    ]


def find_heatwaves(
    daily: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Return spells of at least `min_days` consecutive days with highs above the location's own `percentile`."""
    hot_days = (
        select_daily_series(daily, "high")
        .groupBy("location_key")
        .agg(F.collect_list(F.struct("obs_date", "high")).alias("series"))
        .withColumn("highs", F.sort_array("series.high"))
        .withColumn("threshold", percentile_of_sorted(F.col("highs"), percentile))
        .select("location_key", "threshold", F.inline("series"))
        .filter(F.col("high") > F.col("threshold"))
    )
    return (
        with_spell_id(hot_days)
        .groupBy("location_key", "spell")
        .agg(
            *_spell_aggregates(),
            F.max("high").alias("peak_temp"),
            F.max("threshold").alias("threshold")
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def find_longest_dry_spells(daily: DataFrame) -> DataFrame:
    """Return each location's longest spell with every rainfall reading below 1 mm, breaking ties by earliest start."""
    dry_days = daily.filter(F.col("peak_rain") < WET_DAY_MM)
    longest_spell = F.min_by(
        F.struct("start_date", "end_date", "days"),
        F.struct(-F.col("days"), "start_date"),
    )
    return (
        with_spell_id(dry_days)
        .groupBy("location_key", "spell")
        .agg(*_spell_aggregates())
        .groupBy("location_key")
        .agg(
            longest_spell.alias("longest"),
            F.count("*").alias("spell_count"),
            F.sum("days").alias("dry_days"),
        )
        .select("location_key", "longest.*", "spell_count", "dry_days")
    )


def find_stuck_sensors(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Return spells of at least `min_days` consecutive days with an identical high, which indicates a sensor fault."""
    return (
        with_spell_id(select_daily_series(daily, "high"), "high")
        .groupBy("location_key", "high", "spell")
        .agg(*_spell_aggregates())
        .filter(F.col("days") >= min_days)
        .select("location_key", "start_date", "end_date", "days", "high")
    )


def find_reporting_gaps(daily: DataFrame) -> DataFrame:
    """Return ranges of missing days between each location's first report and the latest date in the dataset.

    A gap `is_open` if it extends to that latest date, meaning the location has stopped reporting.
    """
    max_date = daily.agg(F.max("obs_date")).scalar()
    next_report = F.col("next_report")
    return (
        daily.select(
            "location_key",
            "obs_date",
            F.lead("obs_date").over(location_date_window()).alias("next_report"),
        )
        .withColumn("gap_end", F.coalesce(F.date_sub(next_report, 1), max_date))
        .select(
            "location_key",
            F.date_add("obs_date", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "obs_date").alias("missing_days"),
            next_report.isNull().alias("is_open"),
        )
        .filter(F.col("missing_days") > 0)
    )


def find_record_highs(daily: DataFrame, min_history: int = 30) -> DataFrame:
    """Return the days that set a location's record high after at least `min_history` earlier observed days."""
    history_window = location_date_window().rowsBetween(Window.unboundedPreceding, -1)
    new_maxima = (
        select_daily_series(daily, "high")
        .withColumns(
            {
                "previous_record": F.max("high").over(history_window),
                "history": F.count("*").over(history_window),
            }
        )
        .filter((F.col("history") == 0) | (F.col("high") > F.col("previous_record")))
    )
    # Only new maxima remain, so the preceding row is the day the previous record was first set.
    with_previous_date = new_maxima.withColumn(
        "previous_date", F.lag("obs_date").over(location_date_window())
    )
    return with_previous_date.filter(F.col("history") >= max(min_history, 1)).drop(
        "history"
    )
