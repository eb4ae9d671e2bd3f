"""Front-end reports built from the daily summary.

Ties are always broken on the summary key, so reports are deterministic. Windows are partitioned by location,
and each partition has at most one row per calendar day and wind direction, regardless of fact volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugehouse.functions.display import (
    celsius_label,
    to_json_record,
    format_millimetres,
    percent_label,
)
from gaugehouse.operators.lookup import broadcast_if_small
from gaugehouse.operators.ordered import with_row_number
from gaugehouse.schemas import SUMMARY_COLUMNS
from gaugehouse.session import checkpoint_dataframe

_TREND_COLUMNS = (
    "location_key",
    "position",
    "date_key",
    "min_temp",
    "avg_temp",
    "max_temp",
)


def get_recent_summaries(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` rows across all locations, each with its `position` and a JSON `record`."""
    summary = summary.select(*SUMMARY_COLUMNS)
    sort_order = (
        F.desc("date_key"),
        F.asc_nulls_last("location_key"),
        F.asc_nulls_first("dominant_wind_dir"),
    )
    position = F.row_number().over(Window.orderBy(*sort_order))
    latest = summary.orderBy(*sort_order).limit(limit)
    return latest.select(
        position.alias("position"), "*", to_json_record(summary.schema).alias("record")
    )


def preview_summary(summary: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` rows in key order."""
    sort_order = (
        F.asc_nulls_last("location_key"),
        "date_key",
        F.asc_nulls_first("dominant_wind_dir"),
    )
    return summary.select(*SUMMARY_COLUMNS).orderBy(*sort_order).limit(limit)


def list_locations(summary: DataFrame) -> DataFrame:
    """Return the summary's distinct non-null location keys, each with its `position` in ascending order."""
    return with_row_number(
        _drop_null_locations(summary).select("location_key").distinct(),
        ["location_key"],
        "position",
    )


def get_latest_per_location(summary: DataFrame) -> DataFrame:
    """Return the latest row for each location. Nulls are not forward-filled from older rows."""
    return (
        _drop_null_locations(summary)
        .withColumn("is_latest", _is_latest())
        .filter("is_latest")
        .select(*SUMMARY_COLUMNS)
    )


def format_kpi_labels(summary: DataFrame) -> DataFrame:
    """Format the four KPIs of each summary row as labels with units."""
    return summary.select(
        "location_key",
        "date_key",
        celsius_label(F.col("avg_temp")).alias("avg_temp_label"),
        celsius_label(F.col("max_temp")).alias("max_temp_label"),
        format_millimetres(F.col("total_rainfall")).alias("rainfall_label"),
        percent_label(F.col("rain_probability")).alias("rain_probability_label"),
    )


def build_location_histories(summary: DataFrame) -> DataFrame:
    """Return each location's rows with a chronological `position` and an `is_latest` flag."""
    position = F.row_number().over(
        _location_window().orderBy("date_key", F.asc_nulls_first("dominant_wind_dir"))
    )
    return _drop_null_locations(summary).select(
        position.cast("bigint").alias("position"),
        *SUMMARY_COLUMNS,
        _is_latest().alias("is_latest")
    )


def build_temperature_trends(summary: DataFrame) -> DataFrame:
    """Return each location's temperature chart points, one per day and wind direction, numbered oldest first."""
    return build_location_histories(summary).select(*_TREND_COLUMNS)


def with_location_names(summary: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join location names onto the summary. The name is null for null or unmatched keys."""
    return summary.join(broadcast_if_small(locations), "location_key", "left").select(
        "location", *SUMMARY_COLUMNS
    )


def compute_control_totals(summary: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute row count, date range and total rainfall per location name, independent of surrogate key values."""
    return (
        with_location_names(summary, locations)
        .groupBy("location")
        .agg(
            F.count("*").alias("summary_rows"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
            F.sum("total_rainfall").alias("total_rainfall"),
        )
    )


@dataclass(frozen=True)
class LocationReport:
    """Data for one location's page: the location picker, KPI labels, trend chart and detail table."""

    locations: DataFrame
    headline: DataFrame
    trend: DataFrame
    history: DataFrame


def get_location_history(summary: DataFrame, location_key: int | None) -> DataFrame:
    """Return the `build_location_histories` rows for one location, oldest first."""
    return build_location_histories(
        summary.filter(F.col("location_key") == F.lit(location_key))
    ).sortWithinPartitions("position")


def build_location_report(
    summary: DataFrame, location_key: int | None = None
) -> LocationReport:
    """Build the report for one location, defaulting to the lowest key. An unknown key populates only the picker.

    The picker reads only the summary's key column. The other DataFrames share one scan of the location's rows.
    """
    locations = list_locations(summary)
    if location_key is None:
        location_key = locations.agg(F.min("location_key")).first()[0]
    history = checkpoint_dataframe(get_location_history(summary, location_key))
    return LocationReport(
        locations,
        format_kpi_labels(history.filter("is_latest")),
        history.select(*_TREND_COLUMNS),
        history,
    )


def _drop_null_locations(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("location_key").isNotNull())


def _location_window() -> WindowSpec:
    return Window.partitionBy("location_key")


def _is_latest() -> Column:
    latest_first_window = _location_window().orderBy(
        F.desc("date_key"), F.desc_nulls_last("dominant_wind_dir")
    )
    return F.row_number().over(latest_first_window) == 1
