"""Parse, deduplicate and validate staged reports."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import (
    COMPASS_POINTS,
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    UNKNOWN_LABEL,
)
from gaugehouse.functions.parsing import (
    parse_date,
    parse_number,
    quoted_name,
    matches_any_word,
)
from gaugehouse.operators.sizing import spread
from gaugehouse.schemas import MEASURES, REPORT_FIELDS

_READING_COLUMNS = (*MEASURES, "wind_gust_dir", "rain_tomorrow")
_PROVENANCE_TYPES = {"report_id": "bigint", "received_at": "timestamp_ntz"}


def conform_reports(
    staged: DataFrame,
    column_map: Mapping[str, str] | None = None,
    keep_original: bool = False,
) -> DataFrame:
    """Convert each staged row to the report schema: the nine report fields, `report_id` and `received_at`.

    `column_map` maps staged column names to report fields; unmapped fields are read from columns of the same name.
    Unparseable dates and numbers become null, a missing rain label becomes `Unknown`, and other text is unchanged.
    `report_id` and `received_at` are null if absent from staging.
    If `keep_original` is set, the staged row is included as the struct column `original`.
    """
    source_columns = _resolve_source_columns(staged, column_map or {})
    raw_values = {
        field: F.col(quoted_name(column)).cast("string")
        for field, column in source_columns.items()
    }
    return staged.select(
        parse_date(raw_values["obs_date"]).alias("obs_date"),
        raw_values["location"].alias("location"),
        *(parse_number(raw_values[measure]).alias(measure) for measure in MEASURES),
        raw_values["wind_gust_dir"].alias("wind_gust_dir"),
        F.coalesce(raw_values["rain_tomorrow"], F.lit(UNKNOWN_LABEL)).alias(
            "rain_tomorrow"
        ),
        *(
            (F.col(name) if name in staged.columns else F.lit(None))
            .try_cast(data_type)
            .alias(name)
            for name, data_type in _PROVENANCE_TYPES.items()
        ),
        *([F.struct("*").alias("original")] if keep_original else []),
    )


def _resolve_source_columns(
    staged: DataFrame, column_map: Mapping[str, str]
) -> dict[str, str]:
    field_to_column = {field: column for column, field in column_map.items()}
    if len(field_to_column) < len(column_map) or not set(field_to_column) <= set(
        REPORT_FIELDS
    ):
        raise ValueError(
            f"The column map may name each of {REPORT_FIELDS} once, not {list(column_map.values())}."
        )
    source_columns = {
        field: field_to_column.get(field, field) for field in REPORT_FIELDS
    }
    if missing := [
        column for column in source_columns.values() if column not in staged.columns
    ]:
        raise ValueError(f"Staging lacks the columns {missing}.")
    return source_columns


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the last report received for each location and day, with the distinct report count as `versions`.

    Reports with a null location or date are dropped.
    """
    # Deduplicate first, so versions can be counted without a distinct aggregate.
    deduplicated = spread(
        reports.dropna(subset=["location", "obs_date"]), "location", "obs_date"
    ).distinct()
    return _get_latest_per_group(
        deduplicated,
        ["location", "obs_date"],
        ["received_at", "report_id"],
        F.count("*").alias("versions"),
    )


def current_weather(reports: DataFrame) -> DataFrame:
    """Return each location's latest report by observation date. Late-arriving older reports do not replace it."""
    valid_reports = reports.dropna(subset=["location", "obs_date"])
    return _get_latest_per_group(
        valid_reports, ["location"], ["obs_date", "received_at", "report_id"]
    )


def _get_latest_per_group(
    reports: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    grouped = reports.groupBy(*group_by).agg(
        F.max(F.struct(*order_by, *_READING_COLUMNS)).alias("newest"), *extra_aggs
    )
    report_columns = (
        "location",
        "obs_date",
        "report_id",
        "received_at",
        *_READING_COLUMNS,
    )
    return grouped.select("*", "newest.*").select(
        *report_columns, *grouped.columns[len(group_by) + 1 :]
    )


def with_failed_rules(staged: DataFrame) -> DataFrame:
    """Add `rules`, an array naming the data quality rules each staged row fails. It is empty for valid rows."""
    parsed_measures = {measure: F.col(f"_{measure}_number") for measure in MEASURES}

    def any_out_of_range(bounds: tuple[float, float], *measures: str) -> Column:
        return reduce(
            or_, (~parsed_measures[measure].between(*bounds) for measure in measures)
        )

    violations = {
        "missing_location": F.col("location").isNull() | (F.trim("location") == ""),
        "bad_date": parse_date(F.col("obs_date")).isNull(),
        "bad_number": reduce(
            or_,
            (
                F.col(measure).isNotNull() & parsed_measures[measure].isNull()
                for measure in MEASURES
            ),
        ),
        "min_above_max": parsed_measures["min_temp"] > parsed_measures["max_temp"],
        "temp_range": any_out_of_range(TEMPERATURE_RANGE, "min_temp", "max_temp"),
        "humidity_range": any_out_of_range(
            HUMIDITY_RANGE, "humidity9am", "humidity3pm"
        ),
        "negative_rain": parsed_measures["rainfall"] < 0,
        "unknown_wind": ~F.col("wind_gust_dir").isin(*COMPASS_POINTS),
        "unknown_label": ~matches_any_word(
            F.col("rain_tomorrow"), "Yes", "No", UNKNOWN_LABEL
        ),
    }
    # Avoid higher-order array functions, including array_compact, because they disable code generation.
    failed_rules = F.array_remove(
        F.array(
            *(
                F.when(is_violated, rule).otherwise("")
                for rule, is_violated in violations.items()
            )
        ),
        "",
    )
    parsed = staged.withColumns(
        {f"_{measure}_number": parse_number(F.col(measure)) for measure in MEASURES}
    )
    return parsed.select(*map(quoted_name, staged.columns), failed_rules.alias("rules"))


def count_rule_violations(quarantined: DataFrame) -> DataFrame:
    """Return one row per report and failed rule, with the number of occurrences as `copies`."""
    violations = quarantined.select("report_id", F.explode("rules").alias("rule"))
    return violations.groupBy("report_id", "rule").agg(F.count("*").alias("copies"))
