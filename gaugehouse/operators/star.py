"""Conversions between reports and facts, and the star schema joins for summaries and time series."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.dates import date_key, timestamp_literal
from gaugehouse.functions.measures import mid_humidity, mid_temp, rain_label, rain_score
from gaugehouse.operators.dimensions import CONDITION, LOCATION, find_location_aliases
from gaugehouse.operators.lookup import broadcast_if_small, lookup_join
from gaugehouse.schemas import MEASURES
from gaugehouse.session import checkpoint_dataframe

FACT_KEYS = ("location_key", "date_key", "condition_key")
LOCATION_DATE_KEYS = ["location_key", "date_key"]


def build_facts(
    reports: DataFrame,
    locations: DataFrame,
    conditions: DataFrame,
    load_id: int,
    loaded_at: datetime,
) -> DataFrame:
    """Build one fact per report, replacing natural keys with surrogate keys. `received_at` defaults to `loaded_at`."""
    keyed_reports = CONDITION.with_key(
        LOCATION.with_key(reports, locations), conditions
    )
    return keyed_reports.select(
        "location_key",
        date_key(F.col("obs_date")).alias("date_key"),
        "condition_key",
        *MEASURES,
        F.lit(load_id).cast("bigint").alias("load_id"),
        F.coalesce("received_at", timestamp_literal(loaded_at)).alias("received_at"),
        "report_id",
    )


def with_dimension_attributes(
    facts: DataFrame, locations: DataFrame, conditions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return one row per fact, with its foreign keys and their dimension attributes."""
    enriched = CONDITION.with_attributes(
        LOCATION.with_attributes(facts, locations), conditions
    )
    return enriched.join(_select_distinct_dates(dates), "date_key", "left").select(
        "report_id",
        *FACT_KEYS,
        "location",
        "obs_date",
        *CONDITION.attributes,
        *MEASURES,
    )


def build_scored_facts(
    facts: DataFrame, conditions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the input for summaries: facts with their condition attributes, `rain_score` and `obs_date`.

    Both joins are inner joins. A null or unmatched key drops the fact, and duplicate dimension rows cause fan-out;
    `fact_quality.audit_foreign_keys` reports how often. Location keys are not validated.
    """
    scored_conditions = conditions.select(
        CONDITION.key, *CONDITION.attributes
    ).withColumn("rain_score", rain_score(F.col("rain_tomorrow")))
    return facts.join(scored_conditions, "condition_key").join(
        dates.select("date_key", "obs_date"), "date_key"
    )


def filter_to_latest_day(scored_facts: DataFrame) -> DataFrame:
    """Keep only each location's latest day, so current metrics do not require aggregating the full history."""
    facts_with_location = scored_facts.filter(F.col("location_key").isNotNull())
    latest_days = checkpoint_dataframe(
        facts_with_location.groupBy("location_key").agg(
            F.max("date_key").alias("latest_day")
        )
    )
    with_latest_day = lookup_join(facts_with_location, latest_days, ["location_key"])
    return with_latest_day.filter(F.col("date_key") == F.col("latest_day")).drop(
        "latest_day"
    )


def join_fact_dates(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join facts to the deduplicated date dimension to add `obs_date`."""
    return facts.join(_select_distinct_dates(dates), "date_key")


def observations(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the input for time series: one row per fact with a non-null location and a match in the date dimension."""
    return join_fact_dates(facts.filter(F.col("location_key").isNotNull()), dates)


def _select_distinct_dates(dates: DataFrame) -> DataFrame:
    return dates.select("date_key", "obs_date").distinct()


def with_rain_label(facts: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add `wind_gust_dir` and `label`: 1 if rain was reported for the next day, 0 if none, else null."""
    labels = conditions.select(
        "condition_key",
        "wind_gust_dir",
        rain_label(F.col("rain_tomorrow")).alias("label"),
    )
    return facts.join(labels, "condition_key", "left")


def denormalise_facts(scored_facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Denormalise scored facts into one wide table with location names, years and midpoints."""
    return LOCATION.with_attributes(scored_facts, locations).select(
        "location_key",
        "location",
        "obs_date",
        F.year("obs_date").alias("obs_year"),
        *CONDITION.attributes,
        mid_temp().alias("mid_temp"),
        mid_humidity().alias("mid_humidity"),
        "rainfall",
        "rain_score",
    )


def with_place_key(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `place_key`, the canonical key shared by all aliases of a location (`dimensions.find_location_aliases`)."""
    return lookup_join(facts, aliases, ["location_key"]).withColumn(
        "place_key", F.coalesce("place_key", "location_key")
    )


def find_superseded_days(changes: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the `location_key` and `date_key` of facts replaced by `changes`, with the change's key as `superseded_by`.

    Changes use the smallest key for their location name, while stored facts may use any key for that name.
    """
    changed_keys = changes.select(
        *LOCATION_DATE_KEYS, F.col("location_key").alias("superseded_by")
    )
    aliases = find_location_aliases(locations).withColumnRenamed(
        "place_key", "superseded_by"
    )
    return changed_keys.unionByName(
        changed_keys.drop("location_key").join(
            broadcast_if_small(aliases), "superseded_by"
        )
    )


def mark_superseded(
    facts: DataFrame, superseded_days: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Add `superseded_by` from `find_superseded_days`, or null. Every day of a skewed location counts as a hot key."""
    return lookup_join(
        facts,
        superseded_days,
        LOCATION_DATE_KEYS,
        hot_by=["location_key"],
        fits=can_broadcast,
    )
