"""Data quality checks for the fact table: referential integrity, duplicate loads and late arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.ranks import nearest_rank
from gaugehouse.operators.star import LOCATION_DATE_KEYS
from gaugehouse.schemas import MEASURES

_ON_TIME_DAYS = 1


def audit_foreign_keys(
    facts: DataFrame, locations: DataFrame, conditions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count facts by the state of each foreign key: `missing`, `unknown`, `ok` or `repeated` in its dimension.

    `joined_rows` is the row count after the summary's joins, which exposes dropped rows and join fan-out.
    """
    # Pre-aggregate by location so the only growing dimension is never joined to the raw facts.
    per_location_df = (
        _with_match_count(
            _with_match_count(facts, dates, "date"), conditions, "condition"
        )
        .groupBy("location_key", _key_state("date"), _key_state("condition"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum(_join_fanout()).alias("joined_rows"),
            F.sum("rainfall").alias("rainfall"),
        )
    )
    return (
        _with_match_count(per_location_df, locations, "location")
        .groupBy(_key_state("location"), "date_state", "condition_state")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("fact_rows", "joined_rows", "rainfall")
            )
        )
    )


def reconcile_summary(
    summary: DataFrame, facts: DataFrame, conditions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Reconcile the summary's rainfall against the fact table for each location.

    If the summary is up to date, `summary_rainfall = fact_rainfall - dropped_rainfall + extra_rainfall`.
    """
    weights = {
        "fact": F.lit(1),
        "dropped": (_join_fanout() == 0).cast("int"),
        "extra": F.greatest(_join_fanout() - 1, F.lit(0)),
    }
    fact_metrics_df = _with_match_count(
        _with_match_count(facts, dates, "date"), conditions, "condition"
    ).select(
        "location_key",
        *(weight.alias(f"{category}_rows") for category, weight in weights.items()),
        *(
            (weight * F.col("rainfall")).alias(f"{category}_rainfall")
            for category, weight in weights.items()
        ),
    )
    summary_metrics_df = summary.select(
        "location_key",
        F.lit(1).alias("summary_rows"),
        F.col("total_rainfall").alias("summary_rainfall"),
    )
    metric_cols = [
        f"{category}_{metric}"
        for metric in ("rows", "rainfall")
        for category in (*weights, "summary")
    ]
    return (
        fact_metrics_df.unionByName(summary_metrics_df, allowMissingColumns=True)
        .groupBy("location_key")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )


def _with_match_count(df: DataFrame, dim_df: DataFrame, dim_name: str) -> DataFrame:
    """Add `<dim_name>_matches`, the number of dimension rows matching the row's key, or null if there are none."""
    match_counts_df = dim_df.groupBy(f"{dim_name}_key").agg(
        F.count("*").alias(f"{dim_name}_matches")
    )
    return df.join(match_counts_df, f"{dim_name}_key", "left")


def _key_state(dim_name: str) -> Column:
    match_count = F.col(f"{dim_name}_matches")
    return (
        F.when(F.col(f"{dim_name}_key").isNull(), "missing")
        .when(match_count.isNull(), "unknown")
        .when(match_count == 1, "ok")
        .otherwise("repeated")
        .alias(f"{dim_name}_state")
    )


def _join_fanout() -> Column:
    """Return the number of rows that the summary's two inner joins produce for a fact."""
    return F.coalesce(F.col("date_matches") * F.col("condition_matches"), F.lit(0))


def find_conflicting_reports(facts: DataFrame) -> DataFrame:
    """Find location-date pairs with multiple facts. `versions` is 1 for exact duplicates and higher for conflicts."""
    versions_df = (
        facts.filter(F.col("location_key").isNotNull() & F.col("date_key").isNotNull())
        .groupBy(*LOCATION_DATE_KEYS, "condition_key", *MEASURES)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        versions_df.groupBy(*LOCATION_DATE_KEYS)
        .agg(
            F.sum("copies").alias("fact_rows"),
            F.count("*").alias("versions"),
            (F.max("max_temp") - F.min("max_temp")).alias("max_temp_spread"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
        .filter(F.col("fact_rows") > 1)
    )


def profile_late_arrivals(observations_df: DataFrame) -> DataFrame:
    """Profile the delay in days between observation and arrival for each location, with exact percentiles.

    Percentiles are computed from a histogram of whole days, whose size does not grow with the number of facts.
    """
    delay = F.datediff(F.col("received_at").cast("date"), "obs_date").alias("delay")
    location_window = Window.partitionBy("location_key")
    histogram_df = observations_df.groupBy("location_key", delay).count()
    ranked_df = histogram_df.withColumns(
        {
            "rank": F.sum("count").over(location_window.orderBy("delay")),
            "total": F.sum("count").over(location_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("rank") >= nearest_rank(F.col("total"), percent), F.col("delay")
            )
        )

    return ranked_df.groupBy("location_key").agg(
        F.sum("count").alias("fact_rows"),
        F.sum(
            F.when(F.col("delay") > _ON_TIME_DAYS, F.col("count")).otherwise(0)
        ).alias("late_rows"),
        percentile(50).alias("median_delay"),
        percentile(99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def summarise_deletions_by_date(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the fact counts before and after a deletion, and the remaining rainfall, for each date key."""
    combined_df = before_df.select(
        "date_key", F.lit(True).alias("is_before")
    ).unionByName(
        after_df.select("date_key", F.lit(False).alias("is_before"), "rainfall"),
        allowMissingColumns=True,
    )
    rows_before = F.count_if("is_before")
    rows_after = F.count_if(~F.col("is_before"))
    return combined_df.groupBy("date_key").agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
        F.sum("rainfall").alias("rainfall_after"),
    )
