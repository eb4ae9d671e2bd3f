"""Data quality checks, from the raw CSV lines through to the fact table."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import fact_quality, normals, profiling, spells
from gaugehouse.operators.cleaning import cleaned_facts
from gaugehouse.operators.staging import count_rule_violations
from gaugehouse.operators.summary import build_daily_summary
from gaugehouse.plans.staging import report_rejected_lines, validate
from gaugehouse.plans.summary import read_summary
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import (
    CONDITIONS,
    CSV_LINES,
    DATES,
    FACTS,
    LOCATIONS,
    RAW,
    STAR_TABLES,
)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV lines that failed to load, as feedback for data providers.

    Returns one row per rejected line, with its file, line number and rejection reason.
    """
    dataset = Dataset(spark, data_dir)
    return report_rejected_lines(dataset.warehouse(), dataset.table(CSV_LINES))


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged reports and split them into clean and quarantine tables.

    Returns one row per quarantined report and violated rule.
    """
    return count_rule_violations(validate(Dataset(spark, data_dir).warehouse(RAW)))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged data before it is transformed.

    Returns one row per string column, with null, distinct and unparseable counts, maximum length and value range.
    """
    return profiling.column_profile(Dataset(spark, data_dir).table(RAW))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case or whitespace and would create duplicate locations.

    Returns one row per variant, with the most frequent spelling.
    """
    dataset = Dataset(spark, data_dir)
    return profiling.name_variants(dataset.table(RAW), dataset.table(LOCATIONS))


def fact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity between the fact table and its dimensions.

    Returns one row per combination of key states, with its row counts before and after the summary's joins.
    """
    return fact_quality.audit_foreign_keys(
        *map(Dataset(spark, data_dir).table, STAR_TABLES)
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rainfall totals between the published summary and the fact table.

    Returns one row per location, with the amounts dropped and duplicated by the joins.
    """
    dataset = Dataset(spark, data_dir)
    summary_df = read_summary(dataset.summarised_warehouse())
    return fact_quality.reconcile_summary(
        summary_df,
        dataset.table(FACTS),
        dataset.table(CONDITIONS),
        dataset.table(DATES),
    )


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether facts for the same location and day are exact duplicates or have conflicting values.

    Returns one row per location and day with multiple facts, including the number of distinct `versions`.
    """
    return fact_quality.find_conflicting_reports(Dataset(spark, data_dir).table(FACTS))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data to show how long a day's figures can still change.

    Returns one row per location, with the median, 99th percentile and maximum arrival delay in days.
    """
    return fact_quality.profile_late_arrivals(Dataset(spark, data_dir).observations())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each location did not report.

    Returns one row per outage. An ongoing outage extends to the latest date across all locations.
    """
    return spells.find_reporting_gaps(Dataset(spark, data_dir).days())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck temperature sensors.

    Returns one row per run of five or more days with an identical maximum temperature.
    """
    return spells.find_stuck_sensors(Dataset(spark, data_dir).days())


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily maximum temperatures that are outliers for their location and time of year.

    Returns one row per outlier, scored using the median and the median absolute deviation.
    """
    return normals.find_temperature_outliers(Dataset(spark, data_dir).days())


def cleaned_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary after removing duplicates and invalid readings and merging location name variants.

    Returns the daily summary columns, using the lowest key of each location as its canonical key.
    """
    return build_daily_summary(
        cleaned_facts(*map(Dataset(spark, data_dir).table, STAR_TABLES))
    )
