"""Queries that maintain the run log and monitor pipeline health."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import run_health
from gaugehouse.operators.run_state import run_state
from gaugehouse.plans.run_log import merge_run_log
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import FACTS, RUN_EVENTS, RUNS


def run_log_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current state of each run using only its start and completion events.

    Returns one row per run that has a start event.
    """
    return run_state(Dataset(spark, data_dir).table(RUN_EVENTS))


def run_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new events into a stored snapshot of the run log.

    Returns the merged log, one row per run.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    warehouse.log.replace(RUNS, dataset.table(RUNS))
    return merge_run_log(warehouse, dataset.table(RUN_EVENTS))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reliability and duration metrics for each stage.

    Returns one row per stage and day, with its outcomes, rows loaded, and mean and 95th-percentile duration.
    """
    return run_health.compute_daily_health(Dataset(spark, data_dir).table(RUNS))


def refresh_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the logged stage runs into end-to-end refreshes.

    Returns one row per extract, with its downstream runs, their outcomes and the total duration.
    """
    return run_health.group_runs_into_refreshes(Dataset(spark, data_dir).table(RUNS))


def failed_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stage's time to recovery after a failure.

    Returns one row per failed or abandoned run, with the next successful run and the recovery time.
    """
    return run_health.find_run_recoveries(Dataset(spark, data_dir).table(RUNS))


def stale_aggregate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aggregate runs that appear up to date in the log but used stale source data.

    Returns one row per stale run, with the age of the last successful extract.
    """
    return run_health.find_stale_aggregates(Dataset(spark, data_dir).table(RUNS))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scheduling overlaps, where a stage starts before its previous run has ended.

    Returns one row per overlapping run, with the number of other concurrent runs.
    """
    return run_health.find_overlapping_runs(Dataset(spark, data_dir).table(RUNS))


def load_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the run log and the fact table.

    Returns one row per load, with its logged count, actual fact count and a `verdict`.
    """
    dataset = Dataset(spark, data_dir)
    return run_health.reconcile_load_counts(dataset.table(RUNS), dataset.table(FACTS))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated or duplicated deliveries, which load without raising an error.

    Returns one row per successful run whose row count is well outside the recent range for its stage.
    """
    return run_health.find_volume_anomalies(Dataset(spark, data_dir).table(RUNS))
