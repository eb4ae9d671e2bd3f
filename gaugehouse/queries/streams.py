"""Streaming loads. Each replays a full stored table in several batches, restarting the stream between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.csv_lines import STANDARD_HEADER
from gaugehouse.plans.facts import read_spelled_out
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import CONDITIONS, CSV_LINES, DATES, FACTS, RAW, RUN_EVENTS
from gaugehouse.streaming import alerts, ingest, live_tables
from gaugehouse.streaming.replay import replay_deliveries, replay_rows


def stream_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage as a stream over incoming CSV files.

    Returns one row per file, with its staged and quarantined totals.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    replay_deliveries(
        dataset.table(CSV_LINES),
        partial(ingest.staging_load, warehouse, header=STANDARD_HEADER),
    )
    return ingest.compute_delivery_totals(warehouse.staging.current())


def stream_staging_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage as a stream over incoming reports, loading each report exactly once.

    Returns one row per fact, with its dimension keys resolved to location, date and condition.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    replay_rows(dataset.table(RAW), partial(ingest.star_load, warehouse))
    return read_spelled_out(warehouse.star.current())


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregate stage as a stream over incoming facts.

    Returns the summary after the final micro-batch, which matches the output of the batch job.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    load_fn = partial(
        live_tables.summary_load,
        warehouse,
        conditions=dataset.table(CONDITIONS),
        dates=dataset.table(DATES),
    )
    replay_rows(dataset.table(FACTS), load_fn)
    return live_tables.read_live_summary(warehouse)


def stream_latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current weather table from incoming reports.

    Returns the report with the latest observation date for each location, even when reports arrive out of order.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    replay_rows(
        dataset.table(RAW), partial(live_tables.current_weather_load, warehouse)
    )
    return warehouse.presentation.read(live_tables.CURRENT_WEATHER)


def stream_run_log_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the run status table from incoming log events.

    Returns one row per started run, with its status and duration.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    replay_rows(
        dataset.table(RUN_EVENTS), partial(live_tables.run_state_load, warehouse)
    )
    return live_tables.read_live_runs(warehouse)


def stream_heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate heavy rain alerts from incoming facts.

    Returns the active alerts: one row per location and three-day window with at least 50 mm of rainfall.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    replay_rows(
        dataset.table(FACTS),
        partial(alerts.alert_load, warehouse, dates=dataset.table(DATES)),
    )
    return warehouse.presentation.read(alerts.ALERTS)
