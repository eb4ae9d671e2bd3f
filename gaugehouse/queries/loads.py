"""The three ETL stages and the full refresh. Each query reads back and returns the data it wrote."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.csv_deliveries import find_most_common_header
from gaugehouse.operators.csv_lines import STANDARD_HEADER
from gaugehouse.operators.reports import compute_control_totals, with_location_names
from gaugehouse.operators.run_state import run_state
from gaugehouse.operators.staging import get_latest_reports
from gaugehouse.plans.facts import read_spelled_out, transform
from gaugehouse.plans.refresh import run_full_refresh
from gaugehouse.plans.staging import extract, extract_with_inferred_types
from gaugehouse.plans.summary import read_summary
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import CSV_LINES, FACTS, LOCATIONS, RAW, RUNNING
from gaugehouse.session import scratch_path
from gaugehouse.sources.csv_files import read_lines, restore_deliveries
from gaugehouse.sources.warehouse import Warehouse


def extract_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV lines into staging as strings.

    Returns the staging table, one row per accepted line. Null tokens become null and malformed lines are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    extract(warehouse, dataset.csv_folder(), STANDARD_HEADER)
    return warehouse.staging.read(RAW)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV lines into staging with an inferred schema.

    Returns one row per column, with the inferred type and the value counts used to infer it.
    """
    dataset = Dataset(spark, data_dir)
    csv_dir = scratch_path(spark, "csv")
    restore_deliveries(dataset.table(CSV_LINES), csv_dir)
    header = find_most_common_header(read_lines(spark, csv_dir)) or STANDARD_HEADER
    return extract_with_inferred_types(dataset.warehouse(), csv_dir, header)


def staging_typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the transform stage will parse each staged row.

    Dates and numbers are parsed, unparseable values become null, and a missing rain label defaults to `Unknown`.
    """
    return Dataset(spark, data_dir).reports()


def staging_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each location and day, so corrections supersede earlier reports.

    These are the changes that an upsert would apply. `versions` is the report count before deduplication.
    """
    return get_latest_reports(Dataset(spark, data_dir).reports())


def transform_staging_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact and dimension tables from the staging table.

    Returns one row per fact, with its dimension keys resolved to location, date and condition.
    """
    warehouse = Dataset(spark, data_dir).warehouse(RAW)
    transform(warehouse)
    return read_spelled_out(warehouse.star.current())


def aggregate_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily summary, the source table for all reports.

    Returns the published table, one row per location, date and wind direction.
    """
    return read_summary(Dataset(spark, data_dir).summarised_warehouse())


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract, transform and aggregate stages on the archived CSV lines.

    Returns the published summary with location names, since a rebuild reassigns the location surrogate keys.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    run_full_refresh(warehouse, dataset.csv_folder(), STANDARD_HEADER)
    return with_location_names(read_summary(warehouse), warehouse.star.read(LOCATIONS))


def refresh_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the dimension and fact writes of a refresh, then rerun the refresh.

    Returns control totals per location, which match an uninterrupted refresh, and the count of runs still open.
    """
    source_dir = Dataset(spark, data_dir).csv_folder()
    warehouse_dir = scratch_path(spark, "warehouse")
    with suppress(_SimulatedCrash):
        run_full_refresh(
            Warehouse(spark, warehouse_dir, before_write=_crash_before_fact_write),
            source_dir,
            STANDARD_HEADER,
        )

    warehouse = Warehouse(spark, warehouse_dir)
    run_full_refresh(warehouse, source_dir, STANDARD_HEADER)
    open_run_count = (
        run_state(warehouse.runs.events())
        .agg(F.count_if(F.col("status") == RUNNING))
        .scalar()
    )
    totals_df = compute_control_totals(
        read_summary(warehouse), warehouse.star.read(LOCATIONS)
    )
    return totals_df.withColumn("open_runs", open_run_count)


class _SimulatedCrash(BaseException):
    """Simulates process termination. Like `KeyboardInterrupt`, it bypasses `except Exception` handlers."""


def _crash_before_fact_write(table: str) -> None:
    if table == FACTS:
        raise _SimulatedCrash
