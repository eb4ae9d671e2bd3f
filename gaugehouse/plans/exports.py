"""Jobs that export data for front ends, analysts and other systems. A rerun replaces the previous export."""

from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.reports import LocationReport, build_location_report
from gaugehouse.operators.sizing import bounded_tasks
from gaugehouse.operators.sketches import build_daily_location_sketches
from gaugehouse.plans.summary import read_summary
from gaugehouse.session import run_concurrently
from gaugehouse.sources.json_lines import write_json_lines
from gaugehouse.sources.pointer import OutputFolder
from gaugehouse.sources.warehouse import Warehouse

LOCATION_SKETCHES = "location_sketches_daily"


def export_json(df: DataFrame, path: str, compression: str = "gzip") -> str:
    """Export `df` as JSON Lines under `path`, and return the output folder."""
    with bounded_tasks(df.sparkSession):
        return OutputFolder(df.sparkSession, path).replace(
            partial(write_json_lines, df, compression=compression)
        )


def export_by_year(flat_facts_df: DataFrame, path: str) -> str:
    """Export denormalised facts under `path` as Parquet partitioned by `year`, and return the output folder.

    The files keep their `obs_year` column, so a single partition can be copied and read on its own.
    """
    writer = flat_facts_df.withColumn("year", F.col("obs_year")).write.partitionBy(
        "year"
    )
    # Bound the task size, because each task sorts all its rows by year before writing.
    with bounded_tasks(flat_facts_df.sparkSession):
        return OutputFolder(flat_facts_df.sparkSession, path).replace(writer.parquet)


def publish_location_report(
    warehouse: Warehouse, location_key: int | None = None
) -> LocationReport:
    """Publish the four sections of a location's report as `report_<section>` tables, and return them."""
    report = build_location_report(read_summary(warehouse), location_key)
    tables = {field.name: f"report_{field.name}" for field in fields(report)}
    with warehouse.presentation.draft() as draft:
        writes = (
            partial(draft.replace, table, getattr(report, section))
            for section, table in tables.items()
        )
        run_concurrently(warehouse.spark, *writes)
    return LocationReport(
        **{section: draft.read(table) for section, table in tables.items()}
    )


def publish_location_sketches(
    warehouse: Warehouse, observations_df: DataFrame
) -> DataFrame:
    """Publish one compact sketch of the reporting locations per day, and return the stored table."""
    warehouse.presentation.replace(
        LOCATION_SKETCHES, build_daily_location_sketches(observations_df)
    )
    return warehouse.presentation.read(LOCATION_SKETCHES)
