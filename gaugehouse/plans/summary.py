"""Job that rebuilds and publishes the full daily summary."""

from pyspark.sql import DataFrame

from gaugehouse.operators.sizing import bounded_tasks
from gaugehouse.operators.star import build_scored_facts
from gaugehouse.operators.summary import build_daily_summary
from gaugehouse.schemas import (
    AGGREGATE,
    CONDITIONS,
    DATES,
    FACTS,
    SCHEMAS,
    SUMMARY,
    SUMMARY_COLUMNS,
)
from gaugehouse.session import create_small_dataframe
from gaugehouse.sources.layer import Release
from gaugehouse.sources.layouts import PartitionLayout, Slice
from gaugehouse.sources.warehouse import Warehouse

# Release metadata key under which a partial refresh records the inputs the summary was built from.
SUMMARY_BASIS = "summary_basis"


def read_scored_facts(star: Release, partitions: Slice | None = None) -> DataFrame:
    """Read a release's facts, optionally limited to `partitions`, and join the dimensions the summary needs."""
    return build_scored_facts(
        star.read(FACTS, partitions), star.read(CONDITIONS), star.read(DATES)
    )


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Read the published summary without its internal columns. Return an empty DataFrame if none is published."""
    release = warehouse.presentation.current()
    if SUMMARY not in release:
        return create_small_dataframe(warehouse.spark, [], SCHEMAS[SUMMARY])
    return release.read(SUMMARY).select(*SUMMARY_COLUMNS)


def aggregate(warehouse: Warehouse, layout: PartitionLayout | None = None) -> int:
    """Build the daily summary from the stored star schema, publish it if non-empty, and return the row count."""
    with warehouse.runs.stage(AGGREGATE) as run:
        summary_df = build_daily_summary(read_scored_facts(warehouse.star.current()))
        run.records_loaded = publish_summary(warehouse, summary_df, layout)
        run.message = (
            "Published the summary."
            if run.records_loaded
            else "Nothing to summarise; nothing replaced."
        )
    return run.records_loaded


def publish_summary(
    warehouse: Warehouse,
    summary_df: DataFrame,
    layout: PartitionLayout | None = None,
    pre_partitioned: bool = False,
) -> int:
    """Replace the published summary and return the row count. An empty or failed write keeps the previous summary.

    Each file is sorted by location and date. Without a layout, this needs no shuffle after the aggregation.
    `BY_MONTH` makes backfills cheaper, but adds a shuffle unless the input is `pre_partitioned`.
    """
    with bounded_tasks(
        summary_df.sparkSession
    ), warehouse.presentation.draft() as draft:
        draft.marks.pop(SUMMARY_BASIS, None)
        row_count = draft.replace(SUMMARY, summary_df, layout, pre_partitioned)
        if not row_count:
            draft.discard()
    return row_count
