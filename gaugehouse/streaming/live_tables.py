"""Tables updated incrementally after every batch: summary, current weather and run states.

Each batch is aggregated to one row per key and then upserted using an order-independent merge
function, so late-arriving data needs no special handling.
"""

from pyspark.sql import DataFrame

from gaugehouse.operators.run_state import (
    combine_folds,
    fold_events,
    started_runs,
    with_duration,
)
from gaugehouse.operators.staging import conform_reports, current_weather
from gaugehouse.operators.star import build_scored_facts
from gaugehouse.operators.summary import merge_summary_totals, compute_summary_totals
from gaugehouse.plans.merge import merge_into
from gaugehouse.schemas import SUMMARY_COLUMNS, SUMMARY_KEY
from gaugehouse.sources.layouts import BY_MONTH
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import MicroBatch, StreamingLoad

LIVE_SUMMARY = "weather_summary_live"
CURRENT_WEATHER = "current_weather"
LIVE_RUNS = "etl_log_live"


def summary_load(
    warehouse: Warehouse, facts: DataFrame, conditions: DataFrame, dates: DataFrame
) -> StreamingLoad:
    """Maintain the daily summary of all facts streamed so far."""

    def process_batch(batch: MicroBatch) -> int:
        totals_df = compute_summary_totals(
            build_scored_facts(batch.rows, conditions, dates), batch.spread_in_order
        )
        return merge_into(
            batch.draft,
            LIVE_SUMMARY,
            SUMMARY_KEY,
            totals_df,
            merge_summary_totals,
            BY_MONTH,
            gathered=True,
        )

    return StreamingLoad(
        "live_summary", facts, warehouse.presentation, warehouse.runs, process_batch
    )


def read_live_summary(warehouse: Warehouse) -> DataFrame:
    """Read the summary as of the last committed batch."""
    return warehouse.presentation.read(LIVE_SUMMARY).select(*SUMMARY_COLUMNS)


def current_weather_load(warehouse: Warehouse, staged: DataFrame) -> StreamingLoad:
    """Maintain the latest report for each location in `current_weather`."""

    def process_batch(batch: MicroBatch) -> int:
        latest_df = current_weather(conform_reports(batch.rows))
        return merge_into(
            batch.draft, CURRENT_WEATHER, ["location"], latest_df, current_weather
        )

    return StreamingLoad(
        "current_weather", staged, warehouse.presentation, warehouse.runs, process_batch
    )


def run_state_load(warehouse: Warehouse, events: DataFrame) -> StreamingLoad:
    """Maintain the state of every run. An out-of-order outcome is stored and merged with its start event later."""

    def process_batch(batch: MicroBatch) -> int:
        return merge_into(
            batch.draft, LIVE_RUNS, ["id"], fold_events(batch.rows), combine_folds
        )

    return StreamingLoad(
        "live_runs", events, warehouse.log, warehouse.runs, process_batch
    )


def read_live_runs(warehouse: Warehouse) -> DataFrame:
    """Read the started runs and their durations as of the last committed batch."""
    return with_duration(started_runs(warehouse.log.read(LIVE_RUNS)))
