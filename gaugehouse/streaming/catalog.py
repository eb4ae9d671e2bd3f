"""Registry of streaming loads by name, each reading from a source directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugehouse.schemas import CONDITIONS, DATES, FACTS, RAW, RUN_EVENTS, SCHEMAS
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming import alerts, ingest, live_tables
from gaugehouse.streaming.runner import (
    StreamingLoad,
    read_lines_stream,
    read_parquet_stream,
)


def _read_table_stream(warehouse: Warehouse, folder: str, table: str) -> DataFrame:
    return read_parquet_stream(warehouse.spark, folder, SCHEMAS[table])


def _build_staging_load(warehouse: Warehouse, folder: str) -> StreamingLoad:
    return ingest.staging_load(
        warehouse, read_lines_stream(warehouse.spark, folder, keep_returns=True)
    )


def _build_star_load(warehouse: Warehouse, folder: str) -> StreamingLoad:
    return ingest.star_load(warehouse, _read_table_stream(warehouse, folder, RAW))


def _build_current_weather_load(warehouse: Warehouse, folder: str) -> StreamingLoad:
    return live_tables.current_weather_load(
        warehouse, _read_table_stream(warehouse, folder, RAW)
    )


def _build_summary_load(warehouse: Warehouse, folder: str) -> StreamingLoad:
    star_release = warehouse.star.current()
    return live_tables.summary_load(
        warehouse,
        _read_table_stream(warehouse, folder, FACTS),
        star_release.read(CONDITIONS),
        star_release.read(DATES),
    )


def _build_alerts_load(warehouse: Warehouse, folder: str) -> StreamingLoad:
    return alerts.alert_load(
        warehouse,
        _read_table_stream(warehouse, folder, FACTS),
        warehouse.star.read(DATES),
    )


def _build_run_state_load(warehouse: Warehouse, folder: str) -> StreamingLoad:
    return live_tables.run_state_load(
        warehouse, _read_table_stream(warehouse, folder, RUN_EVENTS)
    )


LOADS: dict[str, Callable[[Warehouse, str], StreamingLoad]] = {
    "staging": _build_staging_load,
    "star": _build_star_load,
    "current-weather": _build_current_weather_load,
    "summary": _build_summary_load,
    "alerts": _build_alerts_load,
    "runs": _build_run_state_load,
}
