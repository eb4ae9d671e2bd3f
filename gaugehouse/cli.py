"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import reports
from gaugehouse.operators.csv_lines import STANDARD_HEADER
from gaugehouse.operators.staging import conform_reports
from gaugehouse.operators.star import denormalise_facts
from gaugehouse.plans import (
    exports,
    facts,
    history,
    migration,
    partial_refresh,
    repairs,
    staging,
    summary,
)
from gaugehouse.plans.refresh import run_full_refresh
from gaugehouse.plans.run_log import merge_run_log
from gaugehouse.queries.catalog import all_queries
from gaugehouse.schemas import LOCATIONS, RAW, SCHEMAS, SITES, SUMMARY
from gaugehouse.session import build_session, build_local_session
from gaugehouse.sources.jdbc import Database
from gaugehouse.sources.layouts import BY_MONTH
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.catalog import LOADS

Argument = tuple[str, dict[str, Any]]
Handler = Callable[..., None]

_WAREHOUSE = ("warehouse", {"help": "root folder of the warehouse"})
_SOURCE = ("source", {"help": "a CSV file, or a folder of them"})
_FIXED_LAYOUT = (
    "--fixed-layout",
    {"action": "store_true", "help": "read every line as the nine standard fields"},
)
_COLUMN_MAP = (
    "--column-map",
    {"type": json.loads, "help": 'staged names to fields, as in {"Date": "obs_date"}'},
)
_SHOW = ("--show", {"type": int, "default": 20, "help": "rows to print (default: 20)"})
_OUTPUT = (
    "--output",
    {"help": "write the whole result to this new Parquet folder instead of printing"},
)
_DESTINATION = ("destination", {"help": "folder that holds the exports"})
_URL = ("url", {"help": "JDBC URL of the database"})
_PROPERTIES = (
    "--properties",
    {
        "type": Path,
        "help": "JSON file of connection properties, such as user and password",
    },
)

_commands: dict[str, tuple[Handler, Sequence[Argument]]] = {}


def _register_command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. It receives keyword arguments, with `warehouse` as a `Warehouse` instance."""

    def register(handler: Handler) -> Handler:
        _commands[name] = (handler, arguments)
        return handler

    return register


@_register_command("refresh", _WAREHOUSE, _SOURCE, _FIXED_LAYOUT, _COLUMN_MAP)
def _refresh(
    warehouse: Warehouse,
    source: str,
    fixed_layout: bool,
    column_map: dict[str, str] | None,
) -> None:
    """Run extract, transform and aggregate."""
    counts = run_full_refresh(
        warehouse, source, STANDARD_HEADER if fixed_layout else None, column_map
    )
    print(
        f"{counts.staged} rows staged, {counts.facts} facts, {counts.summary} summary rows"
    )


@_register_command("extract", _WAREHOUSE, _SOURCE, _FIXED_LAYOUT)
def _extract(warehouse: Warehouse, source: str, fixed_layout: bool) -> None:
    """Overwrite the staging table from CSV files, reading values as strings."""
    print(
        f"{staging.extract(warehouse, source, STANDARD_HEADER if fixed_layout else None)} rows staged"
    )


@_register_command("extract-typed", _WAREHOUSE, _SOURCE, _SHOW)
def _extract_typed(warehouse: Warehouse, source: str, show: int) -> None:
    """Overwrite the staging table from CSV files, inferring column types."""
    _write_or_show(
        staging.extract_with_inferred_types(warehouse, source).orderBy("position"), show
    )


@_register_command("transform", _WAREHOUSE, _COLUMN_MAP)
def _transform(warehouse: Warehouse, column_map: dict[str, str] | None) -> None:
    """Rebuild facts and dimensions from the staging table."""
    print(f"{facts.transform(warehouse, column_map)} facts")


@_register_command(
    "aggregate",
    _WAREHOUSE,
    ("--by-month", {"action": "store_true", "help": "keep one folder per month"}),
)
def _aggregate(warehouse: Warehouse, by_month: bool) -> None:
    """Recompute and publish the full daily summary."""
    print(
        f"{summary.aggregate(warehouse, BY_MONTH if by_month else None)} summary rows"
    )


@_register_command("validate", _WAREHOUSE, _SHOW)
def _validate(warehouse: Warehouse, show: int) -> None:
    """Split the staging table into clean and quarantined reports."""
    _write_or_show(staging.validate(warehouse), show)


@_register_command("upsert", _WAREHOUSE, _COLUMN_MAP)
def _upsert(warehouse: Warehouse, column_map: dict[str, str] | None) -> None:
    """Upsert the staging table into the fact and dimension tables."""
    print(f"{facts.upsert_facts(warehouse, column_map)} changes")


@_register_command("history", _WAREHOUSE, _COLUMN_MAP)
def _history(warehouse: Warehouse, column_map: dict[str, str] | None) -> None:
    """Record the staged reports in the version history."""
    history.record_versions(
        warehouse, conform_reports(warehouse.staging.read(RAW), column_map)
    )


@_register_command(
    "sites",
    _WAREHOUSE,
    ("source", {"help": "a Parquet file or folder with the columns of location_sites"}),
)
def _load_sites(warehouse: Warehouse, source: str) -> None:
    """Overwrite the location regions and coordinates used by maps and peer searches."""
    print(
        f"{warehouse.star.replace(SITES, warehouse.spark.read.schema(SCHEMAS[SITES]).parquet(source))} sites"
    )


@_register_command("rollback", _WAREHOUSE)
def _rollback(warehouse: Warehouse) -> None:
    """Delete facts written by loads marked as failed in the run log."""
    repairs.roll_back_failed_loads(warehouse, merge_run_log(warehouse))


@_register_command("remove-copies", _WAREHOUSE)
def _deduplicate_facts(warehouse: Warehouse) -> None:
    """Deduplicate facts, keeping the earliest occurrence."""
    repairs.deduplicate_facts(warehouse, merge_run_log(warehouse))


@_register_command("adopt-keys", _WAREHOUSE)
def _repair_orphan_keys(warehouse: Warehouse) -> None:
    """Add dimension rows for orphan foreign keys in the fact table."""
    repairs.repair_dimension_keys(warehouse)


@_register_command("aggregate-changed", _WAREHOUSE)
def _aggregate_changed(warehouse: Warehouse) -> None:
    """Recompute the summary for the months whose facts have changed."""
    partial_refresh.refresh_changed_months(warehouse)


@_register_command(
    "aggregate-new", _WAREHOUSE, ("--received-before", {"type": datetime.fromisoformat})
)
def _aggregate_new(warehouse: Warehouse, received_before: datetime | None) -> None:
    """Merge newly appended facts into the summary."""
    partial_refresh.refresh_incrementally(warehouse, received_before)


@_register_command(
    "backfill",
    _WAREHOUSE,
    *(
        (name, {"type": int, "help": "yyyyMMdd, included"})
        for name in ("first", "last")
    ),
)
def _backfill(warehouse: Warehouse, first: int, last: int) -> None:
    """Recompute the summary for a date range."""
    partial_refresh.backfill(warehouse, first, last)


@_register_command(
    "stream",
    _WAREHOUSE,
    ("folder", {"help": "where files arrive: CSV for staging, Parquet for the others"}),
    ("--into", {"choices": LOADS, "default": "staging"}),
    ("--every", {"help": 'keep running, with a batch every "1 minute" or so'}),
)
def _stream(warehouse: Warehouse, folder: str, into: str, every: str | None) -> None:
    """Ingest each new file in a folder exactly once."""
    LOADS[into](warehouse, folder).start(every).awaitTermination()


@_register_command("recent", _WAREHOUSE, ("--count", {"type": int, "default": 10}))
def _show_recent(warehouse: Warehouse, count: int) -> None:
    """Print the most recent summary rows as a JSON array."""
    rows = (
        reports.get_recent_summaries(summary.read_summary(warehouse), count)
        .orderBy("position")
        .collect()
    )
    print("[" + ",\n ".join(row.record for row in rows) + "]")


@_register_command("preview", _WAREHOUSE, _SHOW)
def _preview(warehouse: Warehouse, show: int) -> None:
    """Print the first summary rows."""
    _write_or_show(reports.preview_summary(summary.read_summary(warehouse), show), show)


@_register_command(
    "report",
    _WAREHOUSE,
    ("--location", {"type": int, "help": "location key (default: the smallest)"}),
    _SHOW,
)
def _report(warehouse: Warehouse, location: int | None, show: int) -> None:
    """Publish one location's report, and print its headline and trend."""
    report = exports.publish_location_report(warehouse, location)
    _write_or_show(report.headline, show)
    _write_or_show(report.trend.orderBy("position"), show)


@_register_command("runs", _WAREHOUSE, _SHOW)
def _show_runs(warehouse: Warehouse, show: int) -> None:
    """Update the run log table and print the latest runs."""
    _write_or_show(
        merge_run_log(warehouse).orderBy("start_time", ascending=False), show
    )


@_register_command(
    "sql",
    _WAREHOUSE,
    ("statement", {"nargs": "?", "help": "default: count every table"}),
    _SHOW,
    _OUTPUT,
)
def _run_sql(
    warehouse: Warehouse, statement: str | None, show: int, output: str | None
) -> None:
    """Run a SELECT statement, with tables referenced as layer.table."""
    _write_or_show(
        warehouse.sql(statement or warehouse.inventory_statement()), show, output
    )


@_register_command(
    "export-json",
    _WAREHOUSE,
    _DESTINATION,
    ("--compression", {"choices": ["gzip", "none"], "default": "gzip"}),
)
def _export_json(warehouse: Warehouse, destination: str, compression: str) -> None:
    """Export the summary as JSON Lines and print the output path."""
    print(
        exports.export_json(summary.read_summary(warehouse), destination, compression)
    )


@_register_command("export-flat", _WAREHOUSE, _DESTINATION)
def _export_flat(warehouse: Warehouse, destination: str) -> None:
    """Export the star schema as a denormalised table partitioned by year and print the output path."""
    star = warehouse.star.current()
    print(
        exports.export_by_year(
            denormalise_facts(summary.read_scored_facts(star), star.read(LOCATIONS)),
            destination,
        )
    )


def _tables_argument(*choices: str) -> Argument:
    options = {"nargs": "+", "choices": choices, "default": migration.TABLES}
    return "--tables", {**options, "help": "default: staging, the star and the run log"}


@_register_command(
    "export-db",
    _WAREHOUSE,
    _URL,
    _PROPERTIES,
    _tables_argument(*migration.TABLES, SUMMARY),
)
def _export_db(
    warehouse: Warehouse, url: str, properties: Path | None, tables: Sequence[str]
) -> None:
    """Export warehouse tables to a relational database, overwriting the target tables."""
    print(
        f"{migration.export_warehouse(warehouse, _build_database(url, properties), tables)} rows"
    )


@_register_command(
    "import-db", _WAREHOUSE, _URL, _PROPERTIES, _tables_argument(*migration.TABLES)
)
def _import_db(
    warehouse: Warehouse, url: str, properties: Path | None, tables: Sequence[str]
) -> None:
    """Import tables from a relational database, overwriting the warehouse tables."""
    print(
        f"{migration.import_warehouse(warehouse, _build_database(url, properties), tables)} rows"
    )


@_register_command("compact", _WAREHOUSE)
def _compact(warehouse: Warehouse) -> None:
    """Compact the small files left by appends and merges."""
    repairs.compact(warehouse)


@_register_command("unused", _WAREHOUSE)
def _list_unused_folders(warehouse: Warehouse) -> None:
    """List the folders not referenced by any current table."""
    for layer in warehouse.layers.values():
        for folder in layer.unused_folders():
            print(folder)


@_register_command("queries")
def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {_get_docstring_summary(query)}")


@_register_command(
    "query",
    ("name", {"choices": all_queries(), "metavar": "name"}),
    (
        "data_dir",
        {"help": "a warehouse, or a folder with one <table>.parquet per table"},
    ),
    _SHOW,
    _OUTPUT,
)
def _query(name: str, data_dir: str, show: int, output: str | None) -> None:
    """Run a built-in query against a warehouse or a folder of Parquet tables."""
    _write_or_show(
        all_queries()[name](_get_or_create_session(), data_dir), show, output
    )


def _build_database(url: str, properties: Path | None) -> Database:
    return Database(url, json.loads(properties.read_text()) if properties else {})


def _write_or_show(df: DataFrame, show: int, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(show, truncate=False)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_or_create_session() -> SparkSession:
    # spark-submit starts the JVM first and sets this variable to its gateway port.
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return SparkSession.getActiveSession() or (
        build_session() if is_spark_submit else build_local_session(os.cpu_count() or 1)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="gaugehouse", description="A warehouse for daily weather reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)

    args = vars(parser.parse_args(argv))
    if "warehouse" in args:
        args["warehouse"] = Warehouse(_get_or_create_session(), args["warehouse"])
    args.pop("handler")(**args)
