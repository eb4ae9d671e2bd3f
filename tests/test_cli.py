"""Tests for the CLI commands, run in the order an operator would use them."""

import json
from pathlib import Path

import pytest

from gaugehouse.cli import main
from gaugehouse.operators.csv_lines import STANDARD_HEADER
from gaugehouse.queries.catalog import all_queries
from gaugehouse.schemas import FACTS
from gaugehouse.sources.layer import MissingTableError
from tests.small_star import TABLES
from tests.support import table

ALDER = "2024-01-01,Alder,10,20,80,60,1.5,N,Yes"
BIRCH_LINE = "2024-02-01,Birch,0,5,90,70,0,W,No"


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def delivery(tmp_path_factory):
    """Return a function that writes the given lines to a CSV file in a new directory."""

    def write_csv(*lines):
        source_dir = tmp_path_factory.mktemp("delivery")
        (source_dir / "reports.csv").write_text(
            "\n".join([STANDARD_HEADER.line, *lines])
        )
        return source_dir

    return write_csv


def test_individual_stages_then_corrections_and_maintenance(run, delivery, tmp_path):
    assert (
        run("extract", tmp_path, delivery(ALDER, ALDER, BIRCH_LINE))
        == "3 rows staged\n"
    )
    assert run("transform", tmp_path) == "3 facts\n"
    assert run("aggregate", tmp_path, "--by-month") == "2 summary rows\n"
    assert "bigint" in run(
        "extract-typed", tmp_path, delivery(BIRCH_LINE.replace(",0,5,", ",0,61,"))
    )
    assert "temp_range" in run("validate", tmp_path)
    assert run("upsert", tmp_path) == "1 changes\n"
    run("history", tmp_path)
    assert "61.0" in run(
        "sql", tmp_path, "SELECT * FROM warehouse_layer.report_history"
    )
    for command in (
        "rollback",
        "remove-copies",
        "adopt-keys",
        "compact",
        "aggregate-new",
        "aggregate-changed",
    ):
        run(command, tmp_path)
    run("backfill", tmp_path, 20240101, 20240131)
    recent_records = json.loads(run("recent", tmp_path))
    assert [
        (record["max_temp"], record["total_rainfall"]) for record in recent_records
    ] == [(61, 0), (20, 1.5)]
    assert "fact_weather" in run("unused", tmp_path)


def test_stream_appends_to_previous_extract(run, delivery, tmp_path):
    run("extract", tmp_path, delivery(BIRCH_LINE))
    run("stream", tmp_path, delivery(ALDER))
    assert run("transform", tmp_path) == "2 facts\n"


def test_queries_read_warehouse_staging_table_and_run_log(run, delivery, tmp_path):
    run("extract-typed", tmp_path, delivery(ALDER))
    assert "|80.0" in run("query", "staging_column_profile", tmp_path)
    assert "success" in run("query", "run_log_state", tmp_path)
    with pytest.raises(MissingTableError, match=FACTS):
        run("query", "wind_rose", tmp_path)


def test_all_queries_are_listed_and_documented(run):
    descriptions = dict(line.split(": ", 1) for line in run("queries").splitlines())
    assert list(descriptions) == list(all_queries())
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in docs
    ] == []
