"""Tests that streaming loads process records exactly once across restarts and late-arriving data."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gaugehouse.operators.csv_lines import STANDARD_HEADER
from gaugehouse.queries.streams import stream_staging_to_star
from gaugehouse.schemas import (
    CONDITIONS,
    DATES,
    FACTS,
    LOCATIONS,
    RAW,
    RUN_EVENTS,
    SCHEMAS,
)
from gaugehouse.streaming import alerts, ingest, live_tables
from gaugehouse.streaming.runner import (
    StreamingLoad,
    read_lines_stream,
    read_parquet_stream,
)
from tests.small_star import LATE, ON_TIME, SUMMARY_ROWS, TABLES, make_staged_report
from tests.support import assert_same_rows, to_sorted_tuples, table


class StreamSourceFolder:
    """A directory used as a Parquet streaming source for one table."""

    def __init__(self, spark, parent_dir, table_name):
        self._spark = spark
        self._name = table_name
        self._folder = parent_dir / "inbox"
        self._folder.mkdir()
        self.stream = read_parquet_stream(spark, self._folder, SCHEMAS[table_name])

    def receive(self, *rows):
        table(self._spark, self._name, rows).write.parquet(
            str(self._folder), mode="append"
        )


def test_each_csv_file_is_loaded_once(spark, warehouse, tmp_path):
    (source_dir := tmp_path / "inbox").mkdir()
    # Synthetic input files; the line with the unmatched quote should be rejected.
    for file_name, content in {
        "a.csv": "2024-01-01,Alder,1,2,3,4,5,N,NA",
        "b.csv": 'x,y\nstray"quote',
    }.items():
        (source_dir / file_name).write_text(f"{STANDARD_HEADER.line}\n{content}\n")
        ingest.staging_load(warehouse, read_lines_stream(spark, source_dir)).catch_up()
    assert to_sorted_tuples(
        ingest.compute_delivery_totals(warehouse.staging.current())
    ) == [("a.csv", 1, 0, 1), ("b.csv", 1, 1, 7)]


def test_replayed_and_empty_batches_leave_table_unchanged(
    spark, warehouse, small_star, tmp_path
):
    facts_df = small_star.table(FACTS)
    stream_df = StreamSourceFolder(spark, tmp_path, FACTS).stream
    load = live_tables.summary_load(
        warehouse, stream_df, small_star.table(CONDITIONS), small_star.table(DATES)
    )
    load.publish_batch(facts_df, 0)
    published_tables = warehouse.presentation.current().tables
    load.publish_batch(facts_df, 0)
    load.publish_batch(facts_df.limit(0), 1)
    assert warehouse.presentation.current().tables == published_tables
    with pytest.raises(RuntimeError, match="lost its progress"):
        load.publish_batch(facts_df, 0)


def test_stream_fails_when_checkpoint_is_lost(spark, warehouse, tmp_path, monkeypatch):
    source = StreamSourceFolder(spark, tmp_path, RUN_EVENTS)
    source.receive((1, "extract", "running", ON_TIME, None, None))
    load = live_tables.run_state_load(warehouse, source.stream)
    load.catch_up()
    monkeypatch.setattr(StreamingLoad, "progress_folder", str(tmp_path / "empty"))
    with pytest.raises(StreamingQueryException, match="lost its progress"):
        load.catch_up()


def test_two_streams_publish_to_same_layer_concurrently(
    spark, warehouse, small_star, tmp_path
):
    source = StreamSourceFolder(spark, tmp_path, FACTS)
    dates_df = small_star.table(DATES)
    source.receive(*TABLES[FACTS])
    queries = [
        live_tables.summary_load(
            warehouse, source.stream, small_star.table(CONDITIONS), dates_df
        ).start(),
        alerts.alert_load(warehouse, source.stream, dates_df).start(),
    ]
    for query in queries:
        query.awaitTermination()
    assert_same_rows(live_tables.read_live_summary(warehouse), SUMMARY_ROWS)
    assert warehouse.presentation.read(alerts.ALERTS).count() == 3


def test_star_load_preserves_surrogate_keys_and_drops_late_duplicates(
    spark, warehouse, tmp_path
):
    source = StreamSourceFolder(spark, tmp_path, RAW)
    first_report = make_staged_report(1, "2024-01-01", "Yew")
    undated_report = make_staged_report(2, None, None)
    for reports in (
        [first_report, first_report, undated_report],
        [first_report, undated_report, make_staged_report(3, "2024-01-01", "Alder")],
    ):
        source.receive(*reports)
        ingest.star_load(warehouse, source.stream).catch_up()
    assert to_sorted_tuples(warehouse.star.read(LOCATIONS)) == [
        (1, "Yew"),
        (2, "Alder"),
    ]
    assert to_sorted_tuples(
        warehouse.star.read(FACTS).select("report_id", "location_key")
    ) == [(1, 1), (2, None), (3, 2)]
    assert warehouse.star.read(DATES).count() == 1


def test_late_report_does_not_overwrite_newer_weather(spark, warehouse, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, RAW)
    for report in (
        make_staged_report(1, "2024-01-02", "Alder"),
        make_staged_report(2, "2024-01-01", "Alder"),
    ):
        source.receive(report)
        live_tables.current_weather_load(warehouse, source.stream).catch_up()
    assert to_sorted_tuples(
        warehouse.presentation.read(live_tables.CURRENT_WEATHER).select("report_id")
    ) == [(1,)]


def test_completed_run_is_excluded_until_start_event_arrives(
    spark, warehouse, tmp_path
):
    source = StreamSourceFolder(spark, tmp_path, RUN_EVENTS)
    load = live_tables.run_state_load(warehouse, source.stream)
    source.receive(
        (1, "extract", "success", ON_TIME + timedelta(seconds=90), 5, "done")
    )
    load.catch_up()
    assert live_tables.read_live_runs(warehouse).isEmpty()
    source.receive((1, "extract", "running", ON_TIME, None, None))
    load.catch_up()
    assert to_sorted_tuples(
        live_tables.read_live_runs(warehouse).select("status", "duration_seconds")
    ) == [("success", 90)]


def test_late_facts_create_update_and_retract_alert_across_year_boundary(
    spark, warehouse, tmp_path
):
    start_date = date(2023, 12, 30)
    end_date = date(2024, 1, 1)
    source = StreamSourceFolder(spark, tmp_path, FACTS)
    load = alerts.alert_load(
        warehouse,
        source.stream,
        table(spark, DATES, [(20231230, start_date), (20240101, end_date)]),
    )

    def load_fact_and_read_alerts(date_key, rainfall):
        source.receive(
            (1, date_key, None, None, None, None, None, rainfall, None, LATE)
        )
        load.catch_up()
        return to_sorted_tuples(warehouse.presentation.read(alerts.ALERTS))

    assert load_fact_and_read_alerts(20231230, 30) == []
    assert load_fact_and_read_alerts(20240101, 20) == [(1, start_date, end_date, 50, 2)]
    assert load_fact_and_read_alerts(20240101, 0.5) == [
        (1, start_date, end_date, 50.5, 3)
    ]
    assert load_fact_and_read_alerts(20240101, -1) == []
