"""Merging a small batch with a few late-arriving rows rewrites only a small part of a large table."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gaugehouse.operators.rain import aggregate_daily_rain, find_heavy_rain_windows
from gaugehouse.operators.star import observations, build_scored_facts
from gaugehouse.operators.summary import build_daily_summary
from gaugehouse.plans.partial_refresh import refresh_incrementally
from gaugehouse.plans.repairs import compact
from gaugehouse.plans.summary import read_summary
from gaugehouse.schemas import CONDITIONS, DATES, FACTS, RAW, RUN_EVENTS
from gaugehouse.session import overridden
from gaugehouse.streaming import alerts, live_tables
from tests.small_star import TABLES, make_staged_report
from tests.support import assert_same_rows, to_sorted_tuples, table

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(81)]
LOCATION_COUNT = 50


def make_fact(location, day):
    return (
        location,
        int(f"{day:%Y%m%d}"),
        1,
        5.0,
        15.0,
        80.0,
        60.0,
        16.0,
        1,
        datetime(2024, 6, 1),
    )


def count_rows_written(layer, table_name, job, *args) -> int:
    """Run a job and return the number of rows in the files it adds to the table."""
    files_before = set(layer.read(table_name).inputFiles())
    job(*args)
    new_files = set(layer.read(table_name).inputFiles()) - files_before
    return layer.spark.read.parquet(*new_files).count() if new_files else 0


@pytest.fixture
def small_files(spark):
    """Limit records per file so a table of a few thousand rows has as many files as a large one has per month."""
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": 100}):
        yield


@pytest.fixture
def dates(spark):
    return table(spark, DATES, [(int(f"{day:%Y%m%d}"), day) for day in DAYS])


@pytest.fixture
def conditions(spark):
    return table(spark, CONDITIONS, TABLES[CONDITIONS])


@pytest.fixture
def history(spark, small_files):
    return table(
        spark,
        FACTS,
        [
            make_fact(location, day)
            for day in DAYS[:-1]
            for location in range(LOCATION_COUNT)
        ],
    )


@pytest.fixture
def batch(spark):
    """Return a new day of facts for every location, plus one late-arriving fact per month."""
    late_facts = [make_fact(7, day) for day in (DAYS[3], DAYS[40], DAYS[70])]
    return table(
        spark,
        FACTS,
        [
            *(make_fact(location, DAYS[-1]) for location in range(LOCATION_COUNT)),
            *late_facts,
        ],
    )


def test_live_summary_merge_rewrites_few_rows(
    warehouse, history, batch, conditions, dates
):
    load = live_tables.summary_load(warehouse, history, conditions, dates)
    load.publish_batch(history, 0)
    assert (
        count_rows_written(
            load.layer, live_tables.LIVE_SUMMARY, load.publish_batch, batch, 1
        )
        < history.count() / 10
    )
    expected = build_daily_summary(
        build_scored_facts(history.union(batch), conditions, dates)
    )
    assert_same_rows(live_tables.read_live_summary(warehouse), expected)


def test_daily_rain_and_alert_merges_rewrite_few_rows(warehouse, history, batch, dates):
    load = alerts.alert_load(warehouse, history, dates)
    load.publish_batch(history, 0)
    assert (
        count_rows_written(load.layer, alerts.DAILY_RAIN, load.publish_batch, batch, 1)
        < history.count() / 10
    )
    assert load.layer.read(alerts.ALERTS).count() == 9
    other_location_batch = table(warehouse.spark, FACTS, [make_fact(8, DAYS[20])])
    assert (
        count_rows_written(
            load.layer, alerts.ALERTS, load.publish_batch, other_location_batch, 2
        )
        == 3
    )
    all_observations = observations(
        history.union(batch).union(other_location_batch), dates
    )
    assert_same_rows(
        load.layer.read(alerts.ALERTS),
        find_heavy_rain_windows(aggregate_daily_rain(all_observations)),
    )


@pytest.mark.usefixtures("small_files")
def test_run_state_upsert_rewrites_few_rows(spark, warehouse):
    def make_events(status, run_ids):
        return table(
            spark,
            RUN_EVENTS,
            [
                (run_id, "extract", status, datetime(2024, 1, 1), None, None)
                for run_id in run_ids
            ],
        )

    load = live_tables.run_state_load(warehouse, make_events("running", []))
    load.publish_batch(make_events("running", range(4000)), 0)
    assert (
        count_rows_written(
            load.layer,
            live_tables.LIVE_RUNS,
            load.publish_batch,
            make_events("success", [5, 3999]),
            1,
        )
        <= 200
    )
    counts_by_status = live_tables.read_live_runs(warehouse).groupBy("status").count()
    assert to_sorted_tuples(counts_by_status) == [("running", 3998), ("success", 2)]


@pytest.mark.usefixtures("small_files")
def test_current_weather_upsert_rewrites_few_rows(spark, warehouse):
    def make_reports(day, location_ids):
        return table(
            spark,
            RAW,
            [
                make_staged_report(1, day, f"place {location_id}")
                for location_id in location_ids
            ],
        )

    load = live_tables.current_weather_load(warehouse, make_reports(None, []))
    load.publish_batch(make_reports("2024-01-01", range(4000)), 0)
    updates = make_reports("2024-01-02", [1, 2, 4000])
    assert (
        count_rows_written(
            load.layer, live_tables.CURRENT_WEATHER, load.publish_batch, updates, 1
        )
        <= 201
    )
    counts_by_day = (
        load.layer.read(live_tables.CURRENT_WEATHER).groupBy(F.day("obs_date")).count()
    )
    assert to_sorted_tuples(counts_by_day) == [(1, 3998), (2, 3)]
