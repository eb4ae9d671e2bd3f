"""Large inputs scale task count rather than task size and avoid unnecessary shuffles."""

import gzip
import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from gaugehouse.operators.lookup import BROADCAST_LIMIT_SETTING, split_by_bloom_filter
from gaugehouse.operators.rain import aggregate_daily_rain, find_heavy_rain_windows
from gaugehouse.operators.sizing import TASK_INPUT_SETTING, bounded_tasks
from gaugehouse.operators.summary import merge_summary_totals
from gaugehouse.plans.exports import export_json
from gaugehouse.plans.repairs import roll_back_failed_loads
from gaugehouse.plans.summary import publish_summary, read_summary
from gaugehouse.queries.catalog import all_queries
from gaugehouse.queries.dataset import Dataset
from gaugehouse.queries.plain_sql import build_plain_sql
from gaugehouse.schemas import CONDITIONS, DATES, FACTS, LOCATIONS, RAW
from gaugehouse.session import overridden, create_small_dataframe
from gaugehouse.sources.layer import Draft
from tests.small_star import TABLES, make_staged_report
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    run_sql,
    table,
    write_dataset,
)

DAYS = [date(2024, 5, 15) + timedelta(offset) for offset in range(150)]
LOCATION_COUNT = 24
FACT_FILES = 12


def make_fact(location, offset, delay=1):
    day = DAYS[offset]
    rainfall = float((location * 7 + offset**2) % 37 - 6)
    received_at = datetime(day.year, day.month, day.day) + timedelta(delay)
    return (
        location,
        int(f"{day:%Y%m%d}"),
        1,
        5.0,
        15.0 + offset // 6,
        80.0,
        60.0,
        rainfall,
        location % 4,
        received_at,
    )


def make_report(report_id, location, offset):
    return (
        report_id,
        *make_staged_report(report_id % 24, str(DAYS[offset]), f"place {location}")[1:],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic multi-file facts with gaps and late-arriving duplicates, plus corrections skewed to August."""
    location_days = [
        (location, offset)
        for offset in range(len(DAYS))
        for location in range(LOCATION_COUNT)
    ]
    facts = [make_fact(*key) for key in location_days if sum(key) % 11] + [
        make_fact(*key, delay=60) for key in location_days[::29]
    ]
    corrected_keys = [
        (location, offset)
        for location, offset in location_days
        if DAYS[offset].month == 8
    ] + location_days[::401]
    tables = {
        CONDITIONS: TABLES[CONDITIONS],
        DATES: [(int(f"{day:%Y%m%d}"), day) for day in DAYS],
        LOCATIONS: [
            (location, f"place {location}") for location in range(LOCATION_COUNT)
        ],
        RAW: [
            make_report(report_id, *key) for report_id, key in enumerate(corrected_keys)
        ],
    }
    path = write_dataset(tmp_path_factory.mktemp("many-files"), tables)
    table(spark, FACTS, facts).repartition(FACT_FILES).write.parquet(
        f"{path}/{FACTS}.parquet", mode="overwrite"
    )
    return path


@pytest.fixture
def data(spark, folder):
    return Dataset(spark, folder)


@pytest.fixture(autouse=True)
def tiny_tasks(spark):
    """Lower the task input size so a few thousand facts need more tasks than the session has cores."""
    with overridden(spark, {TASK_INPUT_SETTING: 2000}):
        yield


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each write, grouped by table in write order."""
    plans_by_table, original_write = {}, Draft._write

    def write_spy(draft, label, df, split_by):
        plans_by_table.setdefault(label, []).append(get_physical_plan(df))
        return original_write(draft, label, df, split_by)

    monkeypatch.setattr(Draft, "_write", write_spy)
    return plans_by_table


@pytest.fixture
def checked(spark, folder):
    """Provide a function that runs a query, checks it against its reference SQL and returns the result."""

    def run_and_verify(query_name):
        result = all_queries()[query_name](spark, folder)
        assert_same_table(result, run_sql(folder, build_plain_sql(query_name)))
        return result

    return run_and_verify


def test_bounded_tasks_only_lowers_size_settings_and_restores_them(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "1GB",
        "spark.sql.files.openCostInBytes": "7",
    }
    with overridden(spark, settings):
        with bounded_tasks(spark):
            assert [spark.conf.get(key) for key in settings] == ["12000", "7"]
        assert {key: spark.conf.get(key) for key in settings} == settings


def test_heavy_rain_windows_use_one_shuffle_and_no_join(data, checked):
    plan = get_physical_plan(
        find_heavy_rain_windows(
            aggregate_daily_rain(data.observations()).localCheckpoint()
        )
    )
    assert (plan.count("partitioning("), plan.count("Join")) == (1, 0)
    with overridden(
        data.spark, {BROADCAST_LIMIT_SETTING: 5000, TASK_INPUT_SETTING: 20_000}
    ):
        assert not checked("stream_heavy_rain_alerts").isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(
        "id", F.nullif(F.col("id") % 2, F.lit(0)).alias("odd")
    )
    unmatched, candidates = split_by_bloom_filter(
        df, df.filter("id % 5 = 0"), ["id", "odd"]
    )
    assert unmatched.filter("id % 5 = 0").isEmpty() and candidates.count() < 4100
    assert_same_rows(unmatched.union(candidates), df)


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_daily_series_and_stuck_sensor_runs_are_spread_across_partitions(data, checked):
    assert get_max_partition_fraction(data.days()) < 0.1
    assert get_max_partition_fraction(checked("stuck_sensor_runs")) < 0.2


def test_json_export_is_gzip_compressed_by_default_and_round_trips(data, tmp_path):
    def export_and_read_files(*compression):
        export_path = export_json(
            data.summary().coalesce(1), str(tmp_path), *compression
        )
        return [
            file.read_bytes()
            for file in Path(export_path.removeprefix("file:")).glob("part-*")
        ]

    (compressed,), (uncompressed,) = export_and_read_files(), export_and_read_files(
        "none"
    )
    assert len(compressed) < len(uncompressed) / 4
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert_same_rows(
        [tuple(json.loads(line).values()) for line in uncompressed.splitlines()],
        data.summary(),
    )


def count_write_tasks(df) -> int:
    """Return the number of tasks that wrote the DataFrame's input files."""
    return len({file.rpartition("/part-")[2][:5] for file in df.inputFiles()})


def test_published_summary_is_written_by_many_tasks(data, warehouse):
    assert publish_summary(warehouse, data.summary()) == data.summary().count()
    assert count_write_tasks(read_summary(warehouse)) > FACT_FILES


@pytest.fixture
def merged_rows(spark, monkeypatch):
    """Record how many rows each summary merge re-aggregates when key broadcasting is disabled."""
    counts = []

    def merge_spy(partial_totals, *args):
        counts.append(partial_totals.count())
        return merge_summary_totals(partial_totals, *args)

    for module in ("streaming.live_tables", "plans.partial_refresh"):
        monkeypatch.setattr(f"gaugehouse.{module}.merge_summary_totals", merge_spy)
    with overridden(spark, {BROADCAST_LIMIT_SETTING: -1, TASK_INPUT_SETTING: 10_000}):
        yield counts


def test_micro_batch_reaggregates_only_existing_groups(checked, merged_rows):
    group_count = checked("stream_daily_summary").count()
    assert len(merged_rows) == 2 and 0 < sum(merged_rows) < group_count / 10


def test_hottest_locations_are_ranked_by_many_tasks(checked):
    plan = get_physical_plan(checked("daily_hottest_locations"))
    partial_limit_plan = plan[plan.rindex(", Partial") :]
    assert (
        int(
            re.search(
                r"Exchange hashpartitioning\(location_key.*?, (\d+)\)",
                partial_limit_plan,
            )[1]
        )
        > FACT_FILES
    )


def test_rollback_rewrites_facts_in_small_tasks(spark, data):
    warehouse = data.warehouse(FACTS)
    roll_back_failed_loads(
        warehouse,
        create_small_dataframe(spark, [(1, "failed")], "id bigint, status string"),
    )
    assert_same_rows(
        warehouse.star.read(FACTS), data.table(FACTS).filter("load_id != 1")
    )
    assert (
        count_write_tasks(warehouse.star.read(FACTS))
        > spark.sparkContext.defaultParallelism
    )
