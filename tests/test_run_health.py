"""Refresh grouping and volume anomaly detection on synthetic run logs with known results."""

from datetime import datetime, timedelta

from gaugehouse.operators.run_health import (
    group_runs_into_refreshes,
    find_volume_anomalies,
)
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import AGGREGATE, EXTRACT, RUNS, TRANSFORM
from tests.support import to_sorted_tuples, table

NOON = datetime(2024, 1, 1, 12)


def run(run_id, stage, start, end, status="success"):
    return (
        run_id,
        stage,
        status,
        NOON + timedelta(seconds=start),
        end and NOON + timedelta(seconds=end),
        1,
        "",
    )


def collect_refreshes(spark, *runs):
    return to_sorted_tuples(
        group_runs_into_refreshes(table(spark, RUNS, runs)).drop("start_time")
    )


def collect_volume_verdicts(spark, counts):
    daily_runs = [
        (day, EXTRACT, "success", NOON + timedelta(day), None, count, "")
        for day, count in enumerate(counts)
    ]
    return to_sorted_tuples(
        find_volume_anomalies(table(spark, RUNS, daily_runs)).select(
            "records_loaded", "verdict"
        )
    )


def test_interleaved_runs_are_grouped_into_separate_refreshes(spark):
    first_refresh = [
        run(1, EXTRACT, 0, 60),
        run(4, TRANSFORM, 60.2, 70),
        run(5, AGGREGATE, 70, 100),
    ]
    second_refresh = [
        run(2, EXTRACT, 5, 30),
        run(3, TRANSFORM, 30.1, 80),
        run(6, AGGREGATE, 81, 85),
    ]
    assert collect_refreshes(spark, *first_refresh, *second_refresh) == [
        (1, 4, 5, 3, "complete", 100),
        (2, 3, 6, 3, "complete", 80),
    ]


def test_runs_with_same_end_time_get_distinct_successors(spark):
    extracts = [run(1, EXTRACT, 0, 10), run(2, EXTRACT, 5, 10)]
    transforms = [
        run(3, TRANSFORM, 10, 20, "failed"),
        run(4, TRANSFORM, 10, None, "running"),
    ]
    assert collect_refreshes(spark, *extracts, *transforms) == [
        (1, 3, None, 2, "failed", 20),
        (2, 4, None, 2, "unfinished", None),
    ]


def test_stage_started_after_long_gap_is_excluded_from_refresh(spark):
    runs = [
        run(1, EXTRACT, 0, 10),
        run(2, TRANSFORM, 3600, 3610),
        run(3, AGGREGATE, 3610, 3620),
    ]
    assert collect_refreshes(spark, *runs) == [(1, None, None, 1, "unfinished", 10)]


def test_stable_stage_is_flagged_when_volume_doubles_or_halves(spark):
    counts = [1000] * 10 + [2000, 500, 1100, 2001]
    assert collect_volume_verdicts(spark, counts) == [
        (500, "too_few"),
        (2000, "too_many"),
        (2001, "too_many"),
    ]


def test_anomaly_threshold_scales_with_stage_variability(spark):
    assert collect_volume_verdicts(
        spark, [0, 100, 1000, 3000] * 5 + [2000, 500, 0, 9000]
    ) == [(9000, "too_many")]


def test_sample_run_log_has_low_anomaly_rate(spark, data_root):
    runs = Dataset(spark, str(data_root / "sf0.01")).table(RUNS)
    assert 0 < find_volume_anomalies(runs).count() < 0.05 * runs.count()
