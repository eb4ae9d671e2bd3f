"""Sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugehouse.operators.sketches import (
    build_daily_location_sketches,
    find_heavy_hitter_locations,
    estimate_distinct_locations,
)
from gaugehouse.queries import estimates
from gaugehouse.queries.plain_sql import build_plain_sql
from gaugehouse.schemas import MEASURES
from tests.support import to_sorted_tuples, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    facts = run_sql(
        data_dir,
        "FROM fact_weather JOIN (SELECT DISTINCT * FROM dim_date) USING (date_key)",
    ).to_pandas()
    facts["month_start"] = [day.replace(day=1) for day in facts["obs_date"]]
    readings = (
        facts.melt("month_start", list(MEASURES))
        .dropna()
        .groupby(["month_start", "variable"])["value"]
    )
    sorted_readings = {group: np.sort(values) for group, values in readings}

    quantiles = to_sorted_tuples(estimates.approx_measure_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (*group, pct) for group in sorted_readings for pct in (1, 25, 50, 75, 99)
    ]
    for month, measure, pct, count, estimate in quantiles:
        values = sorted_readings[month, measure]
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * pct / 100).min() <= 0.001 * count + 1


def test_approx_distinct_locations_are_within_tolerance_for_every_period(
    spark, data_dir
):
    facts = run_sql(data_dir, build_plain_sql("observations")).to_pandas()
    exact_counts = {}
    for level, frequency in {"day": "D", "month": "M", "year": "Y"}.items():
        starts = (
            pd.to_datetime(facts["obs_date"])
            .dt.to_period(frequency)
            .dt.start_time.dt.date
        )
        exact_counts |= {
            (level, start): (len(keys), keys.nunique())
            for start, keys in facts.groupby(starts)["location_key"]
        }

    periods = to_sorted_tuples(estimates.approx_reporting_locations(spark, data_dir))
    assert [period[:2] for period in periods] == sorted(exact_counts)
    for level, start, fact_count, location_count in periods:
        assert fact_count == exact_counts[level, start][0]
        assert location_count == pytest.approx(
            exact_counts[level, start][1], rel=0.05, abs=1
        )


def test_daily_sketches_stay_small_and_merge_without_double_counting(spark):
    days = F.explode(F.expr("sequence(DATE'2024-01-01', DATE'2024-01-03')")).alias(
        "obs_date"
    )
    sketches = build_daily_location_sketches(
        spark.range(100_000).select(F.col("id").alias("location_key"), days)
    )
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    assert [
        row.locations for row in estimate_distinct_locations(sketches).collect()
    ] == pytest.approx([100_000] * 5, rel=0.03)


def test_heavy_hitters_are_found_when_keys_outnumber_counters(spark):
    row_id = F.col("id")
    key = F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    assert to_sorted_tuples(
        find_heavy_hitter_locations(
            spark.range(50_000).select(key.alias("location_key"))
        )
    ) == [(-1, 500, 50_000)]
