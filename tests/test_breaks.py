"""Tests for peer selection and break detection on a synthetic network with known peers and sensor shifts."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugehouse.models.breaks import adjust_for_breaks
from gaugehouse.models.peers import find_weather_peers
from gaugehouse.operators.daily import compute_valid_mean_temps
from gaugehouse.queries import estimates
from gaugehouse.queries.dataset import Dataset
from gaugehouse.session import overridden, create_small_dataframe
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, to_sorted_tuples

FIRST_DAY, DAYS = date(2022, 1, 1), 730
REGIONS, REGION_SIZE = 6, 6
ISOLATED_LOCATION = REGIONS * REGION_SIZE
# (location, day, magnitude) of each shift. Location 7 has two; the isolated location has no peer to compare against.
SHIFTS = [(0, 400, 2.0), (7, 200, -2.5), (7, 500, 2.0), (ISOLATED_LOCATION, 365, 6.0)]


@pytest.fixture(scope="module")
def temps() -> np.ndarray:
    """Generate temperatures with one row per location and one column per day, using NaN for missing reports."""
    rng = np.random.default_rng(0)
    regional_anomalies = rng.normal(0, 2, (REGIONS + 1, DAYS))
    for day in range(1, DAYS):
        regional_anomalies[:, day] += 0.6 * regional_anomalies[:, day - 1]
    seasonal_cycle = 8 * np.sin(2 * np.pi * np.arange(DAYS) / 365.25)
    shape = (ISOLATED_LOCATION + 1, DAYS)
    values = (
        seasonal_cycle
        + regional_anomalies[np.arange(ISOLATED_LOCATION + 1) // REGION_SIZE]
        + rng.normal(0, 1, shape)
    )
    values += rng.uniform(5, 20, (ISOLATED_LOCATION + 1, 1))
    for location, day, magnitude in SHIFTS:
        values[location, day:] += magnitude
    return np.where(rng.random(shape) < 0.05, np.nan, values)


@pytest.fixture(scope="module")
def observed(spark, temps, tmp_path_factory):
    rows = [
        (location, FIRST_DAY + timedelta(day), temp - 4, temp + 4)
        for (location, day), temp in np.ndenumerate(temps)
        if np.isfinite(temp)
    ]
    rows += [
        (3, FIRST_DAY, 5.0, 99.9),
        (3, FIRST_DAY, None, 20.0),
        (99, FIRST_DAY, 1.0, 2.0),
    ]
    path = str(tmp_path_factory.mktemp("network") / "observed")
    schema = "location_key bigint, obs_date date, min_temp double, max_temp double"
    create_small_dataframe(spark, rows, schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def sites(spark):
    """Build a sites table where every fifth location has a null region and the last few locations are missing."""
    rows = [
        (location, str(location // REGION_SIZE) if location % 5 else None)
        for location in range(ISOLATED_LOCATION - 2)
    ]
    return create_small_dataframe(spark, rows, "location_key bigint, region string")


def test_small_network_peers_match_brute_force_search(observed, sites, temps):
    signs = np.nan_to_num(np.sign(np.diff(temps)))
    expected = []
    for location, location_signs in enumerate(signs):
        shared_days, net_agreement = (
            np.abs(signs) @ np.abs(location_signs),
            signs @ location_signs,
        )
        z_score, correlation = net_agreement / np.sqrt(shared_days), np.sin(
            net_agreement / shared_days * np.pi / 2
        )
        is_eligible = (
            (z_score >= 6) & (correlation >= 0.4) & (np.arange(len(signs)) != location)
        )
        top_peers = sorted(np.flatnonzero(is_eligible), key=(-z_score).item)[:3]
        expected += [
            (location, rank, peer, correlation[peer], shared_days[peer])
            for rank, peer in enumerate(top_peers, start=1)
        ]
    assert len(expected) == 3 * ISOLATED_LOCATION
    assert_same_rows(
        find_weather_peers(compute_valid_mean_temps(observed), sites, count=3), expected
    )


def test_large_network_recovers_peers_and_shifts_regardless_of_partitioning(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    location_count = 3000
    # Skew the data so that one region has a third of all locations.
    region_ids = np.maximum(np.arange(location_count) % 30, 9)
    values = rng.normal(0, 2, (30, DAYS))[region_ids] + rng.normal(
        0, 1, (location_count, DAYS)
    )
    values[::97, 400:] += 2.5
    location_keys, day_offsets = np.indices(values.shape).reshape(2, -1)
    columns = {
        "location_key": location_keys,
        "obs_date": np.datetime64(FIRST_DAY) + day_offsets,
    }
    pq.write_table(
        pa.table({**columns, "min_temp": values.ravel(), "max_temp": values.ravel()}),
        tmp_path / "network",
    )
    network_df = spark.read.parquet(str(tmp_path / "network"))
    site_rows = [
        (key, str(region_ids[key]) if key % 101 else None)
        for key in range(location_count)
    ]
    sites_df = create_small_dataframe(
        spark, site_rows, "location_key bigint, region string"
    )

    peers = to_sorted_tuples(
        find_weather_peers(compute_valid_mean_temps(network_df), sites_df)
    )
    assert len(peers) == 5 * location_count and all(
        region_ids[location] == region_ids[peer] for location, _, peer, _, _ in peers
    )
    with overridden(spark, LARGE_INPUT_SETTINGS):
        assert_same_rows(
            find_weather_peers(
                compute_valid_mean_temps(network_df), sites_df, block_size=60
            ),
            peers,
        )

    detected_shifts = (
        adjust_for_breaks(network_df, sites_df).where("shift IS NOT NULL").collect()
    )
    assert sorted(row.location_key for row in detected_shifts) == list(
        range(0, location_count, 97)
    )
    assert all(
        abs((row.obs_date - FIRST_DAY).days - 400) <= 5 for row in detected_shifts
    )


def test_peer_pairs_are_independent_of_other_locations(observed, sites):
    def find_peer_pairs(df):
        return find_weather_peers(
            compute_valid_mean_temps(df), sites, count=ISOLATED_LOCATION
        ).drop("position")

    expected_df = find_peer_pairs(observed).where(
        "location_key % 2 = 0 AND peer_key % 2 = 0"
    )
    assert_same_rows(
        find_peer_pairs(observed.where("location_key % 2 = 0")), expected_df
    )


def test_shifts_are_detected_at_correct_locations_and_adjusted(observed, sites, temps):
    adjusted_pdf = (
        adjust_for_breaks(observed, sites)
        .toPandas()
        .sort_values(["location_key", "obs_date"])
    )
    assert len(adjusted_pdf) == np.isfinite(temps).sum() + 1

    shifts_pdf = adjusted_pdf.dropna(subset="shift")
    locations, days, magnitudes = map(list, zip(*SHIFTS))
    assert list(shifts_pdf["location_key"]) == locations
    assert [(day - FIRST_DAY).days for day in shifts_pdf["obs_date"]] == pytest.approx(
        days, abs=10
    )
    assert list(shifts_pdf["shift"]) == pytest.approx(magnitudes, rel=0.2)

    twice_shifted_pdf = adjusted_pdf[adjusted_pdf["location_key"] == 7]
    assert list(
        twice_shifted_pdf.groupby("segment")["adjustment"].mean()
    ) == pytest.approx([-0.5, 2.0, 0], abs=0.4)
    assert (
        adjusted_pdf[~adjusted_pdf["location_key"].isin(locations)]["adjustment"] == 0
    ).all()


def test_adjustment_preserves_all_valid_days_in_dirty_facts(spark, awkward_dir):
    adjusted_df = estimates.temperature_break_adjustment(spark, awkward_dir).where(
        "abs(adjusted_temp) < 100"
    )
    valid_days_df = compute_valid_mean_temps(Dataset(spark, awkward_dir).observations())
    assert_same_rows(
        adjusted_df.select("location_key", "obs_date", "mean_temp"), valid_days_df
    )
