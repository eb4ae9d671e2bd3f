"""Tests for grid interpolation, using synthetic sites whose estimates can be verified by hand."""

from datetime import date

import pytest

from gaugehouse.operators.grid import interpolate_monthly_grid
from gaugehouse.schemas import SITES
from gaugehouse.session import create_small_dataframe
from tests.support import table


def compute_grid_estimates(spark, *sites):
    """Return the site count and estimate at each grid point for (latitude, longitude, temperature) sites."""
    daily_rows = [
        (key, date(2024, 1, 9), temp, 0.0) for key, (_, _, temp) in enumerate(sites)
    ]
    anomalies_df = create_small_dataframe(
        spark,
        daily_rows,
        "location_key bigint, obs_date date, mean_temp double, anomaly double",
    )
    grid_df = interpolate_monthly_grid(
        anomalies_df,
        table(spark, SITES, [(key, None, *site[:2]) for key, site in enumerate(sites)]),
    )
    return {
        (row.lat_index, row.lon_index): (row.locations, row.mean_temp)
        for row in grid_df.collect()
    }


def test_inverse_square_distance_weighting_across_antimeridian(spark):
    estimates = compute_grid_estimates(
        spark, (0.0, 179.8, 10.0), (0.0, -179.6, 20.0), (179.8, 0.0, 99.0)
    )
    assert estimates[0, -360] == pytest.approx((2, 12), abs=1e-3)
    assert estimates[0, 358] == pytest.approx((1, 10))
    assert (0, 357) not in estimates and (0, 360) not in estimates


def test_uses_five_nearest_sites_with_equal_weights_within_one_km(spark):
    sites = [(0.0, 0.001 * i, float(i)) for i in range(7)]
    assert compute_grid_estimates(spark, *sites)[0, 0] == pytest.approx((5, 2))


def test_site_at_pole_covers_all_longitudes(spark):
    assert set(compute_grid_estimates(spark, (-90.0, 0.0, -50.0))) == {
        (-179, lon_index) for lon_index in range(-360, 360)
    }
