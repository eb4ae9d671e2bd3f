"""Tests for the cleaned summary and climate indices, using synthetic reports with known results."""

from datetime import date
from gaugehouse.operators.indices import compute_yearly_indices
from gaugehouse.operators.star import observations
from gaugehouse.schemas import DATES, FACTS
from tests.small_star import ON_TIME
from tests.support import table

CALENDAR = [(20240100 + day, date(2024, 1, day)) for day in range(1, 10)]


def make_fact(location_key=1, day=1, condition_key=1, low=5.0, high=15.0, rain=10.0):
    return (
        location_key,
        20240100 + day,
        condition_key,
        low,
        high,
        80.0,
        60.0,
        rain,
        1,
        ON_TIME,
    )


def test_sentinel_values_do_not_count_as_frost_or_summer_days(spark):
    facts = [
        make_fact(day=1, low=-99.9, high=99.9, rain=-1.0),
        make_fact(day=2, low=-6.0, high=-2.0, rain=0.5),
        make_fact(day=3, low=21.0, high=31.0, rain=30.0),
        make_fact(day=7, low=30.0, high=-5.0, rain=4.0),
        make_fact(day=8, low=0.0, high=25.0, rain=1.0),
    ]
    (indices,) = compute_yearly_indices(
        observations(table(spark, FACTS, facts), table(spark, DATES, CALENDAR))
    ).collect()
    assert (
        indices.days,
        indices.frost_days,
        indices.ice_days,
        indices.summer_days,
        indices.tropical_nights,
    ) == (5, 1, 1, 1, 1)
    assert (indices.wet_days, indices.max_1d_rain, indices.max_5d_rain) == (3, 30, 34)
    assert (indices.heating_degree_days, indices.cooling_degree_days) == (22 + 5.5, 8)
