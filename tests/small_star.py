"""A synthetic star schema dataset small enough to verify by hand, and its expected summary."""

from datetime import date, datetime

from gaugehouse.schemas import CONDITIONS, DATES, FACTS, LOCATIONS

ON_TIME = datetime(2024, 2, 4)
LATE = datetime(2024, 8, 1)

TABLES = {
    DATES: [
        (20240101, date(2024, 1, 1)),
        (20240102, date(2024, 1, 2)),
        (20240203, date(2024, 2, 3)),
    ],
    LOCATIONS: [(1, "Alder"), (2, "Birch"), (3, "Cedar")],
    CONDITIONS: [
        (1, "N", "Yes"),
        (2, "N", "No"),
        (3, "W", "Unknown"),
        (4, None, None),
        (5, "W", "Yes"),
    ],
    FACTS: [
        # Two conditions share a wind direction. The partially null row counts toward the maximum but not the means.
        (1, 20240101, 1, 10, 20, 80, 60, 1.5, 1, ON_TIME),
        (1, 20240101, 2, 12, 26, 71, 50, 0.5, 1, ON_TIME),
        (1, 20240101, 2, None, 30, 90, None, None, 1, ON_TIME),
        # Two wind directions on the same day.
        (1, 20240102, 1, 8, 18, 60, 40, 4, 1, ON_TIME),
        (1, 20240102, 3, 9, 21, 55, 45, 0, 1, ON_TIME),
        (1, 20240102, 5, 11, 24, 65, 35, 2, 1, ON_TIME),
        # Wind direction, rain label and measurements are all null.
        (2, 20240101, 4, None, None, None, None, None, 1, ON_TIME),
        # A report duplicated by a later load.
        (2, 20240203, 2, -4, 3, 100, 91, 0.25, 1, ON_TIME),
        (2, 20240203, 2, -4, 3, 100, 91, 0.25, 2, LATE),
        # An unmatched condition key, an unmatched date key and a null condition key.
        (2, 20240203, 99, 0, 50, 10, 10, 100, 1, ON_TIME),
        (2, 20240109, 1, 0, 50, 10, 10, 100, 1, ON_TIME),
        (2, 20240203, None, 0, 50, 10, 10, 100, 1, ON_TIME),
        # An unmatched location key.
        (9, 20240203, 5, 20, 30, 50, 50, 10, 1, ON_TIME),
    ],
}

SUMMARY_ROWS = [
    (1, 20240101, 17, 30, 10, 65.25, 2, "N", 0.33333),
    (1, 20240102, 13, 18, 8, 50, 4, "N", 1),
    (1, 20240102, 16.25, 24, 9, 50, 2, "W", 0.75),
    (2, 20240101, None, None, None, None, None, None, 0.5),
    (2, 20240203, -0.5, 3, -4, 95.5, 0.5, "N", 0),
    (9, 20240203, 25, 30, 20, 50, 10, "W", 1),
]


def make_staged_report(
    report_id: int,
    obs_date: str | None,
    location: str | None,
    high: str = "20",
    wind_direction: str | None = "N",
) -> tuple:
    """Build a staging table row. A higher report ID gets a later arrival timestamp."""
    return (
        report_id,
        obs_date,
        location,
        "10",
        high,
        "80",
        "60",
        "0",
        wind_direction,
        "No",
        datetime(2025, 1, 1, report_id),
    )
