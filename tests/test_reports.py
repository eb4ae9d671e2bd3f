"""The daily summary and its reports match hand-calculated expected values."""

import json

from gaugehouse.operators import reports
from gaugehouse.operators.star import build_scored_facts
from gaugehouse.operators.summary import build_daily_summary
from gaugehouse.plans.exports import publish_location_report
from gaugehouse.schemas import CONDITIONS, DATES, FACTS, SUMMARY, SUMMARY_COLUMNS
from tests.small_star import SUMMARY_ROWS, TABLES
from tests.support import assert_same_rows, to_sorted_tuples, table


def test_daily_summary(small_star):
    assert_same_rows(small_star.summary(), SUMMARY_ROWS)


def test_duplicate_date_dimension_row_doubles_only_rainfall(spark, small_star):
    dates = table(spark, DATES, [*TABLES[DATES], TABLES[DATES][0]])
    summary = build_daily_summary(
        build_scored_facts(small_star.table(FACTS), small_star.table(CONDITIONS), dates)
    )
    assert_same_rows(
        summary, [(1, 20240101, 17, 30, 10, 65.25, 4, "N", 0.33333), *SUMMARY_ROWS[1:]]
    )


def test_kpi_labels_use_latest_row_per_location(spark):
    assert to_sorted_tuples(
        reports.format_kpi_labels(
            reports.get_latest_per_location(table(spark, SUMMARY, SUMMARY_ROWS))
        )
    ) == [
        (1, 20240102, "16.2 °C", "24.0 °C", "2.0 mm", "75 %"),
        (2, 20240203, "-0.5 °C", "3.0 °C", "0.5 mm", "0 %"),
        (9, 20240203, "25.0 °C", "30.0 °C", "10.0 mm", "100 %"),
    ]


def test_recent_summaries_and_preview_are_sorted(spark):
    summary = table(spark, SUMMARY, SUMMARY_ROWS[::-1])
    recent = (
        reports.get_recent_summaries(summary, 3)
        .select("position", *SUMMARY_COLUMNS)
        .collect()
    )
    assert recent == [
        (1, *SUMMARY_ROWS[4]),
        (2, *SUMMARY_ROWS[5]),
        (3, *SUMMARY_ROWS[1]),
    ]
    assert reports.preview_summary(summary, 4).collect() == SUMMARY_ROWS[:4]


def test_location_report_includes_locations_headline_trend_and_history(small_star):
    report = publish_location_report(small_star.summarised_warehouse())
    assert to_sorted_tuples(report.locations) == [(1, 1), (2, 2), (9, 3)]
    assert report.headline.collect() == [
        (1, 20240102, "16.2 °C", "24.0 °C", "2.0 mm", "75 %")
    ]
    assert [point.avg_temp for point in report.trend.collect()] == [17, 13, 16.25]
    assert report.history.collect() == [
        (index + 1, *SUMMARY_ROWS[index], index == 2) for index in range(3)
    ]


def test_unknown_location_returns_empty_report(spark):
    report = reports.build_location_report(
        table(spark, SUMMARY, SUMMARY_ROWS), location_key=3
    )
    assert report.history.isEmpty() and report.headline.isEmpty()
    assert report.locations.count() == 3
