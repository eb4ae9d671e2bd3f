"""Published output and logging of the extract, transform and aggregate stages on success, failure and empty input."""

from pathlib import Path

import pytest

from gaugehouse.operators.csv_deliveries import find_most_common_header
from gaugehouse.operators.csv_lines import STANDARD_HEADER, Header
from gaugehouse.plans.refresh import run_full_refresh
from gaugehouse.plans.staging import (
    CLEAN_REPORTS,
    QUARANTINED_LINES,
    extract,
    extract_with_inferred_types,
    validate,
)
from gaugehouse.plans.summary import publish_summary, read_summary
from gaugehouse.schemas import CSV_LINES, RAW, SUMMARY
from gaugehouse.sources.csv_files import pack_deliveries, read_lines, restore_deliveries
from gaugehouse.sources.run_log import RunLog
from tests.small_star import SUMMARY_ROWS, make_staged_report
from tests.support import assert_same_rows, inject_task_failure, to_sorted_tuples, table

# Synthetic CSV delivery with intentional data quality issues.
DELIVERY_CSV = f"""{STANDARD_HEADER.line}
2024-01-01,Alder,10.5,20,80,60,1.5,N,Yes
2024-01-02,Alder,NA,N/A,NaN,,null,NA,NA

2024-02-29,"Birch ""North"", Ridge",-4,3,100,91,0,"",No
{STANDARD_HEADER.line}
2024-02-30,Cedar,cold,25
2024-03-01,Stray " quote,1,2,3,4,5,N,No
"""


def write_delivery(folder: Path, text: str, file_name: str = "delivery.csv") -> str:
    (folder / file_name).write_bytes(text.encode())
    return str(folder / file_name)


@pytest.mark.parametrize("header", [None, STANDARD_HEADER], ids=["own", "declared"])
def test_extract_stages_text_and_quarantines_malformed_lines(
    warehouse, tmp_path, header
):
    assert (
        extract(
            warehouse, write_delivery(tmp_path, DELIVERY_CSV, "día 1+2.csv"), header
        )
        == 4
    )
    assert to_sorted_tuples(warehouse.staging.read(RAW)) == [
        ("2024-01-01", "Alder", "10.5", "20", "80", "60", "1.5", "N", "Yes"),
        ("2024-01-02", "Alder", *[None] * 7),
        ("2024-02-29", 'Birch "North", Ridge', "-4", "3", "100", "91", "0", None, "No"),
        ("2024-02-30", "Cedar", "cold", "25", *[None] * 5),
    ]
    assert to_sorted_tuples(warehouse.staging.read(QUARANTINED_LINES)) == [
        ("día 1+2.csv", "bad_quotes", None, DELIVERY_CSV.splitlines()[-1])
    ]


def test_nonstandard_columns_load_with_column_map(warehouse, tmp_path):
    text = (
        "\ufeffDate,location,Sunshine,Min.Temp,max_temp,humidity9am,humidity3pm,rainfall,wind_gust_dir,Wet\r\n"
        "2008-12-01,Alder,NA,13,23,71,22,0.6,W,No\r\n"
    )
    column_map = {"Date": "obs_date", "Min.Temp": "min_temp", "Wet": "rain_tomorrow"}
    run_full_refresh(warehouse, write_delivery(tmp_path, text), column_map=column_map)
    assert "Sunshine" in warehouse.staging.read(RAW).columns
    assert_same_rows(
        read_summary(warehouse), [(1, 20081201, 18, 23, 13, 46.5, 0.6, "W", 0)]
    )


def test_failed_publish_preserves_previous_summary(spark, warehouse):
    summary = table(spark, SUMMARY, SUMMARY_ROWS)
    publish_summary(warehouse, summary)
    with pytest.raises(Exception, match="made to fail"):
        publish_summary(
            warehouse, summary.union(inject_task_failure(summary.repartition(2)))
        )
    assert_same_rows(read_summary(warehouse), SUMMARY_ROWS)


def test_unwritable_run_log_does_not_fail_load(spark, warehouse, tmp_path, caplog):
    source = write_delivery(tmp_path, DELIVERY_CSV)
    warehouse.runs = RunLog(spark, f"{source}/a-folder-inside-a-file")
    assert extract(warehouse, source) == 4
    assert "Could not log" in caplog.text


def test_numeric_columns_with_null_tokens_are_inferred_as_numeric(warehouse, tmp_path):
    extract_with_inferred_types(
        warehouse, write_delivery(tmp_path, "whole,gappy,text\n1,N/A,1\n2,3,x\n")
    )
    staged = warehouse.staging.read(RAW)
    assert staged.dtypes == [
        ("whole", "bigint"),
        ("gappy", "double"),
        ("text", "string"),
    ]
    assert to_sorted_tuples(staged) == [(1, None, "1"), (2, 3.0, "x")]


def test_duplicate_empty_and_reserved_column_names_get_position_suffix():
    assert Header.parse('a,A,,file_name,"b,c"').columns == (
        "a",
        "A_2",
        "_3",
        "file_name_4",
        "b,c",
    )


def test_header_detection_ignores_headerless_archived_files(spark, tmp_path):
    def detect_header(lines):
        restore_deliveries(
            table(spark, CSV_LINES, lines), folder := str(tmp_path / str(len(lines)))
        )
        return find_most_common_header(read_lines(spark, folder))

    lines = [
        (1, "a.csv", "1,2"),
        (2, "b.csv", "1,2"),
        (5, "c.csv", "z,z"),
        (4, "c.csv", "x,y"),
    ]
    assert detect_header(lines).line == "x,y"
    assert detect_header(lines[:2]) is None


@pytest.mark.parametrize("write", [pack_deliveries, restore_deliveries])
def test_archived_line_preserves_byte_order_mark(spark, warehouse, tmp_path, write):
    write(table(spark, CSV_LINES, [(1, "a.csv", "\ufeffx")]), str(tmp_path / "files"))
    extract(warehouse, str(tmp_path / "files"), STANDARD_HEADER)
    assert to_sorted_tuples(warehouse.staging.read(RAW).select("obs_date")) == [
        ("\ufeffx",)
    ]


def test_validation_splits_valid_and_invalid_rows(spark, warehouse):
    valid_row = make_staged_report(1, "2024-01-01", "Alder")
    invalid_row = make_staged_report(2, "someday", "Alder", high="9")
    warehouse.staging.replace(
        RAW, table(spark, RAW, [valid_row, valid_row, invalid_row])
    )
    assert validate(warehouse).collect() == [
        (*invalid_row, ["bad_date", "min_above_max"])
    ]
    assert warehouse.staging.read(CLEAN_REPORTS).collect() == [valid_row, valid_row]
