"""Tests that each CSV file is parsed using its own header, regardless of column order or Spark input splits.

All input files are synthetic, and their defects are intentional.
"""

import csv
import io
import random

import pytest

from gaugehouse.operators import csv_deliveries
from gaugehouse.operators.csv_lines import STANDARD_HEADER
from gaugehouse.plans.refresh import run_full_refresh
from gaugehouse.plans.staging import QUARANTINED_LINES, extract
from gaugehouse.plans.summary import read_summary
from gaugehouse.schemas import RAW, REPORT_FIELDS
from gaugehouse.session import overridden
from gaugehouse.sources.csv_files import read_lines
from gaugehouse.streaming.catalog import LOADS
from tests.support import to_sorted_tuples

STANDARD_CSV = f"{STANDARD_HEADER.line}\n2024-01-01,Alder,1,9,80,60,0,N,No\n"
SWAPPED_COLUMNS_CSV = STANDARD_CSV.replace(
    "min_temp,max_temp", "max_temp,min_temp"
).replace("Alder,1,9", "Birch,9,1")
EXTRA_COLUMN_CSV = f"sunshine,{STANDARD_HEADER.line.upper()}\r\n7.5,2024-01-01,Cedar,1,9,80,60,0,N,No\r\n"


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes CSV files to a shared source directory and returns its path."""
    (source_dir := tmp_path / "deliveries").mkdir()

    def write_csv_files(**files):
        for name, text in files.items():
            (source_dir / f"{name}.csv").write_bytes(text.encode())
        return str(source_dir)

    return write_csv_files


def test_swapped_missing_and_extra_columns_load_by_name(warehouse, deliver):
    missing_columns_csv = (
        "\nlocation,max_temp,obs_date\nDate,9,2024-01-01\nToo,many,fields,here\n"
    )
    run_full_refresh(
        warehouse,
        deliver(
            usual=STANDARD_CSV,
            swapped=SWAPPED_COLUMNS_CSV,
            wider=EXTRA_COLUMN_CSV,
            narrow=missing_columns_csv,
            empty="",
        ),
    )
    assert warehouse.staging.read(RAW).columns == [*REPORT_FIELDS, "sunshine"]
    assert to_sorted_tuples(
        warehouse.staging.read(RAW).select("location", "rain_tomorrow", "sunshine")
    ) == [
        ("Alder", "No", None),
        ("Birch", "No", None),
        ("Cedar", "No", "7.5"),
        ("Date", None, None),
    ]
    assert to_sorted_tuples(read_summary(warehouse).select("min_temp", "max_temp")) == [
        (None, 9),
        (1, 9),
        (1, 9),
        (1, 9),
    ]
    assert to_sorted_tuples(
        warehouse.staging.read(QUARANTINED_LINES).select("reject_reason")
    ) == [("too_many_fields",)]


@pytest.mark.usefixtures("as_if_large")
def test_quoted_fields_span_lines_and_splits(spark, warehouse, deliver):
    rng, buffer = random.Random(0), io.StringIO()
    fragments = ["a", "é", ",", '"', "\n", "\n", "\r\n", " ", "location,remark"]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(2))
        for _ in range(300)
    ]
    csv.writer(buffer).writerows([("location", "remark"), *rows])
    source_dir = deliver(spanning=buffer.getvalue())
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert read_lines(spark, source_dir).select("piece").distinct().count() > 10
        assert extract(warehouse, source_dir) == len(rows)
    assert to_sorted_tuples(warehouse.staging.read(RAW)) == to_sorted_tuples(rows)


def test_unmatched_quote_quarantines_only_its_own_line(warehouse, deliver, monkeypatch):
    monkeypatch.setattr(csv_deliveries, "MAX_RECORD_LINES", 3)
    unclosed_quote_lines = ['a,"never closed', "b,plain", 'c,"two', 'lines"']
    over_limit_lines = ['d,"open', "e,", "f,", 'too late"']
    ambiguous_quote_lines = ['g,"open', "h,", "i,", "j,", '",k']
    lines = [
        "location,remark",
        *unclosed_quote_lines,
        *over_limit_lines,
        *ambiguous_quote_lines,
    ]
    extract(warehouse, deliver(strays="\n".join(lines)))
    expected_staged = [
        ("b", "plain"),
        ("c", "two\nlines"),
        *((location, None) for location in "efhij"),
    ]
    assert to_sorted_tuples(warehouse.staging.read(RAW)) == expected_staged
    expected_quarantined = [
        unclosed_quote_lines[0],
        *over_limit_lines[::3],
        *ambiguous_quote_lines[::4],
    ]
    assert to_sorted_tuples(
        warehouse.staging.read(QUARANTINED_LINES).select("rejected_line")
    ) == to_sorted_tuples(zip(expected_quarantined))


def test_streaming_load_maps_columns_by_name(warehouse, deliver):
    for files in ({"wider": EXTRA_COLUMN_CSV}, {"swapped": SWAPPED_COLUMNS_CSV}):
        LOADS["staging"](warehouse, deliver(**files)).catch_up()
    staged_df = warehouse.staging.read(RAW).select("file_name", "min_temp", "sunshine")
    assert to_sorted_tuples(staged_df) == [
        ("swapped.csv", "1", None),
        ("wider.csv", "1", "7.5"),
    ]
