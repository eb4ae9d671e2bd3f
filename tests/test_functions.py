"""Tests that column expressions match independent reference implementations and expected values."""

import csv
import io
import json
import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugehouse.functions.csv_fields import get_field_text, reject_reason, split_fields
from gaugehouse.functions.dates import (
    date_key,
    day_of_key,
    seconds_between,
    timestamp_literal,
)
from gaugehouse.functions.display import celsius_label, to_json_record, percent_label
from gaugehouse.functions.measures import rain_probability, rain_score
from gaugehouse.functions.parsing import (
    NULL_TOKENS,
    null_if_token,
    parse_date,
    parse_number,
    parse_whole_number,
)
from gaugehouse.functions.ranks import nearest_rank
from gaugehouse.session import create_small_dataframe

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
INTEGER_PATTERN = re.compile(r" *[+-]?[0-9]+ *")
# All strings of up to five of these characters, plus edge cases that Spark's casts are known to accept.
NUMBER_TEXTS = [
    "".join(chars) for length in range(6) for chars in product("9.e+- ", repeat=length)
]
NUMBER_TEXTS += [
    "7F",
    "7d",
    "0x1p3",
    "inf",
    "Infinity",
    "NaN",
    "7\n",
    "\t7",
    "７",
    str(2**63 - 1),
    str(2**63),
]


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates a column expression for each input value."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_parse_number_matches_reference_grammar(evaluate):
    expected = [
        (
            float(text)
            if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in NUMBER_TEXTS
    ]
    assert evaluate(parse_number, NUMBER_TEXTS) == expected


def test_parse_whole_number_accepts_only_64_bit_integers(evaluate):
    expected = [
        int(text) if INTEGER_PATTERN.fullmatch(text) and int(text) < 2**63 else None
        for text in NUMBER_TEXTS
    ]
    assert evaluate(parse_whole_number, NUMBER_TEXTS) == expected


def test_parse_date_accepts_only_valid_full_iso_dates(evaluate):
    valid = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024-02",
        "2024-02-09T00:00",
        "2024-02-09\n",
        "",
        None,
    ]
    assert evaluate(parse_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_null_tokens_match_exactly(evaluate):
    near_misses = ["na", " NA", "none", "NA,NULL", ",", " "]
    assert (
        evaluate(null_if_token, [*NULL_TOKENS, None, *near_misses])
        == [None] * 20 + near_misses
    )


def test_date_keys_round_trip(evaluate):
    dates = [date.min, date(2024, 2, 29), date.max]
    assert evaluate(date_key, dates, "date") == [10101, 20240229, 99991231]
    keys = [10101, 20240229, 99991231, 0, -20240101, 20230229, 20241301, 2**62, None]
    assert evaluate(day_of_key, keys, "bigint") == dates + [None] * 6


def test_durations_ignore_daylight_saving(evaluate):
    start = timestamp_literal(datetime(2024, 3, 10, 1))
    end_times = [datetime(2024, 3, 10, 4, 0, 0, 500), datetime(2024, 3, 10)]
    assert evaluate(
        lambda end: seconds_between(start, end), end_times, "timestamp_ntz"
    ) == [10800.0005, -3600]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text('a,"\\ é')] * 3), min_size=30))
def test_split_fields_parses_csv_writer_output(evaluate, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    def parse_fields(line):
        return F.array(
            *(get_field_text(split_fields(line), index) for index in range(4))
        )

    assert evaluate(parse_fields, buffer.getvalue().splitlines()) == [
        [*row, None] for row in rows
    ]


def test_malformed_lines_have_reject_reason(evaluate):
    reasons = {'a,"b,c"': None, "a": None, "a,b,": "too_many_fields"}
    reasons |= dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a",b,c"'], "bad_quotes")
    assert evaluate(lambda line: reject_reason(split_fields(line), 2), reasons) == list(
        reasons.values()
    )


def test_label_rounding_matches_python(evaluate):
    temperatures = [hundredths / 100 for hundredths in range(-2000, 4000, 5)] + [
        -0.04,
        -0.0,
        1234567.25,
    ]
    assert evaluate(celsius_label, [*temperatures, None], "double") == [
        *(f"{value:.1f} °C" for value in temperatures),
        None,
    ]
    probabilities = [thousandths / 1000 for thousandths in range(1001)]
    assert evaluate(percent_label, probabilities, "double") == [
        f"{probability * 100:.0f} %" for probability in probabilities
    ]


def test_json_records_are_valid_and_include_all_fields(spark):
    df = create_small_dataframe(
        spark,
        [(2**62, math.nan, None, "")],
        "key bigint, `a.b` double, missing string, empty string",
    )
    record = df.select(to_json_record(df.schema)).first()[0]
    assert json.loads(record) == {
        "key": 2**62,
        "a.b": None,
        "missing": None,
        "empty": "",
    }


def test_rain_score_ignores_only_ascii_case(evaluate):
    labels = ["Yes", "yES", "NO", " Yes", "Yeſ", "Unknown", None]
    assert evaluate(rain_score, labels) == [1, 1, 0, 0.5, 0.5, 0.5, 0.5]


def test_rain_probability_rounds_half_up(evaluate):
    score_totals = [halves / 2 for halves in range(641)]
    expected = [
        float((Decimal(total) / 320).quantize(Decimal("0.00001"), ROUND_HALF_UP))
        for total in score_totals
    ]
    assert (
        evaluate(
            lambda total: rain_probability(total, F.lit(320)), score_totals, "double"
        )
        == expected
    )


def test_nearest_rank_avoids_floating_point_error(evaluate):
    assert evaluate(
        lambda count: nearest_rank(count, 7), [1, 100, 101, 10**15], "bigint"
    ) == [1, 7, 8, 7 * 10**13]
