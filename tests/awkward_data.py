"""A small dataset that is far dirtier than any real one. All of it is made up for the tests.

Values are drawn from short lists, so ties, repeats and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta

from gaugehouse.functions.parsing import NULL_TOKENS
from gaugehouse.operators.csv_lines import STANDARD_HEADER
from gaugehouse.schemas import (
    CONDITIONS,
    CSV_LINES,
    DATES,
    FACTS,
    LOCATIONS,
    RAW,
    RUN_EVENTS,
    RUNS,
    SITES,
)

_NAMES = ["Alder", "ALDER", " Alder", "Al  der", "Al der", 'Birch "N", Ridge', " "]
_NAMES += ["Straße", "Strasse", "風見", "\U0001f327", "Ｚ"]
_DIRECTIONS = ["N", "N ", "n", "W", "", None, "ＮＷ", "\U0001f32c"]
_LABELS = ["Yes", "No", "YES", "no", " No", "Unknown", "UNKNOWN", "maybe", None]
_NUMBERS = ["7", " 7", "+7.5 ", "7e0", ".5", "5.", "-0", "61", "-91", "101", "-1"]
_NUMBERS += ["7,5", "7F", "inf", "1e999", "\t7", "１２", "."]
_DAYS = [
    "2024-06-30",
    " 2024-07-01 ",
    "2024-02-29",
    "2023-02-29",
    "2024-7-1",
    "0000-01-01",
    "2024-06",
    "2025-03-01",
]
_FIRST_DAY = date(2023, 5, 20)
_DAY_COUNT = 520
# Sites on and near the antimeridian, near a pole, with swapped coordinates and with a missing coordinate.
_SITES = [
    (-5, "East", -20.0, 180.0),
    (1, "East", -20.0, 180.0),
    (3, None, -20.3, -179.6),
    (2**40, "Pole", 89.4, 10.0),
]
_SITES += [
    (2, "Swapped", 170.0, -20.0),
    (2**40 + 1, "East", None, 179.0),
    (4, "North", 80.0, 0.0),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    days = [_FIRST_DAY + timedelta(offset) for offset in range(_DAY_COUNT)]
    condition_pairs = [
        (direction, label) for direction in _DIRECTIONS[:6] for label in _LABELS
    ] + [("N", "Yes")]
    return {
        CSV_LINES: _generate_csv_lines(rng),
        RAW: _generate_staged_reports(rng),
        DATES: [
            (_to_date_key(day), day)
            for day in days
            for _ in range(rng.choices([0, 1, 2, 3], [1, 60, 3, 1])[0])
        ],
        LOCATIONS: [
            (-5, "Alder"),
            (1, "Alder"),
            (2, None),
            (3, "Straße"),
            (4, "Unused"),
            (2**40, "風見"),
            (7, None),
        ],
        SITES: _SITES,
        CONDITIONS: [(key, *pair) for key, pair in enumerate(condition_pairs, start=1)],
        FACTS: _generate_facts(rng, days, len(condition_pairs)),
        RUNS: _generate_runs(rng),
        RUN_EVENTS: _generate_run_events(rng),
    }


def _to_date_key(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def _generate_report(rng: random.Random) -> list:
    measures = (
        rng.choices([*_NUMBERS, None], k=5)
        if rng.random() < 0.5
        else ["1", "2.5", "60", "50", "0"]
    )
    date_and_location = [rng.choice([*_DAYS, None]), rng.choice([*_NAMES, None])]
    return [*date_and_location, *measures, rng.choice(_DIRECTIONS), rng.choice(_LABELS)]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def format_field(text: str | None) -> str:
        text = rng.choice(NULL_TOKENS) if text is None else text
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    edge_case_lines = [
        "",
        "   ",
        "\t",
        STANDARD_HEADER.line,
        "," * 8,
        "," * 9,
        "a;b",
        "#x",
    ]
    edge_case_lines += ['"', '""', '""""', 'a"b', '"a"b', ' "a"']
    edge_case_lines += [
        'x,"' + 'long "" note, ' * 3000 + '"',
        'x,"' + "never closed, " * 3000,
        "1,2,3,9223372036854775808",
    ]
    file_names = ["a.csv", "_b c+d%20.csv", "näme/[x]*.csv", "007", ""]
    lines = [(name, STANDARD_HEADER.line) for name in file_names]
    lines += [(rng.choice(file_names), line) for line in edge_case_lines * 2]
    for _ in range(400):
        fields = [*map(format_field, _generate_report(rng)), "extra"][
            : rng.choices([9, 10, 4], [10, 1, 1])[0]
        ]
        lines.append((rng.choices(file_names, [9, 1, 1, 1, 1])[0], ",".join(fields)))
    line_ids = sorted(rng.sample(range(-300, 700), len(lines)))
    numbered_lines = [(line_id, *line) for line_id, line in zip(line_ids, lines)]
    return rng.sample(numbered_lines, len(numbered_lines))


def _generate_staged_reports(rng: random.Random) -> list[tuple]:
    reports = [
        (2**33 + n, *_generate_report(rng), datetime(2025, 1, rng.randint(1, 3)))
        for n in range(300)
    ]
    return reports + rng.choices(reports, k=60) + [reports[0]] * 150


def _generate_facts(
    rng: random.Random, days: list[date], conditions: int
) -> list[tuple]:
    def randomly_nullify(value):
        return None if rng.random() < 0.06 else value

    facts = []
    for location_key, report_probability in {
        -5: 0.5,
        1: 1.0,
        2: 0.15,
        3: 0.97,
        2**40: 0.9,
        2**40 + 1: 0.004,
        None: 0.2,
    }.items():
        max_temp = 20.0
        for index, day in enumerate(days):
            if rng.random() < 0.3:
                max_temp = rng.choices(
                    [round(rng.gauss(18 + index / 100, 3)), 99.9, 0.0], [40, 1, 1]
                )[0]
            for _ in range(
                (rng.random() < report_probability)
                * rng.choice([1, 1, 1, 2, 6 if location_key == 1 else 1])
            ):
                date_key = rng.choices(
                    [_to_date_key(day), None, 0, 20241301, 99991231], [200, 1, 1, 1, 1]
                )[0]
                humidity = 0.1 if location_key == 3 else rng.randint(20, 100)
                rainfall = rng.choices([0, 0.5, 1, -1, 12.5, 25], [30, 5, 2, 1, 2, 2])[
                    0
                ]
                measures = (
                    rng.randint(-8, 30) / 2,
                    max_temp,
                    humidity,
                    rng.randint(10, 100),
                    rainfall,
                )
                delay = timedelta(rng.choice([1, 1, 1, 0, -2, 2.5, 200]))
                arrival_time = datetime.combine(day, datetime.min.time()) + delay
                condition_key = rng.randint(1, conditions + 2)
                report = (
                    location_key,
                    date_key,
                    randomly_nullify(condition_key),
                    *map(randomly_nullify, measures),
                )
                facts.append(
                    (*report, randomly_nullify(rng.randint(1, 330)), arrival_time)
                )
    return facts + rng.choices(facts, k=100) + [facts[700]] * (len(facts) // 2)


def _generate_timestamp(rng: random.Random) -> datetime:
    # Timestamps span the spring-forward DST gap in the session time zone.
    offset = timedelta(
        minutes=10 * rng.randint(0, 40), microseconds=rng.choice([0, 0, 0, 250])
    )
    return datetime(2024, 3, 9, 22) + offset


def _generate_run_outcome(rng: random.Random) -> tuple:
    return rng.choice([None, 0, 8, 9, 2**35]), rng.choice(
        [None, "", "done", "two\nlines", "Ａ", "\U0001f327"]
    )


def _generate_process_name(rng: random.Random) -> str:
    return rng.choices(
        ["extract", "transform", "aggregate_presentation", "Extract"], [5, 5, 5, 1]
    )[0]


def _generate_runs(rng: random.Random) -> list[tuple]:
    runs = []
    for run_id in rng.sample(range(1, 330), 300):
        status, start = rng.choice(
            ["success", "success", "failed", "running", "FAILED"]
        ), _generate_timestamp(rng)
        end = rng.choice(
            [
                None,
                *(
                    start + timedelta(minutes=minutes)
                    for minutes in (-10, 0, 0.01, 10, 20, 90)
                ),
            ]
        )
        runs.append(
            (
                run_id,
                _generate_process_name(rng),
                status,
                start,
                end,
                *_generate_run_outcome(rng),
            )
        )
    for index, row_count in enumerate([*range(995, 1015), 2000, 500, -1, 1100]):
        start = datetime(2023, 1, 1) + timedelta(hours=20 * index)
        runs.append(
            (500 + index, "extract", "success", start, start, row_count, "steady")
        )
    return [
        *runs,
        (
            400,
            "aggregate_presentation",
            "success",
            datetime(2020, 1, 1),
            None,
            1,
            "before any extract",
        ),
    ]


def _generate_run_events(rng: random.Random) -> list[tuple]:
    events = []
    for run_id in range(280, 380):
        timestamps = [_generate_timestamp(rng), _generate_timestamp(rng)]
        for status in rng.choices(
            ["running", "running", "success", "failed", "Running"], k=rng.randint(1, 7)
        ):
            outcome = (
                (None, None) if status == "running" else _generate_run_outcome(rng)
            )
            events.append(
                (
                    run_id,
                    _generate_process_name(rng),
                    status,
                    rng.choice(timestamps),
                    *outcome,
                )
            )
    return events + rng.choices(events, k=40)
