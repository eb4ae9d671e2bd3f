"""Parse CSV files with per-file headers and multiline quoted fields.

All functions take the output of `csv_files.read_lines`. No step needs a whole file in one task.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import csv_fields
from gaugehouse.functions.parsing import null_if_token, quoted_name
from gaugehouse.operators.csv_lines import Header
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.operators.ordered import with_row_number, with_running_aggregates
from gaugehouse.schemas import REPORT_FIELDS
from gaugehouse.session import checkpoint_dataframe, create_small_dataframe

MAX_DISTINCT_HEADERS = 1000
# A quote that is still open after this many lines is treated as unmatched.
MAX_RECORD_LINES = 1000
_NUMERIC_FIELD = r"(\A|,)[0-9.-]+(,|\z)"


class HeaderError(ValueError):
    """Raised when a file does not start with a valid header. Nothing is published."""


def parse_csv_files(
    lines: DataFrame, expected: Collection[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Parse lines like `csv_lines.parse_lines`, but use each file's first line as its header.

    Returns the parsed rows and the merged column names. Columns missing from a file are null, and names
    are matched case-insensitively. Raises `HeaderError` if `expected` is non-empty and a file's header
    contains none of those names.
    """
    file_profiles = checkpoint_dataframe(_profile_files(lines))
    headers = _collect_validated_headers(file_profiles, expected)
    columns = _merge_header_columns(headers)
    layouts = [
        (header.line, len(header.columns), _get_column_positions(header, columns))
        for header in headers
    ]
    layouts = create_small_dataframe(
        lines.sparkSession, layouts, "header string, width int, positions array<int>"
    )
    file_profiles = checkpoint_dataframe(
        lookup_join(file_profiles, layouts, ["header"])
    )

    records = lines.select("delivery", "file_name", "line")
    if not (
        multiline_files := file_profiles.filter("may_span").select(
            "delivery", "may_span"
        )
    ).isEmpty():
        flagged_lines = lookup_join(
            _with_line_position(lines), multiline_files, ["delivery"]
        )
        single_line_records = flagged_lines.filter(F.col("may_span").isNull()).select(
            *records.columns
        )
        records = single_line_records.union(
            _merge_multiline_records(flagged_lines.filter("may_span"))
        )

    line = F.col("line")
    fields = F.col("fields")
    positions = F.col("positions")
    reason = csv_fields.reject_reason(fields, F.col("width"))
    parsed = (
        lookup_join(
            records.withColumn("line", _strip_carriage_return(line)),
            file_profiles,
            ["delivery"],
        )
        .filter((F.trim(line) != "") & (line != F.col("header")))
        .withColumn("fields", csv_fields.split_fields(line))
        .select(
            *(
                csv_fields.get_field_text(fields, positions[index]).alias(name)
                for index, name in enumerate(columns)
            ),
            "file_name",
            reason.alias("reject_reason"),
            F.array_size(fields).alias("field_count"),
            F.when(reason.isNotNull(), line).alias("rejected_line"),
        )
    )
    return (
        parsed.withColumns(
            {name: null_if_token(F.col(quoted_name(name))) for name in columns}
        ),
        columns,
    )


def find_most_common_header(lines: DataFrame) -> Header | None:
    """Return the most common header, if any, for deliveries in which some files have no header."""
    files_with_headers = _profile_files(lines).filter(
        ~F.col("header").rlike(_NUMERIC_FIELD)
    )
    most_common = (
        files_with_headers.groupBy("header")
        .count()
        .orderBy(F.desc("count"), F.desc("header"))
        .first()
    )
    return Header.parse(most_common.header) if most_common else None


def _profile_files(lines: DataFrame) -> DataFrame:
    """Return each non-blank file's first line as `header`, and whether it may have multiline fields as `may_span`."""
    line = F.col("line")
    quote_flags = csv_fields.may_open_field(line).cast(
        "int"
    ) + 2 * csv_fields.may_close_field(line).cast("int")
    combined_flags = F.aggregate(
        F.collect_set(quote_flags), F.lit(0), lambda acc, flags: acc.bitwiseOR(flags)
    )
    return (
        _with_line_position(lines)
        .filter(F.btrim(line, F.lit(" \r")) != "")
        .groupBy("delivery")
        .agg(
            _strip_carriage_return(F.min_by(line, "place")).alias("header"),
            (combined_flags == 3).alias("may_span"),
        )
    )


def _with_line_position(lines: DataFrame) -> DataFrame:
    return lines.withColumn("place", F.struct("piece", F.monotonically_increasing_id()))


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _collect_validated_headers(
    file_profiles: DataFrame, expected: Collection[str]
) -> list[Header]:
    header_rows = (
        file_profiles.groupBy("header")
        .agg(F.min("delivery"))
        .orderBy("header")
        .take(MAX_DISTINCT_HEADERS + 1)
    )
    headers = [Header.parse(line) for line, _ in header_rows]
    expected_names = {name.lower() for name in expected}
    for header, (_, delivery) in zip(headers, header_rows):
        if expected_names and expected_names.isdisjoint(map(str.lower, header.columns)):
            raise HeaderError(
                f"The first line of {delivery} names none of the columns {', '.join(expected)}."
            )
    if len(headers) > MAX_DISTINCT_HEADERS:
        raise HeaderError(
            f"The files start in more than {MAX_DISTINCT_HEADERS} different ways."
        )
    return headers


def _merge_header_columns(headers: Iterable[Header]) -> list[str]:
    """Return the union of the header columns, with report fields first in their canonical order and case."""
    names = {name.lower(): name for header in headers for name in header.columns}
    extra_columns = [
        name for lower_name, name in names.items() if lower_name not in REPORT_FIELDS
    ]
    return [
        field for field in REPORT_FIELDS if field in names or not names
    ] + extra_columns


def _get_column_positions(header: Header, columns: list[str]) -> list[int | None]:
    position_by_name = {
        name.lower(): position for position, name in enumerate(header.columns)
    }
    return [position_by_name.get(name.lower()) for name in columns]


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines that belong to the same CSV record.

    Lines are first collected into small groups, from a line that may open a quoted field to the next line after
    which no field can be open. Each group is then split into records, so an unmatched quote affects only its own line.
    """
    line_number, line = F.col("number"), F.col("line")
    may_open = csv_fields.may_open_field(line)
    may_continue = csv_fields.may_continue_field(line)
    starts_record = ~may_continue & ~csv_fields.may_close_field(line)
    numbered_lines = with_row_number(lines, ["delivery", "place"], "number").select(
        "delivery", "file_name", "line", "number"
    )
    boundaries = {
        "opened": F.when(may_open, line_number),
        "start": F.when(~may_open & ~may_continue, line_number + 1).when(
            starts_record, line_number
        ),
    }
    with_boundaries = with_running_aggregates(
        numbered_lines, ["delivery"], ["number"], maxima=boundaries, inclusive=False
    )

    group_start = F.zeroifnull("start")
    is_open = (F.col("opened") >= group_start) & (
        line_number < F.col("opened") + MAX_RECORD_LINES
    )
    group_id = (
        F.when(starts_record, line_number)
        .when(may_open | is_open, group_start)
        .otherwise(-line_number)
        .alias("run")
    )
    # A group has a gap where a quote stayed open past MAX_RECORD_LINES. Records must not span that gap.
    contiguous_lines = F.filter(
        "lines", lambda entry, index: entry.number - index == F.col("shift")
    )
    return (
        with_boundaries.groupBy("delivery", "file_name", group_id)
        .agg(F.sort_array(F.collect_list(F.struct("number", "line"))).alias("lines"))
        .withColumn(
            "shift",
            F.explode(
                F.array_distinct(
                    F.transform("lines", lambda entry, index: entry.number - index)
                )
            ),
        )
        .select(
            "delivery",
            "file_name",
            F.explode(csv_fields.split_records(contiguous_lines["line"])).alias("line"),
        )
    )
