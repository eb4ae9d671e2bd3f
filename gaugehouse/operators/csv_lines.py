"""Parse raw CSV lines into staged rows and rejected lines."""

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.csv_fields import get_field_text, reject_reason, split_fields
from gaugehouse.functions.parsing import null_if_token, quoted_name
from gaugehouse.operators.ordered import with_running_aggregates
from gaugehouse.schemas import REPORT_FIELDS

REJECTION_COLUMNS = ("file_name", "reject_reason", "field_count", "rejected_line")


@dataclass(frozen=True)
class Header:
    """A CSV header line and the names of the corresponding string columns in staging."""

    line: str
    columns: Sequence[str]

    @classmethod
    def parse(cls, line: str) -> Self:
        """Parse a header line, suffixing empty, duplicate or reserved column names with their position."""
        used_names, columns = {"", *REJECTION_COLUMNS}, []
        for position, name in enumerate(
            next(csv.reader([line.replace("\r", " ")])), start=1
        ):
            while name.lower() in used_names:
                name = f"{name}_{position}"
            used_names.add(name.lower())
            columns.append(name)
        return cls(line, tuple(columns))


STANDARD_HEADER = Header(",".join(REPORT_FIELDS), REPORT_FIELDS)


def parse_lines(lines_df: DataFrame, header: Header = STANDARD_HEADER) -> DataFrame:
    """Parse each line into the header's columns plus the rejection columns, skipping blank and header lines.

    Accepted lines have a null `reject_reason`. Null tokens and missing trailing fields become null;
    all other text is unchanged. Rejected lines are preserved in full in `rejected_line`.
    """
    line, fields = F.col("line"), F.col("fields")
    reason = reject_reason(fields, len(header.columns))
    return (
        lines_df.filter((F.trim(line) != "") & (line != header.line))
        .select("file_name", line, split_fields(line).alias("fields"))
        .select(
            *(
                get_field_text(fields, index).alias(name)
                for index, name in enumerate(header.columns)
            ),
            "file_name",
            reason.alias("reject_reason"),
            F.array_size(fields).alias("field_count"),
            F.when(reason.isNotNull(), line).alias("rejected_line"),
        )
        .withColumns(
            {name: null_if_token(F.col(quoted_name(name))) for name in header.columns}
        )
    )


def find_rejected_lines(
    archive_df: DataFrame, header: Header = STANDARD_HEADER
) -> DataFrame:
    """Return the malformed lines of an archive (`line_id`, `file_name`, `line`) with line number and reason.

    Line numbers depend on every line, but only a few lines are rejected. Each file's IDs are therefore packed
    into 64-bit masks before any shuffle, and a line's number is the count of set bits up to and including its own.
    """
    word_index = F.shiftright("line_id", 6).alias("word")
    bit_index = F.pmod("line_id", F.lit(64)).cast("int")
    masks_df = archive_df.groupBy("file_name", word_index).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        ).alias("mask")
    )
    counts_df = with_running_aggregates(
        masks_df,
        ["file_name"],
        ["word"],
        sums={"lines_through_word": F.bit_count("mask")},
    )
    remaining_in_word = F.bit_count(
        F.call_function("shiftrightunsigned", F.col("mask"), bit_index)
    )

    return (
        archive_df.select("*", word_index, split_fields(F.col("line")).alias("fields"))
        .withColumn("reason", reject_reason(F.col("fields"), len(header.columns)))
        .filter(F.col("reason").isNotNull())
        .join(counts_df, ["file_name", "word"])
        .select(
            "line_id",
            "file_name",
            (F.col("lines_through_word") - remaining_in_word + 1).alias("line_no"),
            "reason",
            F.array_size("fields").alias("field_count"),
            "line",
        )
    )
