"""Jobs that load and validate the staging layer."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.operators.csv_deliveries import parse_csv_files
from gaugehouse.operators.csv_lines import (
    REJECTION_COLUMNS,
    Header,
    parse_lines,
    find_rejected_lines,
)
from gaugehouse.operators.staging import with_failed_rules
from gaugehouse.operators.type_inference import apply_types, infer_types
from gaugehouse.schemas import EXTRACT, RAW, REPORT_FIELDS
from gaugehouse.sources.csv_files import read_lines
from gaugehouse.sources.layer import Draft
from gaugehouse.sources.warehouse import Warehouse

QUARANTINED_LINES = "quarantined_lines"
REJECTION_REPORT = "rejection_report"
COLUMN_TYPES = "column_types"
CLEAN_REPORTS = "clean_reports"
QUARANTINED_REPORTS = "quarantined_reports"

_TARGET_TABLE_COLUMN = "goes_to"


class RowCountMismatchError(RuntimeError):
    """Raised when a job's output row counts do not add up to its input row count. Nothing is published."""


def extract(
    warehouse: Warehouse,
    source_path: str,
    header: Header | None = None,
    expected: Collection[str] = REPORT_FIELDS,
) -> int:
    """Overwrite the staging table with the CSV file or folder at `source_path`, and return the row count.

    By default, each file starts with a header row and quoted fields may span lines. A file with none of the
    `expected` columns fails the load. If `header` is given, every line is parsed as one record in that layout.

    All columns are staged as strings, with null tokens converted to nulls. Malformed lines go to
    `quarantined_lines`. Input with no rows empties the table; unreadable input leaves it unchanged.
    """
    with warehouse.runs.stage(EXTRACT) as run, warehouse.staging.draft() as draft:
        lines_df = read_lines(warehouse.spark, source_path, keep_returns=not header)
        draft.drop(RAW, QUARANTINED_LINES, COLUMN_TYPES)
        run.records_loaded, rejected_count = stage_lines(
            draft, lines_df, header, expected
        )
        run.message = f"Staged {source_path}; {rejected_count} lines are in quarantine."
    return run.records_loaded


def extract_with_inferred_types(
    warehouse: Warehouse, source_path: str, header: Header | None = None
) -> DataFrame:
    """Stage CSV data like `extract`, but accept any columns and infer their types. Return the `column_types` table.

    The CSV text is parsed once; inference and conversion then read the staged columnar copy.
    """
    with warehouse.runs.stage(EXTRACT) as run, warehouse.staging.draft() as draft:
        lines_df = read_lines(warehouse.spark, source_path, keep_returns=not header)
        draft.drop(RAW, QUARANTINED_LINES)
        _, rejected_count = stage_lines(draft, lines_df, header)
        staged_df = draft.read(RAW)
        draft.replace(COLUMN_TYPES, infer_types(staged_df))
        column_types = dict(
            draft.read(COLUMN_TYPES).select("column_name", "inferred_type").collect()
        )
        run.records_loaded = draft.replace(RAW, apply_types(staged_df, column_types))
        run.message = f"Staged {source_path} with inferred types; {rejected_count} lines are in quarantine."
    return draft.read(COLUMN_TYPES)


def stage_lines(
    draft: Draft,
    lines_df: DataFrame,
    header: Header | None,
    expected: Collection[str] = (),
    keep: Sequence[str] = (),
) -> tuple[int, int]:
    """Append accepted records to the staging table and rejected lines to quarantine, and return both counts.

    See `extract` for `header` and `expected`. Include `file_name` in `keep` to stage it with the parsed fields.
    The existing and incoming schemas are merged, and columns missing from either side are filled with nulls.
    """
    parsed_df, columns = (
        (parse_lines(lines_df, header), header.columns)
        if header
        else parse_csv_files(lines_df, expected)
    )
    schema = draft.schema(RAW) if RAW in draft else StructType()
    for name in (*columns, *keep):
        if name not in schema.names:
            schema.add(name, "string")
    draft.declare(RAW, schema)

    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in parsed_df.columns
    }
    target_table = F.when(F.col("reject_reason").isNull(), RAW).otherwise(
        QUARANTINED_LINES
    )
    routed_df = parsed_df.withColumns(
        {**missing_columns, _TARGET_TABLE_COLUMN: target_table}
    )
    counts = draft.append_routed(
        routed_df,
        _TARGET_TABLE_COLUMN,
        {RAW: schema.names, QUARANTINED_LINES: REJECTION_COLUMNS},
    )
    return counts[RAW], counts[QUARANTINED_LINES]


def report_rejected_lines(warehouse: Warehouse, archive_df: DataFrame) -> DataFrame:
    """Publish `rejection_report`, which lists each malformed archived line with its file, line number and reason."""
    warehouse.staging.replace(REJECTION_REPORT, find_rejected_lines(archive_df))
    return warehouse.staging.read(REJECTION_REPORT)


def validate(warehouse: Warehouse) -> DataFrame:
    """Split the staging table into `clean_reports` and `quarantined_reports`, and return the latter."""
    with warehouse.staging.draft() as draft:
        staged_df = draft.read(RAW)
        target_table = F.when(F.array_size("rules") == 0, CLEAN_REPORTS).otherwise(
            QUARANTINED_REPORTS
        )
        draft.drop(CLEAN_REPORTS, QUARANTINED_REPORTS)
        counts = draft.append_routed(
            with_failed_rules(staged_df).withColumn(_TARGET_TABLE_COLUMN, target_table),
            _TARGET_TABLE_COLUMN,
            {
                CLEAN_REPORTS: staged_df.columns,
                QUARANTINED_REPORTS: [*staged_df.columns, "rules"],
            },
        )
        if sum(counts.values()) != (expected_count := staged_df.count()):
            raise RowCountMismatchError(
                f"Validation read {expected_count} rows but wrote {counts}."
            )
    return draft.read(QUARANTINED_REPORTS)
