"""Streaming versions of the extract and transform stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.dates import date_key
from gaugehouse.functions.parsing import quoted_name
from gaugehouse.operators.csv_lines import Header
from gaugehouse.operators.staging import conform_reports
from gaugehouse.plans.facts import keyed_facts
from gaugehouse.plans.staging import QUARANTINED_LINES, stage_lines
from gaugehouse.schemas import EXTRACT, FACTS, RAW, REPORT_FIELDS, TRANSFORM
from gaugehouse.session import checkpoint_dataframe
from gaugehouse.sources.layer import Release
from gaugehouse.sources.layouts import BY_MONTH
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import MicroBatch, StreamingLoad


def staging_load(
    warehouse: Warehouse, lines: DataFrame, header: Header | None = None
) -> StreamingLoad:
    """Append incoming CSV records to the staging table with their `file_name`, and quarantine malformed ones.

    Each file is parsed using its own header unless a shared `header` is provided.
    """

    def process_batch(batch: MicroBatch) -> int:
        staged_count, _ = stage_lines(
            batch.draft, batch.rows, header, REPORT_FIELDS, keep=["file_name"]
        )
        return staged_count

    return StreamingLoad(
        EXTRACT, lines, warehouse.staging, warehouse.runs, process_batch
    )


def compute_delivery_totals(staging_release: Release) -> DataFrame:
    """Count the staged rows, rejected lines and null fields in staged rows for each streamed file."""
    staged_df = staging_release.read(RAW)
    null_count = sum(
        F.col(quoted_name(name)).isNull().cast("int")
        for name in staged_df.columns
        if name != "file_name"
    )
    lines_df = staged_df.select("file_name", null_count.alias("nulls")).unionByName(
        staging_release.read(QUARANTINED_LINES).select("file_name", "reject_reason"),
        allowMissingColumns=True,
    )
    return lines_df.groupBy("file_name").agg(
        F.count("nulls").alias("staged_rows"),
        F.count("reject_reason").alias("rejected_lines"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_fields"),
    )


def star_load(warehouse: Warehouse, staged: DataFrame) -> StreamingLoad:
    """Append one fact per incoming `report_id`, inserting new dimension rows as needed."""

    def process_batch(batch: MicroBatch) -> int:
        reports_df = checkpoint_dataframe(
            conform_reports(_get_new_reports(batch.rows, batch.draft))
        )
        return batch.draft.append(
            FACTS, keyed_facts(batch.draft, reports_df, batch.run), BY_MONTH
        )

    return StreamingLoad(
        TRANSFORM, staged, warehouse.star, warehouse.runs, process_batch
    )


def _get_new_reports(staged: DataFrame, star_release: Release) -> DataFrame:
    """Deduplicate reports and exclude those already loaded. Map-side deduplication runs before the join."""
    if FACTS not in star_release:
        return staged.distinct()
    # A duplicate has the same date as its original, so only the batch's monthly partitions need to be scanned.
    partitions = BY_MONTH.touched_by(
        conform_reports(staged).select(date_key(F.col("obs_date")).alias("date_key"))
    )
    loaded_ids_df = star_release.read(FACTS, partitions).select("report_id")
    # An anti-join cannot broadcast its left side, so first filter the loaded IDs with a semi-join that can broadcast the batch.
    duplicate_ids_df = loaded_ids_df.join(
        staged.select("report_id").distinct(), "report_id", "left_semi"
    )
    return staged.distinct().join(duplicate_ids_df, "report_id", "left_anti")
