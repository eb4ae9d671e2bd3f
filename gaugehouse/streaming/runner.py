"""Stream files from a directory and apply each micro-batch to a layer exactly once.

Reports may arrive years late and none may be dropped, so a watermark could never evict state.
The streaming queries are therefore stateless, and all state is kept in the warehouse tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from gaugehouse.operators.sizing import (
    bounded_tasks,
    spread_in_order,
    estimate_tasks_from_row_count,
)
from gaugehouse.session import create_small_dataframe
from gaugehouse.sources.csv_files import (
    LINE_SCHEMA,
    get_line_reader_options,
    with_file_metadata,
)
from gaugehouse.sources.layer import Draft, Layer
from gaugehouse.sources.run_log import Run, RunLog


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, max_batch_bytes: int | None
) -> DataStreamReader:
    # The default maxFileAge would skip files modified more than a week before the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def read_lines_stream(
    spark: SparkSession,
    source_dir: str,
    max_batch_bytes: int | None = None,
    keep_returns: bool = False,
) -> DataFrame:
    """Stream lines from `source_dir` in the format of `csv_files.read_lines`. Files must appear atomically."""
    reader = _create_stream_reader(spark, LINE_SCHEMA, max_batch_bytes).options(
        **get_line_reader_options(keep_returns)
    )
    return with_file_metadata(reader.text(str(source_dir)))


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive under `source_dir`."""
    return _create_stream_reader(spark, schema, max_batch_bytes).parquet(
        str(source_dir)
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, the draft it writes to, and its run log entry."""

    rows: DataFrame
    draft: Draft
    run: Run

    def spread_in_order(self, df: DataFrame, *keys: str) -> DataFrame:
        """Range-partition a DataFrame derived from this batch by `keys`, sizing the task count by the batch's row count."""
        return spread_in_order(
            df,
            *keys,
            tasks=estimate_tasks_from_row_count(
                self.rows.sparkSession, self.rows.count()
            ),
        )


@dataclass(frozen=True)
class StreamingLoad:
    """A stream that writes each batch to a layer using `apply`, which returns the number of rows written.

    Spark may redeliver a batch after a crash. Each batch ID is committed atomically with the batch's
    changes, so duplicates are detected and skipped. Every batch is logged as a run of `process_name`,
    which also names the stream's checkpoint and progress marker within the layer.
    """

    process_name: str
    source: DataFrame
    layer: Layer
    runs: RunLog
    apply: Callable[[MicroBatch], int]

    @property
    def progress_folder(self) -> str:
        """The checkpoint location, where Spark tracks each batch's files. It is stored with the tables and must be kept."""
        return f"{self.layer.path}/_{self._mark}"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Run a batch every `trigger_interval` or, if unset, process available data and stop."""
        writer = self.source.writeStream.option(
            "checkpointLocation", self.progress_folder
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self.publish_batch).start()

    def catch_up(self) -> None:
        """Process all new data since the last run, then stop. Target tables are created even if there is no data."""
        self.start().awaitTermination()
        if self._mark not in self.layer.current().marks:
            empty_df = create_small_dataframe(
                self.layer.spark, [], self.source.schema.toDDL()
            )
            self._publish(self.layer.draft(), empty_df, {})

    def publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch idempotently, skipping it if it is already committed."""
        # Spark stores the query ID in the checkpoint. A new ID means every file would be reprocessed.
        stream_id = self.layer.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        draft = self.layer.draft()
        last_commit = draft.marks.get(self._mark)
        if last_commit and (
            stream_id != last_commit["stream_id"] or batch_id < last_commit["batch"]
        ):
            raise RuntimeError(
                f"The {self.process_name} stream lost its progress after batch {last_commit['batch']}."
            )
        if not last_commit or batch_id > last_commit["batch"]:
            self._publish(draft, batch_df, {"stream_id": stream_id, "batch": batch_id})

    def _publish(
        self, draft: Draft, batch_df: DataFrame, progress: dict[str, Any]
    ) -> None:
        with self.runs.stage(self.process_name) as run, draft:
            # A streaming query reads its batches in a separate SparkSession, so configure both sessions.
            with bounded_tasks(self.layer.spark), bounded_tasks(batch_df.sparkSession):
                run.records_loaded = self.apply(MicroBatch(batch_df, draft, run))
            run.message = (
                f"Streamed batch {progress['batch']}."
                if progress
                else "Nothing has arrived yet."
            )
            draft.marks[self._mark] = progress

    @property
    def _mark(self) -> str:
        return f"stream_{self.process_name}"
