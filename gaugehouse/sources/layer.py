"""A warehouse layer: a set of Parquet tables that are committed atomically.

    with layer.draft() as draft:
        draft.replace("dim_date", dates)
        draft.append("fact_weather", facts, BY_MONTH)

Both changes become visible when the block exits, or neither does if it raises. Committed files are
never modified or deleted, so a DataFrame that was read earlier stays valid.
"""

import contextlib
import copy
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.sources.files import Folder
from gaugehouse.sources.layouts import PartitionLayout, Slice
from gaugehouse.sources.pointer import ConcurrentPublishError, ReleasePointer

_logger = logging.getLogger(__name__)

_VISIBLE_FILE_GLOB = "[!_.]*"

ProgressCallback = Callable[[str], None]


def log_progress(table: str) -> None:
    """Log that a table is being written."""
    _logger.info("Writing %s", table)


class MissingTableError(LookupError):
    """Raised when a table does not exist in the layer."""


class Layer:
    """A set of tables under one directory, which is created on the first write.

    `before_write` is called with the table name before each write. `file_order` optionally maps table
    names to the columns each file is sorted by, which enables data skipping on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        before_write: ProgressCallback = log_progress,
        file_order: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.before_write = before_write
        self.file_order = file_order or {}
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.pointer = ReleasePointer(spark, self.path)

    def current(self) -> "Release":
        """Return the latest release. Use a single release for consistent reads across tables."""
        return Release(self)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    def draft(self) -> "Draft":
        """Start a transaction, to be used as a context manager."""
        return Draft(self)

    def replace(
        self, table: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> int:
        """Overwrite a table with `df`, commit, and return the number of rows written."""
        with self.draft() as draft:
            return draft.replace(table, df, layout)

    def unused_folders(self) -> list[str]:
        """List paths that no current table references: superseded data, failed writes and in-progress writes."""
        referenced = {
            folder
            for entry in self.current().tables.values()
            for folder in entry["folders"]
        }
        ancestor_dirs = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }
        unreferenced, pending_dirs = [], ["data"]
        while pending_dirs:
            for child in (
                set(self.folder.matching(f"{pending_dirs.pop()}/{_VISIBLE_FILE_GLOB}"))
                - referenced
            ):
                (pending_dirs if child in ancestor_dirs else unreferenced).append(child)
        return [f"{self.path}/{child}" for child in sorted(unreferenced)]


class Release:
    """A point-in-time snapshot of a layer.

    `marks` holds progress markers, such as the last batch applied. They are committed atomically with
    the tables, so progress and data are always consistent.
    """

    def __init__(self, layer: Layer) -> None:
        self.layer = layer
        self.number, manifest = layer.pointer.latest()
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self.tables:
            raise MissingTableError(f"There is no table {table} in {self.layer.path}.")
        return self.tables[table]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(self, table: str, partitions: Slice | None = None) -> list[str]:
        """Return the table's full data paths, optionally pruned to `partitions`. Some may be individual files."""
        selected = [
            folder
            for folder in self._entry(table)["folders"]
            if partitions is None or partitions.covers(folder)
        ]
        return [
            f"{self.layer.path}/{folder}" if folder.startswith("data/") else folder
            for folder in selected
        ]

    def read(self, table: str, partitions: Slice | None = None) -> DataFrame:
        """Read the table, optionally pruned to the paths that `partitions` covers. No row filter is applied."""
        return self.read_folders(table, self.folders(table, partitions))

    def read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        """Read the given `folders` using the table's schema."""
        return self.layer.spark.read.schema(self.schema(table)).parquet(*folders)


class Draft(Release):
    """A transaction that builds the next release. Uncommitted changes are visible only to the draft itself."""

    def __init__(self, layer: Layer) -> None:
        super().__init__(layer)
        self._published = copy.deepcopy((self.tables, self.marks))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None and (self.tables, self.marks) != self._published:
            self._publish()

    def _publish(self) -> None:
        """Commit the draft, preserving concurrent changes to other tables."""
        base_tables, base_marks = self._published
        while True:
            latest = self.layer.current()
            tables = _merge_changes(latest.tables, base_tables, self.tables)
            marks = _merge_changes(latest.marks, base_marks, self.marks)
            with contextlib.suppress(ConcurrentPublishError):
                return self.layer.pointer.switch(
                    latest.number, {"tables": tables, "marks": marks}
                )

    def discard(self) -> None:
        """Roll back all uncommitted changes."""
        self.tables, self.marks = copy.deepcopy(self._published)

    def drop(self, *tables: str) -> None:
        """Remove tables from the release without deleting their files."""
        for table in tables:
            self.tables.pop(table, None)

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table or, if it exists, add and drop columns without rewriting its files."""
        self.tables.setdefault(table, {"folders": []})[
            "schema"
        ] = schema.toNullable().jsonValue()

    def attach(self, table: str, paths: Sequence[str], schema: StructType) -> None:
        """Register external Parquet data as a table in this layer without copying it."""
        self.drop(table)
        self._add(
            table, schema, [Folder(self.layer.spark, path).path for path in paths]
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        gathered: bool = False,
    ) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        self.drop(table)
        return self.append(table, df, layout, gathered)

    def rewrite(
        self, table: str, partitions: Slice, df: DataFrame, gathered: bool = False
    ) -> int:
        """Overwrite the rows of `read(table, partitions)` with `df` and return the number of rows written."""
        self.drop_part(table, partitions)
        return self.append(table, df, partitions.layout, gathered)

    def drop_part(self, table: str, partitions: Slice) -> None:
        """Remove the rows of `read(table, partitions)` from the table."""
        entry = self._entry(table)
        entry["folders"] = [
            folder for folder in entry["folders"] if not partitions.covers(folder)
        ]

    def drop_files(self, table: str, files: set[str]) -> None:
        """Remove individual files from the table. Paths are relative to the layer root."""
        parent_dirs = {file.rpartition("/")[0] for file in files}
        entry, expanded_paths = self._entry(table), []
        for folder in entry["folders"]:
            expanded_paths += (
                self.layer.folder.matching(f"{folder}/{_VISIBLE_FILE_GLOB}")
                if folder in parent_dirs
                else [folder]
            )
        entry["folders"] = [path for path in expanded_paths if path not in files]

    def append(
        self,
        table: str,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        gathered: bool = False,
    ) -> int:
        """Append `df` to the table, creating it if needed, and return the number of rows written.

        Set `gathered` to skip the shuffle when each task already holds rows for only a few table partitions.
        """
        output_df, partition_cols = _partition_for_write(df, layout, gathered)
        if sort_cols := self.layer.file_order.get(table):
            output_df = output_df.sortWithinPartitions(*partition_cols, *sort_cols)
        observation = Observation()
        folder = self._write(
            table,
            output_df.observe(observation, F.count("*").alias("rows")),
            partition_cols,
        )
        row_count = observation.get["rows"]
        self._add(table, df.schema, self._written(folder, layout) if row_count else [])
        return row_count

    def append_routed(
        self,
        df: DataFrame,
        route_col: str,
        columns_by_table: Mapping[str, Sequence[str]],
        layout: PartitionLayout | None = None,
        gathered: bool = False,
    ) -> dict[str, int]:
        """Append each row to the table named in its `route_col` column, in a single pass over `df`.

        `columns_by_table` lists the columns of each target table. Returns the number of rows written per table.
        """
        output_df, partition_cols = _partition_for_write(df, layout, gathered)
        observation = Observation()
        count_exprs = [
            F.count_if(F.col(route_col) == table).alias(table)
            for table in columns_by_table
        ]
        folder = self._write(
            "-".join(columns_by_table),
            output_df.observe(observation, *count_exprs),
            [route_col, *partition_cols],
        )
        row_counts = observation.get
        for table, columns in columns_by_table.items():
            schema = StructType([df.schema[name] for name in columns])
            self._add(
                table,
                schema,
                (
                    self._written(f"{folder}/{route_col}={table}", layout)
                    if row_counts[table]
                    else []
                ),
            )
        return row_counts

    def _write(self, label: str, df: DataFrame, partition_cols: list[str]) -> str:
        self.layer.before_write(label)
        folder = f"data/{label}-{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.layer.path}/{folder}", partitionBy=partition_cols or None
        )
        return folder

    def _written(self, folder: str, layout: PartitionLayout | None) -> list[str]:
        return self.layer.folder.matching(f"{folder}/*=*") if layout else [folder]

    def _add(self, table: str, schema: StructType, folders: list[str]) -> None:
        if table not in self:
            self.declare(table, schema)
        elif _get_column_signatures(schema) != _get_column_signatures(
            self.schema(table)
        ):
            raise ValueError(
                f"Rows of {schema.simpleString()} do not fit {self.schema(table).simpleString()}."
            )
        self.tables[table]["folders"] += folders


def _partition_for_write(
    df: DataFrame, layout: PartitionLayout | None, gathered: bool
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame to write and its partition column names."""
    if not layout:
        return df, []
    return (df if gathered else layout.gather(df)).withColumn(
        layout.name, layout.column
    ), [layout.name]


def _merge_changes(
    latest: dict[str, Any], base: dict[str, Any], updated: dict[str, Any]
) -> dict[str, Any]:
    changed = {name for name in base | updated if base.get(name) != updated.get(name)}
    if conflicts := sorted(
        name for name in changed if latest.get(name) != base.get(name)
    ):
        raise ConcurrentPublishError(
            f"Another job has meanwhile changed {', '.join(conflicts)}."
        )
    unchanged = {name: value for name, value in latest.items() if name not in changed}
    return unchanged | {
        name: value for name, value in updated.items() if name in changed
    }


def _get_column_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
