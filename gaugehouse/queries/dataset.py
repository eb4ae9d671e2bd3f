"""Access to the source tables and derived inputs used by queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugehouse.operators import star
from gaugehouse.operators.daily import location_days
from gaugehouse.operators.staging import conform_reports
from gaugehouse.operators.summary import build_daily_summary
from gaugehouse.plans.summary import aggregate
from gaugehouse.schemas import (
    CONDITIONS,
    CSV_LINES,
    DATES,
    FACTS,
    RAW,
    RUN_EVENTS,
    SCHEMAS,
    SUMMARY,
)
from gaugehouse.session import scratch_path
from gaugehouse.sources.csv_files import pack_deliveries
from gaugehouse.sources.files import Folder
from gaugehouse.sources.layer import MissingTableError, Release
from gaugehouse.sources.pointer import RELEASES
from gaugehouse.sources.warehouse import LayerNames, Warehouse


class Dataset:
    """Query inputs backed by a warehouse root or by a folder with one `<table>.parquet` per table.

    Tables are opened lazily, so only those that a query reads need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir

    @cached_property
    def _source(self) -> Warehouse | None:
        """The warehouse at `data_dir`, or None if there is none."""
        is_warehouse = Folder(self.spark, self._data_dir).matching(f"*/{RELEASES}")
        return Warehouse(self.spark, self._data_dir) if is_warehouse else None

    @cached_property
    def _releases(self) -> dict[str, Release]:
        """The current release of each warehouse table, pinned when the first table is opened."""
        releases = [layer.current() for layer in self._source.layers.values()]
        return {table: release for release in releases for table in release.tables}

    def _files(self, table: str) -> tuple[list[str], StructType]:
        """Return a table's Parquet paths and read schema."""
        if not self._source:
            return [f"{self._data_dir}/{table}.parquet"], StructType.fromDDL(
                SCHEMAS[table]
            )
        if table not in self._releases:
            raise MissingTableError(f"There is no table {table} in {self._data_dir}.")
        return self._releases[table].folders(table), self._releases[table].schema(table)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self._source and name == RUN_EVENTS:
            return self._source.runs.events()
        paths, schema = self._files(name)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.to(StructType.fromDDL(SCHEMAS[name])) if self._source else df

    def reports(self) -> DataFrame:
        """Return the staged reports with typed columns."""
        return conform_reports(self.table(RAW))

    def scored(self) -> DataFrame:
        """Return the facts joined to the dimensions the summary needs."""
        return star.build_scored_facts(
            self.table(FACTS), self.table(CONDITIONS), self.table(DATES)
        )

    def summary(self) -> DataFrame:
        """Compute the daily summary on the fly."""
        return build_daily_summary(self.scored())

    def observations(self) -> DataFrame:
        """Return the facts that have a location and a known date."""
        return star.observations(self.table(FACTS), self.table(DATES))

    def labelled_observations(self) -> DataFrame:
        """Return the observations with their rain label."""
        return star.with_rain_label(self.observations(), self.table(CONDITIONS))

    def days(self) -> DataFrame:
        """Return the daily series for every location."""
        return location_days(self.observations())

    def csv_folder(self) -> str:
        """Write all archived CSV lines to files in a new scratch folder, and return its path."""
        folder = scratch_path(self.spark, "csv")
        pack_deliveries(self.table(CSV_LINES), folder)
        return folder

    def warehouse(self, *tables: str, names: LayerNames | None = None) -> Warehouse:
        """Create a scratch warehouse with `tables` attached in place. Their source files are never modified."""
        warehouse = Warehouse(self.spark, scratch_path(self.spark, "warehouse"), names)
        for layer in warehouse.layers.values():
            if layer_tables := [
                table for table in tables if warehouse.home_of(table) is layer
            ]:
                with layer.draft() as draft:
                    for table in layer_tables:
                        draft.attach(table, *self._files(table))
        return warehouse

    def summarised_warehouse(
        self, *tables: str, names: LayerNames | None = None
    ) -> Warehouse:
        """Create a warehouse with the star schema, any extra `tables` and a published summary, which may be empty."""
        warehouse = self.warehouse(FACTS, CONDITIONS, DATES, *tables, names=names)
        if not aggregate(warehouse):
            with warehouse.presentation.draft() as draft:
                draft.declare(SUMMARY, StructType.fromDDL(SCHEMAS[SUMMARY]))
        return warehouse
