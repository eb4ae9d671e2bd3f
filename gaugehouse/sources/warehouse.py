"""The warehouse: four layers and a run log under one root, with SQL access across layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.parsing import quoted_name
from gaugehouse.schemas import RAW, RUNS, STAR_TABLES, SUMMARY
from gaugehouse.sources.layer import Layer, ProgressCallback, Release, log_progress
from gaugehouse.sources.run_log import RunLog

# Report queries filter on one location and sort by ascending date.
_PRESENTATION_SORT_ORDER = {SUMMARY: ("location_key", "date_key")}


@dataclass(frozen=True)
class LayerNames:
    """The name of each layer, used for both its directory and its database in the Spark catalog."""

    staging: str = "staging_layer"
    star: str = "warehouse_layer"
    presentation: str = "presentation_layer"
    log: str = "log"


class Warehouse:
    """Storage for raw text in `staging`, facts and dimensions in `star`, and results in `presentation`.

    All state is stored in files under `root`. Missing layers are created on first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: LayerNames | None = None,
        before_write: ProgressCallback = log_progress,
    ) -> None:
        self.spark = spark
        self.root = root
        self.names = names or LayerNames()
        self.staging = Layer(spark, f"{root}/{self.names.staging}", before_write)
        self.star = Layer(spark, f"{root}/{self.names.star}", before_write)
        self.presentation = Layer(
            spark,
            f"{root}/{self.names.presentation}",
            before_write,
            _PRESENTATION_SORT_ORDER,
        )
        self.log = Layer(spark, f"{root}/{self.names.log}", before_write)
        self.runs = RunLog(spark, f"{self.log.path}/journal")

    @property
    def layers(self) -> dict[str, Layer]:
        """The four layers, keyed by name."""
        return {
            self.names.staging: self.staging,
            self.names.star: self.star,
            self.names.presentation: self.presentation,
            self.names.log: self.log,
        }

    def home_of(self, table: str) -> Layer:
        """Return the layer that stores the given staging, star schema, summary or run log table."""
        return {
            RAW: self.staging,
            **dict.fromkeys(STAR_TABLES, self.star),
            SUMMARY: self.presentation,
            RUNS: self.log,
        }[table]

    def register(self) -> None:
        """Register every published table as the view `layer.table`. Call again to pick up newer releases."""
        for layer_name, layer in self.layers.items():
            database = quoted_name(layer_name)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
                {"path": layer.path},
            )
            release = layer.current()
            for table in release.tables:
                view = f"{database}.{quoted_name(table)}"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS {_build_select_all_sql(release, table)}"
                )

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT against the `layer.table` views. Other statements are rejected without being executed."""
        self.register()
        # Wrapping in parentheses makes anything but a query fail to parse.
        return self.spark.sql(f"({query.strip().removesuffix(';')}\n)")

    def inventory_statement(self) -> str:
        """Build a query that returns `layer`, `table_name` and `row_count` for every published table."""
        return "\nUNION ALL\n".join(
            f"SELECT {layer_name!r} AS layer, {table!r} AS table_name, count(*) AS row_count "
            f"FROM {quoted_name(layer_name)}.{quoted_name(table)}"
            for layer_name, layer in self.layers.items()
            for table in layer.current().tables
        )


def _build_select_all_sql(release: Release, table: str) -> str:
    schema = release.schema(table)
    folders = release.folders(table)
    if not folders:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) {quoted_name(field.name)}"
            for field in schema
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    root = f"{release.layer.path}/"
    managed_paths = [
        folder.removeprefix(root) for folder in folders if folder.startswith(root)
    ]
    paths = [folder for folder in folders if not folder.startswith(root)]
    if managed_paths:
        paths.append(root + "{" + ",".join(managed_paths) + "}")
    columns = ", ".join(map(quoted_name, schema.names))
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{quoted_name(path)}" for path in paths
    )
