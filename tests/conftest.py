import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from gaugehouse.queries.dataset import Dataset
from gaugehouse.session import build_local_session, overridden
from gaugehouse.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.small_star import TABLES
from tests.support import LARGE_INPUT_SETTINGS, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_local_session(
        4,
        {
            "spark.driver.memory": "4g",
            # The suite's hundreds of small queries run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def small_star(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("small-star"), TABLES))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Apply `LARGE_INPUT_SETTINGS` for the duration of one test."""
    with overridden(spark, LARGE_INPUT_SETTINGS):
        yield
