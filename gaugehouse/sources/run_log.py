"""Audit log that records the start and outcome of load and repair jobs."""

import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.schemas import FAILED, RUN_EVENTS, RUNNING, SCHEMAS, SUCCESS
from gaugehouse.sources.files import Folder

_logger = logging.getLogger(__name__)

_RANDOM_ID_BITS = 20


@dataclass
class Run:
    """One run of a pipeline stage. The stage sets `records_loaded` and `message`, which are logged on success."""

    id: int
    process_name: str
    start_time: datetime
    records_loaded: int = 0
    message: str = ""


class RunLog:
    """An append-only event log with one JSON file per event and UTC timestamps.

    Events are written without a Spark job, so a failure is recorded even when all executors are lost.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @contextmanager
    def stage(self, process_name: str) -> Iterator[Run]:
        """Log the enclosed block as one run. Exceptions are logged with a record count of 0 and re-raised.

        A run that is killed or interrupted logs no outcome and stays `running`.
        """
        start_time = datetime.now(UTC)
        # Epoch milliseconds followed by random bits: IDs sort by time and need no shared counter.
        run_id = int(
            start_time.timestamp() * 1000
        ) << _RANDOM_ID_BITS | secrets.randbits(_RANDOM_ID_BITS)
        run = Run(run_id, process_name, start_time.replace(tzinfo=None))
        self._record(run, RUNNING, None, None)
        try:
            yield run
        except Exception as error:
            self._record(run, FAILED, 0, f"{type(error).__name__}: {error}")
            raise
        self._record(run, SUCCESS, run.records_loaded, run.message)

    def events(self) -> DataFrame:
        """Read all start and outcome events logged so far."""
        self._folder.make()
        return self._spark.read.schema(SCHEMAS[RUN_EVENTS]).json(self.path)

    def _record(
        self, run: Run, status: str, records_loaded: int | None, message: str | None
    ) -> None:
        event = {
            "id": run.id,
            "process_name": run.process_name,
            "status": status,
            "event_time": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            "records_loaded": records_loaded,
            "message": message,
        }
        try:
            self._folder.create_json(f"{run.id}-{status}.json", event)
        except Exception:
            # Logging is best-effort and must not fail the load.
            _logger.warning("Could not log %s", event, exc_info=True)
