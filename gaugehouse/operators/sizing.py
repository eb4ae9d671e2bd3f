"""Partition sizing that scales the task count with the input and keeps per-task memory bounded.

Spark sizes tasks by compressed bytes. A fact row takes about nine bytes on disk, but over a hundred
during a sort or aggregation, so a default-sized task needs gigabytes of memory and spills.
"""

import math
import re
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.session import overridden, get_shuffle_partitions
from gaugehouse.sources.files import get_total_file_bytes

TASK_INPUT_SETTING = "spark.gaugehouse.taskInputBytes"
_DEFAULT_TASK_INPUT = 5 * 1024**2
_STORED_ROW_BYTES = 9

# Multiples of the task input size. Sort-only tasks can handle more input than aggregation tasks.
_SPARK_SIZE_FACTORS = {
    "spark.sql.files.maxPartitionBytes": 6,
    "spark.sql.files.openCostInBytes": 0.2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 3,
}

# Prevents a thread from mistaking another thread's overrides for the session's original settings.
_resize_lock = threading.Lock()

Repartitioner = Callable[..., DataFrame]


def estimate_tasks_from_files(rows: DataFrame) -> int:
    """Estimate the task count for `rows` from its input file sizes, without reading any data."""
    return math.ceil(
        get_total_file_bytes(rows.sparkSession, rows.inputFiles())
        / _get_task_input_bytes(rows.sparkSession)
    )


def estimate_tasks_from_row_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count for data with no input files, such as a checkpoint or a streaming micro-batch."""
    return math.ceil(row_count * _STORED_ROW_BYTES / _get_task_input_bytes(spark))


def spread(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Hash-partition `rows` by `keys` ahead of an aggregation or window, replacing that operation's shuffle.

    Best for keys with few rows each, which do not benefit from map-side partial aggregation.
    Small inputs are returned unchanged.
    """
    num_partitions = _get_target_partitions(rows, tasks)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def spread_in_order(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Range-partition `rows` by `keys`, sized as in `spread`. Sampling the range boundaries costs an extra scan."""
    num_partitions = _get_target_partitions(rows, tasks)
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap scan and shuffle partition sizes within a `with` block. Settings already below the cap are unchanged."""
    size_limits = {
        key: math.ceil(factor * _get_task_input_bytes(spark))
        for key, factor in _SPARK_SIZE_FACTORS.items()
    }
    with ExitStack() as stack:
        with _resize_lock:
            overrides = {
                key: size
                for key, size in size_limits.items()
                if _parse_byte_size(spark.conf.get(key)) > size
            }
            stack.enter_context(overridden(spark, overrides))
        yield


def _get_target_partitions(rows: DataFrame, tasks: int | None) -> int | None:
    """Round the task count up to a multiple of the core count, or return None if Spark's defaults suffice."""
    spark = rows.sparkSession
    tasks = estimate_tasks_from_files(rows) if tasks is None else tasks
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(tasks / cores)
        if tasks > min(cores, get_shuffle_partitions(spark))
        else None
    )


def _get_task_input_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(
        spark.conf.get(TASK_INPUT_SETTING, str(_DEFAULT_TASK_INPUT))
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
