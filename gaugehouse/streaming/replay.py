"""Replay stored rows through a streaming load to rebuild its tables or test it on real data.

All rows are written once, partitioned by a hash bucket column, `wave`. The waves are then moved into the
stream's source directory one at a time. The stream stops after each and resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.sizing import bounded_tasks
from gaugehouse.session import overridden, scratch_path
from gaugehouse.sources.csv_files import restore_deliveries
from gaugehouse.sources.files import Folder
from gaugehouse.streaming.runner import (
    StreamingLoad,
    read_lines_stream,
    read_parquet_stream,
)

WAVES = 3

LoadFactory = Callable[[DataFrame], StreamingLoad]


def replay_rows(
    df: DataFrame, load_factory: LoadFactory, num_waves: int = WAVES
) -> None:
    """Replay `df` through a load as Parquet files, split into waves regardless of event-time order."""
    spark = df.sparkSession
    pending_dir, source_dir = _create_replay_folders(spark)
    with bounded_tasks(spark):
        _assign_waves(df, num_waves, *df.columns).write.parquet(
            pending_dir.path, partitionBy="wave"
        )
    _replay_waves(
        spark,
        pending_dir,
        source_dir,
        load_factory(read_parquet_stream(spark, source_dir.path, df.schema)),
    )


def replay_deliveries(
    archive_df: DataFrame, load_factory: LoadFactory, num_waves: int = WAVES
) -> None:
    """Restore archived CSV lines to their original files and replay them through a load, in waves of whole files."""
    spark = archive_df.sparkSession
    pending_dir, source_dir = _create_replay_folders(spark)
    restore_deliveries(
        _assign_waves(archive_df, num_waves, "file_name"),
        pending_dir.path,
        under=["wave"],
    )
    _replay_waves(
        spark,
        pending_dir,
        source_dir,
        load_factory(read_lines_stream(spark, source_dir.path)),
    )


def _create_replay_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    pending_dir = Folder(spark, scratch_path(spark, "outbox"))
    source_dir = Folder(spark, scratch_path(spark, "inbox"))
    source_dir.make()
    return pending_dir, source_dir


def _assign_waves(df: DataFrame, num_waves: int, *hash_cols: str) -> DataFrame:
    return df.withColumn("wave", F.pmod(F.xxhash64(*hash_cols), F.lit(num_waves)))


def _replay_waves(
    spark: SparkSession, pending_dir: Folder, source_dir: Folder, load: StreamingLoad
) -> None:
    fast_restart_conf = {
        # Without these, each restart recompiles its generated code and each listing launches one task per file.
        "spark.sql.artifact.isolation.enabled": False,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    wave_dirs = pending_dir.matching("wave=*")
    with overridden(spark, fast_restart_conf):
        for wave_dir in wave_dirs:
            pending_dir.move(wave_dir, source_dir)
            load.catch_up()
        if not wave_dirs:
            load.catch_up()
