"""Line-based readers and writers for CSV deliveries.

A delivery is either a single file or, when it is too large for one writer, a directory of part files named
`parts_of=0x<name in hex>`. Files are read as text lines, so they are splittable at any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line string"
_PARTS_OF = "parts_of"
_HEX_PREFIX = "0x"


def read_lines(spark: SparkSession, path: str, keep_returns: bool = False) -> DataFrame:
    """Read lines from a file, or recursively from a directory, and add the `with_file_metadata` columns.

    With `keep_returns`, lines are split on line feeds only and carriage returns are preserved.
    """
    reader = spark.read.schema(LINE_SCHEMA).options(
        **get_line_reader_options(keep_returns)
    )
    return with_file_metadata(reader.text(str(path), recursiveFileLookup=True))


def get_line_reader_options(keep_returns: bool) -> dict[str, str]:
    """Return the line separator options for the text reader."""
    return {"lineSep": "\n"} if keep_returns else {}


def with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Add source file metadata to each `line` of a batch or streaming text scan.

    `file_name` is the delivery's name and `delivery` is its path. `piece` identifies the input split read by one
    task, and sorting by it puts the splits in file order.
    """
    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    basename = F.substring_index(path, "/", -1)
    is_multipart = parent_dir.startswith(f"{_PARTS_OF}={_HEX_PREFIX}")
    multipart_name = F.unhex(F.substring_index(parent_dir, _HEX_PREFIX, -1)).cast(
        "string"
    )
    # The path is a URI, so escape plus signs to keep them from being decoded as spaces.
    single_file_name = F.try_url_decode(F.replace(basename, F.lit("+"), F.lit("%2B")))
    return lines_df.select(
        F.when(is_multipart, multipart_name)
        .otherwise(single_file_name)
        .alias("file_name"),
        F.when(is_multipart, F.left(path, F.length(path) - F.length(basename)))
        .otherwise(path)
        .alias("delivery"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("piece"),
        "line",
    )


def restore_deliveries(
    archive: DataFrame, path: str, under: Sequence[str] = ()
) -> None:
    """Write archived lines (`line_id`, `file_name`, `line`) as one directory of part files per source file.

    `under` lists additional partition columns, which become parent directories.
    """
    num_partitions = archive.sparkSession.sparkContext.defaultParallelism
    (
        archive.repartitionByRange(num_partitions, "file_name", "line_id")
        .withColumn(_PARTS_OF, F.concat(F.lit(_HEX_PREFIX), F.hex("file_name")))
        .sortWithinPartitions(*under, _PARTS_OF, "line_id")
        .select(*under, _PARTS_OF, _line_with_preserved_bom())
        .write.partitionBy(*under, _PARTS_OF)
        .text(path)
    )


def pack_deliveries(archive: DataFrame, path: str) -> None:
    """Compact archived lines into a few large files, in no particular order.

    Source file names are lost, but this avoids a shuffle and the overhead of opening small files on reload.
    """
    archive.select(_line_with_preserved_bom()).write.text(path)


def _line_with_preserved_bom() -> Column:
    # Readers strip a BOM at the start of a file. Any line may start a part file, so prepend a newline to keep its BOM.
    line = F.col("line")
    return (
        F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line))
        .otherwise(line)
        .alias("line")
    )
