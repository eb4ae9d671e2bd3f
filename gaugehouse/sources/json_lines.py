"""Reader and writer for JSON Lines: one object per row, encoded as UTF-8."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.display import to_json_record


def write_json_lines(rows: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write `rows` as JSON Lines to a new directory. Missing values are written as explicit nulls, never omitted.

    Every line repeats all field names, so the files are compressed unless `compression` is `none`.
    """
    writer = rows.select(to_json_record(rows.schema)).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(path, compression=compression)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on any line that does not conform to it.

    `member_count` is the number of keys in each JSON object. It distinguishes an explicit null from an
    omitted field, which the parsed columns cannot.
    """
    record = F.from_json("value", schema, {"mode": "FAILFAST"})
    member_count = F.array_size(F.json_object_keys("value"))
    parsed_df = spark.read.text(path).select(
        record.alias("record"), member_count.alias("member_count")
    )
    return parsed_df.select("record.*", "member_count")
