"""Partition layouts for large tables, so that an update rewrites only the affected partitions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class PartitionLayout:
    """Hive-style partitioning into `<name>=<value>` directories by a low-cardinality SQL expression."""

    name: str
    expression: str

    @property
    def column(self) -> Column:
        return F.expr(self.expression).cast("int")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition so that a small table partition is written by one task and a large one by many."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return (
                df.withColumn(self.name, self.column)
                .hint("rebalance", self.name)
                .drop(self.name)
            )
        repartitioned_df = df.withColumn(
            "_origin", F.spark_partition_id()
        ).repartitionByRange(self.column, "_origin")
        return repartitioned_df.drop("_origin")

    def is_gathered(self, df: DataFrame) -> bool:
        """Return whether writing `df` without a shuffle would average at least `_MIN_ROWS_PER_FILE` rows per file."""
        file_keys_df = df.select(
            F.spark_partition_id().alias("task"), self.column.alias(self.name)
        )
        (avg_rows_per_file,) = (
            file_keys_df.groupBy(*file_keys_df.columns)
            .count()
            .agg(F.zeroifnull(F.avg("count")))
            .first()
        )
        return avg_rows_per_file >= _MIN_ROWS_PER_FILE

    def touched_by(self, df: DataFrame) -> "Slice":
        """Return the partitions that the rows of `df` belong to."""
        return Slice(
            self,
            frozenset(
                value for (value,) in df.select(self.column).distinct().collect()
            ),
        )

    def value_of(self, path: str) -> int | None:
        """Parse the partition value from a directory or file path, or return None if it does not use this layout."""
        match = re.search(rf"/{self.name}=(-?\d+)(/part-[^/]*)?$", path)
        return int(match[1]) if match else None


@dataclass(frozen=True)
class Slice:
    """A subset of a layout's partitions. Falsy when empty."""

    layout: PartitionLayout
    values: frozenset[int]

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def holds_row(self) -> Column:
        """Predicate that matches rows belonging to these partitions."""
        return self.layout.column.isin(*self.values)

    def covers(self, path: str) -> bool:
        """Return whether `path` may contain rows of this slice. Paths in another layout cannot be pruned."""
        value = self.layout.value_of(path)
        return value is None or value in self.values


_MONTHS = [year * 100 + month for year in range(1800, 2200) for month in range(1, 13)]
_UNKNOWN_MONTH = 0

# Null and out-of-range keys share one partition, so invalid data cannot inflate the partition count.
BY_MONTH = PartitionLayout(
    "month",
    f"CASE WHEN date_key DIV 100 BETWEEN {_MONTHS[0]} AND {_MONTHS[-1]} AND date_key DIV 100 % 100 BETWEEN 1 AND 12 "
    f"THEN date_key DIV 100 ELSE {_UNKNOWN_MONTH} END",
)
ALL_MONTHS = Slice(BY_MONTH, frozenset({_UNKNOWN_MONTH, *_MONTHS}))


def months_between(start_date_key: int, end_date_key: int) -> Slice:
    """Return the monthly partitions that may contain date keys in the given inclusive range."""
    months = (
        month
        for month in _MONTHS
        if start_date_key // 100 <= month <= end_date_key // 100
    )
    return Slice(BY_MONTH, frozenset({_UNKNOWN_MONTH, *months}))
