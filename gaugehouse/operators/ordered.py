"""Row numbers and running aggregates over groups that are too large for a single task.

A window function processes each group in one task. Here the rows are instead range-partitioned into
sorted blocks of roughly equal size. Each block is scanned independently and then combined with a
carry-over value that aggregates all preceding blocks.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.session import checkpoint_dataframe

_BLOCK_COLUMN = "_block"


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers as `output_col`, in ascending `order_by` order beginning at `start`."""
    # Checkpoint to fix the range boundaries, which Spark resamples on each evaluation.
    blocks_df = checkpoint_dataframe(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _BLOCK_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = sorted(
        blocks_df.groupBy(_BLOCK_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    block_starts = accumulate((size for _, _, size in block_stats), initial=start)
    offsets = {
        block: block_start - min_id
        for (block, min_id, _), block_start in zip(block_stats, block_starts)
    }
    offset_array = F.lit(
        [offsets.get(block, 0) for block in range(max(offsets, default=0) + 1)]
    )
    return blocks_df.withColumn(
        output_col, F.col(output_col) + F.get(offset_array, _BLOCK_COLUMN)
    ).drop(_BLOCK_COLUMN)


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums, maxima and minima, ignoring nulls. The current row is included only if `inclusive`.

    The result is equivalent to a window over `partition_by` and `order_by`. The sort key should be unique
    within each group, since tied rows stay in the same block.
    """
    agg_types = (
        (sums, F.sum, _add),
        (maxima, F.max, F.greatest),
        (minima, F.min, F.least),
    )
    agg_specs = [
        (name, expr, aggregate, combine)
        for exprs, aggregate, combine in agg_types
        for name, expr in (exprs or {}).items()
    ]
    blocks_df = checkpoint_dataframe(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
    )
    join_key = F.struct(_BLOCK_COLUMN, *partition_by).alias("_piece")

    prior_blocks = (
        Window.partitionBy(*partition_by)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        blocks_df.groupBy(_BLOCK_COLUMN, *partition_by)
        .agg(*(aggregate(expr).alias(name) for name, expr, aggregate, _ in agg_specs))
        .select(
            join_key,
            F.count("*").over(prior_blocks).alias("_earlier"),
            *(
                aggregate(name).over(prior_blocks).alias(f"_carried_{name}")
                for name, _, aggregate, _ in agg_specs
            ),
        )
        .filter(F.col("_earlier") > 0)
    )

    block_window = Window.partitionBy(_BLOCK_COLUMN, *partition_by).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    running_cols = [
        combine(F.col(f"_carried_{name}"), aggregate(expr).over(running_window)).alias(
            name
        )
        for name, expr, aggregate, combine in agg_specs
    ]
    # Only a block's first group can start in an earlier block, so `carry_df` has at most one row per block.
    return (
        blocks_df.select("*", join_key)
        .join(F.broadcast(carry_df), "_piece", "left")
        .select(*df.columns, *running_cols)
    )


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
