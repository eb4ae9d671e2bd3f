"""Pairwise Hamming comparison of fingerprints within buckets, with tiling to handle skew."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import bounded_slices, concat_ranges
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.session import checkpoint_dataframe

TILE_ROWS = 2048
_BUCKET_KEY = ("table", "bucket")
_TILE_KEY = (*_BUCKET_KEY, "tile")
_PAIRS_PER_BATCH = 1 << 20

# Takes a table and the left and right row indices of its matching pairs, and returns the output columns.
PairReducer = Callable[[pa.Table, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def compare_in_buckets(
    bucketed: DataFrame, radius: int, reducer: PairReducer, schema: str, tile_rows: int
) -> DataFrame:
    """Pair each `resident` row with the fingerprints within `radius` bits in its bucket, and reduce the pairs.

    `bucketed` has `table`, `bucket`, `fingerprint` and the boolean `resident`. Fingerprints must be unique
    within a bucket. Each pair of a `resident` row and another row is reduced once, in the task that found it,
    so pairs never need to be shuffled. A task compares at most `tile_rows` by `tile_rows` rows at a time.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            for left, right in _find_pairs_within_radius(table, radius):
                yield pa.record_batch(reducer(table, left, right))

    return (
        _tile_skewed_buckets(bucketed, tile_rows)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(compare_partition, schema)
    )


def _tile_skewed_buckets(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Tile each skewed bucket's comparison matrix (`resident` rows by all rows). Other buckets are a single tile."""
    skewed_buckets = (
        bucketed.groupBy(*_BUCKET_KEY)
        .agg(
            F.ceil(F.count_if("resident") / tile_rows).alias("down"),
            F.ceil(F.count("*") / tile_rows).alias("across"),
        )
        .filter(F.col("across") > 1)
    )
    grid_height, grid_width = (
        F.greatest(size, F.lit(1)) for size in ("down", "across")
    )
    grid_row, grid_column = (
        F.pmod(F.xxhash64("fingerprint"), size) for size in (grid_height, grid_width)
    )
    column_tiles = F.sequence(
        grid_column, grid_column + (grid_height - 1) * grid_width, grid_width
    )
    row_tiles = F.sequence(grid_row * grid_width, (grid_row + 1) * grid_width - 1)
    tiles = F.when(
        F.col("resident") & (grid_width > 1), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    return (
        lookup_join(bucketed, checkpoint_dataframe(skewed_buckets), _BUCKET_KEY)
        .withColumn("tile", F.explode(tiles))
        .withColumn(
            "is_left",
            F.col("resident") & (F.floor(F.col("tile") / grid_width) == grid_row),
        )
        .withColumn("is_right", F.col("tile") % grid_width == grid_column)
        .drop("resident", "down", "across")
    )


def _find_tile_starts(table: pa.Table) -> np.ndarray:
    keys = [table[name].to_numpy() for name in _TILE_KEY]
    return np.flatnonzero(
        np.r_[True, np.any([key[1:] != key[:-1] for key in keys], axis=0)]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        if last_tile_start := _find_tile_starts(table)[-1]:
            yield table.slice(0, last_tile_start).combine_chunks()
        pending = table.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _find_pairs_within_radius(
    table: pa.Table, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    left_indices, right_indices = (
        np.flatnonzero(table[side].to_numpy()) for side in ("is_left", "is_right")
    )
    tile_bounds = np.r_[_find_tile_starts(table), len(table)]
    tile_indices = np.searchsorted(tile_bounds, left_indices, side="right") - 1
    right_offsets = np.searchsorted(right_indices, tile_bounds)
    starts = right_offsets[tile_indices]
    pair_counts = np.diff(right_offsets)[tile_indices]
    for chunk in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(left_indices[chunk], pair_counts[chunk])
        right = right_indices[concat_ranges(starts[chunk], pair_counts[chunk])]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        ) & (left != right)
        if is_match.any():
            yield left[is_match], right[is_match]
