"""Exact k-nearest-neighbour search over many low-dimensional vectors, without comparing all pairs.

The space is partitioned into cells, and oversized cells are split recursively on the executors. A point's
neighbours within its own cell give an upper bound on the distance to its true neighbours. Only the
cells within that radius are then searched, and the best candidates from each are merged.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.lookup import lookup_join
from gaugehouse.session import (
    checkpoint_dataframe,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

MAX_CELL_SIZE = 1024
# Maximum split depth per pass, which bounds the size of the sample used to fit a cell's split planes.
_HALVINGS_PER_PASS = 8
_SAMPLE_PER_CELL = 32
_VISITORS_PER_GROUP = 8192
_DISTANCE_BATCH_SIZE = 250_000
_RADIUS_TOLERANCE = 1e-9


def find_nearest_neighbours(
    points_df: DataFrame, count: int, largest_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return the `count` nearest neighbours of each (`key`, `vector`) as `position`, `neighbour` and `distance`.

    Distance is Euclidean and ties are broken by the smaller key. Keys must be unique bigints. `largest_cell`
    only affects how the work is partitioned, not the result.
    """

    def search_cell(
        queries_pdf: pd.DataFrame, targets_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        targets_pdf = targets_pdf.sort_values("key")
        keys = queries_pdf["key"].to_numpy()
        # Fetch one extra neighbour because a point may match itself.
        indexes, distance = _find_nearest_targets(
            np.stack(queries_pdf["vector"]), np.stack(targets_pdf["vector"]), count + 1
        )
        neighbour = targets_pdf["key"].to_numpy()[indexes]
        matches = np.nonzero(
            (neighbour != keys[:, None])
            & (distance <= queries_pdf["radius"].to_numpy()[:, None])
        )
        return pd.DataFrame(
            {
                "key": keys[matches[0]],
                "neighbour": neighbour[matches],
                "distance": distance[matches],
            }
        )

    assigned_df, splits_by_pass = partition_into_cells(
        _with_duplicate_rank(checkpoint_dataframe(points_df), count + 1), largest_cell
    )
    targets_df = assigned_df.where(F.col("copy") > 0)
    schema = "key bigint, neighbour bigint, distance double"
    same_cell_df = checkpoint_dataframe(
        _apply_per_cell(
            assigned_df.withColumn("radius", F.lit(math.inf)),
            targets_df,
            search_cell,
            schema,
        )
    )

    search_radius = (
        F.get(F.sort_array(F.collect_list("distance")), count - 1) + _RADIUS_TOLERANCE
    )
    queries_df = checkpoint_dataframe(
        assigned_df.join(
            same_cell_df.groupBy("key").agg(search_radius.alias("radius")),
            "key",
            "left",
        )
        .select(
            "key",
            "vector",
            "radius",
            F.col("cell").alias("home"),
            F.lit(0).cast("bigint").alias("cell"),
        )
        .fillna(math.inf, "radius")
    )
    for splits_df in splits_by_pass:
        queries_df = _assign_child_cells(queries_df, splits_df)
    cross_cell_df = _apply_per_cell(
        queries_df.where(F.col("cell") != F.col("home")),
        targets_df,
        search_cell,
        schema,
    )

    position = F.row_number().over(
        Window.partitionBy("key").orderBy("distance", "neighbour")
    )
    ranked_df = same_cell_df.union(cross_cell_df).select(
        "key", position.alias("position"), "neighbour", "distance"
    )
    return ranked_df.where(F.col("position") <= count)


def partition_into_cells(
    points_df: DataFrame, largest_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a `cell` so that no cell has more than `largest_cell` points whose `copy` is 1.

    Those points must have distinct vectors. Also returns one DataFrame per pass with the split planes of each `cell`.
    """

    def fit_cell_splits(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        planes = _fit_split_planes(
            np.stack(sample_pdf["vector"]), sample_pdf["halvings"].iloc[0]
        )
        return pd.DataFrame(
            {"cell": [sample_pdf["cell"].iloc[0]], "planes": [planes.ravel()]}
        )

    # Target half-full cells to allow for sampling error.
    depth = F.least(
        F.ceil(F.log2(2 * F.col("count") / largest_cell)), F.lit(_HALVINGS_PER_PASS)
    )
    assigned_df = checkpoint_dataframe(
        points_df.withColumn("cell", F.lit(0).cast("bigint"))
    )
    splits_by_pass = []
    while True:
        distinct_df = assigned_df.where(F.col("copy") == 1)
        oversized_df = (
            distinct_df.groupBy("cell").count().where(F.col("count") > largest_cell)
        )
        if (
            oversized_df := checkpoint_dataframe(
                oversized_df.withColumn("halvings", depth)
            )
        ).isEmpty():
            return assigned_df, splits_by_pass
        hash_bucket = F.pmod(
            F.xxhash64("key", F.lit(len(splits_by_pass))), F.col("count")
        )
        sample_df = lookup_join(distinct_df, oversized_df, ["cell"]).where(
            hash_bucket < _SAMPLE_PER_CELL * 2 ** F.col("halvings")
        )
        splits_df = checkpoint_dataframe(
            sample_df.groupBy("cell").applyInPandas(
                fit_cell_splits, "cell bigint, planes array<double>"
            )
        )
        assigned_df = _assign_child_cells(assigned_df, splits_df)
        splits_by_pass = [*splits_by_pass, splits_df]


def _with_duplicate_rank(points_df: DataFrame, max_rank: int) -> DataFrame:
    """Rank duplicate vectors by key as `copy`, from 1. Ranks above `max_rank` cannot win a tie and are set to 0."""
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    top_ranked_df = points_df.select("key", duplicate_rank.alias("copy")).where(
        F.col("copy") <= max_rank
    )
    return points_df.join(top_ranked_df, "key", "left").fillna(0, "copy")


def _assign_child_cells(rows: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Assign each row of a split cell to its child cell or, if it has a `radius`, to every child cell within it."""

    def assign_regions(
        points_pdf: pd.DataFrame, split_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        vectors = np.stack(points_pdf["vector"])
        radius = (
            points_pdf["radius"].to_numpy()
            if "radius" in points_pdf
            else np.zeros(len(points_pdf))
        )
        indexes, regions = _find_candidate_regions(
            split_pdf["planes"].iloc[0].reshape(-1, vectors.shape[1] + 1),
            vectors,
            radius,
        )
        return points_pdf.iloc[indexes].drop(columns="share").assign(part=regions)

    flagged_df = lookup_join(
        rows, splits_df.select("cell", F.lit(True).alias("is_cut")), ["cell"]
    )
    unchanged_df, to_split_df = (
        flagged_df.where(F.col("is_cut").eqNullSafe(flag)).drop("is_cut")
        for flag in (None, True)
    )
    reassigned_df = _apply_per_cell(
        to_split_df,
        splits_df,
        assign_regions,
        f"{to_split_df.schema.toDDL()}, part bigint",
    )
    return checkpoint_dataframe(
        unchanged_df.unionByName(
            reassigned_df.withColumn("cell", F.xxhash64("cell", "part")).drop("part")
        )
    )


def _apply_per_cell(
    rows: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `func` to each bounded batch of a cell's `rows`, cogrouped with that cell's few rows in `lookup_df`."""

    def apply_if_nonempty(
        left_pdf: pd.DataFrame, right_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if left_pdf.empty or right_pdf.empty
            else func(left_pdf, right_pdf)
        )

    batch_counts_df = checkpoint_dataframe(
        rows.groupBy("cell").agg(
            F.ceil(F.count("*") / _VISITORS_PER_GROUP).alias("shares")
        )
    )
    rows = lookup_join(rows, batch_counts_df, ["cell"]).withColumn(
        "share", F.pmod(F.xxhash64("key"), "shares")
    )
    lookup_df = lookup_df.join(batch_counts_df, "cell").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    inputs = (
        df.toDF(*df.columns).drop("shares").repartition(num_partitions, "cell", "share")
        for df in (rows, lookup_df)
    )
    left, right = (df.groupBy("cell", "share") for df in inputs)
    return left.cogroup(right).applyInPandas(apply_if_nonempty, schema)


def _find_nearest_targets(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each query's nearest targets, breaking ties by the lower index."""

    def search_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(1, _DISTANCE_BATCH_SIZE // len(targets))
        for start in range(0, len(queries), batch_size):
            offsets = queries[start : start + batch_size, None, :] - targets[None, :, :]
            distances = np.sqrt(np.einsum("qtd,qtd->qt", offsets, offsets))
            nearest_indexes = np.argsort(distances, axis=1, kind="stable")[:, :count]
            yield nearest_indexes, np.take_along_axis(
                distances, nearest_indexes, axis=1
            )

    indexes, distances = zip(*search_batches())
    return np.concatenate(indexes), np.concatenate(distances)


def _fit_split_planes(sample: np.ndarray, depth: int) -> np.ndarray:
    """Fit a binary tree of split planes to the sample.

    Row r holds the normal and offset of the plane that splits region r into 2r (at or below) and 2r + 1.
    Each region is split along its first principal component, in the gap nearest to the median.
    """
    planes = np.zeros((2**depth, sample.shape[1] + 1))
    regions = {1: sample}
    planes[:, -1] = np.finfo(float).max
    for region in range(1, len(planes)):
        points = regions.pop(region)
        if len(points) > 1:
            normal = np.linalg.svd(
                points - points.mean(axis=0), full_matrices=False
            ).Vh[0]
            projections = np.sort(points @ normal)
            if (gaps := np.flatnonzero(np.diff(projections))).size:
                gap = gaps[np.abs(gaps + 1 - len(points) / 2).argmin()]
                planes[region] = *normal, projections[gap : gap + 2].mean()
        above = points @ planes[region, :-1] > planes[region, -1]
        regions[2 * region], regions[2 * region + 1] = points[~above], points[above]
    return planes


def _find_candidate_regions(
    planes: np.ndarray, vectors: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (vector indexes, regions) for every leaf region that may contain a point within a vector's radius."""
    indexes = np.arange(len(vectors))
    regions = np.ones(len(vectors), dtype=np.int64)
    while regions[0] < len(planes):
        signed_distance = (vectors[indexes] * planes[regions, :-1]).sum(
            axis=1
        ) - planes[regions, -1]
        below = signed_distance <= radius[indexes]
        above = signed_distance > -radius[indexes]
        indexes = np.concatenate([indexes[below], indexes[above]])
        regions = np.concatenate([2 * regions[below], 2 * regions[above] + 1])
    return indexes, regions
