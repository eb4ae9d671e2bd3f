"""Cosine nearest-neighbour search using one-bit quantisation, with error bounds to select candidates for re-ranking.

Each pair of query block and index block is processed in one task. A query first computes exact scores for the
top k vectors by estimate, then only for those whose upper bound reaches the k-th best of these scores. Candidate
lists are never truncated, so a neighbour is missed only if its estimation error exceeds its bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gaugehouse.llm.batches import bounded_slices
from gaugehouse.llm.bit_codes import QuantisedVectors, Quantiser
from gaugehouse.session import checkpoint_dataframe, get_shuffle_partitions

CODE_BITS = 256
# Measured in standard errors. The true score exceeds this upper bound for about 1 in 700 estimates.
BOUND_WIDTH = 3.0
# Maximum vector components per block. Blocks grow beyond the minimum row count only once every task has a block.
BLOCK_COMPONENTS = 1 << 21
_MIN_BLOCK_ROWS = 2048
MAX_ROTATION_BYTES = 512 << 20
_ESTIMATES_PER_BATCH = 1 << 20
_COMPONENTS_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-12
_SCALARS = ("offset", "scale", "error")


@dataclass(frozen=True)
class VectorIndex:
    """Quantised vectors, with vector counts and quantiser parameters keyed by dimensionality."""

    rows: DataFrame
    sizes: dict[int, int]
    quantisers: Broadcast


def build_index(
    vectors: DataFrame, code_bits: int = CODE_BITS, seed: int = 0
) -> VectorIndex:
    """Build an index by quantising each valid (`vec_id`, `embedding`) row relative to the mean unit vector.

    A row is invalid if its id or vector is null, the vector is empty or zero, or any component is null or not
    finite. Valid rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    valid_df = checkpoint_dataframe(_filter_valid_vectors(vectors))
    sizes = _count_by_dimensions(valid_df)
    if (
        sum(8 * dimensions * max(dimensions, code_bits) for dimensions in sizes)
        > MAX_ROTATION_BYTES
    ):
        raise ValueError(
            "The rotations for vectors of these lengths are too large to broadcast."
        )
    quantisers = vectors.sparkSession.sparkContext.broadcast(
        {
            len(centroid): vars(Quantiser.around(centroid, code_bits, seed))
            for centroid in _compute_centroids(valid_df)
        }
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimensions, rows in _split_by_dimensions(batches):
            codes = Quantiser(**quantisers.value[dimensions]).encode(
                _l2_normalise(_to_scaled_matrix(rows))
            )
            code_columns = [
                pa.array(map(bytes, codes.bits), pa.binary()),
                *(getattr(codes, name) for name in _SCALARS),
            ]
            yield pa.record_batch(
                rows.columns + code_columns, [*rows.column_names, "bits", *_SCALARS]
            )

    schema = f"{valid_df.schema.toDDL()}, bits binary, offset double, scale double, error double"
    return VectorIndex(
        checkpoint_dataframe(valid_df.mapInArrow(encode, schema)), sizes, quantisers
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    bound_width: float = BOUND_WIDTH,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the `k` nearest neighbours of each valid query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `score` is the double-precision cosine similarity of the original vectors, and ties go to the smaller `vec_id`.
    Candidates are all indexed vectors with the query's dimensionality, excluding the query's own id. A query
    with fewer than `k` candidates returns them all, so an empty index gives an empty result.
    """
    quantisers = index.quantisers

    def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_table) and len(index_table):
            block = _IndexBlock(
                index_table,
                Quantiser(**quantisers.value[index_table["dimensions"][0].as_py()]),
            )
            batches = query_table.to_batches(
                ceil(_ESTIMATES_PER_BATCH / len(index_table))
            )
            results += [block.nearest(batch, k, bound_width) for batch in batches]
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "vec_id", "score"],
        )

    queries = checkpoint_dataframe(
        _filter_valid_vectors(queries).filter(
            F.col("dimensions").isin(list(index.sizes))
        )
    )
    num_query_blocks = _block_count(
        _count_by_dimensions(queries), block_components, tasks=1
    )
    num_index_blocks = _block_count(
        index.sizes, block_components, get_shuffle_partitions(queries.sparkSession)
    )
    grouped_queries = _group_by_tile(
        queries, ("query_block", num_query_blocks), ("index_block", num_index_blocks)
    )
    grouped_index = _group_by_tile(
        index.rows, ("index_block", num_index_blocks), ("query_block", num_query_blocks)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        grouped_queries.cogroup(grouped_index)
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (
        vectors.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda component: component != 0)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _count_by_dimensions(valid_df: DataFrame) -> dict[int, int]:
    return dict(valid_df.groupBy("dimensions").count().collect())


def _split_by_dimensions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        yield from (
            (dimensions, batch.filter(lengths == dimensions))
            for dimensions in np.unique(lengths).tolist()
        )


def _compute_centroids(valid_df: DataFrame) -> list[np.ndarray]:
    """Return the mean unit vector for each dimensionality, rounded to remove the effect of summation order."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for dimensions, rows in _split_by_dimensions(batches):
            yield pa.record_batch(
                {
                    "dimensions": np.full(dimensions, dimensions),
                    "axis": np.arange(dimensions),
                    "total": _l2_normalise(_to_scaled_matrix(rows)).sum(axis=0),
                    "rows": np.full(dimensions, len(rows)),
                }
            )

    sums = valid_df.mapInArrow(
        compute_partial_sums,
        "dimensions bigint, axis bigint, total double, rows bigint",
    )
    means = sums.groupBy("dimensions", "axis").agg(
        F.round(F.sum("total") / F.sum("rows"), 6).alias("mean")
    )
    by_dimensions = groupby(sorted(means.collect()), key=lambda row: row.dimensions)
    return [np.array([row.mean for row in rows]) for _, rows in by_dimensions]


def _block_count(sizes: dict[int, int], block_components: int, tasks: int) -> Column:
    """Return the block count for a row's `dimensions`. Short vectors count as 64 components to cover their codes."""
    counts = []
    for dimensions, size in sizes.items():
        num_blocks = max(
            ceil(size * max(dimensions, 64) / block_components),
            min(tasks, size // _MIN_BLOCK_ROWS),
        )
        counts.append(F.when(F.col("dimensions") == dimensions, num_blocks))
    return F.coalesce(*counts, F.lit(None).cast("int"))


def _group_by_tile(
    rows: DataFrame, this_side: tuple[str, Column], other_side: tuple[str, Column]
) -> GroupedData:
    """Hash rows into blocks, replicate them for each block of the other side, and group by block pair.

    Each side is a (block column name, block count) tuple.
    """
    tile_keys = ("dimensions", "query_block", "index_block")
    return (
        rows.withColumn(
            this_side[0], F.pmod(F.xxhash64("vec_id"), this_side[1]).cast("int")
        )
        .withColumn(other_side[0], F.explode(F.sequence(F.lit(0), other_side[1] - 1)))
        .repartition(get_shuffle_partitions(rows.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


class _IndexBlock:
    """A block of index rows loaded into NumPy arrays for searching."""

    def __init__(self, rows: pa.Table, quantiser: Quantiser) -> None:
        (rows,) = rows.combine_chunks().to_batches()
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        self._codes = QuantisedVectors(
            bits, *(rows[name].to_numpy() for name in _SCALARS)
        )
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(rows)
        self._quantiser = quantiser

    def nearest(
        self, queries: pa.RecordBatch, k: int, bound_width: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and cosine similarities of each query's `k` nearest neighbours."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_scaled_matrix(queries)
        estimates, errors = self._quantiser.estimate(
            _l2_normalise(query_vectors), self._codes
        )
        is_candidate = query_ids[:, None] != self._ids
        if len(self._ids) > k:
            top_k_idx = np.argpartition(
                np.where(is_candidate, -estimates, np.inf), k - 1, axis=1
            )[:, :k]
            scores = _cosines(
                query_vectors,
                self._vectors,
                np.repeat(np.arange(len(queries)), k),
                top_k_idx.ravel(),
            )
            threshold = scores.reshape(-1, k).min(axis=1, keepdims=True)
            is_candidate &= (
                estimates + bound_width * errors >= threshold - _ROUNDING_TOLERANCE
            )
            np.put_along_axis(is_candidate, top_k_idx, True, axis=1)

        query_idx, candidate_idx = np.nonzero(is_candidate)
        scores = _cosines(query_vectors, self._vectors, query_idx, candidate_idx)
        order = np.lexsort((self._ids[candidate_idx], -scores, query_idx))
        best = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return query_ids[query_idx[best]], self._ids[candidate_idx[best]], scores[best]


def _to_scaled_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as a float64 matrix, with each row scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow or underflow when squaring.
    """
    vectors = (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    cosines = np.empty(len(query_idx))
    for batch in bounded_slices(
        np.full(len(query_idx), queries.shape[1]), _COMPONENTS_PER_BATCH
    ):
        left = queries[query_idx[batch]]
        right = vectors[candidate_idx[batch]]
        cosines[batch] = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
    return cosines
