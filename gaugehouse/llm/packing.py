"""Bin-packs documents into fixed-length training sequences, splitting only those that exceed the capacity."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.batches import (
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
)
from gaugehouse.llm.corpus import sanitise_text
from gaugehouse.llm.packing_plan import MAX_CLASSES, Layout, plan_layouts
from gaugehouse.llm.tokenization import Vocabulary, as_binary
from gaugehouse.operators.ordered import with_row_number
from gaugehouse.session import checkpoint_dataframe, create_small_dataframe

CAPACITY = 4096
_TOKENS_PER_BATCH = 1 << 20


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each full `text`, append the end token and split into pieces of `capacity`; the last may be shorter.

    Each row has `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece with just the end token. Rows with
    null or duplicate ids are processed normally, other columns are ignored, and empty input gives an empty result.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in vocabulary.encode_batches(batches):
            release_memory()
            offsets = token_ids.offsets.to_numpy().astype(np.int64)
            values = token_ids.values.to_numpy()
            counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            boundaries = np.r_[offsets[doc_idx] + piece_idx * capacity, offsets[-1]]
            lengths = np.diff(boundaries)
            for batch_slice in bounded_slices(lengths, _TOKENS_PER_BATCH):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_idx[batch_slice]),
                        "piece": piece_idx[batch_slice].astype(np.int32),
                        "start": piece_idx[batch_slice] * capacity,
                        "length": lengths[batch_slice],
                        "ids": as_binary(
                            boundaries[batch_slice.start : batch_slice.stop + 1], values
                        ),
                    }
                )

    text_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    return text_df.mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, so that sequences are filled contiguously from offset 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises a `ValueError`.
    All other columns are preserved. Pieces of equal length are assigned slots in `doc_id`, `piece` order, and
    each duplicate row gets its own slot. Only the length histogram is collected to the driver.
    """
    sort_keys = ["length", "doc_id", "piece", "origin"]
    # The input partition id mitigates skew by letting several tasks number a large group of identical rows.
    keyed_df = checkpoint_dataframe(
        pieces.drop("sequence_id", "offset").select(
            *sort_keys[:-1],
            F.spark_partition_id().alias("origin"),
            F.struct("*").alias("row"),
        )
    )
    histogram = _compute_length_histogram(keyed_df, capacity)
    placements_df = _places(
        pieces.sparkSession, plan_layouts(histogram, max_classes), histogram
    )
    rank = F.col("number") - F.col("first_number")
    return (
        with_row_number(keyed_df, sort_keys, "number", start=0)
        .join(F.broadcast(placements_df), "length")
        .filter((rank >= 0) & (rank < F.col("pieces")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", rank, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _compute_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in df.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _places(
    spark: SparkSession, layouts: list[Layout], histogram: np.ndarray
) -> DataFrame:
    """Build a lookup table mapping ranges of pieces, numbered in length order, to sequences and offsets.

    There is one row per layout and length. Every layout exhausts a length or a configuration, so the table size
    is bounded by the capacity.
    """
    next_row_number = sizes_to_offsets(histogram).tolist()
    first_sequence = 0
    placements = []
    for layout in layouts:
        offset = 0
        for length, group in groupby(layout.lengths):
            per_sequence = len(list(group))
            num_pieces = per_sequence * layout.sequences
            placements.append(
                (
                    length,
                    next_row_number[length],
                    num_pieces,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_row_number[length] += num_pieces
            offset += per_sequence * length
        first_sequence += layout.sequences
    columns = (
        "length",
        "first_number",
        "pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    return create_small_dataframe(
        spark, placements, ", ".join(f"{name} bigint" for name in columns)
    )
