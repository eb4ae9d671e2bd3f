"""Writes a corpus as range-coded token ids, and reads it back.

A directory of token files has one Parquet file per *shard*, a range of documents in ascending id order.
Each row is a *frame* of whole documents with these columns:

    shard, start      the shard id, and the frame's token offset within the shard
    doc_ids, lengths  the document ids, and the token count of each document
    vocabulary_size   the alphabet size of the coder
    blocks            the token ids, split into blocks of 4096: their count, their CRC-32 as little-endian
                      unsigned 32-bit integers, and their encoded bytes (see `range_coder`)

Parquet is only the container format. It lets Spark commit the files to any storage system and retry failed tasks.
"""

import zlib
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.llm.batches import bounded_slices, sizes_to_offsets
from gaugehouse.llm.corpus import ROW_KEY, text_hash, sanitise_text
from gaugehouse.llm.range_coder import BLOCK_TOKENS, decode_blocks, encode_blocks
from gaugehouse.llm.tokenization import Vocabulary, as_binary
from gaugehouse.session import create_small_dataframe

_FRAME_SCHEMA = (
    "start bigint, doc_ids array<bigint>, lengths array<bigint>, vocabulary_size int, "
    "blocks array<struct<length: int, crc32: bigint, code: binary>>"
)
_FRAME_TOKENS = 64 * BLOCK_TOKENS
_BLOCKS_PER_BATCH = 4096
_TEXT_BYTES_PER_BATCH = 20 << 20
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class CorruptBlockError(ValueError):
    """Raised when a block's decoded ids do not match its checksum."""


def write_token_files(documents: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Encode each `text` in full, followed by the end id, in ascending `doc_id` order. `path` must not exist.

    A null or empty text is just the end id, and a long one spans as many blocks as it needs. Null ids sort
    first. Rows with duplicate ids are all written, ordered by a hash of their text. Other columns are
    ignored, and an empty table produces files that read back empty.
    """
    frame_schema = to_arrow_schema(StructType.fromDDL(_FRAME_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, ids in vocabulary.encode_batches(batches, _TEXT_BYTES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                _encode_frames(doc_ids, ids, start, vocabulary.size), frame_schema
            )
            start += len(ids.values)

    # Salt with the input partition id so that heavily duplicated rows can be spread over several shards.
    keyed_documents = documents.select(
        F.col("doc_id").cast("bigint"),
        text_hash(),
        F.spark_partition_id().alias("origin"),
        sanitise_text().alias("text"),
    )
    shards = keyed_documents.repartitionByRange(
        *ROW_KEY, "origin"
    ).sortWithinPartitions(*ROW_KEY)
    frames = shards.mapInArrow(encode_partition, _FRAME_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    frames.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block raises `CorruptBlockError`.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_balanced_batches(
                batch["blocks"].value_lengths().to_numpy()
            ):
                yield from _decode_frames(batch[chunk])

    frames = spark.read.schema(f"shard int, {_FRAME_SCHEMA}").parquet(path)
    token_count = F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    shard_sizes = sorted(frames.groupBy("shard").agg(F.sum(token_count)).collect())
    shard_starts = zip(
        (shard for shard, _ in shard_sizes),
        accumulate((size for _, size in shard_sizes), initial=0),
    )
    # Small enough to broadcast: one row per task of the job that wrote the files.
    shards = F.broadcast(
        create_small_dataframe(
            spark, list(shard_starts), "shard int, shard_start bigint"
        )
    )
    frames_with_offsets = frames.join(shards, "shard").withColumn(
        "start", F.col("shard_start") + F.col("start")
    )
    return frames_with_offsets.mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode_frames(
    doc_ids: pa.Array, ids: pa.ListArray, start: int, vocabulary_size: int
) -> list[dict]:
    offsets = ids.offsets.to_numpy()
    values = ids.values.to_numpy()
    lengths = np.diff(offsets)
    frames = list(bounded_slices(lengths, _FRAME_TOKENS))
    tokens_by_frame = [
        values[offsets[frame.start] : offsets[frame.stop]] for frame in frames
    ]
    blocks_by_frame = [
        np.split(tokens, range(BLOCK_TOKENS, len(tokens), BLOCK_TOKENS))
        for tokens in tokens_by_frame
    ]
    blocks = [block for frame_blocks in blocks_by_frame for block in frame_blocks]
    chunks = _split_balanced_batches(np.ones(len(blocks)))
    codes = (
        code
        for chunk in chunks
        for code in encode_blocks(blocks[chunk], vocabulary_size)
    )
    return [
        {
            "start": start + int(offsets[frame.start]),
            "doc_ids": doc_ids[frame].to_pylist(),
            "lengths": lengths[frame].tolist(),
            "vocabulary_size": vocabulary_size,
            "blocks": [
                (len(block), _checksum(block), next(codes)) for block in frame_blocks
            ],
        }
        for frame, frame_blocks in zip(frames, blocks_by_frame)
    ]


def _decode_frames(frames: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths, checksums, codes = (
        column.to_pylist() for column in frames["blocks"].flatten().flatten()
    )
    (vocabulary_size,) = pc.unique(frames["vocabulary_size"]).to_pylist()
    chunks = _split_balanced_batches(np.ones(len(codes)))
    decoded = (
        ids
        for chunk in chunks
        for ids in decode_blocks(codes[chunk], lengths[chunk], vocabulary_size)
    )
    blocks = zip(decoded, checksums)
    for frame, count in zip(
        frames.drop_columns("blocks").to_pylist(),
        frames["blocks"].value_lengths().to_pylist(),
    ):
        frame_blocks = list(islice(blocks, count))
        for index, (ids, checksum) in enumerate(frame_blocks):
            if _checksum(ids) != checksum:
                raise CorruptBlockError(
                    f"The block at token {frame['start'] + index * BLOCK_TOKENS} is damaged."
                )
        offsets = sizes_to_offsets(frame["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                "start": frame["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": as_binary(
                    offsets, np.concatenate([ids for ids, _ in frame_blocks])
                ),
            }
        )


def _split_balanced_batches(block_counts: np.ndarray) -> Iterator[slice]:
    """Split items into slices with roughly equal block counts, since the coder is faster on larger batches."""
    batch_count = max(1, np.ceil(block_counts.sum() / _BLOCKS_PER_BATCH))
    return bounded_slices(
        block_counts, block_counts.sum() // batch_count + block_counts.max(initial=0)
    )


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False))
