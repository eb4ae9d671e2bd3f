"""Find each location's peers: the locations whose weather is most closely correlated with its own.

Neighbouring locations warm and cool on the same days, regardless of climate or sensor offset.
Each series is therefore encoded as one bit per day: warmer or cooler than the previous day.

Two locations are compared over their full history unless they are known to be in different regions.
This rule depends only on the pair. Each region is partitioned into blocks, and each pair of blocks
is compared by matrix multiplication. Tasks emit only the top few peers per location.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.daily import location_date_window
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.session import (
    checkpoint_dataframe,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

BLOCK_SIZE = 1024

_CHUNK_DAYS = 32
# Smaller changes are floating-point noise caused by summation order.
_MIN_TEMP_CHANGE = 1e-9
_MIN_CORRELATION = 0.4
# Minimum z-score: the number of standard errors by which agreement between two series must exceed chance.
_MIN_EVIDENCE = 6.0
_PEERS_SCHEMA = "location_key bigint, peer_key bigint, correlation double, shared_days int, evidence double"


def find_weather_peers(
    series: DataFrame, sites: DataFrame, count: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each location's top `count` peers by z-score: `position`, `peer_key`, `correlation` and `shared_days`.

    `series` has one `mean_temp` per `location_key` and `obs_date`, and `sites` has the `region` of most locations.
    A location has fewer peers, or none, if too few series are significantly correlated with its own.
    `block_size` only affects how the work is distributed.
    """

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(batch["seekers"], batch["candidates"]):
                yield _select_top_peers(queries.values, candidates.values, count)

    rank = F.row_number().over(
        Window.partitionBy("location_key").orderBy(F.desc("evidence"), "peer_key")
    )
    return (
        _build_block_pairs(_build_blocks(series, sites, block_size))
        .mapInArrow(search_block_pairs, _PEERS_SCHEMA)
        .select(
            "location_key",
            rank.alias("position"),
            "peer_key",
            "correlation",
            "shared_days",
        )
        .filter(F.col("position") <= count)
    )


def _build_blocks(series: DataFrame, sites: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each region's encoded series into blocks, with `members` sorted by location key.

    A `block` is identified by a nullable region and a block number.
    """
    record = F.collect_list(F.struct("stretch", "known", "warmer")).alias("record")
    records = _build_change_masks(series).groupBy("location_key").agg(record)
    records = checkpoint_dataframe(
        lookup_join(records, sites.select("location_key", "region"), ["location_key"])
    )
    block_number = F.pmod(
        F.xxhash64("location_key"), F.ceil(F.col("count") / block_size)
    ).alias("number")
    return checkpoint_dataframe(
        lookup_join(
            records, records.groupBy("region").count(), ["region"], nulls_match=True
        )
        .groupBy(F.struct("region", block_number).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("location_key", "record"))).alias(
                "members"
            )
        )
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the members of each block pair to compare as `seekers` and `candidates`, spread across all partitions."""
    # These lists hold only block IDs, not the members.
    block_ids = blocks.groupBy("block.region").agg(
        F.collect_list("block").alias("names")
    )
    null_region_blocks = (
        blocks.filter(F.col("block.region").isNull())
        .agg(F.collect_list("block"))
        .scalar()
    )
    candidate_blocks = F.array_union("names", null_region_blocks)
    pairs = (
        block_ids.select("region", candidate_blocks.alias("company"))
        .withColumn("one", F.explode("company"))
        .select("region", "one", F.explode("company").alias("other"))
        .filter(F.coalesce("one.region", "other.region").eqNullSafe(F.col("region")))
    )
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    with_queries = pairs.repartition(num_partitions, "one").join(
        blocks.toDF("one", "seekers"), "one"
    )
    return with_queries.repartition(num_partitions, "other").join(
        blocks.toDF("other", "candidates"), "other"
    )


def _build_change_masks(series: DataFrame) -> DataFrame:
    """Build bitmasks per location and chunk of days: `known` marks temperature changes and `warmer` marks increases."""
    day = F.unix_date("obs_date")
    change = F.col("change")
    bit_offset = F.pmod(day, F.lit(_CHUNK_DAYS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    previous_temp = F.when(
        F.lag(day).over(location_date_window()) == day - 1,
        F.lag("mean_temp").over(location_date_window()),
    )
    return (
        series.withColumn("change", F.col("mean_temp") - previous_temp)
        .filter(F.abs(change) >= _MIN_TEMP_CHANGE)
        .groupBy("location_key", (day - bit_offset).alias("stretch"))
        .agg(
            F.bit_or(bit).alias("known"),
            F.bit_or(F.when(change > 0, bit).otherwise(0)).alias("warmer"),
        )
    )


def _select_top_peers(
    queries: pa.StructArray, candidates: pa.StructArray, count: int
) -> pa.RecordBatch:
    keys, records = pa.concat_arrays([queries, candidates]).flatten()
    query_signs, candidate_signs = np.split(_build_sign_matrix(records), [len(queries)])
    query_keys, candidate_keys = np.split(keys.to_numpy(), [len(queries)])
    net_agreement = (query_signs @ candidate_signs.T).astype(np.int32) * (
        query_keys[:, None] != candidate_keys
    )
    shared_days = np.maximum(np.abs(query_signs) @ np.abs(candidate_signs).T, 1).astype(
        np.int32
    )
    # For normally distributed changes, the excess of matching over opposite signs determines the correlation.
    correlation = np.sin(net_agreement / shared_days * np.pi / 2)
    z_scores = np.where(
        correlation >= _MIN_CORRELATION, net_agreement / np.sqrt(shared_days), 0
    )
    top_indices = np.argsort(-z_scores, axis=1, kind="stable")[:, :count]
    query_indices, ranks = np.nonzero(
        np.take_along_axis(z_scores, top_indices, axis=1) >= _MIN_EVIDENCE
    )
    pairs = query_indices, top_indices[query_indices, ranks]
    columns = [
        query_keys[query_indices],
        candidate_keys[pairs[1]],
        correlation[pairs],
        shared_days[pairs],
        z_scores[pairs],
    ]
    return pa.record_batch(
        columns, ["location_key", "peer_key", "correlation", "shared_days", "evidence"]
    )


def _build_sign_matrix(records: pa.ListArray) -> np.ndarray:
    """Unpack the bitmasks into one row per location and one column per day: 1 if warmer, -1 if cooler, 0 if unknown."""
    chunk_starts, *masks = (field.to_numpy() for field in records.flatten().flatten())
    unique_chunks, chunk_indices = np.unique(chunk_starts, return_inverse=True)
    known, warmer = (mask[:, None] >> np.arange(_CHUNK_DAYS) & 1 for mask in masks)
    signs = np.zeros((len(records), len(unique_chunks), _CHUNK_DAYS), dtype=np.float32)
    signs[
        np.repeat(np.arange(len(records)), records.value_lengths()), chunk_indices
    ] = (2 * warmer - known)
    return signs.reshape(len(records), -1)
