"""Weighted SimHash fingerprints and neighbour search within a Hamming radius.

The search uses the permuted tables of Manku, Jain and Das Sarma (2007). The 64 bits are split into
`radius + key_blocks` blocks, so two fingerprints within the radius match in at least `key_blocks` of
them. Each combination of `key_blocks` blocks is the sort key of one table, and only fingerprints with
the same key are compared. The defaults give 20 tables with keys of about 32 bits.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import sanitise_text
from gaugehouse.llm.hamming import TILE_ROWS, PairReducer, compare_in_buckets
from gaugehouse.llm.simhash import (
    BITS,
    fingerprint_column,
    hash_shingles,
    bitwise_majority_vote,
)
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.session import checkpoint_dataframe

RADIUS = 3
KEY_BLOCKS = 3
# Integer weights sum exactly, so fingerprints are reproducible across machines.
_WEIGHT_UNIT = 256


def fingerprint(text_col: str = "text", shingle_words: int = 2) -> Column:
    """Compute the bigint fingerprint of the full text, regardless of length and independently of other rows.

    Terms are lower-cased shingles of `shingle_words` words. A term that occurs n times votes with weight
    1 + ln n for the bits set in its hash and against the others; ties resolve to 0. A null text or one
    without words has fingerprint 0.
    """

    def compute_fingerprint(text: str) -> int:
        term_hashes, counts = np.unique(
            hash_shingles(text.lower().encode(), shingle_words), return_counts=True
        )
        return bitwise_majority_vote(
            term_hashes, np.rint(_WEIGHT_UNIT * (1 + np.log(counts)))
        )

    return fingerprint_column(sanitise_text(text_col), compute_fingerprint)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_fingerprint_pairs(
    df: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find all pairs of distinct `fingerprint` values within the Hamming radius.

    Returns `fingerprint` (the smaller value), `other` and `distance`. Fingerprints are deduplicated and
    nulls are dropped. Other columns are ignored, and empty input gives an empty result.
    """

    def emit_pairs(
        table: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> dict[str, np.ndarray]:
        fingerprints = table["fingerprint"].to_numpy()
        is_ascending = fingerprints[left] < fingerprints[right]
        return {
            "fingerprint": fingerprints[left[is_ascending]],
            "other": fingerprints[right[is_ascending]],
        }

    pairs = _search_within_radius(
        _count_by_fingerprint(df),
        radius,
        key_blocks,
        tile_rows,
        emit_pairs,
        "fingerprint bigint, other bigint",
    )
    return pairs.withColumn(
        "distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    )


def with_neighbour_counts(
    df: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Set `neighbours` to the number of other rows whose `fingerprint` is within the Hamming radius.

    `df` is read twice, so persist it first. Duplicate rows count as each other's neighbours, and a null
    fingerprint has none. All other columns are preserved, and empty input gives an empty result.
    """

    def count_neighbours(
        table: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> dict[str, np.ndarray]:
        counts = np.bincount(left, table["rows"].to_numpy()[right]).astype(np.int64)
        nonzero = np.flatnonzero(counts)
        return {
            "fingerprint": table["fingerprint"].to_numpy()[nonzero],
            "rows": counts[nonzero],
        }

    fingerprint_counts = _count_by_fingerprint(df)
    exact_counts = fingerprint_counts.filter(F.col("rows") > 1).withColumn(
        "rows", F.col("rows") - 1
    )
    near_counts = _search_within_radius(
        fingerprint_counts,
        radius,
        key_blocks,
        tile_rows,
        count_neighbours,
        "fingerprint bigint, rows bigint",
    )
    totals = checkpoint_dataframe(
        exact_counts.union(near_counts)
        .groupBy("fingerprint")
        .agg(F.sum("rows").alias("neighbours"))
    )
    wrapped = df.drop("neighbours").select("fingerprint", F.struct("*").alias("row"))
    return lookup_join(wrapped, totals, ["fingerprint"]).select(
        "row.*", F.zeroifnull("neighbours").alias("neighbours")
    )


def build_table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Build the bit mask that selects the key blocks of each permuted table."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > BITS:
        raise ValueError(
            f"The radius and at least one key block must add up to at most {BITS}."
        )
    block_masks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    return np.array(
        [sum(key_masks) for key_masks in combinations(block_masks, key_blocks)],
        np.uint64,
    ).view(np.int64)


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    non_null = df.filter(F.col("fingerprint").isNotNull())
    return checkpoint_dataframe(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    )


def _search_within_radius(
    fingerprint_counts: DataFrame,
    radius: int,
    key_blocks: int,
    tile_rows: int,
    reducer: PairReducer,
    schema: str,
) -> DataFrame:
    """Pass each ordered pair within the radius to `reducer` once, in the first table where its keys match."""
    masks = build_table_masks(radius, key_blocks)

    def deduplicate_and_reduce(
        table: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> dict[str, np.ndarray]:
        fingerprints = table["fingerprint"].to_numpy()
        table_ids = table["table"].to_numpy()[left]
        differing_bits = fingerprints[left] ^ fingerprints[right]
        is_first_match = np.ones(len(left), bool)
        for table_id, mask in enumerate(masks):
            is_first_match &= (table_id >= table_ids) | (differing_bits & mask != 0)
        return reducer(table, left[is_first_match], right[is_first_match])

    bucket_keys = F.array(
        [F.col("fingerprint").bitwiseAND(mask) for mask in masks.tolist()]
    )
    bucketed = fingerprint_counts.select(
        "*",
        F.posexplode(bucket_keys).alias("table", "bucket"),
        F.lit(True).alias("resident"),
    )
    return compare_in_buckets(
        bucketed, radius, deduplicate_and_reduce, schema, tile_rows
    )
