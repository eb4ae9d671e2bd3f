"""Group near-duplicates by SimHash, using an anchor-point join (Afrati et al., 2012).

The anchors are the codewords of a Hamming code. Its covering radius is 1, so every point has a home
anchor at most one bit away. Each point is replicated to every anchor within that radius plus the
threshold, which includes the home anchors of all its neighbours. At each anchor, the points whose home
it is are compared with all points replicated to it.

Over all 64 bits, a threshold of 3 would need ten thousand replicas, so the code is applied to each
half of the fingerprint instead. Fingerprints within 3 bits are within 1 bit in one of their halves, so
a per-half threshold of 1 misses no pairs and needs 32 replicas, spread over 2^27 anchors. Larger
distances use more, shorter parts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.components import connected_components, build_star_forest
from gaugehouse.llm.corpus import ROW_KEY, text_hash, sanitise_text, join_decisions
from gaugehouse.llm.hamming import TILE_ROWS, compare_in_buckets
from gaugehouse.llm.simhash import (
    BITS,
    fingerprint_column,
    hash_shingles,
    bitwise_majority_vote,
)
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.session import checkpoint_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_MAX_SUPPORTED_DISTANCE = 17


def shingle_simhash(text_col: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text with equally weighted shingles, after lower-casing ASCII letters."""

    def compute_fingerprint(text: str) -> int:
        hashes = hash_shingles(text.encode().lower(), shingle_words)
        return bitwise_majority_vote(hashes, np.ones(len(hashes)))

    return fingerprint_column(text_col, compute_fingerprint)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the bigint `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the document's connected component, including its own.

    A null text or one without words has fingerprint 0 and is linked like any other. Texts are never
    truncated, and duplicate rows are preserved. A row with a null id can link other rows but never supplies
    the component id, so a component with only such rows has a null id. Other columns are ignored, and empty
    input gives an empty result.
    """
    members = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties on the id are broken by a
    content hash. All texts without words form one group.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("text_hash") == F.col("first_hash")
    )
    duplicates = _assign_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter(F.col("first_hash").isNotNull())
    decisions = (
        duplicates.groupBy(*ROW_KEY)
        .agg(F.count_if(is_canonical).alias("firsts"))
        .filter(F.col("firsts") != 1)
    )
    decisions = checkpoint_dataframe(decisions)
    joined = join_decisions(documents, decisions)
    unique_rows = joined.filter(F.col("firsts").isNull()).select("document.*")
    if decisions.filter(F.col("firsts") > 1).isEmpty():
        return unique_rows
    canonical_row = F.min_by(
        "document", F.xxhash64(F.col("document").cast("string"))
    ).alias("document")
    return unique_rows.union(
        joined.filter(F.col("firsts") > 1)
        .groupBy(*ROW_KEY)
        .agg(canonical_row)
        .select("document.*")
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Map distinct `fingerprint` values to the smallest in their component (`root`), omitting the roots themselves.

    Each anchor emits only a spanning forest of its edges, so a large cluster of near-duplicates yields few rows.
    """

    def build_spanning_forest(
        table: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> dict[str, np.ndarray]:
        nodes = table["fingerprint"].to_numpy()
        return dict(
            zip(("node", "other"), build_star_forest(nodes[left], nodes[right]))
        )

    bucketed = replicate_to_anchors(fingerprints, max_distance)
    edges = compare_in_buckets(
        bucketed,
        max_distance,
        build_spanning_forest,
        "node bigint, other bigint",
        tile_rows,
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row for each part (`table`) of a fingerprint and each codeword (`bucket`) within two bits of it.

    `resident` marks the home anchor. Bit i of a part has position i + 1, and a codeword is a part
    whose syndrome, the XOR of the positions of its set bits, is zero.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}."
        )
    num_parts = max_distance // 2 + 1
    part_bits = BITS // num_parts
    check_bits = (part_bits + 1).bit_length() - 1
    code_length = 2**check_bits - 1

    word = F.col("word")
    syndrome = F.col("syndrome")
    first_flip = F.col("flipped")
    words = [
        F.shiftrightunsigned("fingerprint", part * part_bits).bitwiseAND(
            2**code_length - 1
        )
        for part in range(num_parts)
    ]
    parity_masks = [
        sum(1 << bit for bit in range(code_length) if (bit + 1) >> check & 1)
        for check in range(check_bits)
    ]
    parities = [
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, check)
        for check, mask in enumerate(parity_masks)
    ]
    # Flipping any two bits whose positions XOR to the syndrome gives a codeword. Position 0 means no flip.
    second_flip = first_flip.bitwiseXOR(syndrome)
    return (
        fingerprints.select(
            "fingerprint", F.posexplode(F.array(words)).alias("table", "word")
        )
        .withColumn("syndrome", sum(parities))
        .withColumn("flipped", F.explode(F.sequence(F.lit(0), F.lit(code_length))))
        .filter((first_flip == 0) | (first_flip < second_flip))
        .select(
            "table",
            word.bitwiseXOR(_bit_mask(first_flip))
            .bitwiseXOR(_bit_mask(second_flip))
            .alias("bucket"),
            "fingerprint",
            (first_flip == 0).alias("resident"),
        )
    )


def _bit_mask(position: Column) -> Column:
    return F.shiftrightunsigned(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position), 1
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus the canonical row's key if its group has more than one row."""
    fingerprint = shingle_simhash(sanitise_text(), shingle_words).alias("fingerprint")
    fingerprinted = checkpoint_dataframe(
        documents.select("doc_id", text_hash(), fingerprint)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    fingerprint_counts = checkpoint_dataframe(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    roots = find_fingerprint_components(fingerprint_counts, max_distance)

    components = lookup_join(fingerprint_counts, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = (
        components.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 1)
        .select(
            "root",
            F.col("first.doc_id").alias("first_id"),
            F.col("first.text_hash").alias("first_hash"),
        )
    )
    fingerprinted = lookup_join(fingerprinted, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return lookup_join(fingerprinted, checkpoint_dataframe(groups), ["root"])
