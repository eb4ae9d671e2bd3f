"""Tests for near-duplicate detection against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from gaugehouse.llm.components import connected_components
from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.hamming import _tile_skewed_buckets
from gaugehouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
    replicate_to_anchors,
)
from gaugehouse.llm.queries import near_duplicate_components
from gaugehouse.llm.simhash import as_hex
from gaugehouse.session import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * bit_column.count("1") > len(hash_bits)]
            for bit_column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def reference_groups(fingerprints, max_distance: int) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return groups


def reference_components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_groups((fp for _, fp in doc_fingerprints), 3)
    candidates = sorted(pair for pair in doc_fingerprints if pair[0] is not None)
    return to_sorted_tuples(
        (
            doc_id,
            f"{fp:016x}",
            next(
                (
                    candidate_id
                    for candidate_id, candidate_fp in candidates
                    if candidate_fp in groups[fp]
                ),
                None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def generate_clustered_fingerprints(radius: int) -> list[int]:
    """Generate fingerprints by random walk, so many pairs fall just inside or outside any small Hamming radius."""
    rng, fingerprints = random.Random(radius), set()
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(12):
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(bits - 2**63)
    return sorted(fingerprints)


def test_sample_corpus_components_match_reference(spark, sample_dir):
    expected = reference_components(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert to_sorted_tuples(near_duplicate_components(spark, sample_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_reference_with_edge_cases_and_many_near_duplicates(spark):
    rows = make_edge_case_documents() + [
        (doc_id, f"{generate_text(0, 300)} {generate_text(doc_id, doc_id % 9)}")
        for doc_id in range(60)
    ]
    result_df = find_near_duplicate_groups(create_documents_df(spark, rows))
    assert to_sorted_tuples(
        result_df.withColumn("fingerprint", as_hex("fingerprint"))
    ) == reference_components(rows)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 99), (1, 99), (3, 99), (3, 2), (6, 99)]
)
def test_anchor_bucketing_preserves_connected_components(spark, distance, tile_rows):
    fingerprints = generate_clustered_fingerprints(distance)
    input_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    expected = [
        (fp, min(group))
        for fp, group in reference_groups(fingerprints, distance).items()
        if fp != min(group)
    ]
    assert (
        to_sorted_tuples(find_fingerprint_components(input_df, distance, tile_rows))
        == expected
    )


def test_fingerprint_is_replicated_to_exactly_the_codewords_within_two_bits(spark):
    def is_codeword(word):
        return not any(
            sum(word >> bit & (bit + 1) >> parity_bit & 1 for bit in range(31)) % 2
            for parity_bit in range(5)
        )

    for low_half in (0, 0x2468ACE1):
        hamming_ball = {
            low_half ^ 1 << i >> 1 ^ 1 << j >> 1 for i in range(32) for j in range(32)
        }
        replicated_df = replicate_to_anchors(
            create_small_dataframe(spark, [(low_half,)], "fingerprint bigint"), 3
        ).filter("table = 0")
        expected = [
            (word, (word ^ low_half).bit_count() <= 1)
            for word in sorted(hamming_ball)
            if is_codeword(word)
        ]
        assert to_sorted_tuples(replicated_df.select("bucket", "resident")) == expected


def test_skewed_bucket_is_split_into_small_tiles(spark):
    skewed_df = spark.range(3000).select(F.shiftleft("id", 32).alias("fingerprint"))
    tile_counts_df = (
        _tile_skewed_buckets(
            replicate_to_anchors(skewed_df, 3).filter("table = 0"), tile_rows=200
        )
        .groupBy("bucket", "tile")
        .count()
    )
    assert tile_counts_df.agg(F.max("count")).first()[0] < 500


@pytest.mark.usefixtures("as_if_large")
def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(500), 500)
    edges_df = create_small_dataframe(
        spark,
        [*zip(nodes, nodes[1:]), (700, 700), (801, 800)],
        "node bigint, other bigint",
    )
    assert to_sorted_tuples(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 500)),
        (801, 800),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_documents() + [
        (5, generate_text(5)),
        (3, generate_text(5).upper()),
        (None, generate_text(5)),
        (4, generate_text(1008)),
    ]
    input_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_ids = [None, -(2**63), 3, 4, 1003, 1004, 1005, 1006, 1007, 1008, 2**63 - 1]
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "row")) == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
