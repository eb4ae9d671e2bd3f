"""Tests for SimHash fingerprints, similarity scores and Hamming-distance search with block tables."""

from collections import Counter
from itertools import combinations
from math import log

import pytest
import xxhash

from gaugehouse.llm.fingerprints import (
    find_fingerprint_pairs,
    fingerprint,
    fingerprint_similarity,
    with_neighbour_counts,
)
from gaugehouse.llm.simhash import as_hex
from gaugehouse.session import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_near_duplicates import generate_clustered_fingerprints
from tests.support import to_sorted_tuples


def reference_fingerprint(text: str | None) -> str:
    words = (text or "").lower().encode().split()
    term_counts = Counter(
        b" ".join(words[start : start + 2])
        for start in range(max(len(words) - 1, min(len(words), 1)))
    )
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term, 42), round(256 * (1 + log(count))))
        for term, count in term_counts.items()
    ]
    bit_sums = (
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return (
        f"{sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0):016x}"
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_edge_case_fingerprints_match_reference(spark):
    result_df = create_documents_df(spark, make_edge_case_documents()).select(
        "doc_id", as_hex(fingerprint())
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, reference_fingerprint(text))
        for doc_id, text in make_edge_case_documents()
    )


def test_similarity_decreases_as_more_words_are_replaced(spark):
    def make_edited_pair(seed, num_replaced):
        original, replacement = (
            generate_text(text_seed, 400, "abcdefghijklmnopqrstuvwxyz").split()
            for text_seed in (seed, seed + 1000)
        )
        return (
            num_replaced,
            " ".join(original),
            " ".join(replacement[:num_replaced] + original[num_replaced:]),
        )

    pairs = [
        make_edited_pair(seed, num_replaced)
        for seed in range(30)
        for num_replaced in (0, 10, 200, 400)
    ]
    pairs_df = create_small_dataframe(
        spark, pairs, "replaced int, text string, edited string"
    )
    scored_df = pairs_df.select(
        "replaced",
        fingerprint_similarity(fingerprint(), fingerprint("edited")).alias("likeness"),
    )
    means = [
        mean
        for _, mean in to_sorted_tuples(scored_df.groupBy("replaced").avg("likeness"))
    ]
    assert means == pytest.approx([1, 0.93, 0.68, 0.5], abs=0.04)


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile_rows"),
    [(3, 3, 99), (3, 1, 2), (7, 2, 99), (0, 1, 99)],
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, radius, key_blocks, tile_rows
):
    fingerprints = generate_clustered_fingerprints(radius)
    input_df = create_small_dataframe(
        spark,
        [(fp,) for fp in [*fingerprints, fingerprints[0], None]],
        "fingerprint bigint",
    )
    expected = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert (
        to_sorted_tuples(
            find_fingerprint_pairs(input_df, radius, key_blocks, tile_rows)
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_neighbour_counts_include_duplicates(spark):
    fingerprints = generate_clustered_fingerprints(3)
    fingerprints += [fingerprints[7]] * 200
    rows = [(fp, "mine", "mine") for fp in [*fingerprints, None]]
    input_df = create_small_dataframe(
        spark, rows, "fingerprint bigint, neighbours string, row string"
    )
    result_df = with_neighbour_counts(input_df, tile_rows=3)
    expected = [
        (
            fp,
            "mine",
            sum(hamming_distance(fp, other) <= 3 for other in fingerprints) - 1,
        )
        for fp in fingerprints
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [*expected, (None, "mine", 0)]
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, []).withColumn("fingerprint", fingerprint())
    assert (
        find_fingerprint_pairs(empty_df).isEmpty()
        and with_neighbour_counts(empty_df).isEmpty()
    )
