"""Tests that sequence packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

import zlib
from collections import Counter
from itertools import product
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.packing import (
    CAPACITY,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from gaugehouse.llm.packing_plan import solve_bounded_knapsack, plan_layouts
from gaugehouse.llm.queries import packed_pieces
from tests.llm.support import create_documents_df, make_edge_case_documents
from tests.support import to_sorted_tuples


def validate_and_count_planned_sequences(
    length_counts: dict[int, int], capacity: int = CAPACITY
) -> int:
    """Build a packing plan, assert that it covers exactly the given pieces and return its sequence count."""
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(length_counts)] = list(length_counts.values())
    layouts = plan_layouts(histogram)
    for layout in layouts:
        assert sum(layout.lengths) <= capacity
        np.subtract.at(histogram, list(layout.lengths), layout.sequences)
    assert not histogram.any() and len(layouts) < 3 * capacity
    return sum(layout.sequences for layout in layouts)


def validate_and_count_packed_sequences(pieces, capacity: int = CAPACITY) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 20), st.integers(1, 9), st.integers(1, 6)),
        min_size=1,
        max_size=4,
    )
)
def test_knapsack_matches_brute_force(items):
    sizes, values, limits = np.array(items).T
    counts = solve_bounded_knapsack(sizes, values.astype(float), limits, 20)
    feasible_solutions = (
        solution
        for solution in product(*(range(limit + 1) for limit in limits))
        if sizes @ solution <= 20
    )
    assert sizes @ counts <= 20 and (counts <= limits).all()
    assert values @ counts == max(values @ solution for solution in feasible_solutions)


def test_plan_is_optimal_on_greedy_packing_worst_case():
    assert (
        validate_and_count_planned_sequences(
            {2050: 600, 1028: 600, 1026: 600, 1020: 1200}
        )
        == 900
    )


def test_plan_for_billions_of_documents_is_compact_and_near_optimal():
    length_counts = Counter(
        np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % CAPACITY + 1
    )
    length_counts = {length: count * 100_000 for length, count in length_counts.items()}
    assert (
        validate_and_count_planned_sequences(length_counts)
        <= 1.001
        * sum(length * count for length, count in length_counts.items())
        / CAPACITY
    )


@settings(max_examples=20, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=8))
def test_plan_covers_any_histogram_exactly(length_counts):
    assert validate_and_count_planned_sequences(length_counts, capacity=30) <= sum(
        length_counts.values()
    )


def test_sample_corpus_packing_is_lossless_and_near_optimal(
    spark, sample_dir, plain_ids
):
    expected = []
    for doc_id, text in (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        token_ids = np.array(plain_ids(text), "<u4")
        pieces = np.split(token_ids, range(CAPACITY, len(token_ids), CAPACITY))
        expected += [
            (doc_id, index, index * CAPACITY, len(piece), zlib.crc32(piece))
            for index, piece in enumerate(pieces)
        ]
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert to_sorted_tuples(piece[:5] for piece in packed_rows) == to_sorted_tuples(
        expected
    )
    assert (
        validate_and_count_packed_sequences(packed_rows)
        <= ceil(sum(piece.length for piece in packed_rows) / CAPACITY) + 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, plain_ids):
    packed_df = pack_pieces(
        split_into_pieces(
            create_documents_df(spark, make_edge_case_documents()),
            vocabulary,
            capacity=100,
        ),
        capacity=100,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_packed_sequences(pieces, capacity=100) == len(sequences)
    tokens_by_sequence = {
        sequence_id: np.frombuffer(sequence.ids, "<u4").tolist()
        for sequence_id, sequence in sequences.items()
    }
    actual = [
        (
            piece.doc_id,
            piece.start,
            tokens_by_sequence[piece.sequence_id][piece.offset :][: piece.length],
        )
        for piece in pieces
    ]
    tokenized_docs = [
        (doc_id, plain_ids(text)) for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, start, token_ids[start : start + 100])
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 100)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_large")
def test_identical_pieces_are_distributed_across_partitions(spark):
    values = {"doc_id": 1, "piece": 0, "length": 10, "number": "mine", "offset": "mine"}
    columns = {name: F.lit(value) for name, value in values.items()}
    packed_df = pack_pieces(
        spark.range(5000, numPartitions=10).withColumns(columns), capacity=100
    )
    assert (
        validate_and_count_packed_sequences(
            packed_df.filter("number = 'mine'").collect(), capacity=100
        )
        == 500
    )
    assert (
        packed_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 2000
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark, vocabulary):
    assert pack_pieces(
        split_into_pieces(create_documents_df(spark, []), vocabulary)
    ).isEmpty()
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 2"):
        pack_pieces(
            split_into_pieces(
                create_documents_df(spark, [(1, "three more ids")]), vocabulary
            ),
            capacity=2,
        )
