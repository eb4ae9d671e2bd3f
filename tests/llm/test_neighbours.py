"""Tests for one-bit quantisation error bounds and nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from gaugehouse.llm.bit_codes import Quantiser
from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.neighbours import build_index, find_nearest_neighbours
from gaugehouse.llm.queries import embedding_neighbours
from gaugehouse.session import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def reference_neighbours(rows, query_ids, k):
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}
    for query_id in query_ids:
        query = vectors[query_id]
        similarities = {
            vec_id: query @ vector / np.linalg.norm(query) / np.linalg.norm(vector)
            for vec_id, vector in vectors.items()
        }
        nearest_ids = sorted(
            similarities.keys() - {query_id},
            key=lambda vec_id: (-similarities[vec_id], vec_id),
        )[:k]
        yield from (
            (query_id, rank, vec_id, similarities[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        )


def recall(actual, expected) -> float:
    exact_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [
        (score, exact_scores[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in exact_scores
    ]
    assert len(actual) == len(exact_scores) and all(
        score == pytest.approx(exact_score, abs=1e-14) for score, exact_score in hits
    )
    return len(hits) / len(exact_scores)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_estimates_are_unbiased_and_within_error_bounds(dimensions):
    vectors = np.random.default_rng(1).normal(0.5, 1, (600, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantiser = Quantiser.around(unit_vectors.mean(axis=0), least_bits=256, seed=0)
    codes = quantiser.encode(unit_vectors[100:])
    estimates, errors = quantiser.estimate(unit_vectors[:100], codes)
    z_scores = (estimates - unit_vectors[:100] @ unit_vectors[100:].T) / errors
    assert (
        codes.bits.shape == (500, 32 if dimensions <= 256 else 40)
        and np.median(errors) < 0.05
    )
    assert abs(z_scores.mean()) < 0.1 and (np.abs(z_scores) > 3).mean() < 0.005


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = reference_neighbours(rows, range(0, len(rows), 50), 5)
    assert (
        recall(to_sorted_tuples(embedding_neighbours(spark, data_dir)), expected) > 0.98
    )


@pytest.mark.usefixtures("as_if_large")
def test_search_matches_reference_with_many_blocks_and_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 20))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    input_df = create_vectors_df(spark, rows)
    result_df = find_nearest_neighbours(
        build_index(input_df),
        input_df.filter("vec_id < 100"),
        k=4,
        block_components=40 * 64,
    )
    assert_same_rows(result_df, reference_neighbours(rows, range(100), 4))


def test_wider_error_bounds_improve_recall(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(1000, 64)).tolist()))
    index = build_index(create_vectors_df(spark, rows), code_bits=64)
    expected = list(reference_neighbours(rows, range(30), 5))
    narrow_df, wide_df = (
        find_nearest_neighbours(
            index, create_vectors_df(spark, rows[:30]), 5, bound_width
        )
        for bound_width in (-1, 3)
    )
    assert (
        recall(to_sorted_tuples(narrow_df), expected)
        < 0.9
        < recall(to_sorted_tuples(wide_df), expected)
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    input_df = create_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    )
    cos_45 = 0.5**0.5
    assert_same_rows(
        find_nearest_neighbours(build_index(input_df), input_df, k=5),
        [
            (1, 1, 2, cos_45),
            (1, 2, 3, -1),
            (2, 1, 1, cos_45),
            (2, 2, 3, -cos_45),
            (3, 1, 2, -cos_45),
            (3, 2, 1, -1),
        ],
    )


def test_handles_empty_index_and_empty_query_set(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = create_vectors_df(spark, [])
    assert find_nearest_neighbours(build_index(empty_df), vectors_df, k=5).isEmpty()
    assert find_nearest_neighbours(build_index(vectors_df), empty_df, k=5).isEmpty()
