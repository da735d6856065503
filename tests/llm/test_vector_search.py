"""Test exact top-k search against brute-force inner products computed with Python integers."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from foldwise.llm.vector_search import (
    quantize,
    segment_lengths,
    segment_statistics,
    top_k,
)
from tests.llm.samples import create_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, vectors, k, exclude_self=True):
    def clamped_dot_product(a, b):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in sorted(queries.items())
        for candidate_ids in [
            (key for key in vectors if key != query_id or not exclude_self)
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-clamped_dot_product(query, vectors[key]), key)
                for key in candidate_ids
            )[:k],
            start=1,
        )
    ]


def test_distance_lower_bounds_tighten_with_shorter_segments():
    a, b = np.random.default_rng(0).normal(size=(2, 500, 67))
    bounds = [
        np.square(segment_statistics(a, length) - segment_statistics(b, length)).sum(
            axis=1
        )
        for length in segment_lengths(67)
    ]
    assert segment_lengths(67) == [32, 8, 2]
    for coarse, fine in pairwise([*bounds, np.square(a - b).sum(axis=1)]):
        assert (coarse <= fine + 1e-9).all()


@pytest.mark.parametrize("smooth", [False, True])
def test_pruning_preserves_exact_top_k_with_ties(spark, smooth):
    values = np.random.default_rng(1).integers(-9, 10, (7000, 17))
    values[::3] = values[0]
    vectors = dict(enumerate((values.cumsum(axis=1) if smooth else values).tolist()))
    queries = {key: vectors[key] for key in range(0, 7000, 350)}
    candidates_df = create_df(spark, reversed(vectors.items()), VECTOR_SCHEMA).coalesce(
        2
    )
    result_df = top_k(
        create_df(spark, queries.items(), VECTOR_SCHEMA),
        candidates_df,
        10,
        block_bytes=5000,
    )
    assert sorted(result_df.collect()) == reference_top_k(queries, vectors, 10)


@pytest.mark.parametrize(("k", "exclude_self"), [(2, False), (50, True)])
def test_top_k_handles_edge_case_vectors(spark, k, exclude_self):
    valid_vectors = {
        1: [1, 2, 3],
        2: [1, 2, 3],
        3: [0, 0, 0],
        4: [],
        5: [-7],
        6: [2**62, -(2**62), 1, 5],
        7: [-(2**63), 2**40],
        8: [2**53 + 1, 0, 0],
    }
    rows = [
        *valid_vectors.items(),
        (1, [1, 2, 3]),
        (2, [0, 9]),
        (None, [1]),
        (9, None),
        (10, [1, None]),
    ]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"score": lit("x"), "rank": lit("x")}
    )
    result_df = top_k(vectors_df, vectors_df, k, exclude_self)
    assert sorted(result_df.collect()) == reference_top_k(
        valid_vectors, valid_vectors, k, exclude_self
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_df(spark, [(1, [1]), (2, [2])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )


def test_quantize_floors_values_and_rejects_non_finite_embeddings(spark):
    embeddings = [
        [0.5, -0.0001, 3e38, -3e38],
        [],
        [1, None],
        [float("nan")],
        [float("-inf")],
        None,
    ]
    df = create_df(
        spark, enumerate(embeddings), "id int, embedding array<float>"
    ).orderBy("id")
    actual = [row[0] for row in df.select(quantize(col("embedding"), 1024)).collect()]
    assert actual == [[512, -1, 2**63 - 1, -(2**63)], [], None, None, None, None]
