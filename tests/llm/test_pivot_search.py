"""Tests for the pivot index against a brute-force top-k search."""

from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from objectframe.llm import annuli, jobs
from objectframe.llm.pivot_search import PivotIndex, quantize
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import assert_rows, rows

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def reference_top_k(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = (
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
        )
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_handles_clustered_duplicate_and_unnormalized_vectors_in_small_blocks(frame):
    rng = np.random.default_rng(1)
    points = rng.integers(-300, 300, (6, 5))[rng.integers(6, size=900)]
    points += rng.integers(-9, 9, (900, 5))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    index = PivotIndex.build(
        frame(VECTOR_SCHEMA, *vectors), pivots=8, sample_rows=100, block_rows=64
    )
    result_df = index.search(frame(VECTOR_SCHEMA, *vectors[::4]), 5)
    assert_rows(result_df, reference_top_k(vectors[::4], vectors, 5))


def test_search_skips_pivots_pruned_by_bound(frame):
    centers = [[1000, 0], [0, 1000], [-1000, 0], [0, -1000]]
    vectors = [(n, [*centers[n % 4], n % 7]) for n in range(80)]
    index = PivotIndex.build(frame(VECTOR_SCHEMA, *vectors), pivots=4)
    patcher = mock.patch.object(
        PivotIndex, "_visit", autospec=True, side_effect=PivotIndex._visit
    )
    with patcher as visit_spy:
        assert_rows(
            index.search(frame(VECTOR_SCHEMA, *vectors), 3),
            reference_top_k(vectors, vectors, 3),
        )
    assert [call.args[1].count() for call in visit_spy.call_args_list] == [80, 0]


def test_large_pivot_partition_is_split_into_cells_and_most_are_pruned(frame):
    angles = np.linspace(0, np.pi, 600)
    points = (10_000 * np.column_stack((np.cos(angles), np.sin(angles)))).astype(
        np.int64
    )
    vectors = list(enumerate(points.tolist()))
    index = PivotIndex.build(frame(VECTOR_SCHEMA, *vectors), pivots=1, block_rows=50)
    patcher = mock.patch.object(
        PivotIndex, "_visit", autospec=True, side_effect=PivotIndex._visit
    )
    with patcher as visit_spy:
        result_df = index.search(frame(VECTOR_SCHEMA, *vectors[::6]), 3)
    assert_rows(result_df, reference_top_k(vectors[::6], vectors, 3))
    assert len(index.cells.pivot) == 12 and visit_spy.call_args.args[1].count() < 100


def test_ring_search_terminates_early_with_exact_results():
    angles = np.random.default_rng(2).uniform(0, np.pi, 8192)
    points = (10_000 * np.column_stack((np.cos(angles), np.sin(angles)))).astype(
        np.int64
    )
    radii = annuli.pairwise_distances(points, np.array([[10_000.0, 0]]))[:, 0]
    entries = pa.table(
        {"id": np.arange(8192), "vector": points.tolist(), "distance": radii}
    )
    queries = entries[:40].append_column("floor", [np.full(40, annuli.NO_SCORE)])
    with mock.patch.object(annuli, "_products", wraps=annuli._products) as products_spy:
        _, neighbor_ids = annuli.search_rings(queries, entries, 5)
    vectors = list(enumerate(points.tolist()))
    assert neighbor_ids.ravel().tolist() == [
        row[2] for row in reference_top_k(vectors[:40], vectors, 5)
    ]
    n_scored_pairs = sum(
        len(call.args[0]) * len(call.args[1]) for call in products_spy.call_args_list
    )
    assert n_scored_pairs < 0.2 * 40 * 8192


def test_handles_edge_case_vectors(frame):
    large_norm = [(7, [2**30 + 1, 2**30]), (8, [2**30, 2**30 + 1])]
    valid = [
        (1, [1, 2]),
        (2, [1, 2]),
        (2, [-5, 0]),
        (3, []),
        (4, [0, 1, 9]),
        *large_norm,
    ]
    invalid = [(None, [9, 9]), (5, None), (6, [1, None]), (9, [2**62, 2**62])]
    vectors_df = with_conflicting_columns(
        frame(VECTOR_SCHEMA, *valid, valid[0], *invalid)
    )
    result_df = PivotIndex.build(vectors_df, pivots=3).search(vectors_df, 10)
    assert_rows(result_df, reference_top_k(valid, [*valid, valid[0]], 10))


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(frame):
    vectors = [[-0.001, 0.5], [], None, [None], [math.nan], [-math.inf]]
    vectors_df = frame("vec_id long, embedding array<float>", *enumerate(vectors))
    assert rows(vectors_df.select(quantize(F.col("embedding")))) == [
        ([-1, 128],),
        ([],),
        *[(None,)] * 4,
    ]
    with pytest.raises(TypeError, match="integers"):
        PivotIndex.build(vectors_df)


def test_handles_empty_index(frame):
    assert (
        rows(
            PivotIndex.build(frame(VECTOR_SCHEMA)).search(
                frame(VECTOR_SCHEMA, (1, [1])), 5
            )
        )
        == []
    )


def test_job_matches_reference_on_sample_corpus(spark, export):
    embeddings = read_rows(export, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    queries = [row for row in vectors if row[0] % 50 == 0]
    assert_rows(jobs.exact_top_k(spark, export), reference_top_k(queries, vectors, 5))
