"""Tests for vector search, using brute-force k-NN as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playtrail.llm.queries import nearest_vectors
from playtrail.llm.vector_search import VectorIndex
from tests.builders import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.task_log import watched_tasks

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], query_stride: int, k: int = 5) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    norms = np.sqrt((vectors**2).sum(axis=1))
    expected = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        nearest = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][
            :k
        ]
        for rank, row in enumerate(nearest, 1):
            expected.append(
                (ids[query], rank, ids[row], pytest.approx(scores[row], abs=1e-12))
            )
    return expected


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_nearest_vectors_recall_is_at_least_90_percent(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    expected = brute_force_knn(
        collect_sorted_rows(spark.read.parquet(f"{dataset_dir}/embeddings.parquet")), 50
    )
    actual = collect_sorted_rows(nearest_vectors(spark, dataset_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_need_few_probes_and_calibration_generalizes(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 16))
    rows = list(
        enumerate(rng.normal(centroids[rng.integers(0, 60, 6000)], 0.3).tolist())
    )
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    index = VectorIndex.build(
        vectors_df, leaf_rows=32, branching=8, sample_values=32_000
    )
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    num_probes = index.calibrate(queries_df, 5, trials=100).visits
    assert num_probes < len(index.leaf_sizes.value) / 8
    assert (
        recall(
            collect_sorted_rows(index.search(queries_df, 5, num_probes)),
            brute_force_knn(rows, 7),
        )
        >= 0.9
    )


def test_probing_all_leaves_is_exact_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 9))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    index = VectorIndex.build(vectors_df, leaf_rows=16, page_rows=20)
    assert index.pages.selectExpr("max(size(entries))").first()[0] < 50
    assert collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 10 = 0"), 5, 10_000)
    ) == brute_force_knn(rows, 10)


def test_duplicate_vectors_are_indexed_but_pruned_when_outside_top_k(spark):
    vectors = np.random.default_rng(5).normal(size=(6000, 6))
    vectors[200:] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    shuffle_records = {}
    index = VectorIndex.build(vectors_df, leaf_rows=32, page_rows=4)
    assert index.pages.selectExpr("sum(size(entries))").first()[0] == len(rows)
    queries_df = vectors_df.filter("vec_id % 3000 = 0")
    for k in (31, 32):
        with watched_tasks(spark) as tasks:
            assert collect_sorted_rows(
                index.search(queries_df, k, 10_000)
            ) == brute_force_knn(rows, 3000, k)
        shuffle_records[k] = sum(task.received for task in tasks)
    assert 5 * shuffle_records[31] < shuffle_records[32]
    assert index.calibrate(queries_df, 100) == (1, 1.0)


def test_queries_are_shuffled_once_per_page_group(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(3000, 4)).tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    shuffle_records = {}
    index = VectorIndex.build(vectors_df, leaf_rows=1000, page_rows=10)
    queries_df = vectors_df.filter("vec_id % 375 = 0").repartitionByRange(8, "vec_id")
    for pages_per_group in (1, 32):
        with watched_tasks(spark) as tasks:
            assert collect_sorted_rows(
                index.search(queries_df, 5, 100, shelf_pages=pages_per_group)
            ) == brute_force_knn(rows, 375)
        shuffle_records[pages_per_group] = sum(task.received for task in tasks)
    assert 3 * shuffle_records[32] < shuffle_records[1]


def test_search_returns_k_neighbours_when_leaves_are_smaller_than_k(spark):
    vectors_df = spark.createDataFrame(
        list(enumerate(np.random.default_rng(3).normal(size=(200, 4)).tolist())), SCHEMA
    )
    assert (
        VectorIndex.build(vectors_df, leaf_rows=1)
        .search(vectors_df, 12, visits=1)
        .count()
        == 200 * 12
    )


def test_skips_invalid_vectors_and_keeps_valid_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300]),
        (2, [-1e-300]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    vectors_df = with_conflicting_columns(vectors_df, "leaf", "score", "query_id")
    index = VectorIndex.build(vectors_df)
    actual = collect_sorted_rows(
        index.search(vectors_df, 5, index.calibrate(vectors_df, 5).visits)
    )
    assert [row[:3] for row in actual] == [
        (0, 1, 1),
        (0, 2, 2),
        (1, 1, 0),
        (1, 2, 2),
        (2, 1, 1),
        (2, 2, 0),
    ]
    assert [row[3] for row in actual[:2]] == pytest.approx([0.5**0.5, -1])


def test_empty_input_returns_no_rows(spark):
    vectors_df = spark.createDataFrame([], SCHEMA)
    index = VectorIndex.build(vectors_df)
    assert (
        index.search(vectors_df, 5, index.calibrate(vectors_df, 5).visits).collect()
        == []
    )
