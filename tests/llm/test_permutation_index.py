"""Tests that the permutation index achieves high nearest-neighbour recall and returns exact scores."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quartermill.llm import permutation_index, queries
from quartermill.llm.permutation_index import (
    SearchParams,
    Pivots,
    build_index,
    calibrate,
    search,
)
from tests.llm.conftest import with_clashing_columns
from tests.support.comparison import collect_sorted_tuples


def _make_embeddings(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def _compute_recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k, also asserting ranks and scores. IDs are row indices, and every 20th row is a query."""
    by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in results:
        assert (
            score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
            and vec_id != query_id
        )
        by_query[query_id].append((-score, vec_id))
        assert rank == len(by_query[query_id])
    assert list(by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        exact_neighbours = [
            i
            for i in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if i != query_id
        ]
        hits += len({vec_id for _, vec_id in neighbours} & set(exact_neighbours[:k]))
    return hits / len(results)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_tables(spark, sample_root, scale):
    table = pq.read_table(sample_root / scale / "embeddings.parquet").sort_by("vec_id")
    results = collect_sorted_tuples(
        queries.nearest_embeddings(spark, str(sample_root / scale))
    )
    assert (
        _compute_recall(results, np.array(table["embedding"].to_pylist()), 20) >= 0.93
    )


def test_recall_on_clustered_unnormalized_vectors_across_shards(spark):
    rng = np.random.default_rng(1)
    clusters = np.where(np.arange(4000) % 3 == 0, 0, rng.integers(30, size=4000))
    vectors = rng.normal(size=(30, 24))[clusters] + 0.4 * rng.normal(size=(4000, 24))
    vectors *= rng.uniform(0.8, 1.2, (4000, 1))
    df = _make_embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, max_pivots=256, prefix=24, max_shard_rows=500)
    params = calibrate(index, 10)
    assert (
        params.reach < 128
        and max(
            size
            for _, size in collect_sorted_tuples(index.entries.groupBy("shard").count())
        )
        < 600
    )
    assert (
        _compute_recall(
            collect_sorted_tuples(
                search(index, df.filter("vec_id % 20 = 0"), 10, params, 50)
            ),
            vectors,
            10,
        )
        >= 0.9
    )


def test_posting_lists_compute_footrule_distance():
    rng = np.random.default_rng(2)
    permutations = [rng.permutation(12)[:5].tolist() for _ in range(30)]
    entries = pa.table(
        {"id": range(30), "vector": [[1.0]] * 30, "permutation": permutations}
    )
    ranks = np.array(
        [
            [(*permutation, pivot).index(pivot) for pivot in range(12)]
            for permutation in permutations
        ]
    )
    distances = permutation_index._Shard(entries, Pivots(np.ones((12, 1)), 5)).footrule(
        np.array(permutations[0])
    )
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        _make_embeddings(spark, [*rows, *zip(range(20, 999, 20), invalid_vectors)])
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 3, 2),
        (0, 2, 9, 2),
        (0, 3, 4, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = build_index(_make_embeddings(spark, rows))
    assert calibrate(index, 5) == SearchParams(len(rows), 1.0)
    assert search(index, _make_embeddings(spark, [(0, [1.0])]), 5).count() == 0
