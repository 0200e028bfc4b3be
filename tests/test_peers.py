"""Tests for clustering and nearest-peer search, checked against brute-force pairwise distances."""

import numpy as np
import pytest

from quartermill.operators.nearest_peers import find_nearest_peers
from quartermill.operators.peers import COORDINATES, cluster_points
from quartermill.plans import shared_models
from tests.support import brute_force
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import make_dataframe

POINTS_SCHEMA = "symbol string, " + ", ".join(f"{name} double" for name in COORDINATES)


def _make_points_df(spark, points: dict[str, np.ndarray]):
    return make_dataframe(
        spark, POINTS_SCHEMA, [(symbol, *point) for symbol, point in points.items()]
    )


def assert_exact_nearest_neighbours(
    actual: list[tuple], points: dict[str, np.ndarray]
) -> None:
    ranks = range(1, min(5, len(points) - 1) + 1)
    assert [row[:2] for row in actual] == [
        (symbol, rank) for symbol in sorted(points) for rank in ranks
    ]
    assert len(
        {(symbol, peer) for symbol, _, peer, _ in actual if peer != symbol}
    ) == len(actual)
    all_points = np.array(list(points.values()))
    sorted_distances = {
        symbol: np.sort(np.linalg.norm(all_points - point, axis=1))
        for symbol, point in points.items()
    }
    for symbol, rank, peer, distance in actual:
        assert distance == pytest.approx(
            np.linalg.norm(points[symbol] - points[peer]), abs=1e-9
        )
        assert distance == pytest.approx(sorted_distances[symbol][rank], abs=1e-9)


def test_nearest_peers_match_brute_force(spark, data_dir):
    actual = collect_sorted_tuples(shared_models.approx_nearest_peers(spark, data_dir))
    assert_exact_nearest_neighbours(actual, brute_force.compute_peer_vectors(data_dir))


@pytest.mark.parametrize("cell_size", [4, 1000])
def test_nearest_peers_are_exact_for_any_cell_size_with_duplicate_points(
    spark, cell_size
):
    coordinates = np.random.default_rng(5).standard_t(2, (900, 4))
    coordinates[:300] = 0
    points = {f"P{index}": point for index, point in enumerate(coordinates)}
    assert_exact_nearest_neighbours(
        collect_sorted_tuples(
            find_nearest_peers(_make_points_df(spark, points), 5, cell_size)
        ),
        points,
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_peer_search_handles_fewer_than_k_symbols(spark, count):
    points = {f"P{index}": np.full(4, float(index**2)) for index in range(count)}
    assert_exact_nearest_neighbours(
        collect_sorted_tuples(find_nearest_peers(_make_points_df(spark, points), 5)),
        points,
    )


def test_clustering_converges(spark, data_dir, warehouse):
    expected = brute_force.compute_peer_vectors(data_dir)
    actual = collect_sorted_tuples(
        shared_models.peer_clusters(spark, data_dir, warehouse.path)
    )
    assert [row[0] for row in actual] == sorted(expected)
    points = np.array([row[1:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    assert points == pytest.approx(
        np.array([expected[row[0]] for row in actual]), abs=1e-9
    )
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert [row[6] for row in actual] == pytest.approx(distances.min(axis=1), abs=1e-9)
    stored_centroids = collect_sorted_tuples(
        warehouse.table("peer_cluster_centres").read()
    )
    assert np.array([row[2:] for row in stored_centroids]) == pytest.approx(
        centroids, abs=1e-9
    )


def test_nearly_all_points_in_large_input_are_assigned_to_nearest_centroid(spark):
    coordinates = np.random.default_rng(7).normal(size=(4000, 4))
    points_df = _make_points_df(
        spark, {f"P{index:04d}": point for index, point in enumerate(coordinates)}
    )
    labels = np.array(
        [
            cluster
            for _, cluster in collect_sorted_tuples(
                cluster_points(points_df, 8, seed=1), "symbol", "cluster"
            )
        ]
    )
    centroids = np.array(
        [coordinates[labels == label].mean(axis=0) for label in range(8)]
    )
    assert (
        np.linalg.norm(coordinates[:, None] - centroids, axis=2).argmin(axis=1)
        != labels
    ).mean() <= 0.005


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_cluster_count_is_capped_at_distinct_point_count(spark, distinct):
    points = {
        f"P{index}": np.full(4, 0.1 * (index % distinct + 1))
        for index in range(10 * distinct)
    }
    actual = collect_sorted_tuples(
        cluster_points(_make_points_df(spark, points), 8, seed=1), "cluster", "distance"
    )
    assert {cluster for cluster, _ in actual} == set(range(distinct))
    assert all(distance < 1e-9 for _, distance in actual)


def test_clusters_are_independent_of_partitioning(spark):
    coordinates = np.random.default_rng(6).normal(size=(400, 4))
    points_df = _make_points_df(
        spark, {f"P{index}": point for index, point in enumerate(coordinates)}
    )
    single_partition_df, multi_partition_df = (
        cluster_points(points_df.repartition(num_partitions), 8, seed=1)
        for num_partitions in (1, 5)
    )
    assert collect_sorted_tuples(
        single_partition_df, "symbol", "cluster"
    ) == collect_sorted_tuples(multi_partition_df, "symbol", "cluster")
