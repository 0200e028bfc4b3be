"""Balanced spatial partitioning and nearest-neighbour search within one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartermill.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_POINTS_PER_LEAF = 128


class KDTree:
    """A k-d tree with ``depth`` levels, each splitting every cell at the median of its widest dimension."""

    def __init__(self, points: np.ndarray, depth: int):
        self.levels = []
        groups = [points]
        for _ in range(depth):
            axes = np.array([np.ptp(group, axis=0).argmax() for group in groups])
            groups = [
                group[np.argsort(group[:, axis])] for group, axis in zip(groups, axes)
            ]
            split_values = np.array(
                [group[len(group) // 2, axis] for group, axis in zip(groups, axes)]
            )
            self.levels.append((axes, split_values))
            groups = [
                half for group in groups for half in np.split(group, [len(group) // 2])
            ]

    def near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and cell indices for each point's own cell and every cell closer than its radius."""
        point_ids = np.arange(len(points))
        cells = np.zeros(len(points), dtype=np.int64)
        cell_offsets = np.zeros_like(points)
        for axes, split_values in self.levels:
            offsets = points[point_ids, axes[cells]] - split_values[cells]
            far_cell_offsets = cell_offsets.copy()
            far_cell_offsets[np.arange(len(point_ids)), axes[cells]] = offsets
            crosses_split = np.linalg.norm(far_cell_offsets, axis=1) < radii[point_ids]
            cells = np.concatenate(
                [2 * cells + (offsets >= 0), (2 * cells + (offsets < 0))[crosses_split]]
            )
            point_ids = np.concatenate([point_ids, point_ids[crosses_split]])
            cell_offsets = np.concatenate(
                [cell_offsets, far_cell_offsets[crosses_split]]
            )
        return point_ids, cells

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.near(points, np.zeros(len(points)))[1]

    def abroad(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs from ``near``, excluding each point's own cell."""
        point_ids, cells = self.near(points, radii)
        return point_ids[len(points) :], cells[len(points) :]


def as_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(arrays).to_numpy().reshape(-1, width)


def nearest(points: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each query's ``k`` nearest points, or of all points if there are fewer."""
    k = min(k, len(points))
    tree = KDTree(points, max(len(points) // _POINTS_PER_LEAF, 1).bit_length() - 1)
    point_ids_by_cell = dict(_group_by_label(np.arange(len(points)), tree.home(points)))
    neighbour_ids = np.zeros((len(queries), k), dtype=np.int64)
    distances = np.full((len(queries), k), np.inf)

    def search_cells(query_ids: np.ndarray, cells: np.ndarray) -> None:
        for cell, cell_query_ids in _group_by_label(query_ids, cells):
            point_ids = point_ids_by_cell.get(cell, query_ids[:0])
            candidate_distances = np.hstack(
                [
                    distances[cell_query_ids],
                    np.linalg.norm(
                        queries[cell_query_ids, None] - points[point_ids], axis=2
                    ),
                ]
            )
            candidate_ids = np.hstack(
                [
                    neighbour_ids[cell_query_ids],
                    np.broadcast_to(point_ids, (len(cell_query_ids), len(point_ids))),
                ]
            )
            top_k = np.argpartition(candidate_distances, k - 1, axis=1)[:, :k]
            distances[cell_query_ids] = np.take_along_axis(
                candidate_distances, top_k, axis=1
            )
            neighbour_ids[cell_query_ids] = np.take_along_axis(
                candidate_ids, top_k, axis=1
            )

    if k:
        search_cells(np.arange(len(queries)), tree.home(queries))
        search_cells(*tree.abroad(queries, distances.max(axis=1)))
    return neighbour_ids


def _group_by_label(
    items: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(items[order], starts[1:]))
