"""K-nearest-neighbour search over the output of ``build_peer_vectors``, without an all-pairs comparison.

A k-d tree partitions the space into cells with roughly equal symbol counts. Each symbol first searches its home cell,
which gives an upper bound on the distance to its true peers, and then searches only the cells within that radius. Each
cell search emits only its nearest candidates.

The search runs on ``spot``, which is ``point`` plus a tiny jitter derived from a hash of the symbol, so that identical
points can still be split across cells. Reported distances use the original points.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quartermill.functions.expressions import array_of
from quartermill.functions.neighbours import KDTree, as_matrix, nearest
from quartermill.functions.shipping import register_module_by_value
from quartermill.operators.peers import COORDINATES, POINT
from quartermill.sources.scratch import materialize

register_module_by_value(__name__)

# Target number of symbols per cell, and the tree depth limit (at most 2^16 cells).
SYMBOLS_PER_CELL = 256
MAX_CELL_DEPTH = 16

# Splits are computed from a sample of this many points per cell, which totals at most 32 MB.
_SAMPLE_PER_CELL = 16

_JITTERED_POINT = array_of(
    f"{name} + (1 + abs({name})) * xxhash64(symbol, '{name}') * {1e-12 / 2**63}"
    for name in COORDINATES
)
_LOCATION_COLUMNS = ["symbol", "point", "spot"]
_LOCATION_FIELDS = "symbol string, point array<double>, spot array<double>"
_CELL_ASSIGNMENT_FIELDS = f"{_LOCATION_FIELDS}, cell bigint"
_SEARCH_RESULT_FIELDS = (
    f"{_LOCATION_FIELDS}, found array<struct<peer string, distance double>>"
)


def find_nearest_peers(
    points_df: DataFrame, num_peers: int, symbols_per_cell: int = SYMBOLS_PER_CELL
) -> DataFrame:
    """Find each symbol's ``num_peers`` nearest peers, exact up to rounding error, with a 1-based rank in ``place``."""
    locations_df = points_df.selectExpr(
        "symbol", f"{POINT} AS point", f"{_JITTERED_POINT} AS spot"
    )
    cells = _partition_space(locations_df, symbols_per_cell)
    points_by_cell = locations_df.mapInArrow(
        partial(_assign_home_cells, cells), _CELL_ASSIGNMENT_FIELDS
    ).groupBy("cell")
    home_matches_df = materialize(
        points_by_cell.applyInArrow(
            lambda cell_points: _search_cell(cell_points, cell_points, num_peers),
            _SEARCH_RESULT_FIELDS,
        ),
        "peers-at-home",
    )

    radius_expr = f"if(size(found) > {num_peers:d}, array_max(found.distance), double('Infinity')) AS reach"
    queries_df = home_matches_df.selectExpr(*_LOCATION_COLUMNS, radius_expr).mapInArrow(
        partial(_replicate_to_neighbor_cells, cells), _CELL_ASSIGNMENT_FIELDS
    )
    cogrouped = queries_df.groupBy("cell").cogroup(points_by_cell)
    cross_cell_matches_df = cogrouped.applyInArrow(
        lambda queries, candidates: _search_cell(queries, candidates, num_peers),
        _SEARCH_RESULT_FIELDS,
    )

    rank_expr = (
        "row_number() OVER (PARTITION BY symbol ORDER BY distance, peer) AS place"
    )
    return (
        home_matches_df.union(cross_cell_matches_df)
        .selectExpr("symbol", "inline(found)")
        .filter("peer <> symbol")
        .selectExpr("symbol", rank_expr, "peer", "distance")
        .filter(f"place <= {num_peers:d}")
    )


def _partition_space(locations_df: DataFrame, symbols_per_cell: int) -> KDTree:
    """Build a k-d tree from a hash-based sample. The sample affects only the cell boundaries, never the results."""
    num_points = locations_df.count()
    depth = min(max(num_points // symbols_per_cell, 1).bit_length() - 1, MAX_CELL_DEPTH)
    sample_size = _SAMPLE_PER_CELL << depth
    hashed_df = locations_df.selectExpr(
        "*", f"pmod(xxhash64(symbol), {max(num_points, 1)}) AS lot"
    )
    sample_df = (
        hashed_df.filter(f"lot < {2 * sample_size}")
        .orderBy("lot", "symbol")
        .limit(sample_size)
    )
    return KDTree(
        _to_coordinate_matrix(sample_df.select("spot").toArrow(), "spot"), depth
    )


def _assign_home_cells(
    cells: KDTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(cells.home(_to_coordinate_matrix(batch, "spot")))
        )


def _replicate_to_neighbor_cells(
    cells: KDTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, cell_ids = cells.abroad(
            _to_coordinate_matrix(batch, "spot"), batch["reach"].to_numpy()
        )
        yield batch.take(row_indices).select(_LOCATION_COLUMNS).append_column(
            "cell", pa.array(cell_ids)
        )


def _search_cell(queries: pa.Table, candidates: pa.Table, num_peers: int) -> pa.Table:
    # Request one extra neighbour because a symbol matches itself in its home cell.
    peer_indices = nearest(
        _to_coordinate_matrix(candidates, "spot"),
        _to_coordinate_matrix(queries, "spot"),
        num_peers + 1,
    )
    distances = np.linalg.norm(
        _to_coordinate_matrix(queries, "point")[:, None]
        - _to_coordinate_matrix(candidates, "point")[peer_indices],
        axis=2,
    )
    peer_symbols = candidates["symbol"].combine_chunks().take(peer_indices.ravel())
    matches = pa.StructArray.from_arrays(
        [peer_symbols, pa.array(distances.ravel())], ["peer", "distance"]
    )
    matches_per_query = pa.ListArray.from_arrays(
        np.arange(len(queries) + 1, dtype=np.int32) * peer_indices.shape[1], matches
    )
    return queries.select(_LOCATION_COLUMNS).append_column("found", matches_per_query)


def _to_coordinate_matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return as_matrix(table[column], len(COORDINATES))
