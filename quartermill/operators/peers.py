"""Per-symbol feature vectors built from median fundamentals, and k-means clustering of those vectors."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.expressions import array_of, let, to_aliased_columns, number
from quartermill.functions.numbers import EPSILON, array_median, z_score
from quartermill.operators.shared_models import (
    ROWS_PER_TASK,
    repartition_deterministically,
)
from quartermill.operators.symbol_models import (
    collect_histories,
    filter_trainable_histories,
)
from quartermill.schemas import PREDICTORS
from quartermill.sources.scratch import cached, materialize

COORDINATES = tuple(f"z_{name}" for name in PREDICTORS)
POINT = array_of(COORDINATES)

# Clustering has converged once at most this fraction of symbols is closer to another cluster's mean than to its own.
MAX_REASSIGNED_FRACTION = 0.005

Centres = Sequence[Sequence[float]]


def build_peer_vectors(features_df: DataFrame) -> DataFrame:
    """Compute the median of each predictor per trainable symbol, standardised across symbols."""
    median_exprs = (
        f"{array_median(f'history.{name}')} AS {name}" for name in PREDICTORS
    )
    medians_df = materialize(
        filter_trainable_histories(collect_histories(features_df)).selectExpr(
            "symbol", *median_exprs
        ),
        "symbol-medians",
    )
    scaling_stats = medians_df.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in PREDICTORS)
    ).first()
    z_score_exprs = (
        f"{z_score(name, number(mean or 0), number(stddev or 0))} AS z_{name}"
        for name, (mean, stddev) in zip(PREDICTORS, scaling_stats)
    )
    return medians_df.selectExpr("symbol", *z_score_exprs)


def cluster_points(
    points_df: DataFrame,
    num_clusters: int,
    seed: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a k-means ``cluster`` and the ``distance`` to that cluster's mean."""
    num_points = points_df.count()
    if not num_points:
        return points_df.selectExpr("*", "0 AS cluster", "0D AS distance")
    vectors_df = repartition_deterministically(
        points_df, ["symbol"], num_points, rows_per_task
    )
    vectors_df = vectors_df.withColumn("features", array_to_vector(F.expr(POINT)))
    with cached(vectors_df):
        initial_centres = (
            KMeans(k=num_clusters, seed=seed, tol=0.01, maxIter=50)
            .fit(vectors_df)
            .clusterCenters()
        )
        centres, means = _refine_centres(
            vectors_df,
            initial_centres,
            num_clusters,
            MAX_REASSIGNED_FRACTION * num_points,
        )
    return _with_cluster(points_df, centres).selectExpr(
        "*", f"{_centre_distances_expr(means)}[cluster] AS distance"
    )


def compute_cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Compute the size and mean of each cluster."""
    return clustered_df.groupBy("cluster").agg(
        *to_aliased_columns(
            symbols="count(*)", **{name: f"avg({name})" for name in COORDINATES}
        )
    )


def _refine_centres(
    points_df: DataFrame, centres: Centres, num_clusters: int, max_reassigned: float
) -> tuple[Centres, Centres]:
    """Return the centres to use for cluster assignment and the means of the resulting clusters.

    MLlib may leave a cluster empty, and its reported centres lag one iteration behind its assignments. Extra iterations
    therefore run until no cluster is empty (given enough distinct points) and at most ``max_reassigned`` points would
    change cluster. Each iteration is one aggregation, which also counts the points misassigned by the previous one.
    """
    summary_aggs = to_aliased_columns(
        mean=array_of(f"avg({name})" for name in COORDINATES),
        low=f"min({POINT})",
        high=f"max({POINT})",
    )
    previous_centres = None
    while True:
        has_closer_centre = f"array_min(gaps) < gaps[{_nearest_centre_expr(previous_centres or centres)}] * (1 - {EPSILON})"
        reassigned_aggs = to_aliased_columns(
            moved=f"count_if({let('gaps', _centre_distances_expr(centres), has_closer_centre)})"
        )
        cluster_stats = sorted(
            _with_cluster(points_df, centres)
            .groupBy("cluster")
            .agg(*summary_aggs, *reassigned_aggs)
            .collect()
        )
        if (
            previous_centres
            and sum(row.moved for row in cluster_stats) <= max_reassigned
        ):
            return previous_centres, centres
        means = [row.mean for row in cluster_stats]
        previous_centres = centres if len(cluster_stats) == len(centres) else None
        cluster_to_split = next(
            (row for row in cluster_stats if row.low != row.high), None
        )
        if len(cluster_stats) < num_clusters and cluster_to_split:
            means.append(
                cluster_to_split.low
                if cluster_to_split.high == cluster_to_split.mean
                else cluster_to_split.high
            )
            previous_centres = None
        centres = means


def _centre_distances_expr(centres: Centres) -> str:
    """Build a SQL expression for the array of Euclidean distances from a row to each centre."""
    squared_distance = " + ".join(
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(COORDINATES)
    )
    return f"transform({array_of(array_of(map(number, centre)) for centre in centres)}, centre -> sqrt({squared_distance}))"


def _nearest_centre_expr(centres: Centres) -> str:
    return let(
        "distances",
        _centre_distances_expr(centres),
        "int(array_position(distances, array_min(distances))) - 1",
    )


def _with_cluster(points_df: DataFrame, centres: Centres) -> DataFrame:
    return points_df.selectExpr("*", f"{_nearest_centre_expr(centres)} AS cluster")
