"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.skew import salted_join
from quartermill.sources.scratch import materialize

# Maximum number of edges (8 MB) to process in one task. Larger graphs are contracted across the cluster until they fit.
MAX_LINKS_IN_TASK = 500_000


def connected_components(edges_df: DataFrame, iteration: int = 0) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest id reachable over the edges (``a``, ``b``).

    Nodes with only self-loops are omitted. Each iteration draws a new random ordering and merges every node into its
    first-ranked neighbour, unless the node itself ranks first (Łącki et al. 2018). This removes a constant
    fraction of the nodes even in a path graph, and contracts a star graph in one iteration.
    """
    canonical_df = edges_df.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges_df = materialize(canonical_df.distinct(), "links")
    if edges_df.count() <= MAX_LINKS_IN_TASK:
        return materialize(
            edges_df.repartition(1).mapInArrow(
                _label_partition_components, "id long, component long"
            ),
            "components",
        )

    adjacency_expr = "array(struct(a, a AS b), struct(a, b), struct(b AS a, a AS b), struct(b AS a, b))"
    target = F.min_by("b", F.xxhash64("b", F.lit(iteration)))
    merges_df = (
        edges_df.selectExpr(f"inline({adjacency_expr})")
        .groupBy(F.col("a").alias("id"))
        .agg(target.alias("merged"))
    )
    merges_df = materialize(merges_df, "merges")
    for endpoint in ("a", "b"):
        joined_df = salted_join(
            edges_df, merges_df.withColumnRenamed("id", endpoint), [endpoint]
        )
        edges_df = joined_df.withColumn(endpoint, F.col("merged")).drop("merged")

    contracted_df = connected_components(edges_df, iteration + 1).withColumnRenamed(
        "id", "merged"
    )
    labelled_df = salted_join(merges_df, contracted_df, ["merged"], "left")
    labelled_df = materialize(
        labelled_df.select("id", F.coalesce("component", "merged").alias("label")),
        "labels",
    )
    min_ids_df = labelled_df.groupBy("label").agg(F.min("id").alias("component"))
    return salted_join(labelled_df, min_ids_df, ["label"]).select("id", "component")


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    labels = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[labels]


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, labels = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"id": nodes, "component": labels})
