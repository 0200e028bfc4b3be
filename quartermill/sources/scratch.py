"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session falls back to a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quartermill-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/quartermill-{sc.applicationId}/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing to a scratch table. Spark can then base broadcast decisions on its actual size."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block. Lineage is preserved, so lost blocks are recomputed.

    AQE is allowed to coalesce small cached partitions, each of which would otherwise produce a file in every write.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_ADAPT_CACHED_PLANS)
    conf.set(_ADAPT_CACHED_PLANS, "true")
    try:
        rows.persist()
    finally:
        conf.set(_ADAPT_CACHED_PLANS, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()
