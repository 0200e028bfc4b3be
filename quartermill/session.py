"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches run the same query plans, so enlarge the codegen cache to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# These defaults do not affect job results. Cluster and caller settings take precedence.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-symbol aggregations follow a window that has already sorted the rows.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("quartermill").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
