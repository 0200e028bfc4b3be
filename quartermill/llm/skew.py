"""Skew-resistant joins, running totals and sampling that avoid overloading a task at any scale or key distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm.columns import temp_column_name
from quartermill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 10 << 20
_ROW_OVERHEAD_BYTES = 32

# A hot key gets one salt per _ROWS_PER_SALT rows, up to _MAX_SALTS. Key counts are estimated from a sample, and only
# the top _MAX_HOT_KEYS are salted: any other key accounts for less than 0.1% of the rows.
_ROWS_PER_SALT = 1000
_MAX_SALTS = 1024
_MAX_HOT_KEYS = 1024
_SAMPLE_FRACTION = 0.01


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a narrow lookup table, using a broadcast join if its measured size allows, else a salted join."""
    table = materialize(table, "lookup")
    size_bytes = table.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(key), how)
    return salted_join(rows, table, key, how)


def salted_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with few rows per join key, replicating table rows only for hot keys in ``rows``.

    The salt is derived from the partition id, which is stable across task retries. Hot key detection affects only how
    the work is distributed, never the result.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    key_counts = (
        rows.selectExpr(f"{hash_sql} AS key")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    salt_counts = key_counts.select(
        "key",
        F.round(F.col("count") / (_SAMPLE_FRACTION * _ROWS_PER_SALT)).alias("salts"),
    )
    hot_keys = dict(
        salt_counts.filter("salts > 1").orderBy(F.desc("salts")).take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return rows.join(table, list(key), how)
    keys_sql = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    map_sql = ", ".join(
        f"{key_hash}L, {min(int(num_salts), _MAX_SALTS)}"
        for key_hash, num_salts in hot_keys.items()
    )
    salt_col = temp_column_name("salt")
    num_salts = F.expr(f"if({hash_sql} IN ({keys_sql}), map({map_sql})[{hash_sql}], 1)")
    salted_rows = rows.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*key, salt_col], how).drop(salt_col)


def exclusive_running_totals(
    rows: DataFrame, group_col: str, steps: Sequence[str]
) -> DataFrame:
    """Compute exact exclusive running totals of ``amount`` per group, without sorting a whole group in one task.

    ``steps`` lists the ordering columns from coarsest to finest, e.g. year, month, day. These and ``group_col`` must be
    non-null. The result has one row per finest-grained bucket, with its ``amount`` and the preceding total in
    ``before``. Each window spans only the buckets within one parent bucket.
    """
    parent_cols = [group_col, *steps[:-1]]
    buckets = rows.groupBy(group_col, *steps).agg(F.sum("amount").alias("amount"))
    running_total = F.sum("amount").over(
        Window.partitionBy(*parent_cols).orderBy(steps[-1])
    )
    totals = buckets.withColumn("before", running_total - F.col("amount"))
    if len(steps) == 1:
        return totals
    offsets = exclusive_running_totals(buckets, group_col, steps[:-1]).select(
        *parent_cols, F.col("before").alias("earlier")
    )
    return (
        totals.join(offsets, parent_cols)
        .withColumn("before", F.col("before") + F.col("earlier"))
        .drop("earlier")
    )


def sample_by_hash(
    rows: DataFrame, row_hash: Column, n: int, total_rows: int | None = None
) -> DataFrame:
    """Sample up to ``n`` distinct rows by taking those with the lowest 64-bit ``row_hash``.

    A plain sort and limit would send ``n`` rows from every task to a single task, so rows are first filtered by hash to
    a few times the sample size. This triggers a count unless the caller provides ``total_rows``.
    """
    fraction = min(
        (3 * n + 100) / max(rows.count() if total_rows is None else total_rows, 1), 1
    )
    return (
        rows.filter(row_hash <= min(int(fraction * 2**64) - 2**63, 2**63 - 1))
        .distinct()
        .orderBy(row_hash)
        .limit(n)
    )
