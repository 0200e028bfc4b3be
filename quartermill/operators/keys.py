"""Key-based deduplication, symbol filtering and surrogate id assignment.

Deduplication uses an aggregation instead of a ranking window: each task reduces its rows before the shuffle, so it
tolerates any amount of key skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.expressions import (
    to_column_map,
    comma_separated,
    to_aliased_columns,
    text,
)

# Number of independent id sequences, which also caps the parallelism of id assignment.
ID_LANES = 65536

# Size limits for the broadcast symbol list and for a single symbol, and the overhead per entry.
MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_SYMBOL_BYTES = 64
_BYTES_PER_ENTRY = 64

# Up to this many symbols are inlined in an IN predicate, which lets Parquet skip pages.
_MAX_INLINE_LITERALS = 1000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key. ``order_cols`` must be non-null, and tied rows must be exact duplicates."""
    return _select_row_per_key(df, key_cols, order_cols, "min")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key. ``order_cols`` must be non-null, and tied rows must be exact duplicates."""
    return _select_row_per_key(df, key_cols, order_cols, "max")


def symbol_filter(
    arrivals: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter function that keeps at least the rows whose symbol occurs in ``arrivals``.

    If the symbol list is small enough to broadcast, other rows are pruned at the scan so that a small batch does not
    shuffle a large table. Otherwise the filter is a no-op. ``arrivals`` is read once.
    """
    max_symbols = max_bytes // (_MAX_SYMBOL_BYTES + _BYTES_PER_ENTRY)
    bounded_symbols_df = arrivals.selectExpr(
        f"if(octet_length(symbol) <= {_MAX_SYMBOL_BYTES}, symbol, NULL) AS symbol"
    )
    symbols = bounded_symbols_df.distinct().limit(max_symbols + 1).toArrow()
    if len(symbols) > max_symbols or symbols["symbol"].null_count:
        return lambda df: df
    if len(symbols) <= _MAX_INLINE_LITERALS:
        in_list = comma_separated(*map(text, symbols["symbol"].to_pylist()))
        return lambda df: df.filter(f"symbol IN ({in_list})" if in_list else "false")
    broadcast_symbols_df = F.broadcast(arrivals.sparkSession.createDataFrame(symbols))
    return lambda df: df.join(broadcast_symbols_df, "symbol", "left_semi")


def assign_missing_ids(facts_df: DataFrame, max_id: int) -> DataFrame:
    """Assign a unique id above ``max_id`` to each row whose ``id`` is null. The rows must have unique keys.

    Symbols are hashed into buckets with interleaved id sequences. This avoids a global sort and is deterministic across
    task retries. The output is clustered by symbol, which suits the layout of the files it is written to.
    """
    bucket = f"pmod(xxhash64(symbol), {ID_LANES})"
    window_spec = f"PARTITION BY {bucket} ORDER BY symbol, period_type, period ROWS UNBOUNDED PRECEDING"
    index_in_bucket = f"(count_if(id IS NULL) OVER ({window_spec}) - 1)"
    return facts_df.withColumns(
        to_column_map(
            id=f"coalesce(id, {index_in_bucket} * {ID_LANES} + {bucket} + {max_id + 1:d})"
        )
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of an id column, or 0 if there are no rows."""
    return df.agg({id_col: "max"}).first()[0] or 0


def _select_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    grouped = df.groupBy(*key_cols)
    if len(order_cols) == 1:
        # Aggregating numeric columns individually allows a hash aggregate, whereas a struct forces a sort aggregate.
        aggs = {
            name: f"{agg_func}_by({name}, {order_cols[0]})" for name in value_cols
        } | {order_cols[0]: f"{agg_func}({order_cols[0]})"}
        return grouped.agg(*to_aliased_columns(**aggs)).selectExpr(*df.columns)
    deduplicated_df = grouped.agg(
        *to_aliased_columns(
            picked=f"{agg_func}_by(struct({comma_separated(*order_cols, *value_cols)}), struct({comma_separated(*order_cols)}))"
        )
    )
    return deduplicated_df.selectExpr(
        *(name if name in key_cols else f"picked.{name}" for name in df.columns)
    )
