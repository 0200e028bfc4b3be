"""Monitor provider health from both response streams.

Each job keeps a time-sorted log of API calls, without response bodies. A batch recomputes only the affected hours, or
the bursts adjacent to its rate-limited calls, and reads only those days from the log, however late a response arrives.
"""

from datetime import timedelta
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession

from quartermill.functions.dates import to_micros, time_bucket_start
from quartermill.functions.expressions import any_of
from quartermill.operators.fetch_log import (
    HOUR,
    RETRY_WINDOW,
    aggregate_hourly_health,
    filter_to_shared_time_buckets,
    explode_burst_windows,
    sessionize_refusals,
)
from quartermill.schemas import RATE_LIMITED, RESPONSE_TABLES
from quartermill.sources.inputs import DataFolder, union_scans
from quartermill.sources.scratch import materialize
from quartermill.sources.tables import KeyedTable, MergedTable
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming.arrivals import TriggerConfig, open_stream, run_stream

_DAY = timedelta(days=1)

# Maximum number of date ranges in the log filter. Beyond this limit, ranges are merged across the shortest gaps.
_MAX_RANGES = 64

_BURST_KEY = ("source", "started_at")


def fetch_health(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``stream_fetch_health``."""
    schema = "source string, hour_start timestamp, replies bigint, ok bigint, rate_limited bigint, failed bigint"
    return warehouse.keyed_table("fetch_health", schema, ["source", "hour_start"])


def rate_limit_bursts(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``stream_rate_limit_bursts``."""
    schema = "source string, started_at timestamp, ended_at timestamp, refusals bigint, symbols bigint"
    return warehouse.keyed_table("rate_limit_bursts", schema, _BURST_KEY)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count successful, rate-limited and failed calls per source and hour in ``fetch_health``."""
    warehouse = Warehouse(spark, warehouse_dir)
    call_log = _get_call_log(warehouse, "seen_calls")
    table = fetch_health(warehouse)

    def upsert_hourly_health(batch_df: DataFrame) -> None:
        table.upsert(
            aggregate_hourly_health(
                _get_calls_in_slots(call_log, call_log.merge(batch_df), HOUR)
            )
        )

    run_stream(
        _open_call_stream(DataFolder(spark, data_dir), warehouse, pace),
        upsert_hourly_health,
        warehouse,
        "fetch_health",
        pace,
    )
    return table.read()


def stream_rate_limit_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize rate-limited calls into ``rate_limit_bursts`` to help tune the request rate.

    A late-arriving call may merge two bursts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    call_log = _get_call_log(warehouse, "seen_refusals")
    table = rate_limit_bursts(warehouse)

    def upsert_bursts(batch_df: DataFrame) -> None:
        new_calls_df = call_log.merge(batch_df.filter(f"status = {RATE_LIMITED}"))
        nearby_bursts_df = filter_to_shared_time_buckets(
            explode_burst_windows(table.read(), RETRY_WINDOW),
            new_calls_df,
            RETRY_WINDOW,
        )
        nearby_bursts_df = materialize(
            nearby_bursts_df.select(*_BURST_KEY, "ended_at").distinct(), "nearby-bursts"
        )
        timestamps_df = explode_burst_windows(
            nearby_bursts_df, timedelta(0)
        ).unionByName(new_calls_df, allowMissingColumns=True)
        bursts_df = sessionize_refusals(
            _get_calls_in_slots(call_log, timestamps_df, RETRY_WINDOW)
        )
        table.upsert(
            bursts_df.join(
                nearby_bursts_df.select(*_BURST_KEY), list(_BURST_KEY), "full"
            ),
            withdraw_if="ended_at IS NULL",
        )

    run_stream(
        _open_call_stream(DataFolder(spark, data_dir), warehouse, pace),
        upsert_bursts,
        warehouse,
        "rate_limit_bursts",
        pace,
    )
    return table.read()


def _open_call_stream(
    data: DataFolder, warehouse: Warehouse, trigger_config: TriggerConfig
) -> DataFrame:
    """Union both response streams, adding ``moment`` (epoch microseconds) so Parquet can skip files and pages."""
    streams = [
        open_stream(data, name, warehouse, trigger_config, without=["body"]).selectExpr(
            f"'{source}' AS source", "*"
        )
        for source, name in RESPONSE_TABLES.items()
    ]
    return union_scans(streams).selectExpr("*", "unix_micros(fetched_at) AS moment")


def _get_call_log(warehouse: Warehouse, name: str) -> MergedTable:
    schema = "source string, response_id bigint, symbol string, fetched_at timestamp, status int, moment bigint"
    return MergedTable(
        warehouse.table(name, schema), lambda df: df.distinct(), sorted_by="moment"
    )


def _get_calls_in_slots(
    call_log: MergedTable, timestamps_df: DataFrame, bucket_size: timedelta
) -> DataFrame:
    """Return logged calls sharing a time bucket with ``timestamps_df``. The collect is bounded to one row per day."""
    days_df = timestamps_df.selectExpr(
        f"unix_micros({time_bucket_start('fetched_at', _DAY)})"
    ).distinct()
    day_starts = sorted(start for (start,) in days_df.collect())
    gaps = [
        (left + to_micros(_DAY), right)
        for left, right in pairwise(day_starts)
        if right - left > to_micros(_DAY)
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    full_range = (
        [day_starts[0], day_starts[-1] + to_micros(_DAY)] if day_starts else [0, 0]
    )
    bounds = sorted(chain(full_range, *largest_gaps))
    date_filter = any_of(
        f"moment >= {low:d} AND moment < {high:d}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return filter_to_shared_time_buckets(
        call_log.log.read().filter(date_filter), timestamps_df, bucket_size
    )
