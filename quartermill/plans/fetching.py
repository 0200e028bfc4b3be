"""Jobs that fetch data from the provider, plan refetches and report on retries."""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.fetch_log import (
    find_symbols_to_refetch,
    build_retry_chains,
    find_unanswered_calls,
)
from quartermill.operators.keys import get_max_id
from quartermill.operators.ranking import with_preceding_weight
from quartermill.operators.replies import (
    ENVELOPE_COLUMNS,
    build_call_log,
    decode_outlines,
)
from quartermill.operators.runs import build_skewed_symbol_filter
from quartermill.schemas import RESPONSES_SCHEMA, RESPONSE_TABLES
from quartermill.sources import files
from quartermill.sources.inputs import DataFolder, repartition_small_scan
from quartermill.sources.provider import Provider, fetch
from quartermill.sources.scratch import materialize, new_scratch_path
from quartermill.sources.tables import HighWatermark, Table, create_empty_df
from quartermill.sources.warehouse import Warehouse

PLANNED_RUN = datetime(2026, 1, 1, tzinfo=timezone.utc)


def fetch_provider_replies(
    spark: SparkSession,
    data_dir: str,
    provider: Provider,
    landing_dir: str,
    symbols_per_task: int = 500,
    symbols_from: str = "watchlist",
) -> DataFrame:
    """Fetch every watchlist symbol's profile and metrics, land all responses as JSON Lines, and return them.

    Concurrency is set by the provider's rate limit. Each worker pauses between symbols and backs off before retrying a
    rate-limited request. Rate-limited and error responses are also landed, since the fetch reports need them. If
    attempts are capped, requests that exhaust them are recorded in ``abandoned_calls`` in the landing directory.

    Responses are landed in batches of about ``symbols_per_task`` symbols per worker. An interrupted run resumes with
    the symbols it had not yet landed, so an interruption or a lost executor wastes at most one batch.

    To fetch only the symbols due for a refetch, pass the warehouse as ``data_dir`` and ``refetch_worklist`` as
    ``symbols_from``.
    """
    landing = DataFolder(spark, landing_dir)
    state_store = Warehouse(spark, landing_dir)
    progress_table = state_store.table("symbols_of_unfinished_fetch", "symbol string")
    all_symbols = DataFolder(spark, data_dir).read(symbols_from).select("symbol")
    watermarks = {
        source: _get_id_watermark(landing, table)
        for source, table in RESPONSE_TABLES.items()
    }
    start_ids = {
        source: watermark.position() for source, watermark in watermarks.items()
    }
    # Read through a separate Table instance: the writer must still record a landed batch even if another fetch has
    # written to this table since the read.
    completed_symbols = Table(spark, progress_table.path, progress_table.schema).read()
    for batch in _iter_symbol_batches(
        all_symbols.subtract(completed_symbols), provider.callers * symbols_per_task
    ):
        fetched = materialize(fetch(batch, provider), "fetched-replies")
        for source, count in fetched.groupBy("source").count().collect():
            last_id = watermarks[source].position()
            watermarks[source].advance(last_id + count)
            landing.land(
                RESPONSE_TABLES[source],
                _assign_response_ids(fetched.filter(f"source = '{source}'"), last_id),
            )
        if provider.max_attempts:
            state_store.table("abandoned_calls").append(find_unanswered_calls(fetched))
        progress_table.append(batch)
    progress_table.replace(create_empty_df(spark, progress_table.schema))

    responses = create_empty_df(spark, f"source string, {RESPONSES_SCHEMA}")
    for source, table in RESPONSE_TABLES.items():
        if landing.has(table):
            in_current_run = f"response_id > {start_ids[source]:d} AND response_id <= {watermarks[source].position():d}"
            responses = responses.union(
                landing.read(table)
                .filter(in_current_run)
                .selectExpr(f"'{source}'", "*")
            )
    return responses


def refetch_worklist(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = PLANNED_RUN,
    max_age_days: int = 100,
) -> DataFrame:
    """Write watchlist symbols with no recent usable metric response to ``refetch_worklist`` for the next fetch."""
    data = DataFolder(spark, data_dir)
    decoded = decode_outlines(repartition_small_scan(data.metric_replies()))
    symbols_to_refetch = find_symbols_to_refetch(
        data.watchlist(), decoded, run_at, timedelta(days=max_age_days)
    )
    return Warehouse(spark, warehouse_dir).publish(
        "refetch_worklist", symbols_to_refetch
    )


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rate-limited request with its retries to show the chain's duration and outcome.

    A request is a retry if it follows a rate-limited response for the same symbol within two minutes. The outcome is
    ``recovered``, ``abandoned`` or ``failed``.
    """
    data = DataFolder(spark, data_dir)
    call_log = build_call_log(data.profile_replies(), data.metric_replies())
    return build_retry_chains(call_log, build_skewed_symbol_filter(call_log))


def _get_id_watermark(landing: DataFolder, table: str) -> HighWatermark:
    """Return a response table's ID high watermark, stored separately to avoid rescanning landed files per batch."""
    watermark = HighWatermark(landing.spark, f"{landing.path}/last_ids/{table}")
    watermark.advance(
        get_max_id(landing.read(table), "response_id") if landing.has(table) else 0
    )
    return watermark


def _iter_symbol_batches(symbols: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield hash-partitioned batches of about ``size`` symbols, each read from its own partition directory."""
    spark = symbols.sparkSession
    symbols = materialize(symbols, "symbols-due")
    path = new_scratch_path(spark, "waves")
    num_batches = max(math.ceil(symbols.count() / size), 1)
    partitioned = symbols.selectExpr(
        "symbol", f"pmod(xxhash64(symbol), {num_batches}) AS wave"
    ).repartition("wave")
    partitioned.write.partitionBy("wave").parquet(path)
    for name in files.list_folder(spark, path):
        if name.startswith("wave="):
            yield spark.read.schema(symbols.schema).parquet(f"{path}/{name}")


def _assign_response_ids(responses: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential IDs to one source's responses in request order, starting after ``last_id``."""
    weighted = responses.selectExpr("*", "1 AS weight")
    ranked = with_preceding_weight(
        weighted, ["source"], ["fetched_at", "symbol"], "unix_seconds(fetched_at)"
    )
    numbered = ranked.selectExpr("*", f"{last_id:d} + weight_before + 1 AS response_id")
    return numbered.select(*ENVELOPE_COLUMNS, "status", "body")
