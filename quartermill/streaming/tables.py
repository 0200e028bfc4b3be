"""Tables updated incrementally from the response and staging streams."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.keys import first_per_key, symbol_filter
from quartermill.operators.merging import (
    RESPONSE_ORDER,
    STAGED_ORDER,
    find_eps_conflicts,
    clean_staged_rows,
    get_latest_with_first_seen,
    get_stored_eps,
    filter_earliest_candidates,
)
from quartermill.operators.replies import (
    decode_offers,
    decode_profiles,
    extract_candidate_facts,
    extract_profiles,
)
from quartermill.plans.loads import quarantine_metrics
from quartermill.schemas import COMPANIES_SCHEMA, FACT_KEY, METRIC_FIELDS, INDUSTRY_KEY
from quartermill.sources.inputs import DataFolder, repartition_small_scan
from quartermill.sources.scratch import cached
from quartermill.sources.tables import MergedTable
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming.arrivals import TriggerConfig, open_stream, run_stream

_KEY_FIELDS = "symbol string, period date, period_type string"
_ALERT_KEY = (*FACT_KEY, "new_eps")


def first_reported_metrics(warehouse: Warehouse) -> MergedTable:
    """Return the fact table maintained by ``stream_load_metrics``, with each quarter's first reported values."""
    log = warehouse.table(
        "first_reported_metrics", f"{_KEY_FIELDS}, {METRIC_FIELDS}, response_id bigint"
    )
    return MergedTable(log, lambda df: first_per_key(df, FACT_KEY, ["response_id"]))


def latest_metrics(warehouse: Warehouse) -> MergedTable:
    """Return the fact table maintained by ``stream_upsert_metrics``, with each period's latest fetched values."""
    schema = f"{_KEY_FIELDS}, {METRIC_FIELDS}, record_id bigint, fetched_at timestamp, first_fetched_at timestamp"
    log = warehouse.table("latest_metrics", schema)
    return MergedTable(
        log,
        lambda df: get_latest_with_first_seen(
            df, FACT_KEY, STAGED_ORDER, "first_fetched_at"
        ),
    )


def current_profiles(warehouse: Warehouse) -> MergedTable:
    """Return the table maintained by ``stream_company_profiles``."""
    schema = f"{COMPANIES_SCHEMA}, response_id bigint, fetched_at timestamp, first_seen_at timestamp"
    log = warehouse.table("current_profiles", schema)
    return MergedTable(
        log,
        lambda df: get_latest_with_first_seen(
            df, ["symbol"], RESPONSE_ORDER, "first_seen_at"
        ),
    )


def restatement_alerts(warehouse: Warehouse) -> MergedTable:
    """The table that ``stream_restatement_alerts`` maintains."""
    schema = f"{_KEY_FIELDS}, new_eps double, stored_eps double, first_seen_at timestamp, sign_changed boolean"
    log = warehouse.table("restatement_alerts", schema)
    return MergedTable(log, lambda df: first_per_key(df, _ALERT_KEY, ["first_seen_at"]))


def stream_load_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load quarters into ``first_reported_metrics`` as metric responses arrive, ignoring restatements.

    The table starts empty, and a stored quarter is rewritten only if a response with a lower id arrives late.
    Invalid responses and periods are quarantined without failing the stream.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = first_reported_metrics(warehouse)

    def load_batch(responses_df: DataFrame) -> None:
        with cached(decode_offers(repartition_small_scan(responses_df))) as decoded_df:
            quarantine_metrics(warehouse, decoded_df)
            existing_df = table.log.read().transform(symbol_filter(decoded_df))
            table.merge(
                filter_earliest_candidates(
                    extract_candidate_facts(decoded_df),
                    existing_df,
                    FACT_KEY,
                    "response_id",
                )
            )

    stream_df = open_stream(
        DataFolder(spark, data_dir), "metric_responses", warehouse, pace
    )
    run_stream(stream_df, load_batch, warehouse, "load_metrics", pace)
    return table.read()


def stream_company_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    industry_key: str = INDUSTRY_KEY,
) -> DataFrame:
    """Upsert each company's latest profile into ``current_profiles``; a late response never overwrites a newer one."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = current_profiles(warehouse)

    def upsert_profiles(responses_df: DataFrame) -> None:
        valid_df = extract_profiles(decode_profiles(responses_df, industry_key))
        table.merge(
            table.reduce(valid_df.selectExpr("*", "fetched_at AS first_seen_at"))
        )

    stream_df = open_stream(
        DataFolder(spark, data_dir), "profile_responses", warehouse, pace
    )
    run_stream(stream_df, upsert_profiles, warehouse, "company_profiles", pace)
    return table.read().drop("response_id")


def stream_upsert_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each reported period's latest values into ``latest_metrics``, handling late and duplicate rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = latest_metrics(warehouse)

    def upsert_metrics(staged_df: DataFrame) -> None:
        table.merge(
            table.reduce(
                clean_staged_rows(staged_df).selectExpr(
                    "*", "fetched_at AS first_fetched_at"
                )
            )
        )

    stream_df = open_stream(
        DataFolder(spark, data_dir), "staged_metrics", warehouse, pace
    )
    run_stream(stream_df, upsert_metrics, warehouse, "upsert_metrics", pace)
    return table.read()


def stream_restatement_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Add one row to ``restatement_alerts`` for each new earnings value that contradicts the stored one.

    A known alert is written again only if a late row shows that the value was seen earlier.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = restatement_alerts(warehouse)

    def upsert_alerts(staged_df: DataFrame) -> None:
        filter_to_batch_symbols = symbol_filter(staged_df)
        existing_df = table.read(filter_to_batch_symbols).selectExpr(
            *_ALERT_KEY, "first_seen_at AS known_since"
        )
        conflicts_df = find_eps_conflicts(
            filter_to_batch_symbols(stored_eps_df), staged_df
        ).join(existing_df, list(_ALERT_KEY), "left")
        table.merge(
            conflicts_df.filter(
                "known_since IS NULL OR first_seen_at < known_since"
            ).drop("known_since")
        )

    with cached(get_stored_eps(data.facts())) as stored_eps_df:
        run_stream(
            open_stream(data, "staged_metrics", warehouse, pace),
            upsert_alerts,
            warehouse,
            "restatement_alerts",
            pace,
        )
    return table.read()
