"""Insert-only loads of the company and fact tables.

Existing rows are never updated, even if the provider restates them. Candidates for a new key are deduplicated by
keeping the first to arrive. A missing table is initialized from the data folder's rows, or empty if there are none.
Every write is a single commit that inserts only missing keys, so loads are idempotent and can be restarted without
cleanup. JSON lines that are truncated or do not match the schema go to ``unreadable_lines`` without failing the load.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.expressions import to_aliased_columns
from quartermill.operators.fetch_log import (
    summarise_load_outcomes,
    summarise_reply_outcomes,
)
from quartermill.operators.keys import (
    first_per_key,
    get_max_id,
    symbol_filter,
    assign_missing_ids,
)
from quartermill.operators.merging import clean_staged_rows, get_first_candidates
from quartermill.operators.replies import (
    bad_periods,
    decode_offers,
    decode_profiles,
    extract_candidate_facts,
    extract_profiles,
    get_rejected_responses,
    filter_valid_responses,
)
from quartermill.plans.replies import quarantine_periods, quarantine_responses
from quartermill.schemas import (
    ANNUAL,
    COMPANY_ATTRIBUTES,
    FACT_KEY,
    METRIC_COLUMNS,
    INDUSTRY_KEY,
    QUARTERLY,
    STAGED_SCHEMA,
    PROCESSED_RESPONSES_SCHEMA,
)
from quartermill.sources.inputs import (
    DataFolder,
    drop_corrupt_records,
    repartition_small_scan,
    get_corrupt_records,
)
from quartermill.sources.scratch import cached, materialize
from quartermill.sources.tables import Table
from quartermill.sources.warehouse import Warehouse


def extract_and_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    industry_key: str = INDUSTRY_KEY,
) -> DataFrame:
    """Load raw responses into the company and fact tables, and write each symbol's outcome to ``load_report``.

    Responses are read from ``landing_dir``, where the fetch job writes JSON lines, or from ``data_dir`` by default.
    Invalid responses and periods are quarantined. A failed profile does not block loading that symbol's metrics.
    """
    data = DataFolder(spark, data_dir)
    landing = DataFolder(spark, landing_dir or data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    watchlist = data.watchlist()
    companies = warehouse.adopt("companies", data)
    facts = warehouse.adopt("financial_metrics", data)
    raw_profiles = landing.scan("profile_responses")
    raw_metrics = repartition_small_scan(landing.scan("metric_responses"))
    with (
        _cache_decoded_responses(
            decode_profiles(raw_profiles, industry_key), warehouse
        ) as decoded_profiles,
        _cache_decoded_responses(
            decode_offers(raw_metrics), warehouse
        ) as decoded_metrics,
        cached(_build_load_candidates(facts, decoded_metrics, QUARTERLY)) as candidates,
    ):
        inserted_companies = insert_companies(warehouse, companies, decoded_profiles)
        quarantine_metrics(warehouse, decoded_metrics)
        insert_facts(facts, candidates)
        report = summarise_load_outcomes(
            watchlist, decoded_profiles, inserted_companies, decoded_metrics, candidates
        )
        return warehouse.publish("load_report", report)


def load_companies(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    industry_key: str = INDUSTRY_KEY,
) -> DataFrame:
    """Insert a company for each new symbol from its first valid profile, and return the table with an ``is_new`` flag.

    Invalid responses are skipped and quarantined in ``rejected_replies``.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    companies = warehouse.adopt("companies", data)
    existing = companies.read()
    with _cache_decoded_responses(
        decode_profiles(data.scan("profile_responses"), industry_key), warehouse
    ) as decoded:
        inserted = insert_companies(warehouse, companies, decoded)
    return existing.selectExpr("*", "false AS is_new").union(
        inserted.selectExpr("*", "true AS is_new")
    )


def load_financial_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new quarterly facts from the metric responses, and return the inserted rows.

    Each response yields one candidate row per date in its EPS array. Invalid responses are quarantined in
    ``rejected_replies``, and EPS entries without a valid date in ``bad_periods``.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.adopt("financial_metrics", data)
    with _cache_decoded_responses(
        decode_offers(repartition_small_scan(data.scan("metric_responses"))), warehouse
    ) as decoded:
        quarantine_metrics(warehouse, decoded)
        return insert_facts(
            facts, _build_load_candidates(facts, decoded, QUARTERLY)
        ).select(*FACT_KEY, *METRIC_COLUMNS)


def load_annual_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new annual facts from the metric responses, and return the inserted rows."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.adopt("financial_metrics", data)
    annual_metrics = decode_offers(
        repartition_small_scan(data.scan("metric_responses")), ANNUAL
    ).drop("body")
    with _cache_decoded_responses(annual_metrics, warehouse) as decoded:
        return insert_facts(
            facts, _build_load_candidates(facts, decoded, ANNUAL)
        ).select(*FACT_KEY, *METRIC_COLUMNS)


def append_staged_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the first staged row for each new key, and return the inserted rows.

    Rows with a null period are quarantined in ``undated_staged_metrics``.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staged = data.staged()
    facts = warehouse.adopt("financial_metrics", data)
    warehouse.quarantine_lines(data.unreadable_lines("staged_metrics"))
    undated = staged.filter("period IS NULL").distinct()
    warehouse.table("undated_staged_metrics", STAGED_SCHEMA).append_absent(
        undated, ["record_id"]
    )
    candidates = get_first_candidates(
        clean_staged_rows(staged),
        facts.read().transform(symbol_filter(staged)),
        "record_id",
    )
    return insert_facts(facts, candidates).drop("id")


def load_new_replies(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Load all unprocessed metric responses in batches, regardless of ID, and return the inserted rows.

    Use this for scheduled loads: it never decodes a processed response again, and a failure loses at most one batch of
    work. Each response's outcome (``rejected``, ``loaded`` or ``nothing_new``) is recorded in ``taken_replies``.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.adopt("financial_metrics", data)
    start_commit = facts.last_commit()
    warehouse.quarantine_lines(data.unreadable_lines("metric_responses"))
    for _ in load_in_batches(warehouse, facts, data.metric_replies(), batches):
        pass
    return facts.read(after_commit=start_commit).select(*FACT_KEY, *METRIC_COLUMNS)


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
    stop_in: int = 2,
) -> DataFrame:
    """Simulate failure recovery by interrupting and resuming a batched load, and return row counts per symbol.

    The first attempt stops at the worst-case point: batch ``stop_in`` is written but not yet marked as processed.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.adopt("financial_metrics", data)
    is_existing = f"id <= {get_max_id(facts.read(), 'id'):d}"
    for _ in islice(
        load_in_batches(warehouse, facts, data.metric_replies(), batches), stop_in
    ):
        pass
    load_new_replies(spark, data_dir, warehouse.path, max(batches - stop_in + 1, 1))
    counts = to_aliased_columns(
        stored_rows=f"count_if({is_existing})",
        added_rows=f"count_if(NOT {is_existing})",
    )
    return (
        facts.read()
        .groupBy("symbol")
        .agg(*counts, *to_aliased_columns(last_period="max(period)"))
    )


def get_processed_responses_table(warehouse: Warehouse) -> Table:
    """Return the table that tracks which metric responses batched loads have processed."""
    return warehouse.table("taken_replies", PROCESSED_RESPONSES_SCHEMA)


def load_in_batches(
    warehouse: Warehouse, facts: Table, responses: DataFrame, batches: int
) -> Iterator[DataFrame]:
    """Load unprocessed responses in arrival order, in batches of roughly equal size.

    Yields each batch's inserted rows after the write; its responses are marked as processed when the generator resumes.
    The recorded row counts use ``response_id`` in the fact files, so they include rows written by an interrupted run.
    """
    processed_table = get_processed_responses_table(warehouse)
    lineage = Table(facts.spark, facts.path, "period_type string, response_id bigint")
    pending_ids = materialize(
        responses.select("response_id").join(
            processed_table.read(), "response_id", "left_anti"
        ),
        "pending-ids",
    )
    quantiles = [(index + 1) / batches for index in range(batches)]
    boundary_aggs = (
        F.min("response_id"),
        F.percentile_approx("response_id", quantiles),
        F.max("response_id"),
    )
    start_id, boundaries, last_id = pending_ids.agg(*boundary_aggs).first()
    if last_id is None:
        return
    max_fact_id = get_max_id(facts.read(), "id")
    for end_id in sorted(
        {boundary for boundary in boundaries if boundary < last_id} | {last_id}
    ):
        batch = responses.filter(F.col("response_id").between(start_id, end_id)).join(
            pending_ids, "response_id", "left_semi"
        )
        with cached(decode_offers(repartition_small_scan(batch))) as decoded:
            quarantine_metrics(warehouse, decoded)
            inserted = insert_facts(
                facts, _build_load_candidates(facts, decoded, QUARTERLY), max_fact_id
            )
            yield inserted
            batch_facts = lineage.read().filter(
                f"period_type = '{QUARTERLY}' AND response_id BETWEEN {start_id} AND {end_id}"
            )
            processed_table.append(summarise_reply_outcomes(decoded, batch_facts))
        start_id = end_id + 1
        max_fact_id = max(max_fact_id, get_max_id(inserted, "id"))


def quarantine_metrics(warehouse: Warehouse, decoded_metrics: DataFrame) -> None:
    quarantine_responses(warehouse, get_rejected_responses(decoded_metrics, "metric"))
    quarantine_periods(warehouse, bad_periods(decoded_metrics))


def insert_companies(
    warehouse: Warehouse, companies: Table, decoded_profiles: DataFrame
) -> DataFrame:
    """Quarantine invalid profiles, insert each new symbol from its first valid one, and return the new companies."""
    quarantine_responses(warehouse, get_rejected_responses(decoded_profiles, "profile"))
    first_profiles = first_per_key(
        extract_profiles(decoded_profiles), ["symbol"], ["response_id"]
    )
    return companies.append_absent(
        first_profiles.select("symbol", *COMPANY_ATTRIBUTES), ["symbol"]
    )


def insert_facts(
    facts: Table, candidates: DataFrame, max_fact_id: int | None = None
) -> DataFrame:
    """Assign unused IDs to the new rows from ``get_first_candidates``, insert them, and return them.

    The source response or staged row ID is kept in the data files for lineage, but is not part of the table schema.
    """
    new_rows = candidates.filter("NOT is_stored").selectExpr(
        "bigint(NULL) AS id", "* EXCEPT (is_stored)"
    )
    return facts.append(
        assign_missing_ids(
            new_rows,
            get_max_id(facts.read(), "id") if max_fact_id is None else max_fact_id,
        )
    )


@contextmanager
def _cache_decoded_responses(
    decoded_scan: DataFrame, warehouse: Warehouse
) -> Iterator[DataFrame]:
    """Cache decoded responses for reuse across a load's writes, quarantining corrupt records from the same scan."""
    with cached(decoded_scan):
        warehouse.quarantine_lines(get_corrupt_records(decoded_scan))
        yield drop_corrupt_records(decoded_scan)


def _build_load_candidates(
    facts: Table, decoded_metrics: DataFrame, period_type: str
) -> DataFrame:
    """Return the first candidate row per key from the metric responses, flagging keys already in the fact table."""
    existing = (
        facts.read()
        .filter(f"period_type = '{period_type}'")
        .transform(symbol_filter(filter_valid_responses(decoded_metrics)))
    )
    return get_first_candidates(
        extract_candidate_facts(decoded_metrics, period_type), existing, "response_id"
    )
