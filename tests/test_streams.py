"""Tests that streaming jobs produce the same tables regardless of arrival order or interruptions."""

import pytest

from quartermill.catalog import read_table
from quartermill.plans import features_sql
from quartermill.schemas import RESPONSES_SCHEMA
from quartermill.sources.inputs import DataFolder
from quartermill.streaming import (
    features,
    monitoring,
    monitoring_sql,
    tables,
    tables_sql,
)
from quartermill.streaming.arrivals import TriggerConfig
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparison import assert_matches_sql, collect_sorted_tuples
from tests.support.made_up import (
    VALID_LINE,
    MALFORMED_LINES,
    make_timestamp,
    append_table_file,
    make_dataframe,
    make_profile_body,
    quarter,
    write_tables,
)

STREAMS = {
    tables.stream_load_metrics: (
        "first_reported_metrics",
        tables_sql.FIRST_REPORTED_METRICS,
    ),
    tables.stream_company_profiles: ("current_profiles", tables_sql.CURRENT_PROFILES),
    tables.stream_upsert_metrics: ("latest_metrics", tables_sql.LATEST_METRICS),
    tables.stream_restatement_alerts: (
        "restatement_alerts",
        tables_sql.RESTATEMENT_ALERTS,
    ),
    features.stream_features: (
        "streamed_features",
        features_sql.FEATURES_WITH_STAGED_ROWS,
    ),
    monitoring.stream_fetch_health: ("fetch_health", monitoring_sql.HOURLY_HEALTH),
    monitoring.stream_rate_limit_bursts: (
        "rate_limit_bursts",
        monitoring_sql.RATE_LIMIT_BURSTS,
    ),
}

# Tables that a micro-batch writes before the job's output table.
UPSTREAM_WRITES = {
    tables.stream_load_metrics: ["rejected_replies"],
    features.stream_features: ["feature_series"],
    monitoring.stream_fetch_health: ["seen_calls"],
    monitoring.stream_rate_limit_bursts: ["seen_refusals"],
}


@pytest.mark.parametrize("job", STREAMS)
def test_handles_out_of_order_data_and_mid_batch_interruptions(
    spark, awkward_dir, warehouse, stopped_after, tmp_path, job
):
    output_table, expected_sql = STREAMS[job]
    rows_by_table = generate_edge_case_tables()
    data_dir = write_tables(
        tmp_path, financial_metrics=rows_by_table["financial_metrics"]
    )

    def append_input_files(part_index: int) -> None:
        for name in ("profile_responses", "metric_responses", "staged_metrics"):
            append_table_file(tmp_path, name, rows_by_table[name][part_index::3])

    append_input_files(0)
    assert job(spark, data_dir, warehouse.path).count() > 0
    append_input_files(1)
    for table_name in [*UPSTREAM_WRITES.get(job, []), output_table]:
        with stopped_after(table_name):
            job(spark, data_dir, warehouse.path)
    append_input_files(2)
    result_df = job(spark, data_dir, warehouse.path)
    assert_matches_sql(result_df, expected_sql, awkward_dir)
    assert read_table(spark, warehouse.path, output_table).count() == result_df.count()


def test_archive_is_replayed_in_batches_exactly_once(spark, awkward_dir, warehouse):
    for _ in range(2):
        tables.stream_upsert_metrics(
            spark, awkward_dir, warehouse.path, TriggerConfig(batches=4)
        )
        assert len(warehouse.table("latest_metrics").folders()) == 4


def test_reads_both_landed_and_archived_responses(spark, warehouse, tmp_path):
    data = DataFolder(
        spark,
        write_tables(
            tmp_path,
            profile_responses=[
                (1, "OLD", make_timestamp(), 200, make_profile_body("Old"))
            ],
        ),
    )
    data.land(
        "profile_responses",
        make_dataframe(
            spark,
            RESPONSES_SCHEMA,
            [(2, "NEW", make_timestamp(), 200, make_profile_body("New"))],
        ),
    )
    streamed_df = tables.stream_company_profiles(spark, data.path, warehouse.path)
    assert (
        collect_sorted_tuples(streamed_df, "symbol")
        == collect_sorted_tuples(data.profile_replies(), "symbol")
        == [("NEW",), ("OLD",)]
    )


def test_late_rate_limited_response_merges_two_bursts(spark, warehouse, tmp_path):
    def ingest_and_collect_bursts(*rate_limited_calls: tuple) -> list[tuple]:
        append_table_file(
            tmp_path,
            "profile_responses",
            [(*call, 429, None) for call in rate_limited_calls],
        )
        return collect_sorted_tuples(
            monitoring.stream_rate_limit_bursts(
                spark, str(tmp_path), warehouse.path
            ).drop("source")
        )

    append_table_file(tmp_path, "metric_responses", [])
    assert ingest_and_collect_bursts(
        (1, "A", make_timestamp(0)), (2, "B", make_timestamp(240))
    ) == [
        (make_timestamp(0), make_timestamp(0), 1, 1),
        (make_timestamp(240), make_timestamp(240), 1, 1),
    ]
    assert ingest_and_collect_bursts(
        (3, "A", make_timestamp(120)), (1, "A", make_timestamp(0))
    ) == [(make_timestamp(0), make_timestamp(240), 3, 2)]


@pytest.mark.parametrize(
    ("job", "source", "written"),
    [
        (tables.stream_load_metrics, "metric_responses", ["first_reported_metrics"]),
        (
            features.stream_features,
            "staged_metrics",
            ["feature_series", "streamed_features"],
        ),
    ],
)
def test_batch_of_duplicates_writes_no_rows(
    spark, warehouse, tmp_path, job, source, written
):
    rows_by_table = generate_edge_case_tables()
    row_counts = []
    data_dir = write_tables(
        tmp_path, financial_metrics=rows_by_table["financial_metrics"]
    )
    for batch in (
        rows_by_table[source],
        [
            *rows_by_table[source],
            *((row[0] + 10**6, *row[1:]) for row in rows_by_table[source]),
        ],
    ):
        append_table_file(tmp_path, source, batch)
        job(spark, data_dir, warehouse.path)
        row_counts.append([warehouse.table(name).read().count() for name in written])
    assert row_counts[0] == row_counts[1]


@pytest.mark.parametrize(
    "job", [monitoring.stream_fetch_health, monitoring.stream_rate_limit_bursts]
)
def test_late_response_rewrites_one_row(spark, warehouse, tmp_path, job):
    output_table, expected_sql = STREAMS[job]
    append_table_file(
        tmp_path, "metric_responses", [(1, "A", make_timestamp(), 429, None)]
    )
    append_table_file(
        tmp_path,
        "profile_responses",
        [(day, "A", make_timestamp(days=day * 2), 429, None) for day in range(100)],
    )
    job(spark, str(tmp_path), warehouse.path)
    previous_commit = warehouse.table(output_table).last_commit()
    append_table_file(
        tmp_path, "profile_responses", [(100, "B", make_timestamp(30), 429, None)]
    )
    assert_matches_sql(
        job(spark, str(tmp_path), warehouse.path), expected_sql, str(tmp_path)
    )
    assert warehouse.table(output_table).read(after_commit=previous_commit).count() == 1


@pytest.mark.parametrize(
    "job", [tables.stream_load_metrics, monitoring.stream_fetch_health]
)
def test_malformed_lines_do_not_fail_stream(spark, warehouse, tmp_path, job):
    append_table_file(tmp_path, "profile_responses", [])
    (tmp_path / "metric_responses.jsonl").mkdir()
    (tmp_path / "metric_responses.jsonl" / "0.json").write_text(
        "\n".join([VALID_LINE, *MALFORMED_LINES])
    )
    assert job(spark, str(tmp_path), warehouse.path).count() == 1
    assert [
        line
        for _, line in collect_sorted_tuples(warehouse.table("unreadable_lines").read())
    ] == sorted(MALFORMED_LINES)


def test_forecast_is_updated_with_actual_eps_and_retracted_by_late_quarter(
    spark, warehouse, tmp_path
):
    def ingest_and_collect_forecasts(record_id: int, period) -> list[tuple]:
        append_table_file(
            tmp_path,
            "staged_metrics",
            [
                (
                    record_id,
                    "CLEAN11",
                    make_timestamp(),
                    period,
                    "quarterly",
                    9.0,
                    1.25,
                    0.1,
                    1.0,
                )
            ],
        )
        return collect_sorted_tuples(
            features.stream_score_forecasts(spark, data_dir, warehouse.path),
            "period",
            "actual_eps",
        )

    data_dir = write_tables(
        tmp_path, financial_metrics=generate_edge_case_tables()["financial_metrics"]
    )
    assert ingest_and_collect_forecasts(1, quarter(16)) == [(quarter(16), None)]
    assert ingest_and_collect_forecasts(2, quarter(17)) == [
        (quarter(16), 1.25),
        (quarter(17), None),
    ]
    assert ingest_and_collect_forecasts(3, quarter(15).replace(day=1)) == []
    assert warehouse.table("symbol_models").last_commit() == 1
