"""Tests for warehouse state after loads and merges, including reruns and interrupted runs."""

import math

import pytest

from quartermill.operators.keys import assign_missing_ids
from quartermill.plans import (
    features,
    features_sql,
    forecasts,
    loads,
    loads_sql,
    replies_sql,
)
from quartermill.schemas import FACT_KEY, FACTS_SCHEMA, METRIC_COLUMNS, RESPONSE_TABLES
from quartermill.sources.inputs import DataFolder
from tests.support import brute_force
from tests.support.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    query_rows,
    collect_sorted_tuples,
)
from tests.support.made_up import (
    VALID_LINE,
    MALFORMED_LINES,
    make_timestamp,
    append_table_file,
    make_dataframe,
    make_metric_body,
    make_profile_body,
    quarter,
    write_tables,
)


def assert_holds_stored_and_added_rows(
    warehouse, data_dir: str, added_statement: str
) -> None:
    written_rows = collect_rows(warehouse.table("financial_metrics").read())
    existing_rows = query_rows("FROM financial_metrics", data_dir)
    max_existing_id = max(row["id"] for row in existing_rows)
    assert len({row["id"] for row in written_rows}) == len(written_rows)
    assert_same_rows(
        [row for row in written_rows if row["id"] <= max_existing_id], existing_rows
    )
    inserted_rows = [
        {name: row[name] for name in (*FACT_KEY, *METRIC_COLUMNS)}
        for row in written_rows
        if row["id"] > max_existing_id
    ]
    assert_same_rows(
        inserted_rows,
        query_rows(
            f"SELECT {', '.join((*FACT_KEY, *METRIC_COLUMNS))} FROM ({added_statement})",
            data_dir,
        ),
    )


@pytest.mark.parametrize(
    ("job", "added_statement"),
    [
        (loads.load_financial_metrics, loads_sql.ADDED_QUARTERS),
        (loads.load_new_replies, loads_sql.ADDED_QUARTERS),
        (loads.load_annual_metrics, loads_sql.ADDED_YEARS),
        (loads.append_staged_metrics, loads_sql.ADDED_STAGED_ROWS),
    ],
    ids=["quarters", "batched", "years", "staged"],
)
def test_load_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, warehouse, job, added_statement
):
    assert job(spark, awkward_dir, warehouse.path).count() > 0
    assert job(spark, awkward_dir, warehouse.path).count() == 0
    assert_holds_stored_and_added_rows(warehouse, awkward_dir, added_statement)


def test_json_lines_load_is_idempotent(spark, awkward_dir, warehouse, tmp_path):
    landing = DataFolder(spark, str(tmp_path / "landing"))
    for table in RESPONSE_TABLES.values():
        landing.land(table, DataFolder(spark, awkward_dir).read(table))
    first_report_df, second_report_df = (
        loads.extract_and_load(spark, awkward_dir, warehouse.path, landing.path)
        for _ in range(2)
    )
    assert_matches_sql(first_report_df, loads_sql.LOAD_REPORT, awkward_dir)
    assert (
        second_report_df.filter("company_status = 'added' OR new_records > 0").count()
        == 0
    )
    rejected_df = warehouse.table("rejected_replies").read()
    assert_matches_sql(
        rejected_df.drop("body"), replies_sql.REJECTED_RESPONSES, awkward_dir
    )
    assert ("<html>busy</html>",) in collect_sorted_tuples(rejected_df, "body")
    assert_matches_sql(
        warehouse.table("bad_periods").read(), replies_sql.INVALID_PERIODS, awkward_dir
    )


def test_missing_tables_are_created_and_failed_profile_does_not_block_metrics(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        watchlist=[("A", None), ("B", None), ("C", None)],
        profile_responses=[
            (1, "A", make_timestamp(), 200, make_profile_body("A Inc")),
            (2, "B", make_timestamp(), 500, None),
        ],
        metric_responses=[
            (1, "B", make_timestamp(), 200, make_metric_body(eps=[(quarter(0), 1.5)])),
            (2, "A", make_timestamp(), 200, "{}"),
        ],
    )
    assert collect_sorted_tuples(
        loads.extract_and_load(spark, data_dir, warehouse.path)
    ) == [
        ("A", "added", "no_data", 0, 0, 0),
        ("B", "no_profile", "ok", 1, 1, 0),
        ("C", "no_profile", "no_reply", 0, 0, 0),
    ]
    loaded = DataFolder(spark, warehouse.path)
    assert collect_sorted_tuples(loaded.companies()) == [
        ("A", "A Inc", "Tools", "Tools", 10.5)
    ]
    assert collect_sorted_tuples(loaded.facts().drop("id")) == [
        ("B", quarter(0), "quarterly", None, 1.5, None, None)
    ]


def test_incremental_load_skips_processed_responses(spark, warehouse, tmp_path):
    append_table_file(
        tmp_path,
        "metric_responses",
        [(5, "A", make_timestamp(), 200, make_metric_body(eps=[(quarter(0), 1)]))],
    )
    loads.load_new_replies(spark, str(tmp_path), warehouse.path)
    append_table_file(
        tmp_path,
        "metric_responses",
        [
            (
                6,
                "A",
                make_timestamp(),
                200,
                make_metric_body(eps=[(quarter(0), 9), (quarter(1), 2)]),
            )
        ],
    )
    assert collect_sorted_tuples(
        loads.load_new_replies(spark, str(tmp_path), warehouse.path), "period", "eps"
    ) == [(quarter(1), 2)]
    last_commit = warehouse.table("financial_metrics").last_commit()
    loads.load_new_replies(spark, str(tmp_path), warehouse.path)
    assert warehouse.table("financial_metrics").last_commit() == last_commit


def test_late_arriving_response_with_lower_id_is_processed_exactly_once(
    spark, warehouse, stopped_after, tmp_path
):
    first_response = (
        6,
        "A",
        make_timestamp(),
        200,
        make_metric_body(eps=[(quarter(0), 1)]),
    )
    append_table_file(tmp_path, "metric_responses", [first_response])
    loads.load_new_replies(spark, str(tmp_path), warehouse.path)
    late_response = (
        5,
        "B",
        make_timestamp(),
        200,
        make_metric_body(eps=[(quarter(0), 2), (quarter(1), 3), ("soon", 4)]),
    )
    append_table_file(
        tmp_path,
        "metric_responses",
        [
            first_response,
            late_response,
            late_response,
            (4, *first_response[1:]),
            (3, "A", make_timestamp(), 429, None),
        ],
    )
    with stopped_after("financial_metrics"):
        loads.load_new_replies(spark, str(tmp_path), warehouse.path, batches=1)
    loads.load_new_replies(spark, str(tmp_path), warehouse.path, batches=1)
    assert collect_sorted_tuples(
        warehouse.table("financial_metrics").read(), "symbol", "eps"
    ) == [("A", 1), ("B", 2), ("B", 3)]
    assert collect_sorted_tuples(
        loads.get_processed_responses_table(warehouse).read().drop("fetched_at")
    ) == [
        (3, "A", "rejected", 0, 0),
        (4, "A", "nothing_new", 1, 0),
        (5, "B", "loaded", 2, 2),
        (6, "A", "loaded", 1, 1),
    ]


def test_malformed_lines_are_quarantined_and_valid_lines_are_loaded(
    spark, warehouse, tmp_path
):
    profile = '{"name":"A Inc","branch":"Tools"}'
    data_dir = write_tables(
        tmp_path,
        watchlist=[],
        profile_responses=[(1, "A", make_timestamp(), 200, profile)],
    )
    (tmp_path / "metric_responses.jsonl").write_text(
        "\n".join([MALFORMED_LINES[0], VALID_LINE, *MALFORMED_LINES])
    )
    for expected_count in (1, 0):
        report_df = loads.extract_and_load(
            spark, data_dir, warehouse.path, industry_key="branch"
        )
        assert collect_sorted_tuples(report_df, "symbol", "new_records") == [
            ("A", expected_count)
        ]
    files, lines = zip(
        *collect_sorted_tuples(warehouse.table("unreadable_lines").read())
    )
    assert list(lines) == sorted(MALFORMED_LINES) and files[0].endswith(
        "metric_responses.jsonl"
    )
    assert collect_sorted_tuples(warehouse.table("companies").read(), "sector") == [
        ("Tools",)
    ]


def test_pipeline_recovers_from_interruption_at_every_stage(
    spark, awkward_dir, warehouse, stopped_after, tmp_path
):
    for table in (
        "rejected_replies",
        "companies",
        "bad_periods",
        "financial_metrics",
        "forecast_chart",
    ):
        with stopped_after(table):
            forecasts.refresh_and_evaluate(spark, awkward_dir, warehouse.path)
    result_df = forecasts.refresh_and_evaluate(spark, awkward_dir, warehouse.path)
    assert result_df.filter("new_records > 0").count() == 0
    assert_holds_stored_and_added_rows(warehouse, awkward_dir, loads_sql.ADDED_QUARTERS)
    companies_sql = f"SELECT * EXCLUDE (is_new) FROM ({loads_sql.LOADED_COMPANIES})"
    assert_matches_sql(warehouse.table("companies").read(), companies_sql, awkward_dir)
    rejected_df = warehouse.table("rejected_replies").read()
    assert_matches_sql(
        rejected_df.drop("body"), replies_sql.REJECTED_RESPONSES, awkward_dir
    )


def test_pipeline_evaluates_forecasts_on_updated_fact_table(
    spark, data_dir, warehouse, tmp_path
):
    actual = collect_rows(
        forecasts.refresh_and_evaluate(spark, data_dir, warehouse.path)
    )
    inserted_rows = query_rows(loads_sql.ADDED_QUARTERS, data_dir)
    existing_rows = [
        tuple(row.values()) for row in query_rows("FROM financial_metrics", data_dir)
    ]
    loaded_dir = write_tables(
        tmp_path / "loaded",
        financial_metrics=existing_rows + [(0, *row.values()) for row in inserted_rows],
    )
    company_names = {
        row["symbol"]: row["name"]
        for row in query_rows(loads_sql.LOADED_COMPANIES, data_dir)
    }
    series = brute_force.feature_series(loaded_dir)
    expected = []
    for evaluation in brute_force.evaluate_forecasts(loaded_dir):
        symbol, _ = evaluation.pop("symbol"), evaluation.pop("total_rows")
        new_records = sum(row["symbol"] == symbol for row in inserted_rows)
        load_summary = {
            "new_records": new_records,
            "last_period": series[symbol][-1]["period"],
        }
        expected.append(
            {"symbol": symbol, "name": company_names.get(symbol)}
            | load_summary
            | evaluation
        )
    assert_same_rows(actual, expected, relative=1e-7)
    assert spark.table(features.FEATURE_VIEW).count() == sum(map(len, series.values()))


def test_assigned_ids_are_independent_of_partitioning(spark):
    rows = [
        (None, f"S{n % 40}", quarter(n // 40), "quarterly", 1.0, 1.0, 1.0, 1.0)
        for n in range(400)
    ]
    facts_df = make_dataframe(
        spark,
        FACTS_SCHEMA,
        [(7, "S0", quarter(30), "quarterly", 1.0, 1.0, 1.0, 1.0), *rows],
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            assign_missing_ids(facts_df.repartition(num_partitions), 7)
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert single_partition_rows[0][:3] == (7, "S0", quarter(30))
    assert len({row[0] for row in single_partition_rows}) == 401


def test_undated_staged_rows_are_quarantined_once(spark, warehouse, tmp_path):
    undated_row = (
        1,
        "A",
        make_timestamp(),
        None,
        "quarterly",
        1.0,
        math.nan,
        None,
        1.0,
    )
    data_dir = write_tables(
        tmp_path / "data", staged_metrics=[undated_row, undated_row]
    )
    for _ in range(2):
        assert loads.append_staged_metrics(spark, data_dir, warehouse.path).count() == 0
    assert collect_sorted_tuples(
        warehouse.table("undated_staged_metrics").read(), "record_id"
    ) == [(1,)]


def test_incremental_refresh_keeps_feature_table_in_sync_with_loads(
    spark, awkward_dir, warehouse, stopped_after
):
    with stopped_after("feature_changes"):
        features.refresh_changed_features(spark, awkward_dir, warehouse.path)
    changes_df = features.refresh_changed_features(spark, awkward_dir, warehouse.path)
    assert_matches_sql(changes_df, features_sql.FEATURE_CHANGES, awkward_dir)
    assert (
        features.refresh_changed_features(spark, awkward_dir, warehouse.path).count()
        == 0
    )
    assert_matches_sql(
        features.stored_features(warehouse).read(),
        features_sql.FEATURES_WITH_STAGED_ROWS,
        awkward_dir,
    )

    loads.load_financial_metrics(spark, awkward_dir, warehouse.path)
    assert (
        features.refresh_changed_features(spark, awkward_dir, warehouse.path).count()
        > 0
    )
    rebuilt_df = features.read_features(spark, warehouse.path)
    assert_same_rows(
        collect_rows(features.stored_features(warehouse).read()),
        collect_rows(rebuilt_df),
    )
