"""Tests for running jobs from the command line."""

from datetime import datetime, timezone

import pytest

from quartermill.cli import build_parser, main
from quartermill.jobs import JOBS
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import BASE_TIMESTAMP

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_preview_prints_requested_rows(awkward_dir, capsys):
    assert (
        main(["preview_latest_features", "--data-dir", awkward_dir, "--rows", "2"]) == 0
    )
    header, *rows = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert "sales_growth_yoy" in header and len(rows) == 2


def test_job_failure_is_logged_with_cause(tmp_path, caplog):
    assert main(["preview_latest_features", "--data-dir", str(tmp_path)]) == 1
    assert (
        "preview_latest_features failed" in caplog.text
        and "no table financial_metrics" in caplog.text
    )


def test_write_job_requires_warehouse_dir(awkward_dir):
    with pytest.raises(SystemExit):
        main(["load_companies", "--data-dir", awkward_dir])


def test_refetch_run_at_defaults_to_now_and_can_be_overridden():
    args = ["refetch_worklist", "--data-dir", "data", "--warehouse-dir", "warehouse"]
    start_time = datetime.now(timezone.utc)
    assert (
        start_time
        <= build_parser().parse_args(args).run_at
        <= datetime.now(timezone.utc)
    )
    assert (
        build_parser().parse_args([*args, "--run-at", "2024-03-01"]).run_at
        == BASE_TIMESTAMP
    )


def test_counts_must_be_positive(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["recursive_eps_forecast", "--data-dir", awkward_dir, "--horizons", "0"])
    assert "--horizons: '0' is no whole number above 0" in capsys.readouterr().err


def test_run_sql_queries_warehouse_tables_and_views(
    spark, awkward_dir, warehouse, tmp_path
):
    dir_args = ["--data-dir", awkward_dir, "--warehouse-dir", warehouse.path]
    assert main(["append_staged_metrics", *dir_args]) == 0
    assert main(["stream_company_profiles", *dir_args, "--batches", "2"]) == 0
    query = """
        SELECT symbol, count(*) AS profiles FROM current_profiles
        WHERE symbol IN (SELECT symbol FROM v_model_features) AND symbol LIKE 'NEW%' GROUP BY symbol
    """
    output_dir = str(tmp_path / "answer")
    assert (
        main(
            [
                "run_sql",
                "--data-dir",
                warehouse.path,
                "--statement",
                query,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(output_dir)) == [("NEW0", 1)]
