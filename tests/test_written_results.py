"""Tests that jobs with persisted results overwrite their documented warehouse table."""

import pytest

from quartermill.catalog import read_table
from quartermill.plans import fetching, forecasts, history, replies, shared_models
from tests.support.comparison import collect_sorted_tuples

OUTPUT_TABLES = {
    fetching.refetch_worklist: "refetch_worklist",
    replies.flatten_metric_series: "metric_points",
    history.company_history: "company_history",
    history.metric_revision_history: "metric_revisions",
    forecasts.fit_symbol_models: "symbol_models",
    forecasts.next_quarter_forecast: "next_quarter_forecasts",
    shared_models.sector_models: "sector_models",
}


@pytest.mark.parametrize("job", OUTPUT_TABLES)
def test_job_overwrites_output_table(spark, awkward_dir, warehouse, job):
    warehouse.publish(OUTPUT_TABLES[job], spark.range(3))
    result_df = job(spark, awkward_dir, warehouse.path)
    written_df = read_table(spark, warehouse.path, OUTPUT_TABLES[job])
    assert (
        collect_sorted_tuples(written_df)
        == collect_sorted_tuples(result_df, *written_df.columns)
        != []
    )
