"""Tests that source mixing meets targets with whole documents, is deterministic and follows inclusion probabilities."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quartermill.llm import queries
from quartermill.llm.mixing import mix_sources, weights_by_name, explode_copies
from tests.support.comparison import collect_rows, collect_sorted_tuples


def _compute_expected_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Allocate the total by weight, capping each source at twice its size and redistributing any excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        allocations = {
            s: (total - sum(capped.values())) * weight / sum(uncapped_weights.values())
            for s, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_matches_production_mix(rows: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sorted_sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row["size"] for row in by_source[source])
        for source in sorted_sources
    }
    targets = _compute_expected_targets(
        sizes,
        {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted_sources)},
        1.5 * sum(sizes.values()),
    )
    for source, source_rows in by_source.items():
        for reported in {
            (row["source_size"], row["target"])
            for row in source_rows
            if "target" in row
        }:
            assert reported == pytest.approx((sizes[source], targets[source]))
        copy_counts = {row["copies"] for row in source_rows}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] * source_rows.count(row) for row in source_rows) / 2
            + 1e-6
        )


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_sample_mix_meets_targets(spark, sample_dir, sample_texts):
    result_rows = collect_rows(queries.source_mix(spark, sample_dir))
    assert {row["doc_id"]: row["size"] for row in result_rows} == {
        i: count_words(text) for i, text in sample_texts.items()
    }
    assert all(row["taken"] == row["copies"] * row["size"] for row in result_rows)
    assert_matches_production_mix(result_rows)


def test_handles_edge_cases_without_python_udfs(odd_documents, capsys):
    mixed_df = queries.build_production_mix(odd_documents)
    result_rows = collect_rows(mixed_df)
    assert len(result_rows) == odd_documents.count()
    assert all(
        row["size"] == count_words(row["text"]) and row["rank"] == row["a.b"] == "mine"
        for row in result_rows
    )
    assert_matches_production_mix(result_rows)
    assert explode_copies(mixed_df).count() == sum(row["copies"] for row in result_rows)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_table(no_documents):
    assert queries.build_production_mix(no_documents).count() == 0


def test_sampling_rates_follow_importance_regardless_of_partitioning(spark):
    def build_mix(num_partitions: int):
        documents_df = spark.range(12_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "if(id < 9000, 'a', 'b') AS source"
        )
        return mix_sources(
            documents_df,
            weights_by_name({"a": 1}),
            0.3,
            size=F.lit(10),
            importance=F.col("doc_id") % 3,
        )

    mixed_df = build_mix(1)
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(build_mix(5))
    assert collect_sorted_tuples(
        mixed_df.groupBy("source", "target").sum("copies")
    ) == [("a", 36_000, 3600), ("b", 0, 0)]
    sampling_rates = collect_sorted_tuples(
        mixed_df.filter("source = 'a'").groupBy(F.col("doc_id") % 3).avg("copies")
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx(
        [0, 0.4, 0.8], abs=0.03
    )
