"""Tests that bottom-k sketches are exact on short texts, approximate on long texts, and merge losslessly."""

import pytest
from pyspark.sql import functions as F

from quartermill.llm import fingerprints
from quartermill.llm.fingerprints import (
    estimate_containment,
    distinct_shingles,
    estimate_jaccard,
    compute_sketch,
)
from tests.support.comparison import collect_rows, collect_sorted_tuples
from tests.support.made_up import make_dataframe


def _make_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def _make_shingles(text: str | None) -> set[tuple]:
    words = (text or "").split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def _compute_estimation_errors(
    spark, pairs: list[tuple]
) -> list[tuple[float, float, float]]:
    """Return each pair's Jaccard, containment and relative distinct-count errors against the exact shingle sets."""
    texts_df = make_dataframe(spark, "a string, b string", pairs)
    sketches_df = texts_df.select(
        "*",
        compute_sketch(F.col("a")).alias("x"),
        compute_sketch(F.col("b")).alias("y"),
    )
    x, y, errors = F.col("x"), F.col("y"), []
    estimates_df = sketches_df.select(
        "a",
        "b",
        estimate_jaccard(x, y),
        estimate_containment(x, y),
        distinct_shingles(x),
    )
    for a, b, *estimates in estimates_df.collect():
        a, b = _make_shingles(a), _make_shingles(b)
        exact = len(a & b) / len(a | b) if a | b else 1, len(a & b) / len(a) if a else 1
        errors.append(
            (
                estimates[0] - exact[0],
                estimates[1] - exact[1],
                (estimates[2] - len(a)) / max(len(a), 1),
            )
        )
    return errors


def test_short_texts_are_compared_exactly(spark):
    texts = [
        None,
        "",
        "a",
        "a b",
        "ab",
        " a\nb ",
        "b a",
        _make_words(0, 5),
        _make_words(0, 60),
        _make_words(30, 100),
        "x y " * 40,
    ]
    assert set(
        _compute_estimation_errors(spark, [(a, b) for a in texts for b in texts])
    ) == {(0, 0, 0)}


def test_long_texts_are_estimated_without_bias(spark):
    pairs = [
        (_make_words(n * 5000, n * 5000 + 1000), _make_words(n * 5020, n * 5020 + 1500))
        for n in range(50)
    ]
    for errors in zip(*_compute_estimation_errors(spark, pairs)):
        assert abs(sum(errors)) / len(errors) < 0.03 and max(map(abs, errors)) < 0.3


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    chunks = [
        ("book", _make_words(start, start + 204)) for start in range(0, 1000, 200)
    ]
    rows = [
        *chunks,
        chunks[0],
        ("book", None),
        ("whole", _make_words(0, 1004)),
        (None, ""),
    ]
    sketches_df = fingerprints.with_sketches(
        make_dataframe(spark, "name string, text string", rows)
    )
    merged = dict(fingerprints.merge_sketches_by_key(sketches_df, ["name"]).collect())
    half_sketches = (
        compute_sketch(F.lit(_make_words(*bounds)))
        for bounds in ((0, 504), (500, 1004))
    )
    assert (
        merged["book"]
        == merged["whole"]
        == spark.range(1).select(fingerprints.merge(*half_sketches)).first()[0]
    )
    assert len(merged["book"]) == fingerprints.SKETCH_SIZE and merged[None] == []


def test_handles_edge_cases_without_python_udfs_or_shuffle(
    odd_documents, no_documents, capsys
):
    sketches_df = fingerprints.with_sketches(odd_documents)
    result_rows = collect_rows(
        sketches_df.withColumn(
            "parsed", fingerprints.from_fingerprint(F.col("fingerprint"))
        )
    )
    assert (
        len(result_rows) == odd_documents.count()
        and fingerprints.with_sketches(no_documents).count() == 0
    )
    assert all(
        row["parsed"] == row["sketch"] == sorted(set(row["sketch"]))
        and row["key"] == "mine"
        for row in result_rows
    )
    assert {
        row["fingerprint"] for row in result_rows if row["doc_id"] in (0, 1, 2)
    } == {""}
    assert max(row["distinct_shingles"] for row in result_rows) == pytest.approx(
        2 * 5003, rel=0.3
    )
    sketches_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_null_sketch_returns_null_estimates(spark):
    null_sketch = F.lit(None).cast("array<long>")
    valid_sketch = compute_sketch(F.lit("a b"))
    estimates = (
        estimate_jaccard(null_sketch, valid_sketch),
        estimate_containment(valid_sketch, null_sketch),
        distinct_shingles(null_sketch),
    )
    assert collect_sorted_tuples(
        spark.range(1).select(*estimates).toDF("a", "b", "c")
    ) == [(None, None, None)]
