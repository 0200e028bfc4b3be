"""Tests that the quality classifier is accurate on held-out labels and uses only text features."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quartermill.llm import quality, queries
from quartermill.llm.quality import TrainingConfig, fit_quality_model, score_quality
from tests.llm.conftest import make_documents, with_clashing_columns
from tests.support.comparison import collect_rows
from tests.support.made_up import make_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"
SHORT_TRAINING = TrainingConfig(steps=300)


def test_held_out_accuracy(spark, sample_dir, sample_texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored_rows = collect_rows(queries.document_quality(spark, sample_dir))
    assert sorted(row["doc_id"] for row in scored_rows) == sorted(sample_texts)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_scores_match_softmax_of_projected_mean_embeddings():
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        *(
            rng.normal(size=shape)
            for shape in ((1 << quality.BUCKET_BITS, 3), (3, 2), 2)
        )
    )
    texts = pa.array(["a a b", "", "Größe zählt  nicht", " "])
    for score, buckets, weights in zip(
        model.scores(texts), *quality._feature_bags(texts), strict=True
    ):
        exp_logits = np.exp(
            weights @ model.embeddings[buckets] @ model.output + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum())
    assert model.scores(texts[2:3])[0] == model.scores(texts)[2]


def test_handles_edge_case_rows_and_labels_regardless_of_partitioning(
    spark, odd_documents
):
    label_rows = [
        (0, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (7, 9),
        (None, 1),
        (77, 0),
    ]
    labels_df = with_clashing_columns(make_dataframe(spark, LABELS_SCHEMA, label_rows))
    model, refit_model = (
        fit_quality_model(
            odd_documents.repartition(num_partitions), labels_df, SHORT_TRAINING
        )
        for num_partitions in (1, 3)
    )
    assert np.array_equal(model.embeddings, refit_model.embeddings)
    scored_rows = collect_rows(score_quality(odd_documents, model))
    assert len(scored_rows) == odd_documents.count() and "Score" not in scored_rows[0]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    assert {(row["doc_id"], row["predicted"]) for row in scored_rows} >= {
        (3, 0),
        (4, 1),
    }


@pytest.mark.parametrize(
    ("bounds", "examples"),
    [({"max_examples": 4}, 4), ({"max_features": 12}, 2), ({}, 9)],
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, examples):
    # Each single-digit text produces five features.
    monkeypatch.setattr(
        quality, "_fit_in_task", lambda sample_df, _: sample_df.collect()
    )
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(50)]
    )
    assert (
        len(
            fit_quality_model(
                make_documents(spark, list("123456789")),
                labels_df,
                TrainingConfig(**bounds),
            )
        )
        == examples
    )


def test_empty_training_set_yields_neutral_score(spark, no_documents):
    model = fit_quality_model(no_documents, make_dataframe(spark, LABELS_SCHEMA, []))
    assert model.scores(pa.array(["any text"])).tolist() == [0.5]
    assert score_quality(no_documents, model).count() == 0
