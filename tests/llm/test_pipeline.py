"""End-to-end tests for each stage of the corpus pipeline. The injected texts and their PII are synthetic."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quartermill.llm.pii_patterns import pattern_spans
from quartermill.sources.scratch import materialize
from tests.llm.conftest import CLASHING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.llm.test_mixing import assert_matches_production_mix, count_words
from tests.llm.test_near_duplicates import group_by_brute_force
from tests.support.comparison import collect_rows
from tests.support.made_up import make_arrow_table


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def stages(spark, sample_dir, labels, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline on the sample plus injected test documents and return the input rows and each stage's output."""
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    good_doc = next(row for row in rows if labels.get(row[0]) == 1 and row[4] > 3000)
    injected_texts = [
        *EDGE_CASE_TEXTS,
        good_doc[1],
        good_doc[1] + " more",
        good_doc[1][:900] + " call (614) 555-0142 or a@example.com",
    ]
    rows += [
        good_doc,
        *(
            (10_000 + i, text, None, None, None)
            for i, text in enumerate(injected_texts)
        ),
    ]
    table = make_arrow_table(DOCUMENTS_SCHEMA, rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows)))
    pq.write_table(table, input_dir / "documents.parquet")
    shutil.copy(f"{sample_dir}/labels.parquet", input_dir)

    results = [table.to_pylist()]

    def materialize_and_record(stage_df, name):
        materialized_df = materialize(stage_df, name)
        results.append(collect_rows(materialized_df))
        return materialized_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize", materialize_and_record)
        corpus_pipeline.run(spark, str(input_dir))
    return results


def _texts(rows: list[dict]) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in rows}


def test_intermediate_stages_preserve_columns(stages):
    assert len(stages) == 6
    for rows in stages[1:-1]:
        assert list(rows[0]) == list(stages[0][0]) and all(
            rows[0][name] == "mine" for name in CLASHING_COLUMNS
        )


def test_quality_filter_matches_labels(stages, labels):
    retained_texts = _texts(stages[1])
    assert sum(
        (doc_id in retained_texts) == bool(label) for doc_id, label in labels.items()
    ) >= 0.99 * len(labels)


def test_deduplication_keeps_one_document_per_group(stages):
    expected = [
        doc_id
        for doc_id, _, _, is_canonical in group_by_brute_force(_texts(stages[1]), 5, 80)
        if is_canonical
    ]
    assert (
        sorted(row["doc_id"] for row in stages[2]) == expected
        and len(expected) < len(stages[1]) - 3
    )


def test_masks_only_pii(stages):
    unmasked_by_id = {row["doc_id"]: row for row in stages[2]}
    assert len(stages[3]) == len(unmasked_by_id)
    for row in stages[3]:
        if pattern_spans(unmasked_by_id[row["doc_id"]]["text"] or ""):
            assert not pattern_spans(row["text"]) and row["n_chars"] == len(row["text"])
        else:
            assert row == unmasked_by_id[row["doc_id"]]
    assert any(
        (row["text"] or "").endswith("call [PHONE] or [EMAIL]") for row in stages[3]
    )


def test_resampling_matches_production_mix(stages):
    copy_counts = Counter(row["doc_id"] for row in stages[4])
    assert_matches_production_mix(
        [
            {
                "source": row["source"],
                "size": count_words(row["text"]),
                "copies": copy_counts[row["doc_id"]],
            }
            for row in stages[3]
        ]
    )
    assert set(copy_counts.values()) == {1, 2}


def test_tokenizes_every_resampled_row(stages, tokenizer_dir):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    expected = sorted(
        (row["doc_id"], reference_tokenizer.encode(row["text"] or ""), True)
        for row in stages[4]
    )
    assert (
        sorted(
            (row["doc_id"], row["piece_ids"], row["round_trip"]) for row in stages[5]
        )
        == expected
    )


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []), tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
