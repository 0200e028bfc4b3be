"""Tests that token counts match the Hugging Face tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quartermill.llm import queries
from quartermill.llm.token_counts import count_tokens, read_merge_table, token_counts
from tests.support.comparison import collect_rows, collect_sorted_tuples

FRAGMENTS = [
    *"aab eé語1²'!\n\t\r\x1c\x85 　😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def path(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def table(path):
    return read_merge_table(path)


@pytest.fixture(scope="module")
def expected(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=2,
        max_size=8,
    )
)
def test_batch_counts_match_reference(table, expected, texts):
    assert token_counts(pa.array(texts)[1:], table).tolist() == list(
        map(expected, texts[1:])
    )


def test_handles_very_long_pre_tokens(table, expected, sample_texts):
    text = "".join(filter(str.isalpha, "".join(sample_texts.values())))[:200_000]
    assert token_counts(pa.array([text, "a" * 300_001]), table).tolist() == [
        expected(text),
        expected("a" * 300_001),
    ]


def test_sample_document_counts_match_reference(
    spark, sample_dir, sample_texts, expected
):
    counts = {doc_id: expected(text) for doc_id, text in sample_texts.items()}
    assert collect_sorted_tuples(
        queries.document_token_counts(spark, sample_dir)
    ) == sorted(
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 1024)
        for doc_id, text in sample_texts.items()
    )


def test_handles_edge_case_rows_and_preserves_other_columns(
    odd_documents, no_documents, path, expected
):
    rows = collect_rows(count_tokens(odd_documents, path))
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert (row["n_bytes"], row["n_tokens"]) == (
            len((row["text"] or "").encode()),
            expected(row["text"]),
        )
        assert row["a.b"] == row["c`d"] == "mine"
    assert count_tokens(no_documents, path).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, path, expected):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert count_tokens(malformed_df, path).select("n_tokens").first()[0] == expected(
        "a�b"
    )


def test_udf_is_evaluated_once_when_filtering_on_token_count(
    odd_documents, path, capsys
):
    count_tokens(odd_documents, path).filter("n_tokens > 3").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_merge_table(str(tokenizer_dir / "word_bpe_49k.json"))
