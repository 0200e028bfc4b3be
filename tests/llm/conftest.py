"""Small test corpora. All text is synthetic unless read from the sample tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.made_up import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b ",
    "one",
    "Two  words",
    "  it's   THEY'LL <|endoftext|>  <|endoftext|>x\n\n y \n",
    "日本語のテキスト😀😀 \x00 naïve a\x1c \x85b c  d <s> <0x41>",
    "a" * 1001 + " " * 37 + "=-" * 300 + " " * 20,
    " ".join(f"word{i % 5003} and" for i in range(40_000)),
]

# Names that collide with operators' output or intermediate columns, and names that need quoting.
CLASHING_COLUMNS = "id size Score key rank part copies spans group target n_tokens piece_ids sketch a.b c`d".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def make_documents(spark, texts: list[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Return edge-case texts, a duplicate row, an all-null row and a text with a null id, plus clashing columns."""
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[4],
        (None, None, None, None, None),
        (None, "no id at all", None, None, 12),
    ]
    return with_clashing_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    ).coalesce(2)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return make_dataframe(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
