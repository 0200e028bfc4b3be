"""Tests for language identification and its fallback to weaker signals. Pages and URLs defined here are synthetic."""

import pytest

from quartermill.llm import queries
from quartermill.llm.language import fit_language_model, identify_languages
from tests.llm.conftest import with_clashing_columns
from tests.support.comparison import collect_rows, collect_sorted_tuples
from tests.support.made_up import make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
ENGLISH = "the weather is nice and we think that they would like to walk with the other people"
GERMAN = "das wetter ist schön und wir glauben dass sie gern mit den anderen spazieren gehen würden"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("de", None),
        (None, "ignored"),
        ("", "ignored"),
    ]
    return fit_language_model(
        with_clashing_columns(make_dataframe(spark, "lang string, text string", rows))
    )


def test_sample_predictions_match_labels_without_using_url_path(spark, sample_dir):
    pages_df, documents_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("pages", "documents")
    )
    label_dfs = pages_df.selectExpr(
        "page_id", "split(url, '/')[3]"
    ), documents_df.select("doc_id", "lang")
    result_rows = collect_rows(queries.corpus_languages(spark, sample_dir))
    for label_df in label_dfs:
        id_column, labels = label_df.columns[0], dict(label_df.collect())
        predictions = [row for row in result_rows if row[id_column] is not None]
        assert len(predictions) == len(labels)
        for column, min_accuracy in (("text_lang", 0.93), ("lang", 0.95)):
            assert sum(
                row[column] == labels[row[id_column]] for row in predictions
            ) >= min_accuracy * len(predictions)


def test_combines_language_signals(spark, model):
    background_pages = [
        (f"https://news.zeitung.example/{n}", f"<html lang=de><p>{GERMAN}")
        for n in range(30)
    ]
    background_pages += [
        (f"https://en.zeitung.example/{n}", f"<p>{ENGLISH}") for n in range(12)
    ]
    background_pages += [
        (f"https://site{n % 9}.example/", f"<html lang=en><p>{ENGLISH}")
        for n in range(60)
    ]
    cases = {
        (
            "https://site1.example/",
            f'<html lang="en"><script>{ENGLISH * 9}</script><p>{GERMAN}',
        ): "de",
        ("https://site1.example/", "<p>sch&ouml;n w&uuml;rden"): "de",
        ("https://other.example/", "<HTML LANG='DE-at'>42"): "de",
        (
            "https://other.example/",
            '<meta content="de" http-equiv="Content-Language">',
        ): "de",
        ("HTTP://user@NEWS.zeitung.example.:80/?q", '<html lang="xx">'): "de",
        ("https://new.zeitung.example/", None): "de",
        ("https://en.zeitung.example/", ""): "en",
        ("unseen.de/page", ""): "de",
        ("https://unseen.test/", ""): "en",
        (None, "<" * 50_000 + "<a " * 20_000 + f"<p>{ENGLISH * 2000}<script"): "en",
        (None, None): "und",
    }
    rows = [
        (page_id, *page) for page_id, page in enumerate([*cases, *background_pages])
    ]
    pages_df = with_clashing_columns(
        make_dataframe(spark, PAGES_SCHEMA, [*rows, rows[-1], (None, None, None)])
    )
    result_rows = collect_rows(identify_languages(pages_df, model))
    by_id = {row["page_id"]: row for row in result_rows}
    assert [by_id[page_id]["lang"] for page_id in range(len(cases))] == list(
        cases.values()
    )
    assert len(result_rows) == len(rows) + 2 and all(
        0 <= row["confidence"] <= 1 for row in result_rows
    )
    assert (by_id[4]["host"], by_id[4]["declared_lang"], by_id[4]["text_lang"]) == (
        "news.zeitung.example",
        "xx",
        None,
    )
    assert by_id[4]["confidence"] > by_id[5]["confidence"]


def test_handles_empty_tables(spark, model, no_documents):
    assert (
        identify_languages(make_dataframe(spark, PAGES_SCHEMA, []), model).count() == 0
    )
    page_df = make_dataframe(
        spark, PAGES_SCHEMA, [(1, "https://site.example/", ENGLISH)]
    )
    assert collect_sorted_tuples(
        identify_languages(page_df, fit_language_model(no_documents)),
        "lang",
        "confidence",
    ) == [("und", 0)]
