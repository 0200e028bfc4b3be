"""Language identification of web pages by Bayesian evidence fusion.

    P(language | page)  is proportional to  P(text | language) * P(declaration | language) * P(language | URL)

The text term is a naive Bayes model of character n-grams. The other two are estimated from the input pages by summing
their text-based predictions (soft votes): the accuracy of HTML language declarations, and the language distribution of
each host, domain and top-level domain (TLD). Each of those levels is smoothed towards its parent level.
"""

import html
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm import ragged
from quartermill.llm.columns import (
    make_batch_udf,
    column,
    let,
    text_or_empty,
    with_struct_fields,
)
from quartermill.llm.ngrams import CharacterNgrams, character_ngrams
from quartermill.llm.skew import lookup
from quartermill.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 15
MAX_LANGUAGES = 256

# Country-code TLDs where one language clearly dominates.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Prior probabilities, and the pseudo-count (in pages) given to a prior or parent level when smoothing.
_COUNTRY_SHARE = 0.8
_DECLARATION_ACCURACY = 0.9
_PRIOR_PAGES = 10.0

# Probability mass spread uniformly over all buckets to account for n-grams unseen in a language's training data.
_UNSEEN_SHARE = 0.001

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<(nav|footer)\b.*?(?:</\2\s*>|\z)"
_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*+>"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # shape: (languages, n-gram buckets)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a row of log-likelihoods per text, all zero if the text has no letters.

        Scores are averaged over the n-gram sizes so that each character counts once.
        """
        words, ngrams, has_letters = _letter_ngrams(texts)
        word_scores = (ngrams.sums(row) * has_letters for row in self.log_probabilities)
        text_scores = [
            ragged.segment_sums(scores.take(words.indices), words.offsets)
            for scores in word_scores
        ]
        return np.column_stack(text_scores) / len(NGRAM_SIZES)


def fit_language_model(
    df: DataFrame, text_col: str = "text", language_col: str = "lang"
) -> LanguageModel:
    """Fit the model by counting n-grams per language label. Only counts are shuffled.

    Unlabelled rows are ignored. If no labelled rows remain, the model classifies everything as undetermined.
    """
    labelled_df = df.select(
        text_or_empty(language_col).alias("language"),
        text_or_empty(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter("language != ''")
    languages = sorted(
        row[0]
        for row in labelled_df.select("language")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_col} has more than {MAX_LANGUAGES} values, so it hardly holds languages"
        )

    def count_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in record_batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                totals[languages.index(language.as_py())] += sum(
                    map(_ngram_counts, ragged.batches(texts, 4 << 20))
                )
        for index, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(buckets), index),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )

    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "language long, bucket long, n long"
    )
    count_table = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((max(len(languages), 1), 1 << BUCKET_BITS))
    counts[count_table["language"].to_numpy(), count_table["bucket"].to_numpy()] = (
        count_table["n"].to_numpy()
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / (1 << BUCKET_BITS)
    return LanguageModel(
        languages or [UNDETERMINED], np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    pages_df: DataFrame,
    model: LanguageModel,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    text_col: str | None = None,
) -> DataFrame:
    """Return each page's id, ``host``, ``declared_lang``, ``text_lang``, predicted ``lang`` and ``confidence``.

    Text comes from ``text_col`` where available, falling back to the visible HTML text outside navigation and footers.

    Missing signals are skipped: a page without letters has a null ``text_lang``, a page without a host uses the global
    language prior, and declared languages unknown to the model are ignored. If all three are missing, the language is
    ``und`` with confidence 0. Each page is excluded from its own host's prior; duplicate rows count separately.
    Only the extracted signals, a few numbers per page, are materialized and joined.
    """
    signals_df = materialize(
        _extract_page_signals(pages_df, model, id_col, url_col, html_col, text_col),
        "language-evidence",
    )
    num_languages = len(model.languages)
    global_prior, declaration_probs = _fit_declaration_model(
        signals_df, model.languages
    )
    with_votes_df = lookup(
        signals_df, _aggregate_host_votes(signals_df, num_languages), ["host"], "left"
    )

    prior = _suffix_prior(F.col("suffix"), model.languages, global_prior)
    for level in ("suffix", "domain", "host"):
        other_votes = F.zip_with(
            F.coalesce(f"{level}_votes", "votes"),
            "votes",
            lambda total, vote: total - vote,
        )
        prior = _normalise(
            F.zip_with(
                other_votes,
                prior,
                lambda votes, p: votes.cast("double") + _PRIOR_PAGES * p,
            )
        )

    languages = F.lit(model.languages)
    declared_pos = F.coalesce(
        F.array_position(languages, F.col("declared_lang")), F.lit(0)
    ).cast("int")
    declaration_likelihoods = F.slice(
        _to_array_literal(declaration_probs),
        declared_pos * num_languages + 1,
        num_languages,
    )
    posterior = _normalise(
        F.zip_with(
            F.zip_with(prior, declaration_likelihoods, _multiply),
            "likelihoods",
            _multiply,
        )
    )
    posterior_df = with_struct_fields(
        with_votes_df, F.struct(posterior.alias("posterior"))
    )

    def get_top_language(scores_col: str) -> Column:
        return F.get(
            languages,
            (F.array_position(scores_col, F.array_max(scores_col)) - 1).cast("int"),
        )

    has_signal = (
        F.col("has_text") | F.col("host").isNotNull() | (declared_pos > 0)
    ) & (languages[0] != UNDETERMINED)
    return posterior_df.select(
        F.col("id").alias(id_col),
        "host",
        "declared_lang",
        F.when(F.col("has_text"), get_top_language("likelihoods")).alias("text_lang"),
        F.when(has_signal, get_top_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("lang"),
        F.when(has_signal, F.array_max("posterior")).otherwise(0.0).alias("confidence"),
    )


def _extract_page_signals(
    pages_df: DataFrame,
    model: LanguageModel,
    id_col: str,
    url_col: str,
    html_col: str,
    text_col: str | None,
) -> DataFrame:
    """Extract per-page language signals. ``votes`` are decimals so that their sums do not depend on row order."""

    def score_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        log_scores = model.log_likelihoods(texts)
        likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        return ragged.matrix_as_lists(
            likelihoods / likelihoods.sum(axis=1, keepdims=True)
        ), log_scores.any(axis=1)

    def extract_or_null(text: Column, pattern: str) -> Column:
        return F.nullif(
            F.rtrim(F.regexp_extract(text, pattern, 1), F.lit(".")), F.lit("")
        )

    markup = text_or_empty(html_col)
    html_text = F.regexp_replace(markup, f"{_BOILERPLATE_PATTERN}|{_TAG_PATTERN}", " ")
    page_text = (
        F.when(column(text_col).isNotNull(), text_or_empty(text_col)).otherwise(
            html_text
        )
        if text_col
        else html_text
    )
    parsed_df = pages_df.select(
        column(id_col).alias("id"),
        extract_or_null(F.lower(text_or_empty(url_col)), _HOST_PATTERN).alias("host"),
        F.lower(
            F.coalesce(
                *(extract_or_null(markup, pattern) for pattern in _DECLARATION_PATTERNS)
            )
        ).alias("declared_lang"),
        page_text.alias("visible"),
    )
    scored_df = with_struct_fields(
        parsed_df,
        make_batch_udf(score_texts, "likelihoods array<double>, has_text boolean")(
            "visible"
        ),
    )
    votes = F.transform(
        "likelihoods",
        lambda p: (p * F.col("has_text").cast("int")).cast("decimal(8,4)"),
    )
    return scored_df.drop("visible").withColumn("votes", votes)


def _fit_declaration_model(
    signals_df: DataFrame, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the global language prior and P(declaration | language), whose row 0 (no declaration) is all ones."""
    num_languages = len(languages)
    declared_pos = F.coalesce(
        F.array_position(F.lit(languages), F.col("declared_lang")), F.lit(0)
    )
    votes = np.zeros((num_languages + 1, num_languages))
    for index, sums in (
        signals_df.groupBy(declared_pos)
        .agg(_array_sum("votes", num_languages))
        .collect()
    ):
        votes[index] = sums
    confusion_prior = (
        _DECLARATION_ACCURACY * np.eye(num_languages)
        + (1 - _DECLARATION_ACCURACY) / num_languages
    )
    confusion = votes[1:] + _PRIOR_PAGES * confusion_prior
    total_votes = votes.sum(axis=0) + 1
    return total_votes / total_votes.sum(), np.vstack(
        [np.ones(num_languages), confusion / confusion.sum(axis=0)]
    )


def _aggregate_host_votes(signals_df: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and TLD levels."""
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), F.col("host")
    )
    hosts_df = (
        signals_df.dropna(subset="host")
        .groupBy("host")
        .agg(_array_sum("votes", num_languages).alias("host_votes"))
    )
    hosts_df = materialize(
        hosts_df.withColumns(
            {"domain": domain, "suffix": F.substring_index("host", ".", -1)}
        ),
        "hosts",
    )
    result_df = hosts_df
    for level in ("domain", "suffix"):
        totals_df = hosts_df.groupBy(level).agg(
            _array_sum("host_votes", num_languages).alias(f"{level}_votes")
        )
        result_df = lookup(result_df, totals_df, [level])
    return result_df


def _suffix_prior(
    suffix: Column, languages: list[str], global_prior: np.ndarray
) -> Column:
    prior = _to_array_literal(global_prior)
    for index, language in enumerate(languages):
        if language in COUNTRY_SUFFIXES:
            country_prior = _to_array_literal(
                _COUNTRY_SHARE * np.eye(len(languages))[index]
                + (1 - _COUNTRY_SHARE) * global_prior
            )
            prior = F.when(
                suffix.isin(COUNTRY_SUFFIXES[language].split()), country_prior
            ).otherwise(prior)
    return prior


def _letter_ngrams(texts: pa.Array) -> tuple[ragged.Words, CharacterNgrams, np.ndarray]:
    """Return a batch's words reduced to lowercase letters, their n-grams, and a mask of words containing letters."""
    words = ragged.split_words(texts)
    unescaped = pa.array(
        map(html.unescape, words.vocabulary.to_numpy(zero_copy_only=False)), pa.string()
    )
    letters = pc.replace_substring_regex(
        pc.utf8_lower(unescaped), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    words = ragged.Words(
        letters.dictionary,
        np.asarray(letters.indices).take(words.indices),
        words.offsets,
    )
    has_letters = np.asarray(pc.binary_length(words.vocabulary)) > 0
    return (
        words,
        character_ngrams(words.vocabulary, NGRAM_SIZES, BUCKET_BITS),
        has_letters,
    )


def _ngram_counts(texts: pa.Array) -> np.ndarray:
    words, ngrams, has_letters = _letter_ngrams(texts)
    weights = np.repeat(
        np.bincount(words.indices, minlength=len(has_letters)) * has_letters,
        np.diff(ngrams.offsets),
    )
    return sum(
        np.bincount(buckets, weights, (1 << BUCKET_BITS) + 1)
        for buckets in ngrams.buckets
    )[:-1].astype(np.int64)


def _to_array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.ravel().tolist())), "array<double>")


def _array_sum(col_name: str, size: int) -> Column:
    return F.array(
        *(F.sum(F.col(col_name)[i]).cast("decimal(18,4)") for i in range(size))
    )


def _normalise(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        sum_expr = F.aggregate(array, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            sum_expr, lambda total: F.transform(array, lambda value: value / total)
        )

    return let(values, divide_by_sum)


def _multiply(left: Column, right: Column) -> Column:
    return left * right
