"""Tests for PII detection with regex patterns and the neural tagger. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm import pii, queries, tagger
from quartermill.llm.pii_examples import generate_synthetic_examples
from quartermill.llm.pii_patterns import (
    KINDS,
    SPANS_SCHEMA,
    Span,
    sort_spans,
    pattern_spans,
)
from tests.llm.conftest import make_documents
from tests.support.comparison import collect_rows, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_ (é😀a07",
    "a@b.c",
    "255",
    "256",
    "0001",
    "1.2.",
    "4242",
    "424242424242",
    "+1 555 0100",
]


def _find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        if kind == "card":
            luhn_digits = (
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
        return kind == "email" or (
            9 <= len(digits) <= 15
            if kind == "phone"
            else max(map(int, candidate.split("."))) < 256
        )

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.personal_data_model(spark, sample_dir)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert sort_spans(pattern_spans(text)) == _find_reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + " +1" + "(" * 500_000)
        == []
    )


def _make_tiny_network() -> tuple[tagger.Network, np.ndarray]:
    rng = np.random.default_rng(0)
    network = tagger.Network(
        *(
            rng.normal(0, 0.7, weights.shape)
            for weights in tagger.init_network(2, 3, rng)
        )
    )
    return network, rng.integers(32, 127, (4, 40))


def _compute_path_scores(
    network: tagger.Network, symbols: np.ndarray
) -> dict[tuple, np.ndarray]:
    emissions = tagger._emissions(network, tagger._compute_states(network, symbols))
    paths = product(range(3), repeat=4)
    return {
        p: emissions[range(4), p].sum(axis=0) + network.transitions[p[:-1], p[1:]].sum()
        for p in paths
    }


def test_viterbi_decode_finds_highest_scoring_path():
    (network, symbols), seen_paths = _make_tiny_network(), set()
    for bias in np.arange(-4, 5, 0.5):
        network.bias[0] = bias
        scores = _compute_path_scores(network, symbols)
        best_paths = [
            max(scores, key=lambda path: scores[path][window])
            for window in range(symbols.shape[1])
        ]
        assert (
            list(map(tuple, tagger.viterbi_decode(network, symbols).T.tolist()))
            == best_paths
        )
        seen_paths.update(best_paths)
    assert len(seen_paths) > 5 and (0, 0, 0, 0) in seen_paths


def test_gradient_matches_finite_differences():
    (network, symbols), gold_tags, rng = (
        _make_tiny_network(),
        (0, 1, 1, 2),
        np.random.default_rng(1),
    )

    def compute_loss(**overrides: np.ndarray) -> float:
        scores = _compute_path_scores(network._replace(**overrides), symbols)
        return (np.log(sum(map(np.exp, scores.values()))) - scores[gold_tags]).mean()

    gradients = tagger.compute_gradient(
        network, symbols, np.tile(gold_tags, (symbols.shape[1], 1)).T
    )
    for name, weights, gradient in zip(network._fields, network, gradients):
        step = 1e-5 * rng.normal(size=weights.shape)
        central_difference = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_precision_and_recall_on_held_out_spans(spark, model, sample_root):
    held_out = collect_rows(
        generate_synthetic_examples(
            spark.read.parquet(str(sample_root / "sf0.001" / "documents.parquet")), 600
        )
    )
    expected = {
        (i, Span(**span)) for i, row in enumerate(held_out) for span in row["spans"]
    }
    predictions = model.spans(pa.array([row["text"] for row in held_out]))
    actual = {(i, span) for i, spans in enumerate(predictions) for span in spans}
    assert len(actual & expected) >= 0.9 * max(len(expected), len(actual))


def test_spans_are_not_split_at_window_boundaries(model, sample_texts):
    prose = " ".join(filter(str.isalpha, max(sample_texts.values(), key=len).split()))
    phone = "(614) 555-0142"
    starts = range(pii.STRIDE - 20, pii.STRIDE + 5)
    actual = model.spans(
        pa.array([f"{prose[: start - 1]} {phone} {prose[:300]}" for start in starts])
    )
    assert actual == [[("phone", start, start + len(phone))] for start in starts]


def test_masks_alternate_formats_and_ignores_similar_non_pii(spark, model):
    cases = {
        "write to maria [at] example [dot] org or a@example.com": "write to [EMAIL] or [EMAIL]",
        "😀 call 614-555-0142, the host is 192[.]168[.]10[.]25 there": "😀 call [PHONE], the host is [IP] there",
        "it is 4242.4242.4242.4242 and not 4242424242424241": "it is [CARD] and not 4242424242424241",
        "the overlap of 10.0.0.1@example.com": "the overlap of [EMAIL]",
        "on 2024-01-15 at 10:30 it cost 1,250,000 in v2.1.3 of 999.300.200.100": None,
    }
    masked = collect_sorted_tuples(
        pii.mask_personal_data(make_documents(spark, list(cases)), model),
        "doc_id",
        "masked",
    )
    assert [text for _, text in masked] == [
        expected or original for original, expected in cases.items()
    ]


def test_sample_report_matches_reference_spans(
    spark, sample_dir, sample_texts, model, monkeypatch
):
    monkeypatch.setattr(queries, "personal_data_model", lambda *_: model)
    report_rows = collect_rows(queries.personal_data_report(spark, sample_dir))
    num_docs_with_extra_spans = 0
    assert len(report_rows) == len(sample_texts)
    for row in report_rows:
        spans = _find_reference_spans(sample_texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
        num_docs_with_extra_spans += row["spans"] != ",".join(serialized_spans)
    assert num_docs_with_extra_spans <= 0.005 * len(report_rows)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, model):
    rows = collect_rows(pii.find_personal_data(odd_documents, model))
    assert (
        len(rows) == odd_documents.count()
        and pii.find_personal_data(no_documents, model).count() == 0
    )
    assert all(
        row["spans"] == row["pattern_spans"] == [] and row["id"] == "mine"
        for row in rows
    )


def test_training_handles_empty_input_and_invalid_labels(spark, no_documents):
    assert pii.fit_span_model(generate_synthetic_examples(no_documents)).spans(
        pa.array(["a@example.com", ""])
    ) == [[], []]
    spans = [None, ("name", -1, 99), ("ip", None, 1), ("other", 0, 1)]
    examples_df = spark.createDataFrame(
        [("Ann", spans), (None, spans), ("so", None)],
        f"text string, spans {SPANS_SCHEMA}",
    )
    model = pii.fit_span_model(
        examples_df, ("name", "ip"), pii.TrainingConfig(steps=60)
    )
    assert model.spans(pa.array(["so"])) == [[]]
