"""Finding and masking personal data: e-mail and IP addresses, card numbers and telephone numbers.

A character-level BiLSTM-CRF reads every character of every text, in overlapping windows. Each window is decoded, each
character takes its tag from the window in which it has context on both sides, and the spans are read off the whole
text's tags, so they run across the seams. Patterns find the usual spellings exactly, and their spans always stay. The
network adds the rest, such as disguised addresses, IPv6 and telephone numbers without a country code.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm import ragged, tagger
from quartermill.llm.columns import (
    make_batch_udf,
    column,
    text_or_empty,
    with_struct_fields,
)
from quartermill.llm.pii_examples import EXAMPLE_LENGTH
from quartermill.llm.pii_patterns import (
    KINDS,
    SPANS_SCHEMA,
    Span,
    sort_spans,
    is_plausible,
    pattern_spans,
)

# A window decides so many characters, and sees so many more on each side.
STRIDE = 208
MARGIN = 24

_WINDOWS_PER_BATCH = 512
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """How the network is fitted. It sees at most ``max_windows`` windows with spans and as many without."""

    max_windows: int = 10_000
    hidden_units: int = 12
    steps: int = 400
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class SpanModel:
    kinds: Sequence[str]
    network: tagger.Network

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """What the network alone finds in each text of a batch."""
        points, offsets = ragged.code_points(texts)
        lengths = np.diff(offsets)
        counts = -(-lengths // STRIDE)
        slots = ragged.lengths_to_offsets(counts * STRIDE + 2 * MARGIN)
        padded = np.full(slots[-1] + STRIDE, tagger.PADDING, np.uint8)
        for start, symbols in zip(
            slots + MARGIN, np.split(tagger.encode_symbols(points), offsets[1:-1])
        ):
            padded[start : start + len(symbols)] = symbols
        starts = (
            np.repeat(slots[:-1], counts) + ragged.concat_ranges(0, counts) * STRIDE
        )
        windows = sliding_window_view(padded, STRIDE + 2 * MARGIN)

        tags = np.zeros((len(starts), STRIDE), np.int8)
        for first in range(0, len(starts), _WINDOWS_PER_BATCH):
            part = slice(first, first + _WINDOWS_PER_BATCH)
            tags[part] = tagger.viterbi_decode(self.network, windows[starts[part]].T)[
                MARGIN:-MARGIN
            ].T
        beginnings = ragged.lengths_to_offsets(counts) * STRIDE
        return [
            self._runs(tags.ravel()[start : start + length])
            for start, length in zip(beginnings, lengths)
        ]

    def _runs(self, tags: np.ndarray) -> list[Span]:
        if not tags.any():
            return []
        bounds = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        return [
            Span(self.kinds[tags[start] - 1], start, end)
            for start, end in pairwise(bounds)
            if tags[start]
        ]


def fit_span_model(
    examples: DataFrame,
    kinds: Sequence[str] = KINDS,
    training: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    spans_col: str = "spans",
) -> SpanModel:
    """Train the network on texts with arrays of ``kind``, ``start`` and ``end``, labelled by hand or planted.

    Spark cuts all texts into windows and picks the bounded sample. Null spans and those of other kinds are ignored.
    Without examples the network finds nothing, which leaves the patterns.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tagged = [
                _build_training_windows(row["text"], row["spans"] or [], kinds)
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                list(map(ragged.matrix_as_lists, np.concatenate(tagged, 1))),
                ["symbols", "tags"],
            )

    labelled = examples.select(
        text_or_empty(text_col).alias("text"),
        F.array_compact(column(spans_col)).alias("spans"),
    )
    windows = labelled.mapInArrow(cut, "symbols array<short>, tags array<short>")
    has_span = F.array_max("tags") > 0
    draw = F.xxhash64("symbols", "tags", F.lit(training.seed))
    marked, plain = (
        windows.filter(side).orderBy(draw).limit(training.max_windows)
        for side in (has_span, ~has_span)
    )
    sample = marked.union(plain).withColumn("draw", draw).toArrow().sort_by("draw")
    symbols, tags = (
        ragged.from_lists(sample[name])[0].reshape(-1, EXAMPLE_LENGTH).T
        for name in ("symbols", "tags")
    )
    settings = (
        training.hidden_units,
        training.steps,
        training.learning_rate,
        training.seed,
    )
    padding = MARGIN, STRIDE + MARGIN - EXAMPLE_LENGTH
    return SpanModel(
        tuple(kinds), tagger.train(symbols, tags, len(kinds), *settings, padding)
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add ``pattern_spans``, and ``spans`` with the network's additions, to every row, without a shuffle.

    Both are arrays of ``kind``, ``start`` and exclusive ``end`` in code points, by start and then by kind. They are
    empty for null and empty texts. Pattern spans of different kinds may overlap; an addition overlaps none of them.
    """

    def find(texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        _, by_patterns, everything = zip(*_detect_spans(texts, model))
        return list(by_patterns), list(everything)

    fields = f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return with_struct_fields(
        docs, make_batch_udf(find, fields, _BATCH_BYTES)(text_or_empty(text_col))
    )


def mask_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add ``masked``, the text with every span replaced by its kind, as in ``[EMAIL]``, and the count ``n_masked``.

    Overlapping spans go under the first one's placeholder. A null text gives the empty text.
    """

    def mask(texts: pa.Array) -> tuple[list[str], list[int]]:
        findings = list(_detect_spans(texts, model))
        return [_mask_spans(text, spans) for text, _, spans in findings], [
            len(spans) for _, _, spans in findings
        ]

    return with_struct_fields(
        docs,
        make_batch_udf(mask, "masked string, n_masked long", _BATCH_BYTES)(
            text_or_empty(text_col)
        ),
    )


def _detect_spans(
    texts: pa.Array, model: SpanModel
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text with its pattern spans and with all its spans."""
    for text, proposed in zip(texts.to_pylist(), model.spans(texts)):
        base = sort_spans(pattern_spans(text))
        starts, reaches = [span.start for span in base], [
            0,
            *accumulate((span.end for span in base), max),
        ]
        added = {
            span
            for span in (_snap_to_word_boundaries(text, span) for span in proposed)
            if reaches[bisect_left(starts, span.end)] <= span.start < span.end
            and is_plausible(span.kind, text[span.start : span.end])
        }
        yield text, base, sort_spans([*base, *sorted(added)])


def _snap_to_word_boundaries(text: str, span: Span) -> Span:
    """Drop punctuation at a span's ends and complete a word or number that it cuts. Empty if that is a long way."""
    start, end = span.start, span.end
    while start < end and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    for _ in range(MARGIN if start < end else 0):
        cuts_left = start > 0 and text[start - 1 : start + 1].isalnum()
        cuts_right = text[end : end + 1].isalnum()
        if not (cuts_left or cuts_right):
            return Span(span.kind, start, end)
        start, end = start - cuts_left, end + cuts_right
    return Span(span.kind, start, start)


def _mask_spans(text: str, spans: list[Span]) -> str:
    pieces, done = [], 0
    for span in spans:
        if span.start >= done:
            pieces += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*pieces, text[done:]])


def _build_training_windows(
    text: str, spans: list[dict], kinds: Sequence[str]
) -> np.ndarray:
    """Symbols and tags of a text, each cut into training windows."""
    filled = text + chr(tagger.PADDING) * (-len(text) % EXAMPLE_LENGTH)
    symbols = tagger.encode_symbols(
        np.frombuffer(filled.encode("utf-32-le"), np.uint32)
    )
    tags = np.zeros(len(filled), np.int16)
    for span in spans:
        if span["kind"] in kinds and None not in (span["start"], span["end"]):
            tags[max(span["start"], 0) : min(span["end"], len(text))] = (
                kinds.index(span["kind"]) + 1
            )
    return np.stack([symbols, tags]).reshape(2, -1, EXAMPLE_LENGTH)
