"""SentencePiece encoding (using suffix-array matching) and decoding.

The distinct words in a batch are concatenated and indexed with a suffix array. Two binary searches per piece find its
occurrences, each of which becomes a lattice edge between two positions. Edges are sorted by position and relaxed,
vectorized across words. Unigram models select the edge with the best path score. BPE scores are merge ranks and are not
additive, so BPE selects the edge that can follow the path's last piece, which gives the same ids as standard merging.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm import ragged
from quartermill.llm.columns import (
    make_batch_udf,
    column,
    text_or_empty,
    with_struct_fields,
)
from quartermill.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    BpePairCache,
    PieceModel,
)

# Unigram penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0

# Relaxation is vectorized up to this position in a word. Longer words are too rare to benefit, so they finish in a loop.
_POSITIONS_IN_STEP = 64


class Lattice(NamedTuple):
    """Edges as (start, end, piece id), ordered by end position within the word."""

    steps: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
    rest: Iterator[tuple[int, int, int]]


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` to every row without a shuffle. No BOS or EOS tokens are added.

    Null and empty texts produce no pieces. Out-of-vocabulary characters fall back to UTF-8 bytes if the model has byte
    pieces; otherwise each run of them becomes a single unknown piece.
    """
    encoder = Encoder(model)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encoder(texts)
        return ids, ids.value_lengths()

    return with_struct_fields(
        docs,
        make_batch_udf(encode_batch, "piece_ids array<int>, n_pieces long")(
            text_or_empty(text_col)
        ),
    )


def decode(df: DataFrame, model: PieceModel, ids_col: str = "piece_ids") -> DataFrame:
    """Decode each row's piece ids into a ``decoded`` text column without a shuffle.

    Decoding reverses encoding, except that U+2581, the SentencePiece whitespace marker, decodes to a space. Null arrays
    and control pieces decode to the empty string, null and out-of-range ids to the unknown piece's text, and each byte
    piece that is invalid UTF-8 to U+FFFD.
    """
    decoder = Decoder(model)
    ids = F.coalesce(column(ids_col), F.array().cast("array<int>"))
    return with_struct_fields(
        df,
        make_batch_udf(lambda id_lists: [decoder(id_lists)], "decoded string", 1 << 20)(
            ids
        ),
    )


def encode_and_verify(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Like ``encode``, but also decode in the same pass. ``round_trip`` is true if the result matches the input."""
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_verify_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        ids = encoder(texts)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(pa.array(decoder(ids), texts.type), texts),
        )

    schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return with_struct_fields(
        docs, make_batch_udf(encode_and_verify_batch, schema)(text_or_empty(text_col))
    )


class Encoder:
    """Encodes a batch of texts as lists of piece ids."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.lengths = np.where(
            model.types == NORMAL, list(map(len, model.pieces)), 1
        ).astype(np.int32)
        self.shortest_first = np.array(
            sorted(model.ids_of(NORMAL), key=self.lengths.item), np.int32
        )
        self.unknown = int(model.ids_of(UNKNOWN)[0])
        self.byte_ids = {model.surface(i)[0]: i for i in model.ids_of(BYTE).tolist()}
        self.neighbours = BpePairCache(model)

        # Map characters to uint16 codes starting at 1; 0 marks a word boundary or an unknown character.
        pieces = [model.pieces[i] for i in self.shortest_first]
        alphabet = sorted(set(map(ord, "".join(pieces))))
        self.codes = np.zeros(alphabet[-1] + 2, np.uint16)
        self.codes[alphabet] = range(1, len(alphabet) + 1)
        self.depth = int(self.lengths.max())
        piece_codes = self.codes[np.array(pieces, f"U{self.depth}").view(np.uint32)]
        self.first_suffixes = piece_codes.astype(">u2").view(f"S{2 * self.depth}")
        self.last_suffixes = (
            np.where(piece_codes > 0, piece_codes, 0xFFFF)
            .astype(">u2")
            .view(f"S{2 * self.depth}")
        )

        # Split words between any two bytes that are never adjacent within a piece.
        self.separable = np.ones((256, 256), bool)
        for left, right in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            self.separable[left, right] = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        words = ragged.split_at_byte_boundaries(texts, self.separable)
        ids, offsets = ragged.from_lists(
            self._encode_words(words.vocabulary.cast(pa.string())).take(words.indices)
        )
        offsets = offsets[words.offsets]
        duplicates = np.setdiff1d(
            np.flatnonzero((ids[1:] == self.unknown) & (ids[:-1] == self.unknown)) + 1,
            offsets,
        )
        return ragged.as_lists(
            np.delete(ids, duplicates), offsets - np.searchsorted(duplicates, offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = ragged.code_points(
            pc.binary_join_element_wise(words, " ", "")
        )
        codes = self.codes.take(code_points, mode="clip")
        codes[offsets[1:] - 1] = 0
        last_pieces = np.full(len(codes), self.unknown, np.int32)
        relax = self._relax_by_neighbours if self.model.is_bpe else self._relax_by_score
        relax(self._lattice(codes, offsets), last_pieces)
        ends = self._path_ends(last_pieces, offsets)
        ends, ids = self._spell_out_unknown(ends, last_pieces[ends], code_points)
        return ragged.as_lists(ids, np.searchsorted(ends, offsets))

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece occurrence. Suffixes are sorted only up to the maximum piece length."""
        size = len(codes)
        padded = np.pad(codes, (0, self.depth))
        suffix_array = np.lexsort(
            [padded[shift : shift + size] for shift in reversed(range(self.depth))]
        )
        suffixes = np.ndarray(
            size, self.first_suffixes.dtype, padded.astype(">u2"), strides=2
        ).copy()
        first = np.searchsorted(suffixes, self.first_suffixes, "left", suffix_array)
        counts = (
            np.searchsorted(suffixes, self.last_suffixes, "right", suffix_array) - first
        )
        return suffix_array.astype(np.int32).take(
            ragged.concat_ranges(first, counts)
        ), np.repeat(self.shortest_first, counts)

    def _lattice(self, codes: np.ndarray, offsets: np.ndarray) -> Lattice:
        starts, ids = self._occurrences(codes)
        covered = np.concatenate([starts[self.lengths.take(ids) == 1], offsets[1:] - 1])
        unmatched = np.delete(np.arange(len(codes), dtype=np.int32), covered)
        starts = np.concatenate([unmatched, starts])
        ids = np.concatenate([np.full(len(unmatched), self.unknown, np.int32), ids])
        ends = starts + self.lengths.take(ids)
        sizes = np.diff(offsets)
        positions = (
            ragged.concat_ranges(0, sizes)
            .astype(np.min_scalar_type(sizes.max(initial=0)))
            .take(ends)
        )
        bounds = np.cumsum(np.bincount(positions)[:_POSITIONS_IN_STEP])
        *steps, rest = np.split(np.argsort(positions, kind="stable"), bounds)
        return Lattice(
            ((starts.take(step), ends.take(step), ids.take(step)) for step in steps),
            zip(*(memoryview(values.take(rest)) for values in (starts, ends, ids))),
        )

    def _relax_by_neighbours(self, lattice: Lattice, last_pieces: np.ndarray) -> None:
        """Fill ``last_pieces`` with the last piece in the BPE encoding of each word prefix."""
        for starts, ends, ids in lattice.steps:
            pairs = pa.array(
                last_pieces[starts].astype(np.int64) << 32 | ids
            ).dictionary_encode()
            pair_validity = map(
                self.neighbours.__getitem__, pairs.dictionary.to_numpy().tolist()
            )
            is_valid = np.fromiter(pair_validity, bool)[pairs.indices.to_numpy()]
            last_pieces[ends[is_valid]] = ids[is_valid]
        for start, end, piece_id in lattice.rest:
            if self.neighbours[last_pieces.item(start) << 32 | piece_id]:
                last_pieces[end] = piece_id

    def _relax_by_score(self, lattice: Lattice, last_pieces: np.ndarray) -> None:
        """Fill ``last_pieces`` with the last piece on the Viterbi path to each position. Ties go to the longer piece."""
        scores = np.array(self.model.scores)
        scores[self.unknown] = scores[self.shortest_first].min() - _UNKNOWN_PENALTY
        best_scores = np.zeros(len(last_pieces))
        for starts, ends, ids in lattice.steps:
            path_scores = best_scores[starts] + scores[ids]
            best_scores[ends] = -np.inf
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            last_pieces[ends[is_best]] = ids[is_best]
        visited = np.zeros(len(best_scores), bool)
        for start, end, piece_id in lattice.rest:
            if (path_score := best_scores[start] + scores[piece_id]) >= best_scores[
                end
            ] or not visited[end]:
                best_scores[end], last_pieces[end], visited[end] = (
                    path_score,
                    piece_id,
                    True,
                )

    def _path_ends(self, last_pieces: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each word and return the end positions of the selected pieces."""
        on_path = np.zeros(len(last_pieces), bool)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lengths[last_pieces[positions]]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        return np.flatnonzero(on_path)

    def _spell_out_unknown(
        self, ends: np.ndarray, ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not self.byte_ids:
            return ends, ids
        unknown_indices = np.flatnonzero(ids == self.unknown)
        repeats = np.ones(len(ids), np.int64)
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in code_points[ends[unknown_indices] - 1].tolist()
        ]
        repeats[unknown_indices] = list(map(len, fallback_bytes))
        ids = np.repeat(ids, repeats)
        ids[ids == self.unknown] = [
            self.byte_ids[byte] for byte in b"".join(fallback_bytes)
        ]
        return np.repeat(ends, repeats), ids


class Decoder:
    """Decodes a batch of piece id lists into texts."""

    def __init__(self, model: PieceModel):
        self.size = len(model.pieces)
        self.unknown = int(model.ids_of(UNKNOWN)[0])
        surfaces = [model.surface(i) for i in range(self.size)]
        self.surfaces = pa.array([*surfaces, b"\xff"], pa.large_binary())
        self.is_silent = np.array([not surface for surface in surfaces])
        self.continues_character = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        self.opens_with_added_space = np.array(
            [model.adds_space and piece[:1] == " " for piece in model.pieces]
        )

    def __call__(self, id_lists: pa.Array) -> list[str]:
        ids = np.asarray(id_lists.flatten().fill_null(self.unknown))
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        # A control piece terminates a run of byte pieces, so a UTF-8 continuation byte right after it is invalid.
        orphaned = self.continues_character.take(ids) & np.roll(
            self.is_silent.take(ids), 1
        )
        data, piece_offsets = ragged.utf8_bytes(
            self.surfaces.take(np.where(orphaned, self.size, ids))
        )
        text_offsets = piece_offsets[
            ragged.lengths_to_offsets(np.asarray(id_lists.value_lengths()))
        ]
        starts = text_offsets[:-1].copy()
        non_empty = text_offsets[:-1] < text_offsets[1:]
        first_visible_ids = ids[
            np.searchsorted(piece_offsets, starts[non_empty], "right") - 1
        ]
        starts[non_empty] += self.opens_with_added_space[first_visible_ids]
        return [
            _decode_utf8(data[start:end].tobytes())
            for start, end in zip(starts, text_offsets[1:])
        ]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
