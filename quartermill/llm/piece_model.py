"""Parse SentencePiece model files and check which pieces can be adjacent in a BPE encoding."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer and normaliser messages, respectively.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_MAX_CACHED_PAIRS = 500_000


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id, with space markers replaced by plain spaces."""

    pieces: list[str]
    scores: list[float]
    types: np.ndarray
    is_bpe: bool
    adds_space: bool
    unknown_surface: bytes

    def ids_of(self, piece_type: int) -> np.ndarray:
        return np.flatnonzero(self.types == piece_type)

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        piece = self.pieces[piece_id]
        piece_type = self.types[piece_id]
        if piece_type == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {NORMAL: piece.encode(), UNKNOWN: self.unknown_surface, CONTROL: b""}[
            piece_type
        ]


class BpePairCache(dict):
    """Caches whether BPE encodes two pieces' concatenated text as that same pair, keyed by ``left << 32 | right``.

    A piece sequence is the BPE encoding of its text if and only if this holds for every adjacent pair. Any id that is
    not a normal piece acts as a merge boundary. Entries are computed lazily.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self._texts = {i: model.pieces[i] for i in model.ids_of(NORMAL).tolist()}
        self._scores = {text: model.scores[i] for i, text in self._texts.items()}

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        texts = [
            self._texts[piece_id]
            for piece_id in divmod(pair, 1 << 32)
            if piece_id in self._texts
        ]
        self[pair] = self._merged("".join(texts)) == texts
        return self[pair]

    def _merged(self, text: str) -> list[str]:
        symbols, get_score = list(text), self._scores.get
        merge_scores = [
            get_score(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model. Raise ``ValueError`` for unsupported features such as input normalisation."""
    entries, trainer, normaliser = [], {}, {}
    for field_number, value in _fields(Path(path).read_bytes()):
        if field_number == _PIECE:
            entries.append(dict(_fields(value)))
        elif field_number in (_TRAINER, _NORMALISER):
            (trainer if field_number == _TRAINER else normaliser).update(_fields(value))
    pieces = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    types = np.array([entry.get(_TYPE, NORMAL) for entry in entries])
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported = {
        "a type other than BPE or unigram": model_type not in (_UNIGRAM, _BPE),
        "normalisation rules": normaliser.get(_CHARACTER_MAP)
        or normaliser.get(_SQUEEZE_SPACES, True),
        "unusual space handling": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": not np.isin(
            types, (NORMAL, UNKNOWN, CONTROL, BYTE)
        ).all(),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} has {' and '.join(reasons)}")
    return PieceModel(
        pieces=pieces,
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        types=types,
        is_bpe=model_type == _BPE,
        adds_space=bool(normaliser.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
