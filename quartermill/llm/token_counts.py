"""Count byte-level BPE tokens using vectorised merges.

A batch's distinct pre-tokens are stored as one ragged array of symbols. Each iteration merges the lowest-ranked pair
of every sequence at once. Sequences with no mergeable pairs left leave the active set, and their symbols are counted.
"""

import json
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from quartermill.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from quartermill.llm.ragged import (
    find_split_offsets,
    split_at_byte_boundaries,
    lengths_to_offsets,
    segment_sums,
    utf8_bytes,
)

# Pre-tokenization pattern used by byte-level tokenizers. Merges never cross pre-token boundaries.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A space after a visible ASCII character always starts a pre-token, so the pattern only needs to run on distinct words.
_WORD_BREAKS = np.outer(np.isin(range(256), range(0x21, 0x7F)), np.arange(256) == 0x20)

# Bytes that appear unescaped in vocabulary files. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of a vocabulary's BPE merge rules. Symbols 0 to 255 are the raw bytes."""

    pairs: (
        np.ndarray
    )  # Sorted keys (left << 32 | right), ending in a sentinel larger than any key
    ranks: np.ndarray  # Merge rank of each pair
    products: np.ndarray  # Merged symbol, indexed by rank
    joinable: np.ndarray  # Whether two bytes are adjacent in any token
    special_tokens: tuple[str, ...]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], _NO_MERGE)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, without a shuffle.

    ``tokenizer_path`` is a byte-level BPE file from the ``tokenizers`` library and only needs to exist on the driver.
    No BOS or EOS token is added, and a special token that appears in a text counts as one token. Null and empty texts
    have zero counts.
    """
    table = read_merge_table(tokenizer_path)

    def count_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return pc.binary_length(texts), token_counts(texts, table)

    return with_struct_fields(
        docs,
        make_batch_udf(count_batch, "n_bytes long, n_tokens long")(
            text_or_empty(text_col)
        ),
    )


def read_merge_table(path: str) -> MergeTable:
    """Read a tokenizer file, raising ``ValueError`` if its settings would produce incorrect counts."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    escaped = (byte for byte in range(256) if byte not in _PRINTABLE)
    symbols = {chr(byte): byte for byte in _PRINTABLE} | {
        chr(0x100 + i): byte for i, byte in enumerate(escaped)
    }
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merged_symbols = np.array(
        [symbols.setdefault(left + right, len(symbols)) for left, right in merges],
        np.int32,
    )
    pairs = np.array(
        [
            *(symbols[left] << 32 | symbols[right] for left, right in merges),
            np.iinfo(np.int64).max,
        ]
    )
    joinable = np.zeros((256, 256), bool)
    for left, right in merges:
        joinable[symbols[left[-1]], symbols[right[0]]] = True
    ranks = np.argsort(pairs).astype(np.int32)
    special_tokens = sorted(
        (token["content"] for token in config.get("added_tokens", [])),
        key=len,
        reverse=True,
    )
    return MergeTable(
        pairs[ranks], ranks, merged_symbols, joinable, tuple(special_tokens)
    )


def token_counts(texts: pa.Array, table: MergeTable) -> np.ndarray:
    """Return the number of tokens in each text of a batch."""
    if not table.special_tokens:
        return _ordinary_token_counts(texts, table)
    segments = pc.split_pattern_regex(
        texts, "|".join(rf"\Q{token}\E" for token in table.special_tokens)
    )
    lengths = np.asarray(segments.value_lengths())
    return (
        segment_sums(
            _ordinary_token_counts(segments.flatten(), table),
            lengths_to_offsets(lengths),
        )
        + lengths
        - 1
    )


def _ordinary_token_counts(texts: pa.Array, table: MergeTable) -> np.ndarray:
    words = split_at_byte_boundaries(texts, _WORD_BREAKS)
    matches = list(
        map(
            regex.compile(PRE_TOKEN).findall,
            words.vocabulary.to_numpy(zero_copy_only=False),
        )
    )
    pre_tokens = pa.array(
        list(chain.from_iterable(matches)), pa.large_string()
    ).dictionary_encode()
    content, offsets = utf8_bytes(pre_tokens.dictionary)

    # Bytes that are never adjacent in a token cannot merge. Splitting there saves iterations on very long pre-tokens.
    split_offsets = find_split_offsets(content, offsets, ~table.joinable)
    per_segment = _apply_merges_and_count(
        content.astype(np.int32), np.diff(split_offsets), table
    )
    per_pre_token = segment_sums(per_segment, np.searchsorted(split_offsets, offsets))
    per_word = segment_sums(
        per_pre_token[np.asarray(pre_tokens.indices)],
        lengths_to_offsets(list(map(len, matches))),
    )
    return segment_sums(per_word[words.indices], words.offsets)


def _apply_merges_and_count(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply merges until none remain and return each sequence's final length. Sequences must be non-empty."""
    final_lengths = lengths.copy()
    active = np.arange(len(lengths))
    ranks = table.rank(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        has_merge = min_ranks < _NO_MERGE
        keep_mask = np.repeat(has_merge, lengths)
        merge_positions = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[merge_positions] = table.products[ranks[merge_positions]]
        keep_mask[merge_positions + 1] = False
        ranks[merge_positions] = -1

        active = active[has_merge]
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[has_merge]
        final_lengths[active] = lengths
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        new_positions = np.flatnonzero(ranks < 0)
        stale_positions = np.concatenate([new_positions - 1, new_positions])
        ranks[stale_positions] = table.rank(
            symbols[stale_positions], symbols.take(stale_positions + 1, mode="wrap")
        )
    return final_lengths


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive pairs (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), config.get("normalizer"))
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in config.get("added_tokens", [])
            for option in token_options
        )
    )
