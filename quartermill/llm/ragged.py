"""Ragged array utilities for use within a task. A ragged array is flat values plus sequence boundary offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """A batch of texts dictionary-encoded as vocabulary indices, so each distinct word is processed only once."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or zero for an empty sequence."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def matrix_from_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string array's bytes, along with the offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of an Arrow string array."""
    joined = utf8_bytes(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        np.asarray(pc.utf8_length(strings))
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lengths_to_offsets(np.asarray(lists.value_lengths()))
    encoded = words.dictionary_encode()
    empty_positions = np.flatnonzero(np.asarray(pc.binary_length(words)) == 0)
    indices = np.delete(np.asarray(encoded.indices), empty_positions)
    return Words(
        encoded.dictionary, indices, offsets - np.searchsorted(empty_positions, offsets)
    )


def find_split_offsets(
    data: np.ndarray, offsets: np.ndarray, separable: np.ndarray
) -> np.ndarray:
    """Return ``offsets`` merged with every position between two bytes that the 256x256 table marks as separable."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def split_at_byte_boundaries(texts: pa.Array, separable: np.ndarray) -> Words:
    """Split texts losslessly at every separable byte pair, but never inside a multi-byte character."""
    data, offsets = utf8_bytes(texts)
    split_offsets = find_split_offsets(
        data, offsets, separable & (np.arange(256) >> 6 != 0b10)
    )
    segments = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return Words(
        encoded.dictionary,
        np.asarray(encoded.indices),
        np.searchsorted(split_offsets, offsets),
    )


def batches(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_size`` string bytes or list elements. An oversized value gets its own slice."""
    is_list = pa.types.is_list(values.type)
    offsets = lengths_to_offsets(
        np.asarray(
            pc.list_value_length(values) if is_list else pc.binary_length(values)
        )
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield values[start:end]
        start = end
