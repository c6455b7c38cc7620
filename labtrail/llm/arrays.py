"""NumPy and Arrow helpers for code that runs on executors.

Nested lists are stored as a flat ``values`` array and an ``offsets`` array, where list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Target bytes of text per batch. A task's temporary arrays are tens of times larger.
BATCH_BYTES = 2 << 20

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each with a total weight of at most ``limit`` plus its last item."""
    group_ids = lengths_to_offsets(weights)[:-1] // limit
    return (
        slice(int(start), int(end))
        for start, end in pairwise(find_run_offsets(group_ids))
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to roughly `BATCH_BYTES` of a string or binary column."""
    for batch in batches:
        for row_slice in slices(byte_lengths(batch[column]), BATCH_BYTES):
            yield batch[row_slice]


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column. Null lists become empty, and null values NaN."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_list(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary column to a Python list. Several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts into words: runs of ASCII letters, digits and non-ASCII characters.

    Returns a lowercased vocabulary, the vocabulary index of each word, and per-text offsets.
    Dictionary encoding lets downstream work run once per distinct word instead of once per occurrence.
    """
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    word_mask = _IS_WORD_BYTE[data]
    starts, ends = find_true_runs(word_mask)
    words = build_binary_array(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = (
        b" ".join(as_list(words.dictionary)).decode(errors="replace").lower().split(" ")
    )
    return (
        vocabulary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )
