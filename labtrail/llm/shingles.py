"""Task-local helpers for building word shingle sets, MinHash signatures and intersection sizes."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from labtrail.llm.arrays import (
    lengths_to_offsets,
    mix64,
    get_parent_indices,
    find_run_offsets,
    split_words,
)

#: A batch of sets of 64-bit hashes, stored as flat values and offsets.
ShingleSets = tuple[np.ndarray, np.ndarray]

_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return the sorted, distinct hashes of each text's case-insensitive shingles of ``shingle_size`` words.

    A text with fewer words, or with only non-word characters, yields one shingle. A null or empty text yields none.
    """
    vocabulary, word_indices, offsets = split_words(texts)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64, len(vocabulary)
    )[word_indices]
    ngram_hashes = [word_hashes]
    for length in range(1, shingle_size):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[length:])

    sets = []
    for row, (start, end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    ):
        if length := min(shingle_size, end - start):
            sets.append(np.sort(ngram_hashes[length - 1][start : end - length + 1]))
        else:
            raw_text = texts[row].as_py()
            sets.append(
                np.array(
                    [xxh3_64_intdigest(raw_text.encode())] if raw_text else [],
                    np.uint64,
                )
            )
    values = np.concatenate(sets)
    offsets = lengths_to_offsets(list(map(len, sets)))
    run_offsets = find_run_offsets(values, get_parent_indices(offsets))
    return values[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


def sample(sets: ShingleSets, seeds: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures with one row per set and one column per seed. Empty sets get 0.

    For a given seed, two sets have the same MinHash with a probability equal to their Jaccard similarity.
    """
    values, offsets = sets
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, len(seeds)), np.uint64)
    for column, multiplier in enumerate(mix64(seeds) | 1):
        signatures[nonempty_rows, column] = np.minimum.reduceat(
            values * multiplier, offsets[nonempty_rows]
        )
    return mix64(signatures)


def overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying the incidence matrices of the shared shingles."""
    n_left = len(left[1]) - 1
    n_right = len(right[1]) - 1
    if left is right:
        sorted_hashes = np.sort(left[0])
        shared_hashes = _deduplicate_sorted(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
    else:
        shared_hashes = np.intersect1d(
            _deduplicate_sorted(np.sort(left[0])),
            _deduplicate_sorted(np.sort(right[0])),
            assume_unique=True,
        )

    intersection_sizes = np.zeros((n_left, n_right), np.int32)
    if len(shared_hashes):
        left_cells = _find_shared_cells(left, shared_hashes)
        right_cells = (
            left_cells if left is right else _find_shared_cells(right, shared_hashes)
        )
        batch_size = min(
            len(shared_hashes), max(1, _MAX_MATRIX_CELLS // max(n_left, n_right))
        )
        for start in range(0, len(shared_hashes), batch_size):
            product = (
                _build_incidence_matrix(left_cells, n_left, start, batch_size)
                @ _build_incidence_matrix(right_cells, n_right, start, batch_size).T
            )
            intersection_sizes += product.astype(np.int32)
    if left is right:
        np.fill_diagonal(intersection_sizes, np.diff(left[1]))
    return intersection_sizes


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def _find_shared_cells(
    sets: ShingleSets, shared_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    columns = np.minimum(
        np.searchsorted(shared_hashes, sets[0]), len(shared_hashes) - 1
    )
    is_shared = shared_hashes[columns] == sets[0]
    return get_parent_indices(sets[1])[is_shared], columns[is_shared]


def _build_incidence_matrix(
    cells: tuple[np.ndarray, np.ndarray], n_rows: int, start_column: int, n_columns: int
) -> np.ndarray:
    rows, columns = cells
    in_range = (columns >= start_column) & (columns < start_column + n_columns)
    matrix = np.zeros((n_rows, n_columns), np.float32)
    matrix[rows[in_range], columns[in_range] - start_column] = 1
    return matrix
