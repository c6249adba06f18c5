"""Build the rows of a document-by-shingle incidence matrix, and compute overlaps within a block."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from staygrade.llm.batches import counts_to_bounds, concat_ranges
from staygrade.llm.text import (
    GOLDEN_GAMMA,
    HashedWords,
    mix64,
    sorted_unique_per_segment,
)

# A shingle is packed into 64 bits: 4 for its own frequency grade, 6 for the frequency grades of its
# words, and 54 for its hash. Ascending order therefore starts with the shingles that are least
# likely to be shared by chance.
_OWN_GRADE_SHIFT, _WORD_GRADES_SHIFT = 60, 54
# Columns with more than _SPARSE_ENTRIES entries are multiplied in dense strips of _STRIP_COLUMNS.
_SPARSE_ENTRIES = 8
_STRIP_COLUMNS = 2048


def shingle_sets(
    words: HashedWords, width: int, grades: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles in ascending order, with segment bounds.

    A text with fewer words has one shingle, and a text with no words has none. ``grades`` holds two
    hash tables of frequency grades, for shingles (0 to 15) and words, whose size is a power of two.
    """
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    # Zero padding after each text keeps shingles from spanning into the next one.
    padded_bounds = counts_to_bounds(n_words + width - 1)
    positions = concat_ranges(padded_bounds[:-1], n_words)
    starts = concat_ranges(padded_bounds[:-1], n_shingles)

    def rolling_polynomial(word_values: np.ndarray, base: int) -> np.ndarray:
        padded, total = np.zeros((2, padded_bounds[-1] + width), word_values.dtype)
        padded[positions] = word_values
        for offset in range(width):
            total *= base
            total[: padded_bounds[-1]] += padded[offset : offset + padded_bounds[-1]]
        return total[starts]

    shingles = mix64(rolling_polynomial(words.hashes, GOLDEN_GAMMA)) >> (
        64 - _WORD_GRADES_SHIFT
    )
    if grades is not None:
        word_grades = rolling_polynomial(
            grades[1][table_slots(words.hashes, grades)].astype(np.uint16), 1
        )
        shingles |= np.minimum(word_grades, 63).astype(np.uint64) << _WORD_GRADES_SHIFT
        shingles |= (
            grades[0][table_slots(shingles, grades)].astype(np.uint64)
            << _OWN_GRADE_SHIFT
        )
    return sorted_unique_per_segment(shingles, counts_to_bounds(n_shingles))


def table_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes & (table.shape[-1] - 1)).view(np.int64)


def prefix_slack(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many ``prefix_entries`` a set of each size can skip without missing a match.

    The combined slack of two sets is always less than their required overlap.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_unshared = sizes * (denominator - numerator) // denominator
    return np.clip((sizes - max_unshared - 1) // 2, 0, 2 + max_unshared // 3)


def prefix_entries(
    shingles: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each prefix filter entry's row index, blocking key and whether its shingle is common.

    Matching sets share more keys than their combined slack. A set of size ``s`` shares at least
    ``threshold * s`` shingles with any match, so the first few shared shingles fall in its prefix.
    The later they appear, the smaller the matching set must be. A key combines a prefix shingle
    with a size class: the set's own, or the next one if it could contain a match.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.diff(bounds)
    slack = prefix_slack(sizes, threshold) + prefix_slack(
        sizes * denominator // numerator, threshold
    )
    prefix_lengths = np.minimum(
        sizes * (denominator - numerator) // denominator + 1 + slack, sizes
    )
    rows = np.repeat(np.arange(len(sizes)), prefix_lengths)
    positions = concat_ranges(0, prefix_lengths)
    row_sizes = sizes[rows]
    prefixes = shingles[bounds[rows] + positions]
    min_unshared = np.maximum(positions - slack[rows], 0)
    max_match_size = (row_sizes - min_unshared) * (
        numerator + denominator
    ) // numerator - row_sizes

    def to_size_class(set_sizes: np.ndarray) -> np.ndarray:
        return (
            np.log(np.maximum(set_sizes, 1)) / np.log(1.01 * denominator / numerator)
        ).astype(np.uint64)

    own_class = to_size_class(row_sizes)
    max_class = to_size_class(max_match_size)
    spans_classes = max_class > own_class
    rows = np.append(rows, rows[spans_classes])
    prefixes = np.append(prefixes, prefixes[spans_classes])
    keys = prefixes + np.append(own_class, max_class[spans_classes]) * GOLDEN_GAMMA
    return rows, keys.view(np.int64), prefixes >> _OWN_GRADE_SHIFT > 0


def overlap_counts(sets: Sequence[np.ndarray], n_left: int | None = None) -> np.ndarray:
    """Return ``A @ B.T`` for the incidence matrices of the first ``n_left`` sets and of the rest.

    Without ``n_left``, both matrices hold all sets, and only the strict upper triangle is filled.
    """
    n_sets = len(sets)
    left_end, right_start = (n_sets, 0) if n_left is None else (n_left, n_left)
    entries = np.concatenate(sets)
    order = np.argsort(entries, kind="stable")
    entries = entries[order]
    rows = np.repeat(np.arange(n_sets), [len(s) for s in sets])[order]
    is_column_start = np.append(True, entries[1:] != entries[:-1])
    columns = np.cumsum(is_column_start)
    is_sparse = np.bincount(columns)[columns] <= _SPARSE_ENTRIES

    overlaps = np.zeros((left_end, n_sets - right_start), np.int64)
    sparse_rows = rows[is_sparse]
    sparse_columns = columns[is_sparse]
    for step in range(1, min(_SPARSE_ENTRIES, n_sets)):
        indices = np.flatnonzero(sparse_columns[step:] == sparse_columns[:-step])
        left = sparse_rows[indices]
        right = sparse_rows[indices + step] - right_start
        flat_indices = (left * overlaps.shape[1] + right)[
            (left < left_end) & (right >= 0)
        ]
        np.add.at(overlaps.reshape(-1), flat_indices, 1)

    rows = rows[~is_sparse]
    columns = np.cumsum(is_column_start[~is_sparse]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    for strip_start in range(0, n_columns, _STRIP_COLUMNS):
        low, high = np.searchsorted(
            columns, [strip_start, strip_start + _STRIP_COLUMNS]
        )
        strip = np.zeros(
            (n_sets, min(_STRIP_COLUMNS, n_columns - strip_start)), np.float32
        )
        strip[rows[low:high], columns[low:high] - strip_start] = 1
        overlaps += (strip[:left_end] @ strip[right_start:].T).astype(np.int32)
    return np.triu(overlaps, 1) if n_left is None else overlaps


def component_roots(
    sets: Sequence[np.ndarray], threshold: Fraction, n_left: int | None = None
) -> np.ndarray:
    """Return the lowest index in each set's connected component. All sets must be non-empty.

    Edges are the pairs compared by ``overlap_counts`` whose Jaccard index meets the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.array([len(entries) for entries in sets])
    overlaps = overlap_counts(sets, n_left)
    left, right = slice(n_left), slice(n_left, None)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    # overlap / (size + size - overlap) >= threshold, rearranged to use integer arithmetic.
    min_scaled_overlap = numerator * np.add.outer(sizes[left], sizes[right])
    adjacency[left, right] = overlaps * (numerator + denominator) >= min_scaled_overlap
    adjacency |= adjacency.T
    roots = np.arange(len(sets))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
