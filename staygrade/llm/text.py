"""Vectorized word splitting and case folding, returning flat arrays with segment bounds."""

import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staygrade.llm.batches import counts_to_bounds, concat_ranges, to_utf8_buffers

SPACE_CODE = ord(" ")
# Separator between folded texts; it never occurs within one.
GAP_CODE = 0
# 2^64 divided by the golden ratio: the usual odd multiplier for hashing.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
# Unicode has no letters or digits beyond its first four planes.
_LAST_CODE_POINT = 0x3FFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class HashedWords(NamedTuple):
    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Split on ASCII whitespace, lowercase A-Z, and return 64-bit word hashes and byte lengths."""
    data, bounds = to_utf8_buffers(texts)
    padded = np.insert(data, np.append(bounds, np.full(8, len(data))), SPACE_CODE)
    padded |= ((padded - ord("A")) < 26).view(np.uint8) << 5
    is_whitespace = (padded == SPACE_CODE) | ((padded - ord("\t")) < 5)
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    # Read each word in 8-byte blocks, and hash each block with the number of bytes remaining.
    n_blocks = (lengths + 7) >> 3
    offsets = concat_ranges(0, n_blocks) << 3
    remaining = (np.repeat(lengths, n_blocks) - offsets).view(np.uint64)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    values = uint64_view[np.repeat(starts, n_blocks) + offsets] << (
        (8 - np.minimum(remaining, 8)) << 3
    )
    hashes = np.add.reduceat(
        mix64(values + remaining * GOLDEN_GAMMA), counts_to_bounds(n_blocks)[:-1]
    )
    return HashedWords(
        hashes, lengths, np.searchsorted(starts, bounds + np.arange(len(bounds)))
    )


def sorted_unique_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, and return the values with their new bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def build_folding_table(categories: str) -> np.ndarray:
    """Build a table that case-folds these major Unicode categories and maps the rest to a space."""
    folded = (
        (
            ord(char.casefold()[0])
            if unicodedata.category(char)[0] in categories
            else SPACE_CODE
        )
        for char in map(chr, range(_LAST_CODE_POINT + 1))
    )
    return np.fromiter(folded, np.uint32)


class FoldedText(NamedTuple):
    """Folded code points; ``origins`` and ``text_starts`` map them to their original offsets."""

    codes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray


def fold_texts(texts: pa.Array, table: np.ndarray, gap_length: int) -> FoldedText:
    """Case-fold texts and normalize them to single spaces between and around words.

    ``table`` comes from ``build_folding_table``. Each text is followed by ``gap_length`` copies of
    ``GAP_CODE``, which are included in its bounds.
    """
    strings = texts.fill_null("").to_pylist()
    padding = " " * (gap_length + 1)
    joined = "".join([f" {string}{padding}" for string in strings])
    codes = table.take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
    )
    bounds = counts_to_bounds([len(string) + gap_length + 2 for string in strings])
    codes[(bounds[1:, None] - np.arange(1, gap_length + 1)).ravel()] = GAP_CODE
    keep_mask = codes != SPACE_CODE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[:1] = True
    origins = np.flatnonzero(keep_mask)
    return FoldedText(
        codes[origins], np.searchsorted(origins, bounds), origins, bounds[:-1] + 1
    )


def fold_in_chunks(
    text: str, table: np.ndarray, gap_length: int, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield one text's ``fold_texts`` codes, reading up to ``chunk_size`` characters at a time."""
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    prev_code = GAP_CODE
    for chunk in chain(" ", chunks, " "):
        codes = table.take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), mode="clip"
        )
        yield codes[
            (codes != SPACE_CODE) | (np.append(prev_code, codes[:-1]) != SPACE_CODE)
        ]
        prev_code = codes[-1]
    yield np.full(gap_length, GAP_CODE, np.uint32)
