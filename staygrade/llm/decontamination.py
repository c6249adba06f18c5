"""Find exact and approximate excerpts of benchmark items at any position in documents.

By the q-gram lemma, an excerpt of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with the text, on at most ``k + 1`` neighbouring diagonals.
Shared q-grams are counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, "Efficient
q-Gram Filters for Finding All epsilon-Matches"). A window slides along each band that meets this
threshold, and is aligned wherever it also meets the threshold for shorter q-grams. Neither filter
produces false negatives.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from staygrade.llm.batches import (
    ddl_to_arrow_schema,
    counts_to_bounds,
    iter_chunks,
    concat_ranges,
    to_batches,
)
from staygrade.llm.frames import filter_by_keys, id_and_text, pack_row, unpack_row
from staygrade.llm.text import GAP_CODE, fold_texts, build_folding_table
from staygrade.operators.joins import repartition_small_scan
from staygrade.operators.projections import union_all
from staygrade.sources.scratch import materialize

log = logging.getLogger(__name__)

_PASSAGES = "item_id long, passage_no int, q int, folded string"
_MATCHES = (
    "doc_id long, text_hash long, item_id long, passage_no int, excerpt_chars long, edits long,"
    " start long, end long"
)
# Approximate limits on the q-gram hits, bands and windows that a task processes per batch.
_HITS_AT_ONCE = 1 << 21
_BANDS_AT_ONCE = 1 << 10
_WINDOWS_AT_ONCE = 1 << 11
# Block indexes cached per task, and chunks searched per index rebuild when they don't all fit.
_KEPT_INDEXES, _CHUNKS_PER_INDEX = 2, 8


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document.

    Matching is case-insensitive, and any run of characters other than letters, marks and digits
    collapses to one space. Any excerpt of at least ``excerpt_chars`` can match, wherever it starts
    in the item; a shorter item must match in full. Up to ``error_rate`` edits per character are
    allowed. Items under ``min_chars`` are skipped because they could match by chance;
    ``unsearched_items`` lists them.
    """

    q: int = 8
    error_rate: float = 0.1
    excerpt_chars: int = 70
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.excerpt_chars
            and 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "need 1 <= q <= min_chars <= excerpt_chars and 0 <= error_rate < 1"
            )

    @property
    def window_chars(self) -> int:
        """Maximum length to align: any longer excerpt has a half whose error rate is no higher."""
        return 2 * self.excerpt_chars - 1

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.error_rate + 1e-9).astype(int)

    def gram_length(self, passage_chars: int) -> int:
        """Return ``q``, unless the allowed edits could alter every q-gram in a passage's excerpt.

        All such passages fall back to the same shorter length, which is safe for any excerpt.
        """
        lengths = np.arange(self.min_chars, self.window_chars + 1)
        max_safe_q = lengths // (self.budgets(lengths) + 1)
        in_range = (min(passage_chars, self.excerpt_chars) <= lengths) & (
            lengths <= passage_chars
        )
        return self.q if max_safe_q[in_range].min() >= self.q else int(max_safe_q.min())


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_passages: int = 5_000,
    pass_bytes: int = 128 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best match per document row and passage: fewest ``edits``, then longest excerpt.

    A passage is a whole item or a segment of a long one; segments overlap so no excerpt is missed.
    ``benchmark`` must have ``item_id`` and ``text``. The output has ``doc_id, text_hash, item_id,
    passage_no, excerpt_chars, edits`` and the document span ``start, end`` in code points.
    ``text_hash`` distinguishes rows with a null or duplicate id. Null and empty texts never match.

    Long texts are searched in full, extra columns are ignored, and the result is empty if either
    input is empty. A warning logs the number of items that are too short to search.

    Documents are not shuffled, and are read and normalized once for the whole benchmark. The
    normalized benchmark is broadcast, and tasks index it sequentially in blocks of
    ``block_passages``. Extra passes are needed only if the benchmark exceeds ``pass_bytes``
    (about 400,000 typical items by default).
    """
    folding_table = build_folding_table("LMN")
    all_passages = materialize(_build_passages(benchmark, config, folding_table))
    # Each passage has about 20 bytes of overhead in addition to its text.
    size_aggs = count_if(col("q").isNull()), F.sum(octet_length("folded") + 20)
    n_short, n_bytes = all_passages.agg(*size_aggs).first()
    if n_short:
        log.warning(
            "%d benchmark items are too short to search; see unsearched_items", n_short
        )
    passages = all_passages.filter("q IS NOT NULL")
    n_passes = math.ceil((n_bytes or 1) / pass_bytes)
    texts = repartition_small_scan(docs.select(*id_and_text(id_col, text_col)))
    texts = texts.withColumn("text_hash", xxhash64("text"))

    def run_pass(pass_no: int) -> DataFrame:
        shard = passages.filter(
            pmod(xxhash64(*passages.columns), n_passes) == pass_no
        ).toArrow()
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (shard.sort_by("q"), folding_table)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _search_blocks(
                iter_chunks(batches), *broadcast.value, config, block_passages
            )

        matches = materialize(texts.mapInArrow(search_partition, _MATCHES))
        broadcast.destroy()
        return matches

    return union_all(map(run_pass, range(n_passes)))


def unsearched_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``item_id`` and the ``folded`` text of items that are too short to search."""
    passages = _build_passages(benchmark, config, build_folding_table("LMN"))
    return passages.filter("q IS NULL").select("item_id", "folded")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best match, if any, for every row.

    The match columns are ``edits, item_id, start, end`` from ``find_benchmark_passages``. Ties on
    ``edits`` are broken by the lowest ``item_id``.
    """
    matches = find_benchmark_passages(
        docs, benchmark, config, id_col=id_col, text_col=text_col
    )
    summary = matches.groupBy(_row_key()).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct("edits", "item_id", "start", "end")).alias("closest"),
    )
    rows = docs.select(*id_and_text(id_col, text_col)).withColumn(
        "text_hash", xxhash64("text")
    )
    return (
        rows.select(_row_key())
        .join(summary, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose own text matches in ``find_benchmark_passages``; keep the rest unchanged."""
    matches = find_benchmark_passages(
        docs, benchmark, config, id_col=id_col, text_col=text_col
    )
    doc_id, text = id_and_text(id_col, text_col)
    rows = docs.select(pack_row(), doc_id, xxhash64(text).alias("text_hash"))
    contaminated_keys = matches.select(_row_key()).distinct()
    return unpack_row(
        filter_by_keys(rows.select("row", _row_key()), contaminated_keys, "anti"), {}
    )


def _row_key() -> Column:
    return struct("doc_id", "text_hash").alias("key")


def _build_passages(
    benchmark: DataFrame, config: MatchConfig, folding_table: np.ndarray
) -> DataFrame:
    """Split items into ``_PASSAGES`` rows. A too-short item yields one row with a null ``q``."""
    schema = ddl_to_arrow_schema(_PASSAGES)
    overlap = config.window_chars
    stride = 2 * config.window_chars

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            folded = fold_texts(chunk["text"], folding_table, 1)
            for item_id, (low, high) in zip(
                chunk["doc_id"].to_pylist(), pairwise(folded.bounds)
            ):
                item = folded.codes[low + 1 : high - 2].tobytes().decode("utf-32-le")
                if len(item) < config.min_chars:
                    yield item_id, None, None, item
                    continue
                for passage_no, start in enumerate(
                    range(0, max(len(item) - overlap, 1), stride)
                ):
                    passage = item[start : start + stride + overlap]
                    yield item_id, passage_no, config.gram_length(len(passage)), passage

    items = benchmark.select(*id_and_text("item_id", "text")).distinct()
    return items.mapInArrow(
        lambda batches: to_batches(split_items(batches), schema), _PASSAGES
    )


def _search_blocks(
    chunks: Iterator[pa.RecordBatch],
    passages: pa.Table,
    folding_table: np.ndarray,
    config: MatchConfig,
    block_passages: int,
) -> Iterator[pa.RecordBatch]:
    """Search document chunks one passage block at a time. ``passages`` must be sorted by ``q``."""
    q_bounds = counts_to_bounds(
        np.unique(passages["q"], return_counts=True)[1]
    ).tolist()
    blocks = [
        passages[block_start : min(block_start + block_passages, end)]
        for start, end in pairwise(q_bounds)
        for block_start in range(start, end, block_passages)
    ]
    get_index = lru_cache(_KEPT_INDEXES)(
        lambda block: _PassageIndex(blocks[block], config)
    )
    folded = (_FoldedChunk(chunk, folding_table, config) for chunk in chunks)
    for chunk_batch in batched(
        folded, 1 if len(blocks) <= _KEPT_INDEXES else _CHUNKS_PER_INDEX
    ):
        for block in range(len(blocks)):
            yield from map(get_index(block).search, chunk_batch)


class _FoldedChunk:
    """Normalized documents concatenated into ``text``, each padded to fit any alignment."""

    def __init__(
        self, rows: pa.RecordBatch, folding_table: np.ndarray, config: MatchConfig
    ) -> None:
        step = int(config.budgets(np.array(config.window_chars))) + 1
        self.rows, self.gap = rows, 3 * step + config.q
        self.margin = 3 * config.window_chars + 2 * step
        codes, bounds, self.origins, self.text_starts = fold_texts(
            rows["text"], folding_table, self.gap
        )
        self.text = np.pad(codes, self.margin, constant_values=GAP_CODE)
        self.bounds = bounds + self.margin


class _PassageIndex:
    """Hash index of the q-grams in a block of passages. Collisions only add candidate bands.

    Match arrays have one column per match, with rows for passage, edits, length, start and end.
    """

    def __init__(self, passages: pa.Table, config: MatchConfig) -> None:
        # Sort by length, because bands are padded to the longest passage in their batch.
        self.passages = passages.take(
            pc.sort_indices(pc.utf8_length(passages["folded"]))
        )
        self.matching = config
        self.q = passages["q"][0].as_py()
        texts = self.passages["folded"].to_pylist()
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = counts_to_bounds(self.lengths)[:-1]
        self.longest = int(self.lengths.max(initial=0))
        self.least_chars = np.minimum(self.lengths, config.excerpt_chars)
        self.budgets = config.budgets(
            np.arange(min(self.longest, config.window_chars) + 1)
        )
        self.short_q = (self.q + 1) // 2
        self.needed, self.short_needed = self._needed(self.q), self._needed(
            self.short_q
        )
        # Bands are two steps wide and start at every step, so any alignment fits in one band.
        self.step = int(self.budgets.max(initial=0)) + 1
        self.width = 2 * self.step
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.codes = np.pad(codes, (0, self.longest + self.width))
        self.low_bytes = self.codes.astype(np.uint8)

        gram_counts = self.lengths - self.q + 1
        self.bits = min(int(gram_counts.sum()).bit_length() + 5, 24)
        slots = self._slots(self.codes)[concat_ranges(self.starts, gram_counts)]
        order = np.argsort(slots)
        self.gram_passage = np.repeat(np.arange(len(texts)), gram_counts)[order]
        self.gram_offset = concat_ranges(0, gram_counts)[order]
        self.first_gram = np.zeros((1 << self.bits) + 1, np.int32)
        np.add.at(self.first_gram, slots + 1, np.int32(1))
        self.filled = self.first_gram[1:] > 0
        np.cumsum(self.first_gram, out=self.first_gram)

    def search(self, chunk: _FoldedChunk) -> pa.RecordBatch:
        """Return the matches in a chunk of documents, using the ``_MATCHES`` schema."""
        text, bounds = chunk.text, chunk.bounds
        best_matches = [
            self._closest(matches, bounds) for matches in self._matches(text, bounds)
        ]
        best_matches = self._closest(
            np.hstack([np.empty((5, 0), np.int64), *best_matches]), bounds
        )
        passage, edits, length, start, end = best_matches

        row = self._rows(start, bounds)
        # Clip alignments that extend past their document into the surrounding spaces and gaps.
        doc_bounds = bounds[row] + 1, bounds[row + 1] - chunk.gap - 2
        first, last = chunk.origins[
            np.clip([start, end - 1], *doc_bounds) - chunk.margin
        ]
        matched = self.passages.take(passage)
        return pa.record_batch(
            {
                "doc_id": chunk.rows["doc_id"].take(row),
                "text_hash": chunk.rows["text_hash"].take(row),
                "item_id": matched["item_id"].combine_chunks(),
                "passage_no": matched["passage_no"].combine_chunks(),
                "excerpt_chars": length,
                "edits": edits,
                "start": first - chunk.text_starts[row],
                "end": last + 1 - chunk.text_starts[row],
            }
        )

    def _needed(self, q: int) -> np.ndarray:
        """Return the minimum number of shared q-grams required to match each passage."""
        lengths = np.arange(self.matching.excerpt_chars, self.matching.window_chars + 1)
        lengths = np.minimum(lengths, self.lengths[:, None])
        return (lengths + 1 - q * (self.budgets[lengths] + 1)).min(axis=1)

    def _rows(self, start: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Map each alignment to the document row it starts in, or less than one step before."""
        return np.searchsorted(bounds, start + self.step, "right") - 1

    def _pairs(
        self, passage: np.ndarray, start: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        return self._rows(start, bounds) * len(self.lengths) + passage

    def _closest(self, matches: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Keep the best match per document and passage: fewest edits, then longest."""
        passage, edits, length, start, end = matches
        order = np.lexsort((start, end, -length, edits))
        pairs = self._pairs(passage, start, bounds)[order]
        return matches[:, order[np.unique(pairs, return_index=True)[1]]]

    def _matches(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches that include the best one for each document and passage."""
        slots = self._slots(text[bounds[0] : bounds[-1]])
        low_bytes = text.astype(np.uint8)
        for bands in self._bands(slots, int(bounds[0])):
            for passage, diagonal in _iter_column_batches(bands, _BANDS_AT_ONCE):
                band, offset = self._windows(low_bytes, passage, diagonal)
                candidates = np.unique(band)
                exact_matches = self._verbatim(
                    text, passage[candidates], diagonal[candidates]
                )
                yield exact_matches
                # Skip document/passage pairs with an exact match; no fuzzy match can improve on it.
                exact_pairs = self._pairs(exact_matches[0], exact_matches[3], bounds)
                pairs = self._pairs(
                    passage[band], diagonal[band] + offset + self.width, bounds
                )
                windows = np.stack([passage[band], diagonal[band], offset])
                for batch in _iter_column_batches(
                    windows[:, ~np.isin(pairs, exact_pairs)], _WINDOWS_AT_ONCE
                ):
                    yield self._align(text, *batch)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash table slot of the q-gram at each position."""
        hashes = np.zeros(max(len(codes) - self.q + 1, 0), np.uint32)
        for i in range(self.q):
            hashes += codes[i : i + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self.bits)

    def _bands(self, slots: np.ndarray, origin: int) -> Iterator[np.ndarray]:
        """Yield the passage and lowest diagonal of bands that meet the shared q-gram threshold."""
        positions = np.flatnonzero(self.filled.take(slots))
        hit_slots = slots[positions]
        slot_starts = self.first_gram.take(hit_slots)
        counts = self.first_gram.take(hit_slots + 1) - slot_starts
        margin = self.longest + self.step
        midpoint = len(slots) // 2
        if counts.sum() > _HITS_AT_ONCE and midpoint > 2 * margin:
            yield from self._bands(slots[: midpoint + margin], origin)
            yield from self._bands(slots[midpoint:], origin + midpoint)
            return

        grams = concat_ranges(slot_starts, counts)
        # Shift diagonals to be positive, and give each passage its own range of strips.
        diagonals = np.repeat(positions + margin, counts) - self.gram_offset[grams]
        strips_per_passage = (len(slots) + margin) // self.step + 2
        strips = self.gram_passage[grams] * strips_per_passage + diagonals // self.step
        strips, hit_counts = np.unique(strips, return_counts=True)
        min_hits = self.needed[strips // strips_per_passage]
        # A strip is the upper half of one band and the lower half of the next.
        strip_meets_threshold = hit_counts >= min_hits
        hit_counts[:-1] += hit_counts[1:] * (np.diff(strips) == 1)
        bands = np.union1d(
            strips[strip_meets_threshold] - 1, strips[hit_counts >= min_hits]
        )
        passage, strip = np.divmod(bands, strips_per_passage)
        yield np.stack([passage, strip * self.step - margin + origin])

    def _windows(
        self, low_bytes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band and passage offset of each window with enough shared short q-grams.

        Only the low byte of each character is compared, which can only add candidate windows.
        """
        q = self.short_q
        size = int(self.lengths[passage].max()) + self.width
        pattern = sliding_window_view(self.low_bytes, size)[
            self.starts[passage]
        ].ravel()
        target = sliding_window_view(low_bytes, size)[diagonal].ravel()
        hits = np.zeros(len(pattern), bool)
        n_chars = len(pattern) - self.width
        n_grams = n_chars - q + 1
        for shift in range(self.width):
            is_equal = pattern[:n_chars] == target[shift : shift + n_chars]
            hits[:n_grams] |= reduce(
                np.logical_and, (is_equal[i : i + n_grams] for i in range(q))
            )
        in_passage = np.arange(size) <= (self.lengths[passage] - q)[:, None]
        hits = hits.reshape(-1, size) & in_passage
        bands = np.flatnonzero(
            hits.sum(axis=1, dtype=np.int32) >= self.short_needed[passage]
        )

        # One edit alters at most q grams. Track the cumulative misses above the allowed rate.
        max_miss_rate = q * self.matching.error_rate
        excess = np.cumsum(~hits[bands] - max_miss_rate, axis=1)
        start_excess = np.pad(excess[:, :-1], ((0, 0), (1, 0)))
        excess[~in_passage[bands]] = np.inf
        suffix_min = np.minimum.accumulate(excess[:, ::-1], axis=1)[:, ::-1]
        last_gram = np.arange(size) + (self.least_chars[passage[bands]] - q)[:, None]
        end_excess = np.take_along_axis(
            suffix_min, np.minimum(last_gram, size - 1), axis=1
        )
        band, offset = np.nonzero(
            end_excess - start_excess <= max_miss_rate * (q - 1) + 1e-6
        )
        return bands[band], offset

    def _verbatim(
        self, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return the maximal exact matches in the given bands."""
        positions = np.arange(self.lengths[passage].max(initial=1))
        pattern = self.codes[self.starts[passage, None] + positions]
        target = sliding_window_view(text, len(positions))[
            diagonal[:, None] + np.arange(self.width)
        ]
        is_equal = (target == pattern[:, None]) & (
            positions < self.lengths[passage, None, None]
        )
        band, shift, run_bounds = np.nonzero(
            np.diff(is_equal, prepend=False, append=False)
        )
        start, end = (diagonal[band] + shift + run_bounds).reshape(-1, 2).T
        matches = np.stack(
            [passage[band[::2]], np.zeros_like(start), end - start, start, end]
        )
        return matches[:, end - start >= self.least_chars[matches[0]]]

    def _align(
        self,
        text: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
        offset: np.ndarray,
    ) -> np.ndarray:
        """Find the best match, if any, starting at each passage offset using banded edit distance.

        The computation is vectorized across windows, one passage character per iteration. Each DP
        cell stores its edit count times the band width, plus its alignment's starting diagonal.
        """
        width = self.width
        origin = diagonal + offset
        min_length = self.least_chars[passage]
        max_length = np.minimum(
            self.lengths[passage] - offset, self.matching.window_chars
        )
        positions = np.arange(max_length.max() + width)[:, None]
        pattern = self.codes.take(
            self.starts[passage] + offset + positions, mode="clip"
        )
        target = text.take(origin + positions, mode="clip")
        shifts = np.arange(width, dtype=np.int32)[:, None]
        dp = np.repeat(shifts, len(passage), axis=1)
        best_dp = np.zeros_like(dp)
        length = np.zeros_like(passage)
        min_edits = np.full(len(passage), self.step)
        for i in range(max_length.max()):
            next_dp = dp + (target[i : i + width] != pattern[i]) * np.int32(width)
            np.minimum(next_dp[:-1], dp[1:] + width, out=next_dp[:-1])
            dp = np.minimum.accumulate(next_dp - shifts * width) + shifts * width
            edits = dp.min(axis=0) // width
            is_best = edits <= np.minimum(min_edits, self.budgets[i + 1])
            is_best &= (min_length <= i + 1) & (i < max_length)
            np.copyto(best_dp, dp, where=is_best)
            min_edits[is_best], length[is_best] = edits[is_best], i + 1
        start = origin + best_dp.min(axis=0) % width
        end = origin + best_dp.argmin(axis=0) + length
        return np.stack([passage, min_edits, length, start, end])[:, length > 0]


def _iter_column_batches(columns: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (
        columns[:, start : start + size] for start in range(0, columns.shape[1], size)
    )
