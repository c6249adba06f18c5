"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

Follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing": balance the number of open
sequences across fill levels, so that a piece of nearly any length can complete one.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from staygrade.llm.batches import (
    CHUNK_BYTES,
    ddl_to_arrow_schema,
    iter_chunks,
    to_batches,
)
from staygrade.llm.frames import id_and_text, shuffle_partitions
from staygrade.llm.tokenizing import TextEncoder

ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
# The lane number is stored in the high bits of a sequence id, shifted left by this amount.
_LANE_SHIFT = 32


class OpenSequences:
    """The partially filled sequences of one lane, indexed by fill level in tokens."""

    def __init__(self, window: int, first_id: int = 0) -> None:
        self.window = window
        # Empty and full sequences are not open, so the first and last counts stay 0.
        self.counts = np.zeros(window + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(window)]
        self._next_id = first_id

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece to minimize the sum of squared counts; return its sequence id and offset.

        Ties go to the fullest sequence.
        """
        max_level = self.window - length
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[length:]
        delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts) + 2,
            np.iinfo(np.int64).max,
        )
        delta[0] = 2 * target_counts[0] + 1
        delta[max_level] -= 1
        return self._add(max_level - int(delta[::-1].argmin()), length)

    def widest_gap(self) -> int:
        levels = np.flatnonzero(self.counts)
        return self.window - int(levels[0]) if len(levels) else 0

    def top_up(self, length: int) -> tuple[int, int]:
        """Like ``place``, but use the open sequence with the widest gap. The piece must fit."""
        return self._add(self.window - self.widest_gap(), length)

    def _add(self, level: int, length: int) -> tuple[int, int]:
        if level:
            self.counts[level] -= 1
            sequence_id = self._open[level].pop()
        else:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        if level + length < self.window:
            self.counts[level + length] += 1
            self._open[level + length].append(sequence_id)
        return sequence_id, level


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 1024,
    end_id: int = 0,
    min_gap: int = 16,
    lane_docs: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per piece.

    The columns are ``doc_id, start, length, doc_tokens, sequence_id, offset`` and ``ids``, which
    are little-endian 32-bit integers. Each document's tokens are followed by ``end_id``. A document
    that fits in a window is never split. A longer one is split into full windows and a remainder;
    some of those windows are deferred to the end, then split further to fill gaps of at least
    ``min_gap`` tokens.

    Documents are hash-bucketed into lanes of about ``lane_docs``, and each lane is packed online in
    id order, so the result does not depend on files, partitions or retries. Sequence ids are unique
    but not consecutive. A null or empty text is just ``end_id``; rows with a null or duplicate id
    are packed like any other. Extra columns are ignored, and empty input gives an empty result.
    """
    if min(window, min_gap, lane_docs) < 1:
        raise ValueError("window, min_gap and lane_docs must be positive")
    encoder = TextEncoder.load(docs.sparkSession, tokenizer_path)
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Use large chunks, because each distinct word is encoded only once per chunk.
        for chunk in iter_chunks(batches, 8 * CHUNK_BYTES):
            ids, bounds = encoder.ids(chunk["text"])
            terminated_ids = np.insert(
                ids.astype(ID_TYPE, copy=False), bounds[1:], end_id
            )
            documents = np.split(
                terminated_ids, bounds[1:-1] + np.arange(1, len(chunk))
            )
            yield from zip(
                chunk["lane"].to_pylist(), chunk["doc_id"].to_pylist(), documents
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lane, rows in groupby(tokenize(batches), itemgetter(0)):
            sequences = OpenSequences(window, lane << _LANE_SHIFT)
            yield from _pack_lane((row[1:] for row in rows), sequences, min_gap)

    n_lanes = max(1, math.ceil(docs.count() / lane_docs))
    n_partitions = min(n_lanes, shuffle_partitions(docs))
    return (
        docs.select(*id_and_text(id_col, text_col))
        .withColumn("lane", pmod(xxhash64("doc_id", "text"), n_lanes))
        .repartitionById(n_partitions, (col("lane") % n_partitions).cast("int"))
        .sortWithinPartitions("lane", "doc_id", "text")
        .mapInArrow(
            lambda batches: to_batches(pack_partition(batches), schema), _PIECES_SCHEMA
        )
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_lane(
    documents: Iterable[tuple[int | None, np.ndarray]],
    sequences: OpenSequences,
    min_gap: int,
) -> Iterator[tuple]:
    """Yield ``_PIECES_SCHEMA`` rows, deferring up to one full window per fill level to fill gaps."""

    def place_piece(
        place: Callable,
        doc_id: int | None,
        doc_tokens: int,
        start: int,
        ids: np.ndarray,
    ) -> tuple:
        return doc_id, start, len(ids), doc_tokens, *place(len(ids)), ids.tobytes()

    window, deferred = sequences.window, []
    for doc_id, ids in documents:
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            if len(piece) == window < len(ids) and len(deferred) < window:
                deferred.append((doc_id, len(ids), start, piece.copy()))
            else:
                yield place_piece(sequences.place, doc_id, len(ids), start, piece)

    for doc_id, doc_tokens, start, ids in deferred:
        while len(ids) and (gap := sequences.widest_gap()) >= min_gap:
            yield place_piece(sequences.top_up, doc_id, doc_tokens, start, ids[:gap])
            start, ids = start + gap, ids[gap:]
        if len(ids):
            yield place_piece(sequences.place, doc_id, doc_tokens, start, ids)
