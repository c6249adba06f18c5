"""Convert between Arrow batches and flat NumPy arrays within a task, in size-bounded chunks.

Texts are processed together as one flat array with offsets (``bounds``): text ``i`` spans
``bounds[i]`` up to, but not including, ``bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to two chunks, unless it is already configured.

    The default allows 64 MB per batch, and the JVM and Python worker each hold several off-heap
    copies. Texts are never split, so an oversized text produces a larger batch.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 2 * CHUNK_BYTES)


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return contiguous slices of whole texts, each at most ``max_bytes`` plus one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    splits = (np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist()
    return [
        slice(start, end)
        for start, end in pairwise([0, *splits, len(texts)])
        if end > start
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``text_chunk_slices`` to its ``text`` column."""
    for batch in batches:
        for row_slice in text_chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets, treating null texts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def counts_to_bounds(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts[i]`` and have length ``counts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return np.diff(counts_to_bounds(values)[bounds])


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Driver only, as it requires a SparkSession."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batches(
    rows: Iterable[tuple], schema: pa.Schema, target_bytes: int = 4 * CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into batches of about ``target_bytes``. Only the last field may be large."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*buffer), schema.types)
        ]
        return pa.record_batch(columns, schema=schema)

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 32 * len(row) + (
            len(row[-1]) if isinstance(row[-1], bytes | str) else 0
        )
        if buffer_bytes >= target_bytes:
            yield build_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
