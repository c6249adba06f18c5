"""Read WARC archives in byte ranges, accepting only records reachable from the start of the file.

A task that starts mid-file cannot distinguish a real record from a false match inside a payload,
such as a nested archive. Tasks therefore first list every candidate with its successor's offset.
Pointer jumping, within each range and then across ranges, finds the candidates reachable from
offset 0, and only those are read.
"""

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    regexp_extract,
    sequence,
)

from staygrade.llm.batches import CHUNK_BYTES, ddl_to_arrow_schema, to_batches
from staygrade.llm.frames import shuffle_partitions
from staygrade.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    CorruptRecordError,
    resolve_filesystem,
    payload_digest,
    read_record,
    skip_record,
)
from staygrade.sources import filesystem
from staygrade.sources.scratch import materialize

_CANDIDATES_SCHEMA = "path string, offset long, successor long, target long"
_RECORDS_SCHEMA = (
    "path string, offset long, error string, fields map<string, string>, payload binary"
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path, length`` of each ``.warc`` and ``.warc.gz`` file in a folder."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path", "length")


def read_archives(archives: DataFrame, *, range_bytes: int = 16 << 20) -> DataFrame:
    """Read one row per record from the files listed in ``archives`` by ``path`` and ``length``.

    The columns are ``path, offset, error``, the header ``fields`` keyed by lowercase name, and
    ``payload``: the record block without any HTTP headers. A ``.gz`` file must contain one gzip
    member per record. If the record chain breaks, one row reports the offset and an ``error``, and
    the rest of that file is skipped. A payload that does not match its base32 SHA-1 digest is also
    returned with an ``error``. Empty files produce no rows, and the file list is deduplicated.
    """
    files = archives.select("path", "length").dropna().filter("length > 0").distinct()
    n_ranges = ceil(col("length") / range_bytes)
    # Only folder names are collected to the driver, as in any Spark file listing.
    folders = collect_set(regexp_extract("path", "(?s)(.*/)", 1))
    total_ranges, max_ranges, folders = files.agg(
        F.sum(n_ranges), F.max(n_ranges), folders
    ).first()
    resolved_folders = {
        folder: filesystem.resolve_path(files.sparkSession, folder or ".")
        for folder in folders
    }
    # These rows are tiny relative to the work they represent, so set the partition count explicitly.
    n_partitions = min(total_ranges or 1, shuffle_partitions(files))
    range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))

    def map_ranges(ranges_df: DataFrame, range_fn, schema_ddl: str) -> DataFrame:
        schema = ddl_to_arrow_schema(schema_ddl)

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                path = row["path"]
                size = row["length"]
                start = row["offset"]
                end = min((start // range_bytes + 1) * range_bytes, size)
                name = path.rpartition("/")[2]
                arrow_fs, name = resolve_filesystem(
                    f"{resolved_folders[path.removesuffix(name)]}/{name}"
                )
                with io.BufferedReader(
                    arrow_fs.open_input_file(name), CHUNK_BYTES
                ) as file:
                    for result in range_fn(
                        file, size, path.endswith(".gz"), start, end
                    ):
                        yield path, *result

        partitioned_df = ranges_df.repartition(n_partitions, "path", "offset")
        return partitioned_df.mapInArrow(
            lambda batches: to_batches(process_partition(batches), schema), schema_ddl
        )

    candidates = map_ranges(
        files.withColumn("offset", range_starts), _scan_candidates, _CANDIDATES_SCHEMA
    )
    entry_points = _find_chain_entry_points(
        materialize(candidates), files, max_ranges or 1
    )
    return map_ranges(
        entry_points.join(files, "path").filter("offset < length"),
        _read_range_records,
        _RECORDS_SCHEMA,
    )


def _scan_candidates(
    file: BinaryIO, size: int, compressed: bool, start: int, end: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each candidate's offset, its successor, and where its chain exits the range or breaks."""
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    file.seek(start)
    data = file.read(end - start + len(magic) - 1)
    candidates, pos = [], -1
    while (pos := data.find(magic, pos + 1)) >= 0:
        file.seek(start + pos)
        try:
            skip_record(file, size, compressed)
        except CorruptRecordError:
            continue
        candidates.append((start + pos, file.tell()))
    if not candidates:
        return

    offsets, successors = np.array(candidates).T
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(candidates) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(candidates))
    )
    for _ in range(len(candidates).bit_length()):
        last_idx = last_idx[last_idx]
    yield from zip(offsets.tolist(), successors.tolist(), successors[last_idx].tolist())


def _find_chain_entry_points(
    candidates: DataFrame, files: DataFrame, max_ranges: int
) -> DataFrame:
    """Find each ``path, offset`` where the chain from offset 0 enters a range, breaks or ends.

    Each iteration doubles both the jump distance of every pointer and the known part of the chain.
    """
    join_keys = ["path", "offset"]
    reachable = files.select("path", lit(0).cast("long").alias("offset"))
    jump_targets = (
        candidates.selectExpr("path", "target AS offset").distinct().union(reachable)
    )
    pointers = candidates.join(jump_targets, join_keys, "semi").select(
        *join_keys, "target"
    )
    for steps_left in reversed(range(max_ranges.bit_length())):
        pointers = materialize(pointers)
        newly_reachable = pointers.join(reachable, join_keys, "semi").select(
            "path", "target"
        )
        reachable = materialize(reachable.union(newly_reachable))
        if steps_left:
            next_hop = pointers.selectExpr(
                "path", "offset AS target", "target AS beyond"
            )
            pointers = pointers.join(next_hop, ["path", "target"])
            pointers = pointers.selectExpr(*join_keys, "beyond AS target")
    return reachable


def _read_range_records(
    file: BinaryIO, size: int, compressed: bool, start: int, end: int
) -> Iterator[tuple]:
    """Yield consecutive records from a verified offset to the end of its range."""
    file.seek(start)
    while (offset := file.tell()) < end:
        try:
            fields, block = read_record(file, size, compressed)
        except CorruptRecordError as error:
            file.seek(offset)
            try:
                skip_record(file, size, compressed)
            except CorruptRecordError:
                # A chain break is also an entry point, so only the read starting there reports it.
                if offset == start:
                    yield offset, str(error), None, None
                return
            yield offset, str(error), None, None
            continue
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(BLANK_LINE)[2]
        yield offset, _digest_error(fields, block), fields, block


def _digest_error(fields: dict[str, str], payload: bytes) -> str | None:
    expected = fields.get("warc-payload-digest", "")
    should_verify = fields.get("warc-type") != "revisit" and re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected
    )
    is_mismatch = should_verify and expected != payload_digest(payload)
    return "the payload has another digest" if is_mismatch else None
