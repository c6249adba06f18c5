"""Write web pages to WARC archives with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from staygrade.functions.columns import column
from staygrade.llm.batches import ddl_to_arrow_schema, text_chunk_slices, to_batches
from staygrade.llm.frames import with_group_totals
from staygrade.llm.warc_records import format_record, resolve_filesystem, payload_digest
from staygrade.sources import filesystem
from staygrade.sources.scratch import materialize

# Non-standard extension fields, which other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

_ARCHIVES_SCHEMA = "path string, length long, records long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per row to an empty folder and return ``path, length, records`` per file.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id is
    a ``response`` record and the rest are ``revisit`` records. Payloads are compared by SHA-256. A
    null payload is treated as empty and a null URL as ``about:blank``; spaces and control characters
    in URLs are escaped. Null ids rank lowest, and duplicate rows produce duplicate records. All
    records are dated ``captured_at``. Long payloads are not truncated, extra columns are ignored,
    and empty input produces no files.

    Each task rolls over to a new file after ``archive_bytes``. It writes to a hidden temporary file
    and then renames it, so a retry overwrites its own files and readers never see a partial file.
    Hadoop resolves the folder, including through a mount table, and tasks write to the resolved
    location with ``pyarrow.fs``: a shared disk, HDFS or an object store.
    """
    spark = pages.sparkSession
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    resolved_folder = filesystem.resolve_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = ddl_to_arrow_schema(_ARCHIVES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(*_build_page_record(date, **page), compressed)
            for batch in batches
            for chunk_slice in text_chunk_slices(batch["payload"])
            for page in batch[chunk_slice].to_pylist()
        )
        suffix = ".warc.gz" if compressed else ".warc"
        files = _write_files(records, resolved_folder, suffix, archive_bytes)
        return to_batches(
            ((f"{folder}/{name}", *stats) for name, *stats in files), schema
        )

    records_df = pages.select(
        column(id_col).cast("long").alias("page_id"),
        column(url_col).cast("string").alias("url"),
        coalesce(column(payload_col).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    page_key = struct("page_id", "url")
    records_df = with_group_totals(
        records_df, ["content"], page_key, newest=(F.max("page_id"), F.max)
    )
    is_revisit = (octet_length("payload") >= min_revisit_bytes) & ~expr(
        "page_id <=> newest"
    )
    original_id = when(is_revisit, col("newest")).alias("original")
    # Sort deterministically so that every task attempt writes the same records to the same files.
    sorted_df = records_df.sortWithinPartitions("page_id", "content", "url")
    return materialize(
        sorted_df.select("page_id", "url", "payload", original_id).mapInArrow(
            write_partition, _ARCHIVES_SCHEMA
        )
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, object], bytes]:
    digest = payload_digest(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if original is None:
        return fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        REFERS_TO_PAGE_ID: original,
        PAYLOAD_LENGTH: len(payload),
    }
    return fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload)


def _write_files(
    records: Iterator[bytes], folder: str, suffix: str, archive_bytes: int
) -> Iterator[tuple[str, int, int]]:
    task_context = TaskContext.get()
    arrow_fs, root = resolve_filesystem(folder)
    for file_idx, first_record in enumerate(records):
        name = f"part-{task_context.partitionId():05d}-{file_idx:03d}{suffix}"
        temp_path = f"{root}/.{name}.{task_context.taskAttemptId()}"
        n_bytes = n_records = 0
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                n_bytes, n_records = n_bytes + file.write(record), n_records + 1
                if n_bytes >= archive_bytes:
                    break
        arrow_fs.move(temp_path, f"{root}/{name}")
        yield name, n_bytes, n_records
