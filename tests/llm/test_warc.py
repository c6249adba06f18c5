import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from staygrade.llm import queries
from staygrade.llm.warc_reader import list_archives, read_archives
from staygrade.llm.warc_writer import write_archives
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    random_text,
    tuples,
    with_clashing_columns,
)
from tests.support import read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block, compressed=False):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\nContent-Length: %d\r\n\r\n"
    record = header % len(block) + block + b"\r\n\r\n"
    # Level 0 stores bytes uncompressed, so a gzip member nested in a payload stays detectable.
    return gzip.compress(record, 0) if compressed else record


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("range_bytes", [101, 1 << 20])
def test_ignores_records_nested_in_payloads(spark, tmp_path, compressed, range_bytes):
    # Embed a run of complete records, and one that ends exactly where its enclosing record does.
    nested_records = b"".join(
        make_warc_record(b"decoy %d" % n, compressed) for n in range(6)
    )
    blocks = [
        b"first",
        nested_records,
        b"",
        make_warc_record(b"tail", compressed)[:-4],
        b"WARC/1.0\r\n" * 30,
        b"last",
    ]
    records = [make_warc_record(block, compressed) for block in blocks]
    (tmp_path / ("a b+%20.warc" + ".gz" * compressed)).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    result_df = read_archives(
        list_archives(spark, str(tmp_path)), range_bytes=range_bytes
    )
    expected = [
        (sum(map(len, records[:n])), None, "one two", b) for n, b in enumerate(blocks)
    ]
    assert tuples(result_df, "offset", "error", "fields.note", "payload") == sort_rows(
        expected
    )


@pytest.mark.parametrize("range_bytes", [70, 1 << 20])
def test_reports_corruption_once_at_first_invalid_record(spark, tmp_path, range_bytes):
    # Deliberately malformed archives.
    valid_record = make_warc_record(b"good")
    gzipped_record = make_warc_record(b"good", True)
    files = {
        "cut.warc": valid_record + make_warc_record(b"x" * 99)[:-30],
        "junk.warc": b"junk" + valid_record,
        "gap.warc": valid_record + b"??" + valid_record,
        "cut.warc.gz": gzipped_record + gzipped_record[:-5],
        "whole.warc.gz": gzip.compress(valid_record * 2),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_archives(
        list_archives(spark, str(tmp_path)), range_bytes=range_bytes
    ).collect()
    error_locations = sort_rows(
        (Path(row.path).name, row.offset) for row in rows if row.error
    )
    assert error_locations == sort_rows(
        zip(files, [len(valid_record), 0, len(valid_record), len(gzipped_record), 0])
    )
    assert [(row.offset, row.payload) for row in rows if not row.error] == [
        (0, b"good")
    ] * 3


def test_detects_payload_digest_mismatch(spark, folder):
    files = write_archives(
        make_documents_df(spark, [(1, None, "before")], PAGE_SCHEMA),
        folder,
        compressed=False,
    )
    archive = Path(files.first().path)
    archive.write_bytes(archive.read_bytes().replace(b"before", b"after!"))
    actual = tuples(read_archives(files), "error", "payload")
    assert actual == [("the payload has another digest", b"after!")]


@pytest.mark.parametrize("compressed", [False, True])
def test_edge_case_pages_round_trip(spark, many_partitions, folder, compressed):
    shared_html = random_text(30, 1)
    nested_records = make_warc_record(b"decoy").decode() * 3
    url = "http://example.com/é"
    pages = [(n, url, shared_html) for n in (*range(10, 60), 59, None)]
    pages += [
        (1, None, None),
        (2, "a\r\nb c", ""),
        (3, url, nested_records),
        (4, url, "é😀\r\n\r\n" * 200_000),
    ]
    pages_df = with_clashing_columns(make_documents_df(spark, pages, PAGE_SCHEMA))
    options = {"compressed": compressed, "min_revisit_bytes": 1, "archive_bytes": 3000}
    files = write_archives(pages_df, f"{folder}/out", **options)
    assert sum(row.records for row in files.collect()) == len(pages)
    assert tuples(files, "length") == tuples(
        list_archives(spark, f"{folder}/out"), "length"
    )

    rows = read_archives(files, range_bytes=500_000).collect()
    flagged_pages = [
        (n, html == shared_html and n != 59, html or "") for n, _, html in pages
    ]
    expected = [
        (n and str(n), sha1(html), b"" if is_revisit else html.encode())
        for n, is_revisit, html in flagged_pages
    ]
    actual = [
        (r.fields.get("page-id"), r.fields["warc-payload-digest"][5:], r.payload)
        for r in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    headers = {row.fields.get("page-id"): row.fields for row in rows}
    assert headers["10"]["warc-refers-to"] == headers["59"]["warc-record-id"]
    assert [headers[n]["warc-type"] for n in ("1", "59", None)] == [
        "response",
        "response",
        "revisit",
    ]
    assert [headers[n]["warc-target-uri"] for n in "123"] == [
        "about:blank",
        "a%0D%0Ab%20c",
        url,
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{folder}/out")


def test_handles_empty_input(spark, folder):
    assert (
        read_archives(
            write_archives(make_documents_df(spark, [], PAGE_SCHEMA), folder)
        ).collect()
        == []
    )


def test_query_reports_every_page_with_mounted_checkpoint_dir(
    spark, sample_dir, folder, mounted, setting
):
    setting("spark.checkpoint.dir", mounted)
    pages = [tuple(page.values()) for page in read_table_rows(sample_dir, "pages")]
    pages += [(-1, None, pages[0][2]), (-2, None, None), (-3, None, "")]
    make_documents_df(spark, pages, PAGE_SCHEMA).write.parquet(
        f"{folder}/pages.parquet"
    )
    original_ids = {-1: pages[0][0], -3: -2}
    expected = [
        (
            n,
            len(html.encode()),
            sha1(html),
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
        )
        for n, html in ((n, html or "") for n, _, html in pages)
    ]
    assert tuples(queries.archived_pages(spark, folder)) == sort_rows(expected)


def test_duplicate_payloads_with_null_ids_are_distributed_across_files(
    spark, folder, many_partitions
):
    pages = spark.range(2000).selectExpr(
        "CAST(NULL AS long) AS page_id",
        "concat('https://example.org/', id) AS url",
        "'x' AS html",
    )
    record_counts = [
        archive.records for archive in write_archives(pages, folder).collect()
    ]
    assert (
        sum(record_counts) == 2000
        and len(record_counts) >= 4
        and max(record_counts) < 1000
    )
