import base64
import datetime as dt
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    make_df,
)
from waypost.llm.queries import archived_pages
from waypost.llm.warc import (
    mark_revisits,
    read_archives,
    resolve_revisits,
    write_archives,
)
from waypost.llm.warc_format import parse_records

# Synthetic test pages, including one whose payload looks like a WARC record.
PAGES = [
    (1, "http://a.example/1", "<p>same é</p>"),
    (7, "http://a.example/7", "<p>same é</p>"),
    (3, None, "<p>same é</p>"),
    (None, "http://a.example/no-id", "<p>same é</p>"),
    (4, "http://a.example/null", None),
    (5, "http://a.example/empty", ""),
    (6, "http://a.example/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (8, "http://a.example/twice", "twice"),
    (8, "http://a.example/twice", "twice"),
]


def make_pages_df(spark, rows):
    return make_df(
        spark,
        rows,
        pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
        ),
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, pages_df, base_dir, **options):
    write_archives(pages_df, str(base_dir / "out"), **options)
    return resolve_revisits(read_archives(spark, str(base_dir / "out")))


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_edge_case_pages_round_trip_through_standard_warc_files(spark, tmp_path):
    pages_df = make_pages_df(spark, PAGES).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )
    records_df = round_trip(
        spark, pages_df, tmp_path, captured_at=dt.datetime(2024, 5, 6, tzinfo=dt.UTC)
    )
    expected_refers_to = [7, None, 7, 7, 5, None, None, None, 8]
    assert_same_rows(
        collect_sorted_rows(
            records_df.select(
                "page_id",
                "url",
                "payload",
                "payload_digest",
                "record_type",
                "refers_to",
            )
        ),
        [
            (
                page_id,
                url,
                (html or "").encode(),
                digest(html),
                "revisit" if original else "response",
                original,
            )
            for (page_id, url, html), original in zip(PAGES, expected_refers_to)
        ],
    )

    members = [
        member
        for path in (tmp_path / "out").glob("*.warc.gz")
        for member in iter_gzip_members(path)
    ]
    assert sum("same é".encode() in member for member in members) == 1
    headers_by_id = {
        headers["warc-record-id"]: headers
        for ((headers, _),) in map(list, map(parse_records, members))
    }
    assert len(headers_by_id) == len(members)
    for headers in headers_by_id.values():
        assert headers["warc-date"] == "2024-05-06T00:00:00Z"
        if headers["warc-type"] == "revisit":
            original = headers_by_id[headers["warc-refers-to"]]
            assert original["warc-type"] == "response"
            assert original["warc-payload-digest"] == headers["warc-payload-digest"]
            assert original["warc-target-uri"] == headers["warc-refers-to-target-uri"]


def test_handles_skewed_payload_small_archives_and_large_page(
    spark, tmp_path, as_if_huge
):
    rows = [
        (page_id, "u", "hot page" if page_id % 3 == 0 else generate_text(page_id, 40))
        for page_id in range(600)
    ]
    rows += [
        (700, "a b\r\nWARC-Type: x", "y" * 17_000_000),
        (701, "u", "tiny"),
        (702, "u", "tiny"),
    ]
    records_df = round_trip(
        spark, make_pages_df(spark, rows), tmp_path, min_bytes=5, archive_bytes=10_000
    )
    assert_same_rows(
        collect_sorted_rows(
            records_df.select("page_id", "payload_bytes", "payload_digest", "refers_to")
        ),
        [
            (
                page_id,
                len(html),
                digest(html),
                597 if html == "hot page" and page_id != 597 else None,
            )
            for page_id, _, html in rows
        ],
    )
    assert (
        records_df.filter("page_id = 700").select("url").first().url
        == "a%20b%0D%0AWARC-Type:%20x"
    )
    archives = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(archives) > 20 and all(
        b"warcinfo" in next(iter_gzip_members(path)) for path in archives
    )


def test_payloads_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    page_side_plan = get_physical_plan(
        mark_revisits(make_pages_df(spark, PAGES))
    ).partition("LocalTableScan")[0]
    assert page_side_plan.count("Exchange") == 1


def test_reads_uncompressed_archive_with_orphaned_revisit(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Target-URI: http://b.example/\r\n"
        b"WARC-Payload-Digest: sha1:ABCD\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (record,) = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert (record.url, record.payload_digest) == ("http://b.example/", "ABCD")
    assert record.payload is record.refers_to is record.page_id is None


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(make_pages_df(spark, []), str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, make_pages_df(spark, []), tmp_path).count() == 0


def test_report_matches_stored_pages(spark, small_data):
    rows = sorted(read_parquet_rows(small_data, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in rows}
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if max_id_by_html[html] == page_id
                else ("revisit", max_id_by_html[html])
            ),
        )
        for page_id, html in rows
    ]
    assert_same_rows(collect_sorted_rows(archived_pages(spark, small_data)), expected)
