"""Write web pages to WARC archives with deduplicated payloads, and resolve revisit records on read.

Only headers are shuffled by payload digest, and they are aggregated map-side first, so even a
payload shared by a third of all pages causes no skew. Archives are written and read with Spark's
built-in file sources, which work on any file system and leave no partial file when a task fails.
"""

import datetime as dt
import gzip
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypost.functions.columns import aliased_exprs
from waypost.llm.shards import split_hot_key_duplicates
from waypost.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    digest,
    format_record,
    parse_records,
    extract_payload,
)
from waypost.operators.joins import balanced_join
from waypost.session import get_shuffle_partitions
from waypost.settings import KEY_ROWS
from waypost.storage import files
from waypost.storage.scratch import materialize

_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id bigint, url string, captured_at string, "
    "payload_digest string, refers_to_record string, payload_bytes bigint, payload binary"
)
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CHUNK_BYTES = 2**20
_MAX_MEMBER_BYTES = 2**24 - 1
_COMPRESSION_LEVEL = 3


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Classify each page (page_id, url, html) as a response or as a revisit of a page with the same payload.

    Returns `page_id`, `url`, `payload`, `sha1`, `copy` (which distinguishes duplicate rows)
    and `original`: null for a response, and the (page_id, url, sha1) of the response for a revisit.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Join on a JSON string: Spark may cast a struct key to match nullability, which would reshuffle the payloads.
    capture_struct = "struct(page_id, url, sha1)"
    captures = captures.withColumn("sha1", F.sha1("payload")).withColumn(
        "capture", F.expr(f"to_json({capture_struct})")
    )
    headers = materialize(
        captures.withColumn("size", F.length("payload")).drop("payload"), "warc-headers"
    )
    by_digest = headers.where(F.col("size") >= min_bytes).groupBy("sha1")
    originals = by_digest.agg(
        *aliased_exprs(original=f"max({capture_struct})", records="count(*)")
    )
    originals = materialize(
        originals.where("records > 1").drop("records"), "warc-originals"
    )
    references = balanced_join(
        headers.select("sha1", "capture").distinct(), originals, ["sha1"]
    ).drop("sha1")

    def join_references(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            get_shuffle_partitions(pages.sparkSession), "capture"
        )
        copy_number = F.expr(
            "bigint(row_number() OVER (PARTITION BY capture ORDER BY page_id))"
        )
        return repartitioned.withColumn("copy", copy_number).join(
            references, "capture", "left"
        )

    hot_keys = (
        headers.groupBy("capture")
        .count()
        .where(F.col("count") > KEY_ROWS.of(pages.sparkSession))
    )
    if hot_keys.isEmpty():
        marked = join_references(captures)
    else:
        captures, duplicates = split_hot_key_duplicates(captures, hot_keys, "capture")
        duplicates = duplicates.withColumn("copy", F.col("number") + 2).drop("number")
        marked = join_references(captures).unionByName(
            balanced_join(duplicates, references, ["capture"], "left")
        )
    original = F.expr(f"if(copy = 1 AND {capture_struct} = original, NULL, original)")
    return marked.withColumn("original", original).drop("capture")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    captured_at: dt.datetime | None = None,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one record per page (page_id, url, html) to `.warc.gz` files in `output_dir`, which must not exist.

    Among pages with identical payloads of at least `min_bytes`, the one with the largest `page_id` is a
    response and the others are revisits of it. Every record gets new headers and is a separate gzip
    member. Each file is limited to roughly `archive_bytes` and starts with a `warcinfo` record.

    `html` is a string (written as UTF-8) or binary; null is treated as empty. Null ids sort lowest, and
    a null id or URL is omitted from the header. Spaces and control characters in URLs are percent-encoded.
    Among duplicate rows, one is the response and the others are revisits. Other columns are ignored.
    """
    run_id = uuid.uuid4()
    warc_date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunk_bytes = min(_CHUNK_BYTES, archive_bytes)
    chunks_per_file = archive_bytes // chunk_bytes

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        gzip_members = (
            _gzip_record(_format_page_record(row, run_id, warc_date)) for row in rows
        )
        for chunk_idx, chunk in enumerate(
            _chunk_by_size(gzip_members, len, chunk_bytes)
        ):
            file_header = (
                []
                if chunk_idx % chunks_per_file
                else [_gzip_record(_format_warcinfo_record(warc_date))]
            )
            yield pa.record_batch(
                [pa.array([b"".join(file_header + chunk)[:-1]], pa.binary())], ["chunk"]
            )

    # The text writer appends a line separator to every row. A gzip member under 16 MiB ends with a zero
    # byte, so each chunk drops that byte and the NUL separator restores it.
    chunks = (
        mark_revisits(pages, min_bytes)
        .mapInArrow(serialize_partition, "chunk binary")
        .selectExpr("string(chunk)")
    )
    chunks.write.option("maxRecordsPerFile", chunks_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    files.change_suffixes(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the `.warc` and `.warc.gz` files under `path`.

    A response's size and digest are computed from its payload. A revisit takes its digest from the
    header and has no payload until `resolve_revisits` is applied. Each task holds one whole archive
    in memory at a time. A corrupt archive fails the job with an error naming the file.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)[: None if with_payloads else -1]
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            pair
            for batch in batches
            for pair in zip(batch["path"].to_pylist(), batch["content"])
        )
        rows = (
            row
            for name, content in archives
            for row in _parse_archive_rows(name, memoryview(content.as_buffer()))
        )
        for chunk in _chunk_by_size(
            rows, lambda row: 512 + (row["payload_bytes"] or 0), 8 * _CHUNK_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(path).select("path", "content").mapInArrow(parse_partition, schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size and payload (if loaded) from the response with the same digest.

    Takes the output of `read_archives` and adds `refers_to`: the largest `page_id` among the matching
    responses, or null for a response. Unmatched revisits are kept with a null size and payload.
    """
    records = materialize(records.drop("refers_to"), "warc-records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    revisited = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    original = F.max(
        F.struct(F.col("page_id").alias("refers_to"), *payload_columns)
    ).alias("original")
    originals = (
        revisited.groupBy("payload_digest")
        .agg(original)
        .select("payload_digest", "original.*")
    )
    resolved = balanced_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _format_page_record(page: dict, run_id: uuid.UUID, warc_date: str) -> bytes:
    def make_record_id(capture: dict, copy_number: int) -> str:
        name = repr((capture["page_id"], capture["url"], capture["sha1"], copy_number))
        return f"<{uuid.uuid5(run_id, name).urn}>"

    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page, page["copy"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Waypost-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original, 1),
            "WARC-Refers-To-Target-URI": _encode_header_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return format_record(
        fields, _HTTP_HEADERS % len(payload) + (b"" if original else payload)
    )


def _format_warcinfo_record(warc_date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: waypost\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_header_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _gzip_record(record: bytes) -> bytes:
    """Compress a record into one gzip member, or several if it is 16 MiB or larger."""
    offsets = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[i : i + _MAX_MEMBER_BYTES], _COMPRESSION_LEVEL, mtime=0)
        for i in offsets
    )


def _chunk_by_size(items: Iterable, size_fn, chunk_size: int) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= chunk_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _parse_archive_rows(archive_path: str, archive: memoryview) -> Iterator[dict]:
    try:
        for fields, block in parse_records(archive):
            record_type = fields.get("warc-type")
            if record_type not in ("response", "revisit"):
                continue
            payload = (
                extract_payload(fields, block) if record_type == "response" else None
            )
            header_digest = (
                fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
            )
            yield {
                "archive": archive_path,
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": (
                    int(fields["waypost-page-id"])
                    if "waypost-page-id" in fields
                    else None
                ),
                "url": fields.get("warc-target-uri"),
                "captured_at": fields.get("warc-date"),
                "payload_digest": header_digest if payload is None else digest(payload),
                "refers_to_record": fields.get("warc-refers-to"),
                "payload_bytes": None if payload is None else len(payload),
                "payload": payload,
            }
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"The archive {archive_path} is damaged: {error}") from error
