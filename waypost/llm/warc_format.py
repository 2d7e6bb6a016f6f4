"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping

# Standard profile URI for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the header and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(
    archive: bytes | memoryview,
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, content block) for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BytesIO(archive)
    if bytes(archive[:2]) == _GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream)
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        content_length = int(fields.get("content-length", "-1"))
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError("a record lacks its length or is cut short")
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body of a block, or the whole block if it is not an HTTP message."""
    if fields.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block
