"""Encode and parse WARC 1.1 records, each stored as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _encode_gzip_member(
        "warcinfo",
        file_name,
        date,
        headers,
        b"software: furrow\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(
    page: Mapping, copy_index: int, original: Mapping | None, payload: bytes, date: str
) -> bytes:
    """Build a response record containing ``payload``, or a revisit record if ``original`` is given."""
    headers = {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % page["size"]
    )
    if original is None:
        return _encode_gzip_member(
            "response",
            _page_name(page, copy_index),
            date,
            headers,
            http_headers + payload,
        )
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(_page_name(original, 0), date),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _encode_gzip_member(
        "revisit", _page_name(page, copy_index), date, headers, http_headers
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield a file's responses and revisits. Raises ``ValueError`` on a truncated record or digest mismatch."""
    for member in _read_gzip_members(stream):
        headers, body = _split_headers(member)
        block = body[: int(headers["Content-Length"])]
        _verify_digest(block, headers["WARC-Block-Digest"])
        if headers["WARC-Type"] not in ("response", "revisit"):
            continue
        http_headers, payload = _split_headers(block)
        is_response = headers["WARC-Type"] == "response"
        if is_response:
            _verify_digest(payload, headers["WARC-Payload-Digest"])
        page_id = headers.get("WARC-Page-ID")
        refers_to = headers.get("WARC-Refers-To-Page-ID")
        yield {
            "page_id": page_id and int(page_id),
            "url": headers["WARC-Target-URI"],
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "payload": payload if is_response else None,
            "payload_bytes": (
                len(payload) if is_response else int(http_headers["Content-Length"])
            ),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": refers_to and int(refers_to),
            "refers_to_record": headers.get("WARC-Refers-To"),
        }


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _page_name(page: Mapping, copy_index: int) -> str:
    return f"{page['page_id']} {page['url']!a} {page['digest'].hex()} {copy_index}"


def _record_id(name: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {name}').urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _verify_digest(content: bytes, expected_digest: str) -> None:
    if _format_digest(hashlib.sha1(content).digest()) != expected_digest:
        raise ValueError(f"a WARC record does not match its digest {expected_digest}")


def _encode_gzip_member(
    record_type: str, name: str, date: str, headers: Mapping, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        **headers,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{field}: {value}"
                for field, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def _read_gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError("a WARC file ends inside a record")
            parts.append(decompressor.decompress(chunk))
        pending = decompressor.unused_data
        yield b"".join(parts)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )
