"""Serialize and parse WARC 1.1 (ISO 28500) records for web pages."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The page id, URL and ISO 8601 timestamp of a captured page."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a WARC header."""
        return quote(self.url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a revisit can reference it without a lookup."""
        return _make_record_id(f"{self.uri} {self.page_id} {self.date} {digest}")


class WarcRecord(NamedTuple):
    """A parsed record's WARC headers and HTTP message body."""

    headers: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        """The id of the page that was captured."""
        return (
            int(self.headers["WARC-Page-ID"])
            if "WARC-Page-ID" in self.headers
            else None
        )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: repovitals\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    A revisit omits the payload, which must be identical to that of ``original``.
    """
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "WARC-Truncated": "length",
        }
    return _serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def parse_record(record: bytes) -> WarcRecord:
    """Parse one record containing an HTTP message. Raises ``ValueError`` if truncated or malformed."""
    header_bytes, _, block = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    content_length = int(headers.get("Content-Length", -1))
    if not version.startswith("WARC/") or block[content_length:] != _BLANK_LINE:
        raise ValueError(f"not a whole WARC record: {record[:80]!r}")
    return WarcRecord(
        headers, block[block.index(_BLANK_LINE) + len(_BLANK_LINE) : content_length]
    )


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_text = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    return _BLANK_LINE.join([header_text.encode(), block, b""])
