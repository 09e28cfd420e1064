"""Metadata and plain-text records derived from web archive responses.

For each response of a WARC collection two records follow: a ``metadata`` record with the
source's headers, title and links, and a ``conversion`` record with its text. Both name the
response they come from, and each other, so any of them leads to the rest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from salesight.llm.page_parts import page_parts, squeezed

RECORD_SCHEMA = "record_id string, warc_type string, refers_to string, headers map<string,string>, block binary"
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes | None) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP response."""
    head, gap, body = (block or b"").partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return "", [], block or b""
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], body


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together; what follows a broken chunk size is left out."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.match(rb"\s*([0-9A-Fa-f]{1,15})\s*(?:;|$)", body[at:end])
        if not size or not int(size[1], 16):
            break
        at = end + 2 + int(size[1], 16)
        out.append(body[end + 2:at])
        at += 2
    return b"".join(out)


def unpacked(body: bytes, encodings: str) -> bytes:
    """A body without its content encodings; as it is where they are unknown or broken."""
    for encoding in reversed([name.strip().lower() for name in encodings.split(",") if name.strip()]):
        if encoding not in ("gzip", "x-gzip", "deflate"):
            continue
        # Some servers send deflate without the zlib header.
        for bits in ((47,) if encoding != "deflate" else (15, -15)):
            try:
                body = zlib.decompressobj(bits).decompress(body)
                break
            except zlib.error:
                continue
    return body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(headers: dict[str, str], block: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``RECORD_SCHEMA``."""
    source = headers.get("WARC-Record-ID", "")
    status, http, body = split_response(block)
    named = {name.lower(): value for name, value in http}
    # The payload is what the server had to send; how it was cut up for the way is no part of it.
    if "chunked" in named.get("transfer-encoding", "").lower():
        body = unchunked(body)
    text_source = _decoded(unpacked(body, named.get("content-encoding", "")), named.get("content-type", ""))
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}

    fields = [("http-status", status)] if status else []
    fields += [(f"http-header-{name.lower()}", value) for name, value in http]
    if title := _TITLE.search(text_source):
        fields.append(("title", squeezed([html.unescape(title[1])])))
    fields += [("outlink", squeezed([html.unescape("".join(link))])) for link in _LINK.findall(text_source)]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields).encode()),
        "conversion": ("text/plain; charset=utf-8", squeezed([t for _, t in page_parts(text_source)[1]]).encode("utf-8", "replace"))}

    shared = {k: headers[k] for k in ("WARC-Target-URI", "WARC-Date") if headers.get(k)}
    # What the response was checked with stays known, under names of its own.
    shared |= {f"WARC-Source-{k[5:]}": headers[k] for k in ("WARC-Block-Digest", "WARC-Payload-Digest") if headers.get(k)}
    shared.setdefault("WARC-Source-Payload-Digest", digest(body))
    out = []
    for kind, other in (("metadata", "conversion"), ("conversion", "metadata")):
        content_type, data = blocks[kind]
        out.append((names[kind], kind, source, shared | {
            "WARC-Type": kind, "WARC-Record-ID": names[kind], "WARC-Refers-To": source,
            "WARC-Concurrent-To": names[other], "Content-Type": content_type,
            "Content-Length": str(len(data)), "WARC-Block-Digest": digest(data)}, data))
    return out


def derive_records(records: DataFrame) -> DataFrame:
    """Two derived records for each ``response`` among ``records``.

    ``records`` has ``headers`` (the WARC headers) and ``block`` (the HTTP response); other
    columns are ignored, as are records of other types or without headers. Returns
    ``record_id``, ``warc_type``, ``refers_to``, ``headers`` and ``block``. Ids follow from the
    response's, so a rerun gives the same records. A missing block counts as empty.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for headers, block in zip(batch["headers"], batch["block"]) for row in derive(dict(headers), block)]
            yield pd.DataFrame(rows, columns=["record_id", "warc_type", "refers_to", "headers", "block"])

    return (records.select("headers", "block").where("headers['WARC-Type'] = 'response'")
            .mapInPandas(convert, RECORD_SCHEMA))

