"""Derivatives of web archives: metadata and plain-text records that refer to their responses."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from paylens.llm.html import blocks

LINE = b"\r\n"
DERIVED = (
    "id {}, record_type string, record_id string, refers_to string, target_uri string, date string,"
    " content_type string, block_digest string, source_payload_digest string, digest_matches boolean, record binary"
)


def _head(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, all headers in order, and what follows the empty line."""
    head, _, rest = data.partition(LINE * 2)
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs], rest


def _by_name(headers: list[tuple[str, str]]) -> dict[str, str]:
    """Headers by lower-case name; the first of repeated ones."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def agrees(stated: str | None, data: bytes) -> bool | None:
    """Whether data has the stated digest, written in base 32 or 16; null if none is stated or its algorithm is unknown."""
    algorithm, _, value = (stated or "").partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    own, value = hashlib.new(algorithm, data).digest(), value.strip()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def _unchunked(body: bytes) -> bytes:
    found = []
    while body:
        size, _, body = body.partition(LINE)
        n = int(size.split(b";")[0] or b"0", 16)
        if not n:
            break
        found.append(body[:n])
        body = body[n + 2 :]
    return b"".join(found)


def _text(headers: dict[str, str], body: bytes) -> str:
    """The body as text, by the encodings and the character set that its headers name."""
    try:
        if headers.get("transfer-encoding", "").lower() == "chunked":
            body = _unchunked(body)
        coding = headers.get("content-encoding", "").lower()
        if coding not in ("", "identity", "gzip", "x-gzip", "deflate"):
            return ""
        body = gzip.decompress(body) if "gzip" in coding else zlib.decompress(body) if coding == "deflate" else body
    except (ValueError, OSError, EOFError, zlib.error):
        return ""
    named = re.search(r"charset=[\"']?([\w.:-]+)", headers.get("content-type", ""), re.I)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, ValueError):  # no character set, or none for texts
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> dict[str, object]:
    """A derived record; its id follows from the source's, so that a repeated run writes the same record."""
    source_id = source.get("warc-record-id", "")
    values = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>",
        "WARC-Refers-To": source_id,
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in values.items() if v).encode()
    return {
        "record_type": kind,
        "record_id": values["WARC-Record-ID"],
        "refers_to": source_id or None,
        "target_uri": values["WARC-Target-URI"] or None,
        "date": values["WARC-Date"] or None,
        "content_type": content_type,
        "block_digest": values["WARC-Block-Digest"],
        "record": b"WARC/1.1" + LINE + head + LINE + block + LINE * 2,
    }


def derived(record: bytes | None) -> list[dict[str, object]]:
    """The metadata and conversion records of one response record; none for other records."""
    _, stated, block = _head(record or b"")
    source = _by_name(stated)
    if source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    block = block[: int(length)] if re.fullmatch("[0-9]+", length) else block
    status, headers, body = _head(block)
    named, own = source.get("warc-payload-digest"), digest(body)
    facts = {"status": status, "headers": headers, "source-headers": stated, "source-payload-digest": named, "payload-digest": own, "payload-length": len(body)}
    text = "\n".join(t for t, _ in blocks(_text(_by_name(headers), body), everything=True))
    more = {"source_payload_digest": named, "digest_matches": agrees(named, body)}
    return [
        _record("metadata", source, "application/json", json.dumps(facts, ensure_ascii=False).encode()) | more,
        _record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace")) | more,
    ]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each WARC response in ``responses`` (id, record binary).

    The metadata record has the HTTP status, digests and all headers of the
    response and of its record as JSON, as name and value in order; the conversion record the page's whole visible text.  Both name the response
    in WARC-Refers-To and carry over its URI and date; digest_matches tells
    whether the payload still has the digest that the response states (null
    if it states none, or one of an unknown kind).  Null records and records of other types give no
    rows; a body that cannot be decoded gives an empty text.
    """
    kind = responses.schema["id"].dataType.simpleString()
    names = [c.split()[0] for c in DERIVED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [(i, r) for i, record in enumerate(part.column(1)) for r in derived(record.as_py())]
                if found:
                    ids = part.column(0).take(pa.array([i for i, _ in found]))
                    types = [pa.bool_() if n == "digest_matches" else pa.binary() if n == "record" else pa.string() for n in names[1:]]
                    columns = [pa.array([r[n] for _, r in found], t) for n, t in zip(names[1:], types, strict=True)]
                    yield pa.record_batch([ids, *columns], names)

    return responses.select("id", "record").mapInArrow(run, DERIVED.format(kind))
