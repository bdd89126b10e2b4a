"""WARC derivatives: metadata and plain-text conversion records for captured web pages.

Each response gives two records that refer to it: a ``metadata`` record with its digest, title, links and the headers
of its capture, and a ``conversion`` record with the page's text.  Record ids follow from the response's id, so a rerun
writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An unclosed comment or script runs to the end of the page; a tag ends before the next one at the latest.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|div|dd|dl|dt|footer|h[1-6]|head|header|hr|html|li|main"
                    r"|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>?", re.I)
_TAG = re.compile(r"</?[a-z!?][^<>]*>?", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*[\"']([^\"'<>]*)", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")

COLUMNS = ("record_type string, record_id string, refers_to string, target_uri string, content_length bigint, "
           "block_digest string, record string")
EPOCH = "1970-01-01T00:00:00Z"


def plain_text(page: str) -> str:
    """The readable text of an HTML page: one line per block, entities resolved, scripts and comments left out."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", page))))
    return _LINES.sub("\n", _BLANKS.sub(" ", text)).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _record(kind: str, source: dict, fields: list[tuple[str, str]], content_type: str, block: str) -> dict:
    data = block.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['record_id'] + ' ' + kind)}>"
    headers = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", source["date"]),
               ("WARC-Refers-To", source["record_id"]), ("WARC-Target-URI", source["uri"]), *fields,
               ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers if value)
    return {"record_type": kind, "record_id": record_id, "refers_to": source["record_id"], "target_uri": source["uri"],
            "content_length": len(data), "block_digest": digest(data), "record": f"WARC/1.1\r\n{head}\r\n{block}"}


def derivatives(source: dict) -> list[dict]:
    """Both records of one response: id, uri, payload, record_id, date, digest and headers (text lines)."""
    page = source["payload"] or ""
    source = source | {"uri": source["uri"] or "", "digest": source["digest"] or digest(page.encode()),
                       "date": source["date"] or EPOCH}
    source["record_id"] = source["record_id"] or (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([source['uri'], source['digest'], source['date'], str(source['id'])]))}>")
    visible = _HIDDEN.sub("", page)
    title = _TITLE.search(visible)
    lines = [("sourceDigest", source["digest"]), ("title", html.unescape(title[1]) if title else "")]
    lines += [("sourceHeader", x) for x in (source["headers"] or "").splitlines()]
    lines += [("outlink", html.unescape(x)) for x in dict.fromkeys(_LINK.findall(visible))]
    about = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in lines if value.strip())
    kept = [("WARC-Source-Payload-Digest", source["digest"])]
    return [_record("metadata", source, kept, "application/warc-fields", about),
            _record("conversion", source, kept, "text/plain; charset=utf-8", plain_text(page))]


def build_derivatives(responses: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                      record_id_col: str | None = None, date_col: str | None = None, digest_col: str | None = None,
                      headers_col: str | None = None) -> DataFrame:
    """Two rows per response: its id, COLUMNS, the last one holding the whole record.

    Record ids, dates, digests and headers of the capture are carried over where a column names them.  Otherwise the id
    follows from address, content, date and the row's id, the digest is taken from the content, and the date is EPOCH.  A null page counts
    as empty, a null address leaves its header out, and a repeated row repeats its records.
    """
    given = {"uri": uri_col, "payload": payload_col, "record_id": record_id_col, "date": date_col,
             "digest": digest_col, "headers": headers_col}
    rows = responses.select(F.col(id_col).cast("bigint").alias("id"), *(
        (F.col(c) if c else F.lit(None)).cast("string").alias(name) for name, c in given.items()))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in COLUMNS.split(", ")]
        schema = pa.schema([(id_col, pa.int64()), *((n, pa.int64() if n == "content_length" else pa.string())
                                                   for n in names)])
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                yield pa.RecordBatch.from_pylist([{id_col: row["id"]} | record for row in
                                                  batch.slice(start, 100).to_pylist() for record in derivatives(row)],
                                                 schema=schema)

    return rows.mapInArrow(records, f"`{id_col}` bigint, {COLUMNS}")
