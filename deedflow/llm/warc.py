"""Deriving metadata and plain-text records from web archive responses.

Every response gives a ``metadata`` record (title, links and the source's
headers as JSON) and a ``conversion`` record (the page's text).  Both refer to
the response they come from and carry its address, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.tables import map_slices

#: Elements whose content is not part of the visible text.
HIDDEN = {"script", "style", "noscript", "template", "title"}
#: Elements that stand on lines of their own.
BLOCKS = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul",
}
TAG = re.compile(r"</?([A-Za-z][^\s/>]*)")
#: A name with its value in double, single or no quotes; the last group is a quote that is never closed.
ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)|(["'])))?""")

RECORD = ("warc_type string, record_id string, refers_to string, target_uri string, date string, "
          "source_digest string, block_digest string, content_type string, content_length long, block string")


def digest(block: bytes) -> str:
    """SHA-1 in base 32, as web archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def attributes(page: str, at: int) -> tuple[dict[str, str], int]:
    """A tag's attributes from its name on, and where the tag ends; a tag that is never closed reaches to the page's end."""
    found = {}
    while match := ATTRIBUTE.match(page, at):
        if match[5]:
            return {}, len(page)
        found.setdefault(match[1].lower(), match[2] or match[3] or match[4] or "")
        at = match.end()
    end = page.find(">", at)
    return (found, end + 1) if end >= 0 else ({}, len(page))


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Visible text (one line per block), title and link addresses of an HTML page, in one pass over it.

    Comments hold neither text nor links, and ``>`` may stand in attribute
    values.  What is opened and never closed hides the rest of the page.
    """
    text, title, links, at = [], None, [], 0
    while (tag := page.find("<", at)) >= 0:
        text.append(page[at:tag])
        name = TAG.match(page, tag)
        if name:
            found, at = attributes(page, name.end())
            kind = name[1].lower()
            opened = page[tag + 1] != "/"
            text.append("\n" if kind in BLOCKS else "")
            if opened and kind == "a" and "href" in found:
                links.append(found["href"])
            if opened and kind in HIDDEN:
                close = re.compile(rf"</{kind}(?=[\s/>])", re.I).search(page, at)
                end = close.start() if close else len(page)
                if kind == "title" and title is None:
                    title = page[at:end]
                text.append(" ")
                at = end
        elif page[tag + 1 : tag + 2] in ("!", "?", "/"):
            close = "-->" if page.startswith("<!--", tag) else ">"
            end = page.find(close, tag + 2)
            at = end + len(close) if end >= 0 else len(page)
            text.append(" ")
        else:
            text.append("<")
            at = tag + 1
    lines = html.unescape("".join([*text, page[at:]])).split("\n")
    return "\n".join(line for line in (" ".join(raw.split()) for raw in lines) if line), title, links


def resolved(base: str, link: str) -> str:
    """A link's full address, or the link as written when it has none."""
    try:
        return urljoin(base, html.unescape(link).strip())
    except ValueError:
        return link


def derive(responses: DataFrame) -> DataFrame:
    """Two records for every response, with the columns of ``RECORD`` after the response's ``key``.

    ``responses``: key (long), record_id, target_uri, date, http_headers
    (map) and payload (text); others are ignored.  A null payload is an empty
    page, null addresses and headers stay null or empty.  Record ids follow
    from the response's id, or without one from its address, date and content,
    so a run repeated after a failure gives the same.
    """
    def make():
        def records(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for row in batch.to_pylist():
                page, uri, source = row["payload"] or "", row["target_uri"], row["record_id"]
                text, title, links = read_page(page)
                about = {"http-headers": dict(row["http_headers"] or {}), "links": [resolved(uri or "", link) for link in links],
                         "title": " ".join(html.unescape(title).split()) if title is not None else None}
                source_digest = digest(page.encode("utf-8", "replace"))
                origin = source or f"{uri} {row['date']} {source_digest}"
                for kind, content, block in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                                             ("conversion", "text/plain", text)):
                    raw = block.encode("utf-8", "replace")
                    out.append((row["key"], kind, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}')}>", source, uri,
                                row["date"], source_digest, digest(raw), content, len(raw), raw.decode()))
            types = [pa.int64(), *[pa.string()] * 8, pa.int64(), pa.string()]
            names = ["key", *(field.split()[0] for field in RECORD.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        return records

    columns = [F.col("key").cast("long"), "record_id", "target_uri", "date", "http_headers", "payload"]
    return map_slices(responses.select(*columns), make, f"key long, {RECORD}", rows=200)


def write_records(records: DataFrame, path: str) -> None:
    """Write records as WARC files, compressed with gzip, to any path Spark can write.

    A record ends with two line breaks, which Spark's text writer adds as its
    line separator.  Headers without a value are left out.
    """
    headers = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
               "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Source-Payload-Digest": "source_digest",
               "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers.items()]
    record = F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines, F.lit(""), F.col("block"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
