"""Metadata and plain-text records derived from archived web responses.

A web archive keeps each server response as a record.  Derived records carry
what later steps need without the page itself: one holds facts about the
response, one its readable text.  Both name the response they refer to.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where hidden parts of a page begin, and what ends each of them.
_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.I)
_ENDS = {"!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")
}
_BREAK = re.compile(
    r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|blockquote|pre|hr)\b[^>]*>", re.I
)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile(r"</title\s*>", re.I)
_FOLDED = re.compile(r"\r\n[ \t]+")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n\s*")


def without_hidden(page: str) -> str:
    """The page with a blank for every comment, script and the like; parts that never end are no such parts."""
    kept, at, begin, endless = [], 0, _HIDDEN.search(page), set()
    while begin:
        name, follow = (begin[1] or begin[2]).lower(), begin.end()
        # What has no end from here on has none later either, so no part of a page is searched twice.
        end = None if name in endless else _ENDS[name].search(page, follow)
        if end:
            kept.append(page[at : begin.start()])
            at = follow = end.end()
        else:
            endless.add(name)
        begin = _HIDDEN.search(page, follow)
    return " ".join([*kept, page[at:]])


def replace_tags(tag: re.Pattern, by: str, page: str) -> str:
    """Replace tags in time that grows with the page, also if the last ones are never closed."""
    end = page.rfind(">") + 1
    return tag.sub(by, page[:end]) + page[end:]


def title_of(page: str) -> str:
    """The page's title on one line, empty if it has none."""
    begin = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = begin and _TITLE_END.search(page, begin.end())
    return " ".join(html.unescape(page[begin.end() : end.start()]).split()) if end else ""


def visible_text(page: str) -> str:
    """Text that a reader sees, one line per block element."""
    text = replace_tags(_TAG, "", replace_tags(_BREAK, "\n", without_hidden(page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def digest(block: bytes) -> str:
    """SHA-1 in base 32 with its label, as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    """A record id that the same response always gets again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{kind}')}>"


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every response: ``metadata``, and ``conversion`` with the page's text.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``http``: the
    status line and headers, an empty line, and the page.  Other columns are
    ignored.  A response without an empty line has headers only; null fields
    count as empty, and the derived records are still written.  The metadata
    record repeats the response's headers and its page's digest, so that they
    outlive the page in an archive file.

    Returns ``record_type``, ``record_id``, ``refers_to`` (the response's id),
    ``target_uri``, ``date``, ``content_type``, ``source_headers`` (as
    received), ``source_digest`` (of the page as received), ``block_digest``,
    ``content_length`` (bytes) and ``block``.
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for source, uri, date, http in batch.fillna("").itertuples(index=False):
                headers, _, page = http.partition("\r\n\r\n")
                source_digest = digest(page.encode())
                status, *fields = _FOLDED.sub(" ", headers).split("\r\n")
                facts = [
                    ("status", status),
                    ("title", title_of(page)),
                    ("page-bytes", str(len(page.encode()))),
                    ("page-digest", source_digest),
                    *(("http-header", field) for field in fields),
                ]
                metadata = "".join(f"{name}: {value}\r\n" for name, value in facts)
                for kind, content, block in (
                    ("metadata", "application/warc-fields", metadata),
                    ("conversion", "text/plain; charset=utf-8", visible_text(page)),
                ):
                    raw = block.encode()
                    row = (kind, derived_id(source, kind), source, uri, date, content, headers, source_digest)
                    out.append((*row, digest(raw), len(raw), block))
            yield pd.DataFrame(out, columns=names)

    schema = (
        "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
        "source_headers string, source_digest string, block_digest string, content_length long, block string"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    fields = [F.col(name).cast("string").alias(name) for name in ("record_id", "target_uri", "date", "http")]
    return responses.select(*fields).mapInPandas(derive, schema)


def as_warc(records: DataFrame) -> DataFrame:
    """Write derived records as they stand in an archive file, in a single column ``record``."""

    def field(name, column):
        return F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n"))

    return records.select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            field("WARC-Type", "record_type"),
            field("WARC-Record-ID", "record_id"),
            field("WARC-Refers-To", "refers_to"),
            field("WARC-Target-URI", "target_uri"),
            field("WARC-Date", "date"),
            field("WARC-Block-Digest", "block_digest"),
            field("Content-Type", "content_type"),
            field("Content-Length", "content_length"),
            F.lit("\r\n"),
            F.col("block"),
            F.lit("\r\n\r\n"),
        ).alias("record")
    )
