"""Metadata and plain-text records derived from the responses of a web archive.

Every response record gets two companions that refer to it: a ``metadata`` record
with what was read off the page (title, language, links, and the source's status
line, headers and digests), and a ``conversion`` record with the page as plain
text.  Both keep the response's target address and date, carry their own block
digest, and name the response in ``WARC-Refers-To``.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "head")}
_BLOCKS = set("p div br h1 h2 h3 h4 h5 h6 li ul ol tr table article section header footer nav blockquote pre".split())
_TAG = re.compile(r"<(?:(/?)([a-zA-Z]\w*)|/?[!?])")
_MARK = re.compile("['\">]")
_TITLE, _TITLE_END = re.compile(r"<title\b", re.I), re.compile(r"</title\s*>", re.I)
_LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK_TAG, _LINK = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*=\s*", re.I)
_BARE = re.compile(r"[^\s>]+")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")


def _tag_ends(page: str) -> tuple[list[int], list[int]]:
    """The places of all quotes and ``>``, and where a tag ends that comes to each of them outside quotes (-1: nowhere).

    Found from the last to the first, so the time is that of one reading, however many tags never end.
    """
    marks = [mark.start() for mark in _MARK.finditer(page)]
    ends, following = [-1] * (len(marks) + 1), {}
    for k in range(len(marks) - 1, -1, -1):
        mark = page[marks[k]]
        ends[k] = marks[k] if mark == ">" else ends[following[mark] + 1] if mark in following else -1
        following[mark] = k
    return marks, ends


def plain_text(page: str) -> str:
    """The visible text of a page, a line per block; scripts, styles, comments and the head are left out.

    A comment, element or tag that never ends hides nothing but its own mark-up.
    """
    marks, ends = _tag_ends(page)
    unclosed, parts, at = set(), [], 0

    def closing(kind: str, start: int) -> int:
        """Where the hidden part ends that begins at ``start``; once none is found, no later one ends either."""
        if kind in unclosed:
            return -1
        if kind == "comment":
            end = page.find("-->", start + 4) + 3
        else:
            found = _HIDDEN[kind].search(page, start)
            end = found.end() if found else 2
        if end == 2:
            unclosed.add(kind)
            return -1
        return end

    while tag := _TAG.search(page, at):
        start, name = tag.start(), (tag[2] or "").lower()
        kind = "comment" if page.startswith("<!--", start) else name if name in _HIDDEN and not tag[1] else None
        end, between = (closing(kind, start), " ") if kind else (-1, "")
        if end < 0:
            end, between = ends[bisect_left(marks, start)] + 1 or tag.end(), "\n" if name in _BLOCKS else ""
            if end == tag.end() and page[end - 1] != ">":
                between = tag[0]
        parts += [page[at:start].replace("\n", " "), between]
        at = end
    parts.append(page[at:].replace("\n", " "))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape("".join(parts)))).strip()


def page_title(page: str) -> str:
    """The text of the first title."""
    start = _TITLE.search(page)
    begin = page.find(">", start.end()) + 1 if start else 0
    end = _TITLE_END.search(page, begin) if begin else None
    return page[begin:end.start()] if end else ""


def page_language(page: str) -> str:
    """The language that the ``html`` tag names."""
    tags = re.finditer(r"<html\b[^>]*", page, re.I)
    return next((found[1] for tag in tags if (found := _LANGUAGE.search(page, tag.start(), tag.end()))), "")


def page_links(page: str) -> Iterator[str]:
    """The targets of all links in order."""
    at, tag_end, unclosed = 0, -1, set()
    while tag := _LINK_TAG.search(page, at):
        if tag_end < tag.end():
            tag_end = page.find(">", tag.end())
            tag_end = len(page) if tag_end < 0 else tag_end
        at = tag_end
        if link := _LINK.search(page, tag.end(), tag_end):
            at = begin = link.end()
            quote = page[begin:begin + 1]
            if quote in ("'", '"') and quote not in unclosed:
                end = page.find(quote, begin + 1)
                if end >= 0:
                    at = end + 1
                    yield page[begin + 1:end]
                    continue
                unclosed.add(quote)
            if bare := _BARE.match(page, begin):
                at = bare.end()
                yield bare[0]


def block_digest(block: bytes) -> str:
    """A digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode("ascii")


def _one_line(value: str) -> str:
    return " ".join(html.unescape(value).split())


def metadata_block(response: dict, page: str) -> str:
    """The fields of a metadata record, one ``name: value`` a line."""
    fields = [("title", _one_line(page_title(page))), ("language", page_language(page))]
    fields += [("source-header", line) for line in (response["http_headers"] or "").splitlines() if line.strip()]
    fields += [("source-block-digest", response["block_digest"] or ""), ("source-payload-digest", response["payload_digest"] or "")]
    fields += [("outlink", _one_line(link)) for link in page_links(page)]
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value)


_FIELDS = ("record_id", "record_type", "refers_to", "target_uri", "date", "content_type", "source_headers",
           "source_payload_digest", "block_digest", "content_length", "content", "record")
_LONG = {"content_length"}
DERIVED_SCHEMA = ", ".join(f"{f} {'long' if f in _LONG else 'string'}" for f in _FIELDS)


def derive(response: dict) -> Iterator[dict]:
    """The metadata and the conversion record of one response."""
    page = response["payload"] or ""
    for kind, content_type, content in (
        ("metadata", "application/warc-fields", metadata_block(response, page)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    ):
        block = content.encode("utf-8")
        own = {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {response["record_id"]} {block_digest(block)}')}>",
            "record_type": kind, "refers_to": response["record_id"], "target_uri": response["target_uri"], "date": response["date"],
            "content_type": content_type, "source_headers": response["http_headers"], "source_payload_digest": response["payload_digest"],
            "block_digest": block_digest(block), "content_length": len(block), "content": content,
        }
        names = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
                 "WARC-Date": "date", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
        head = "".join(f"{name}: {own[key]}\r\n" for name, key in names.items() if own[key] is not None)
        yield own | {"record": f"WARC/1.1\r\n{head}\r\n{content}\r\n\r\n"}


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows per response record: its metadata and its plain text.

    ``responses`` has the strings ``record_id, target_uri, date, http_headers,
    payload, block_digest, payload_digest``; other columns are ignored.  ``record``
    is the whole derived record, ready to be written to an archive file.  Null
    fields are left out of it, and a null payload counts as an empty page.
    Repeated responses give records with equal ids.
    """

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64() if f in _LONG else pa.string() for f in _FIELDS]
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = [row for response in batch.slice(part, 500).to_pylist() for row in derive(response)]
                yield pa.RecordBatch.from_arrays([pa.array([r[f] for r in rows], t) for f, t in zip(_FIELDS, types)], list(_FIELDS))

    wanted = responses.select("record_id", "target_uri", "date", "http_headers", "payload", "block_digest", "payload_digest")
    return wanted.mapInArrow(derived, DERIVED_SCHEMA)
