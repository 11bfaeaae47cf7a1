"""Derived web-archive records: for each response a metadata record and a plain-text conversion.

Both name the response they come from and keep its target and date; every record has its own
identifier and digest. Identifiers are made from content, so reruns give the same records.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Headers that derived records take over from their response.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID")
#: Extension header for the digest of the payload that a record is derived from.
SOURCE_DIGEST = "WARC-Refers-To-Payload-Digest"
#: Date of responses of which the time of capture is unknown.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
END = "\r\n\r\n"

# Not the head as a whole: its end tag may be left out, and all it can show is the title.
_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|pre|blockquote|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_ROOT = re.compile(r"<html\b[^>]*", re.I)
_LANG = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR = re.compile(r"<a\b", re.I)
_HREF = re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")

# Pages may hold any number of tags that never end. All below reads a page a fixed number of times.


def _replace_tags(tag: re.Pattern, by: str, text: str) -> str:
    """``text`` with each ``tag`` replaced; behind the last ``>`` none can end, so none is looked for."""
    end = text.rfind(">") + 1
    return tag.sub(by, text[:end]) + text[end:]


def plain_text(page: str) -> str:
    """Visible text of a page: a line for each block, white space folded, entities resolved."""
    text = html.unescape(_replace_tags(_TAG, "", _replace_tags(_BLOCK, "\n", _HIDDEN.sub(" ", page))))
    return "\n".join(x for line in text.split("\n") if (x := " ".join(line.split())))


def _title(page: str) -> str | None:
    start = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and _TITLE_END.search(page, start.end())
    return page[start.end() : end.start()] if end else None


def _language(page: str) -> str | None:
    found = (_LANG.search(page, *tag.span()) for tag in _ROOT.finditer(page))
    return next((x[1] for x in found if x), None)


def _links(page: str) -> Iterator[str]:
    """Target of each link; a quoted one may hold ``>``."""
    at, close = 0, -1
    while tag := _ANCHOR.search(page, at):
        if close < tag.end():
            close = page.find(">", tag.end()) % (len(page) + 1)  # the end of the page if there is none
        at = close
        for name in _HREF.finditer(page, tag.end(), close):
            if value := _VALUE.match(page, name.end()):
                yield next(filter(None, value.groups()), "")
                at = value.end()
                break


def describe(page: str) -> str:
    """Fields of the metadata record: title, language and outgoing links, as far as the page has them."""
    fields = [("title", _title(page)), ("language", _language(page)), *(("outlink", x) for x in _links(page))]
    return "".join(f"{name}: {' '.join(html.unescape(value).split())}\r\n" for name, value in fields if value is not None)


def _record_id(*parts: Column) -> Column:
    """A URN of the digest of ``parts``, in the form of a UUID."""
    code = F.md5(F.concat_ws("\n", *(F.coalesce(p.cast("string"), F.lit("")) for p in parts)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))


def responses(pages: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Response records of ``pages`` (page_id, url, html): page_id, record_id, headers and payload.

    A null page is an empty payload; without a url the record has no target.
    """
    payload = F.coalesce("html", F.lit(""))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "")
    headers = {"WARC-Target-URI": url, "WARC-Date": F.lit(date), "WARC-Payload-Digest": _digest(payload), "Content-Type": F.lit("text/html")}
    known = F.map_filter(F.create_map(*(x for k, v in headers.items() for x in (F.lit(k), v))), lambda _, v: v.isNotNull())
    return pages.select("page_id", _record_id(F.lit("response"), F.col("page_id"), F.col("url"), payload).alias("record_id"), known.alias("headers"), payload.alias("payload"))


def derive_records(found: DataFrame) -> DataFrame:
    """Two records for each response (page_id, record_id, headers, payload).

    Returns page_id, record_type (metadata or conversion), record_id, refers_to, target_uri,
    source_digest, digest and record, the whole record without the two line ends after it.
    """

    @F.pandas_udf("metadata string, conversion string")
    def derive(payload: pd.Series) -> pd.DataFrame:
        pages = payload.fillna("").tolist()
        return pd.DataFrame({"metadata": [describe(p) for p in pages], "conversion": [plain_text(p) for p in pages]}, dtype=object)

    both = found.select("page_id", F.col("record_id").alias("refers_to"), "headers", derive("payload").alias("_d")).select(
        "page_id", "refers_to", "headers", F.explode(F.array(
            F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), F.col("_d.metadata").alias("block")),
            F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("_d.conversion").alias("block")),
        )).alias("r"),
    ).select("page_id", "refers_to", "headers", "r.*").withColumn("digest", _digest(F.col("block")))
    both = both.withColumn("record_id", _record_id(F.col("record_type"), F.col("refers_to"), F.col("digest")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")),
        *(line(name, F.col("headers")[name]) for name in KEPT_HEADERS),
        line(SOURCE_DIGEST, F.col("headers")["WARC-Payload-Digest"]),
        line("WARC-Block-Digest", F.col("digest")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    return both.select(
        "page_id", "record_type", "record_id", "refers_to", F.col("headers")["WARC-Target-URI"].alias("target_uri"),
        F.col("headers")["WARC-Payload-Digest"].alias("source_digest"), "digest", record.alias("record"),
    )


def write_records(records: DataFrame, path: str) -> None:
    """Write the column ``record`` as gzipped archive files, one for each partition."""
    records.select("record").write.option("lineSep", END).option("compression", "gzip").text(path)
