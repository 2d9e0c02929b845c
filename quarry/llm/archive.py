"""Derivative records of a web archive: for each archived response, one metadata record and one
record with the page's plain text."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.html_text import visible_text

COLUMNS = ("record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
           "content_type string, content_length bigint, block_digest string, source_payload_digest string, "
           "headers array<struct<name:string,value:string>>, block string")
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the registered namespace for urls


def digest(data: bytes) -> str:
    """The digest form that archives use: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decode(data: bytes, charset: str = "utf-8") -> str:
    """The text of some bytes. An unknown charset counts as UTF-8, and bytes that aren't text are replaced."""
    try:
        return data.decode(charset, "replace")
    except LookupError:
        return data.decode("utf-8", "replace")


def split_message(block: bytes) -> tuple[str, list[dict[str, str]], bytes]:
    """Status line, headers and body of an HTTP message. Headers keep their names, order and repeats; a line
    without a colon has an empty value, and an indented line continues the one before. A block without a blank
    line is all body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = decode(head).split("\r\n")
    headers: list[dict[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:
            headers[-1]["value"] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers.append({"name": name.strip(), "value": value.strip()})
    return status, headers, body


def charset_of(headers: list[dict[str, str]]) -> str:
    """The charset that a message names for its body, by default UTF-8."""
    types = " ".join(h["value"] for h in headers if h["name"].lower() == "content-type")
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", types, re.IGNORECASE)
    return named[1] if named else "utf-8"


def build_derivatives(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response (record_id, target_uri,
    warc_date, payload_digest, block as bytes or text; further columns are ignored).

    Both name the response in ``refers_to`` and carry its uri, date, HTTP headers and payload
    digest as they were; a missing payload digest is computed from the body. Their record ids are
    made from the response's id, so that a second run gives the same records and the two can be
    linked: the metadata record's block names the conversion record. A conversion of a body without
    text has an empty block. A NULL block counts as empty, and other NULLs stay NULL; a response
    without an id gets records whose ids are made from its uri and digest. Repeated responses give
    the same records again, and bodies are converted whole, however long.
    """
    rows = responses.select(*[F.col(c).cast("string").alias(c) for c in (
        "record_id", "target_uri", "warc_date", "payload_digest")], F.col("block").cast("binary").alias("block"))

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for source, uri, date, payload, block in batch.itertuples(index=False, name=None):
                status, headers, body = split_message(bytes(block or b""))
                payload = payload or digest(body)
                seed = source or f"{uri} {payload}"
                ids = {kind: f"<urn:uuid:{uuid.uuid5(_SPACE, f'{kind} {seed}')}>"
                       for kind in ("metadata", "conversion")}
                text = visible_text(decode(body, charset_of(headers)))
                fields = [("derived", ids["conversion"]), ("http-status", status),
                          *[(f"http-{h['name']}", h["value"]) for h in headers], ("text-length", str(len(text)))]
                about = "".join(f"{k}: {v}\r\n" for k, v in fields)
                for kind, mime, content in (("metadata", "application/warc-fields", about),
                                            ("conversion", "text/plain; charset=utf-8", text)):
                    data = content.encode("utf-8")
                    out.append((kind, ids[kind], source, uri, date, mime, len(data), digest(data),
                                payload, headers, content))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in COLUMNS.split(", ")])

    return rows.mapInPandas(convert, COLUMNS)
