"""Byte-level BPE with reuse of content-defined chunks.

A rolling hash over the last bytes decides where a text is cut, so a passage that two documents
share is cut at the same places in both, whatever stands around it, and its chunks are encoded
once in a task. Cutting changes tokens only near the cuts. Between two letters or digits, a single
space always starts a new token group; tokens on either side of such a place don't depend on each
other. Each join is therefore encoded again from the last such place before the cut to the first
one after it, which makes the result equal to encoding the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_GEAR = np.random.Generator(np.random.PCG64(8)).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(text: str, mean: int) -> list[int]:
    """Character positions where the hash of the 16 bytes before is divisible by ``mean``, a power
    of two."""
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8):
        before = np.zeros_like(rolling)
        before[width:] = rolling[:-width]
        rolling = rolling + (before << np.uint32(width))
    first_byte = (data & 0xC0) != 0x80
    cuts = np.flatnonzero((rolling[:-1] >> np.uint32(8)) % np.uint32(mean) == 0) + 1
    cuts = cuts[first_byte[cuts]]
    return cuts.tolist() if len(data) == len(text) else (np.cumsum(first_byte)[cuts] - 1).tolist()


class ChunkEncoder:
    """Encodes and decodes texts with the ranks of a byte-level BPE vocabulary (the contents of a
    ``.tiktoken`` file). ``special`` are strings with an id of their own wherever they occur."""

    def __init__(self, ranks: bytes, special: dict[str, int], mean_chunk: int = 512,
                 cached_chars: int = 16_000_000):
        import tiktoken
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._bpe = tiktoken.Encoding("chunks", pat_str=SPLIT, special_tokens=special,
                                      mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._ids = special
        self._mean, self._room, self._limit = mean_chunk, cached_chars, cached_chars
        self._chunks: dict[str, tuple[str, np.ndarray, str] | None] = {}

    def _tokens(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), dtype=np.int32)

    def _chunk(self, text: str) -> tuple[str, np.ndarray, str] | None:
        """What precedes the first safe place, the tokens up to the last one, and what follows;
        None without two such places."""
        if text in self._chunks:
            return self._chunks[text]
        first = _SAFE.search(text)
        last = text.rfind(" ")
        while first and last > first.start() and not _SAFE.match(text, last):
            last = text.rfind(" ", 0, last)
        found = None
        if first and last > first.start():
            found = text[:first.start()], self._tokens(text[first.start():last]), text[last:]
        if self._room < len(text):  # start anew rather than grow with the corpus
            self._chunks, self._room = {}, self._limit
        self._room -= len(text)
        self._chunks[text] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if self._special and any(s in text for s in self._ids):
            parts = self._special.split(text)
            return np.concatenate([np.array([self._ids[p]], dtype=np.int32) if p in self._ids
                                   else self._plain(p) for p in parts])
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        if len(text) <= self._mean:
            return self._tokens(text)
        cuts = [0, *cut_points(text, self._mean), len(text)]
        out, joint = [], ""
        for lo, hi in zip(cuts, cuts[1:]):
            chunk = self._chunk(text[lo:hi])
            if chunk is None:
                joint += text[lo:hi]
            else:
                out += [self._tokens(joint + chunk[0]), chunk[1]]
                joint = chunk[2]
        return np.concatenate([*out, self._tokens(joint)])

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, ranks: bytes, special: dict[str, int], text: str = "text",
                 decoded: str | None = None) -> DataFrame:
    """Add ``token_ids`` to every row, and its decoded text under the name ``decoded`` if given.

    Texts are encoded whole; NULL counts as empty, and an empty text has no tokens. Columns with
    the names of the results are replaced. ``ranks`` is sent to the tasks, so the vocabulary file
    is needed only where this function is called.
    """
    spark = docs.sparkSession
    new = ["token_ids"] + ([decoded] if decoded else [])
    kept = [c for c in docs.columns if c not in new or c == text]
    shared = spark.sparkContext.broadcast(ranks)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept if c not in new],
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.value, special)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):  # bounds the tokens held at a time
                batch = whole.slice(at, 256)
                ids = [encoder.encode(x) for x in batch.column("_text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [batch.column(c) for c in batch.schema.names if c != "_text"]
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))))
                if decoded:
                    columns.append(pa.array([encoder.decode(x) for x in ids], pa.string()))
                names = [c for c in batch.schema.names if c != "_text"] + new
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text"]
                       + ["token_ids array<int>"] + ([f"`{decoded}` string"] if decoded else []))
    return rows.mapInArrow(run, schema)
