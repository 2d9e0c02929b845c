"""Which tokens of two tokenizers stand for the same text, corpus-wide.

Both tokenizers cut a text into tokens; byte offsets where tokens of both end cut it into groups. All
tokens of one side in a group are linked with all of the other. How many documents link a pair of ids
says how well the two ids translate into each other.

1. Tasks tokenise blocks of documents. For each pair of ids, a block keeps postings: the documents that
   link it, as a compressed bitmap. A pair may be linked several times in a document, so there is one
   bitmap for each binary digit of that number; a document is in the OR of all of them.
2. The set bits of these ORs, summed over all blocks, are the pair's number of documents.
3. The postings carry these counts back: each block adds them up for its documents.

A pair that nearly every document links takes one bit a document, and only one row a block.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import SPLIT
from quarry.session import scratch_path

BLOCK_BITS = 13  # a block has at most 8,192 documents
BLOCK_LINKS = 3_000_000  # and is closed after so many links of different pairs or documents
SPARSE = 2**BLOCK_BITS // 16  # so many documents take as much room as numbers as in a bitmap
WIDE = 4096  # groups with more links are counted by their distinct ids
SLICE_CHARS = 2_000_000
RESULTS = ("groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class TokenPair:
    """Two tokenizers and the bytes of their tokens: a byte-level BPE vocabulary (the contents of a
    ``.tiktoken`` file) and a SentencePiece model, which puts a space before a text."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken
        tokens = {base64.b64decode(t): int(r) for t, r in (x.split() for x in ranks.splitlines() if x)}
        self._bpe = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        n = self._pieces.get_piece_size()
        self._bytes = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(map(self._pieces.id_to_piece, range(n)))]
        self.length_a = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self.length_a[list(tokens.values())] = list(map(len, tokens))
        self.length_b = np.array(list(map(len, self._bytes)))

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers for a space and the text; none where a side changes the text."""
        if not text:
            return [], []
        whole = (" " + text).encode("utf-8", "replace")
        a, b = self._bpe.encode_ordinary(" " + text), self._pieces.encode(text)
        same = b"".join(map(self._bytes.__getitem__, b)) == whole == self._bpe.decode_bytes(a)
        return (a, b) if same else ([], [])


def _numerals(n: int) -> np.ndarray:
    """The decimal digits of 0..n-1 as rows of characters, with room for a separator at the end."""
    digits = np.array(list(map(str, range(n))), dtype="S")
    return np.pad(digits.view(np.uint8).reshape(n, -1), ((0, 0), (0, 1)))


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, .. for each size, one after the other."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligner:
    """Groups and links of a few documents at a time, on whole arrays."""

    def __init__(self, pair: TokenPair):
        self._pair = pair
        self._text_a, self._text_b = _numerals(len(pair.length_a)), _numerals(len(pair.length_b))
        self.bits_b = int(len(pair.length_b)).bit_length()

    def align(self, texts: list[str | None]) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
        """Columns with one value per text, and the links: keys ``(a, b, number of the text)`` packed
        into one integer, in order, and how often each occurs."""
        ids = [self._pair.encode(x) for x in texts]
        n_a, n_b = (np.array([len(x[side]) for x in ids], dtype=np.int64) for side in (0, 1))
        a, b = (np.fromiter((t for x in ids for t in x[side]), np.int64, int(n.sum())) for side, n in ((0, n_a), (1, n_b)))
        # Both sides cover the same bytes, so their ends can be compared over all texts at once.
        end_a, end_b = np.cumsum(self._pair.length_a[a]), np.cumsum(self._pair.length_b[b])
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), dtype=bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        from_a, from_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        doc_a, doc_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)

        def per_text(of_token: np.ndarray, doc: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(of_token)])
            upto = np.cumsum(np.bincount(doc, minlength=len(texts)))
            return total[upto] - total[np.concatenate([[0], upto[:-1]])]

        groups = self._written(a, b, last_a, last_b, np.arange(len(a)) + from_b[group_a],
                               np.arange(len(b)) + (from_a + size_a)[group_b], n_a + n_b)
        columns = {"groups": groups, "n_a": pa.array(n_a), "n_b": pa.array(n_b),
                   "n_groups": pa.array(per_text(last_a, doc_a)), "n_links": pa.array(per_text(size_b[group_a], doc_a))}

        wide = size_a * size_b > WIDE
        fan = np.where(wide[group_a], 0, size_b[group_a])
        other = np.repeat(from_b[group_a], fan) + _within(fan)
        keys, times = np.unique(self._key(np.repeat(a, fan), b[other], np.repeat(doc_a, fan)), return_counts=True)
        for g in np.flatnonzero(wide):
            left, of_left = np.unique(a[from_a[g]:from_a[g] + size_a[g]], return_counts=True)
            right, of_right = np.unique(b[from_b[g]:from_b[g] + size_b[g]], return_counts=True)
            more = self._key(left[:, None], right[None, :], doc_a[from_a[g]]).ravel()
            keys, times = _summed(np.concatenate([keys, more]), np.concatenate([times, np.outer(of_left, of_right).ravel()]))
        return columns, keys, times

    def _key(self, a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return (a << self.bits_b | b) << BLOCK_BITS | doc

    def _written(self, a, b, last_a, last_b, at_a, at_b, sizes) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, for every text."""
        width = max(self._text_a.shape[1], self._text_b.shape[1])
        rows = np.zeros((len(a) + len(b), width), dtype=np.uint8)
        for ids, digits, last, at, mark in ((a, self._text_a, last_a, at_a, "|"), (b, self._text_b, last_b, at_b, ";")):
            part = np.zeros((len(ids), width), dtype=np.uint8)
            part[:, :digits.shape[1]] = digits[ids]
            part[:, -1] = np.where(last, ord(mark), ord(","))
            rows[at] = part
        upto = np.cumsum(sizes)
        rows[upto[sizes > 0] - 1, -1] = 0
        used = rows != 0
        lengths = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        offsets = lengths[np.concatenate([[0], upto])].astype(np.int32)
        return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(rows[used]))


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed numbers."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(times, first)


def postings(keys: np.ndarray, times: np.ndarray, bits_b: int) -> Iterator[dict[str, pa.Array]]:
    """The postings of a block: for each pair and binary digit (``plane``) of the number of links, the
    documents that have it. A few documents are listed as 16-bit numbers, many as a bitmap. ``held``, the
    size of the OR of a pair's planes, stands on the first of its rows."""
    if not len(keys):
        return
    pair_of = np.cumsum(np.diff(keys >> BLOCK_BITS, prepend=keys[0] >> BLOCK_BITS) != 0)
    held = np.bincount(pair_of)
    for plane in range(int(times.max()).bit_length()):
        chosen = np.flatnonzero(times >> plane & 1)
        if not len(chosen):
            continue
        pair, doc = pair_of[chosen], (keys[chosen] & (2**BLOCK_BITS - 1)).astype("<u2")
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        sizes = np.diff(first, append=len(pair))
        counted, ids = held[pair[first]], keys[chosen[first]] >> BLOCK_BITS
        held[pair[first]] = 0
        for dense in (False, True):
            rows = np.flatnonzero((sizes > SPARSE) == dense)
            if not len(rows):
                continue
            taken = doc[np.repeat(first[rows], sizes[rows]) + _within(sizes[rows])]
            if dense:
                bits = np.zeros((len(rows), 2**BLOCK_BITS), dtype=bool)
                bits[np.repeat(np.arange(len(rows)), sizes[rows]), taken] = True
                data, offsets = np.packbits(bits, axis=1), np.arange(len(rows) + 1) * (2**BLOCK_BITS // 8)
            else:
                data, offsets = taken, 2 * np.concatenate([[0], np.cumsum(sizes[rows])])
            yield {"a": pa.array((ids[rows] >> bits_b).astype(np.int32)),
                   "b": pa.array((ids[rows] & (2**bits_b - 1)).astype(np.int32)),
                   "plane": pa.array(np.full(len(rows), plane, np.int32)), "held": pa.array(counted[rows]),
                   "dense": pa.array(np.full(len(rows), dense)),
                   "docs": pa.Array.from_buffers(pa.binary(), len(rows), [
                       None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])}


def scores(table: pa.Table) -> pa.Table:
    """Add up, for each document of a block, the counts that its postings carry."""
    total, best = (np.zeros(2**BLOCK_BITS, dtype=np.int64) for _ in range(2))
    seen = np.zeros(2**BLOCK_BITS, dtype=bool)
    for batch in table.select(["plane", "dense", "docs", "n_docs", "is_best"]).to_batches(max_chunksize=20_000):
        for dense in (False, True):
            rows = batch.filter(pa.compute.equal(batch.column("dense"), dense))
            if not rows.num_rows:
                continue
            weight = 1 << rows.column("plane").to_numpy().astype(np.int64)
            counts = rows.column("n_docs").to_numpy() * weight
            at_best = weight * rows.column("is_best").to_numpy(zero_copy_only=False)
            data = b"".join(rows.column("docs").to_pylist())
            if dense:
                for row, count, top in zip(np.frombuffer(data, np.uint8).reshape(len(counts), -1), counts, at_best):
                    held = np.unpackbits(row).astype(bool)
                    total[held] += count
                    best[held] += top
                    seen |= held
            else:
                doc = np.frombuffer(data, "<u2")
                sizes = pa.compute.binary_length(rows.column("docs")).to_numpy() // 2
                np.add.at(total, doc, np.repeat(counts, sizes))
                np.add.at(best, doc, np.repeat(at_best, sizes))
                seen[doc] = True
    place = np.flatnonzero(seen)
    return pa.table({"block": np.full(len(place), table.column("block")[0].as_py()), "place": place.astype(np.int32),
                     "n_best": best[place], "count_sum": total[place]})


def _tokenised(docs: DataFrame, ranks: bytes, pieces: bytes, text: str, kept: list[str]) -> DataFrame:
    """One row per document with its place in a block, and the postings of all blocks."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((ranks, pieces))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept] or [F.lit(0).alias("_")]).alias("row"),
                       F.col(text).cast("string").alias("text"))
    fields = ("block bigint, place int, groups string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
              "a int, b int, plane int, held bigint, dense boolean, docs binary")
    names = ["row"] + [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        aligner = Aligner(TokenPair(*shared.value))
        block, place, waiting, links = TaskContext.get().partitionId() << 32, 0, [], 0
        kinds: dict[str, pa.DataType] = {}

        def batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays(
                [columns[c].cast(kinds[c]) if c in columns else pa.nulls(n, kinds[c]) for c in names], names)

        def close() -> Iterator[pa.RecordBatch]:
            if waiting:
                keys, times = _summed(*map(np.concatenate, zip(*waiting)))
                yield from map(batch, postings(keys, times, aligner.bits_b))

        for whole in batches:
            kinds = kinds or {"row": whole.schema.field("row").type} | {
                f.split()[0]: {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
                               "binary": pa.binary()}[f.split()[1]] for f in fields.split(", ")}
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(whole.column("text")), 0).to_numpy())
            at = 0
            while at < whole.num_rows:
                if place == 2**BLOCK_BITS or links > BLOCK_LINKS:
                    yield from close()
                    block, place, waiting, links = block + 1, 0, [], 0
                before = sizes[at - 1] if at else 0
                upto = max(at + 1, int(np.searchsorted(sizes, before + SLICE_CHARS)))
                part = whole.slice(at, min(upto - at, 256, 2**BLOCK_BITS - place))
                columns, keys, times = aligner.align(part.column("text").to_pylist())
                waiting.append((keys + place, times))
                links += len(keys)
                yield batch(columns | {"row": part.column("row"), "place": pa.array(
                    np.arange(place, place + part.num_rows, dtype=np.int32))})
                at, place = at + part.num_rows, place + part.num_rows
        yield from close()

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {fields}")


def align_tokens(docs: DataFrame, ranks: bytes, pieces: bytes, text: str = "text", groups: Column | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in every document and count the linked pairs of ids.

    Returns all columns but the text, and

    - ``groups``: the ids of each group, like ``a1,a2|b1;a3|b2,b3``; or what the expression ``groups``
      makes of that column, such as a digest, which saves storing it;
    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of either side, groups, and links;
    - ``count_sum``: for all links, the number of documents in the corpus that link the same two ids;
    - ``n_best``: the links whose number is the highest that their first id has with any other.

    Texts that are NULL or empty, or that one of the tokenizers changes, have no tokens. Rows with equal ids
    or texts count one by one. Other columns with the names of results are replaced.
    """
    kept = [c for c in docs.columns if c != text and c not in RESULTS]
    path = scratch_path(docs.sparkSession, "aligned-tokens")
    (_tokenised(docs, ranks, pieces, text, kept)
     .withColumn("groups", F.when(F.col("place").isNotNull(), F.col("groups") if groups is None else groups))
     .write.parquet(path))
    stored = docs.sparkSession.read.parquet(path)
    held = stored.where("docs is not null").select("block", "a", "b", "plane", "held", "dense", "docs")
    pairs = held.groupBy("a", "b").agg(F.sum("held").alias("n_docs"))
    pairs = pairs.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))
    sums = (held.join(pairs, ["a", "b"]).select("block", "plane", "dense", "docs", "n_docs", "is_best")
            .groupBy("block").applyInArrow(scores, "block bigint, place int, n_best bigint, count_sum bigint"))
    return (stored.where("place is not null").join(sums, ["block", "place"], "left")
            .select(*[F.col(f"row.`{c}`") for c in kept], "groups", "n_a", "n_b", "n_groups", "n_links",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]))
