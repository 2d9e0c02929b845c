"""Ranked search of documents by their words, with an index in strata of equal length.

A document's score for a query sums, over the query's terms, a weight that falls with the number of
documents holding the term, times an impact that depends on two whole numbers only: how often the term
occurs in the document (tf) and the document's normaliser m, its length relative to the mean. Documents of
about equal length share one m, so they form a stratum, and within a stratum a term has one impact for each tf.

``build_index`` keeps, for blocks of documents, each term's postings ordered by stratum and tf, so an
impact is worked out once for all documents with it. The highest tf of each term bounds what any document
of a stratum can score. ``search`` visits the strata with the highest bounds first, and leaves out those whose
bound is below the k-th best score found. Blocks return their k best documents, and the best of these are the
result; no document is left out that could be among them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

BLOCK = 8192  # documents in a block at most
BLOCK_POSTINGS = 2_000_000  # a block is closed after so many
QUERIES = 256  # scored together for a block
# Letters and digits stay, A-Z as a-z; every other ASCII character separates terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or bytes([c]).isalnum() else 32 for c in range(256))
_INSIDE = np.frombuffer(_TERMS, dtype=np.uint8) != 32


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in UTF-8, with only A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


class Index(NamedTuple):
    """``documents`` (block, place, id), ``postings`` (block, term, m, tf, times, docs), and the number of
    documents with terms."""
    documents: DataFrame
    postings: DataFrame
    n_documents: int


def corpus_size(docs: DataFrame, text: str) -> tuple[int, int]:
    """How many documents have terms, and how many terms they have together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = total = 0
        for batch in batches:
            for x in batch.column("text"):
                inside = _INSIDE[np.frombuffer((x.as_py() or "").encode("utf-8", "replace"), dtype=np.uint8)]
                n = int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())
                held, total = held + (n > 0), total + n
        yield pa.RecordBatch.from_pydict({"held": [held], "total": [total]})

    row = (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "held bigint, total bigint")
           .agg(F.sum("held"), F.sum("total")).first())
    return row[0] or 0, row[1] or 0


def _runs(of: np.ndarray) -> np.ndarray:
    """Where a new value starts."""
    return np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]])) if len(of) else np.empty(0, np.int64)


def _block_postings(names: pa.Array, doc: np.ndarray, tf: np.ndarray, m: np.ndarray) -> dict[str, pa.Array]:
    """One row per term: runs of equal (m, tf) with their lengths, and the documents in that order."""
    coded = names.dictionary_encode()
    term = coded.indices.to_numpy().astype(np.int64)
    order = np.lexsort((tf, m[doc], term))
    term, doc, tf = term[order], doc[order], tf[order]
    norm = m[doc]
    new = np.zeros(len(term), dtype=bool)
    for x in (term, norm, tf):
        new[_runs(x)] = True
    run = np.flatnonzero(new)
    first = _runs(term)
    first_run = _runs(term[run])

    def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        ends = np.append(starts, len(values)) * values.itemsize
        return pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])

    return {"term": coded.dictionary.take(pa.array(term[first])).cast(pa.string()),
            "n": pa.array(np.diff(first, append=len(term))),
            "m": packed(norm[run].astype("<i8"), first_run), "tf": packed(tf[run].astype("<i4"), first_run),
            "times": packed(np.diff(run, append=len(term)).astype("<u2"), first_run), "docs": packed(doc.astype("<u2"), first)}


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Index:
    """Index every document over its whole text. NULL texts and texts without terms are never found; rows
    with equal ids or texts are documents of their own."""
    n_documents, n_terms = corpus_size(docs, text)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    types = {"block": pa.int64(), "place": pa.int32(), "term": pa.string(), "n": pa.int64(), "m": pa.binary(),
             "tf": pa.binary(), "times": pa.binary(), "docs": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        block = TaskContext.get().partitionId() << 32
        ids, names, tfs, sizes, lengths = [], [], [], [], []
        held = 0

        def batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            full = {"id": pa.nulls(n, kind), "block": pa.array(np.full(n, block))}
            full |= {c: pa.nulls(n, t) for c, t in types.items() if c != "block"} | columns
            return pa.RecordBatch.from_pydict(full)

        def close() -> Iterator[pa.RecordBatch]:
            if not ids:
                return
            # Places follow the ids, so that of equal scores the lower place comes first.
            whole = pa.concat_arrays(ids)
            order = pa.compute.sort_indices(whole).to_numpy()
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order))
            yield batch({"id": whole.take(pa.array(order)), "place": pa.array(np.arange(len(order), dtype=np.int32))})
            m = np.empty(len(order), dtype=np.int64)
            m[place] = 75 + 25 * np.array(lengths, dtype=np.int64) * n_documents // max(n_terms, 1)
            if held:
                found = _block_postings(pa.concat_arrays(names), np.repeat(place, sizes), np.concatenate(tfs), m)
                for at in range(0, len(found["term"]), 50_000):
                    yield batch({c: x.slice(at, 50_000) for c, x in found.items()})

        for whole in batches:
            kind = whole.schema.field("id").type
            for at in range(0, whole.num_rows, 64):
                part = whole.slice(at, 64)
                counts = [Counter(terms(x.as_py())) for x in part.column("text")]
                ids.append(part.column("id"))
                names.append(pa.array([t for c in counts for t in c], pa.binary()))
                tfs.append(np.fromiter((n for c in counts for n in c.values()), np.int64, len(names[-1])))
                sizes += map(len, counts)
                lengths += [c.total() for c in counts]
                held += len(names[-1])
                if len(sizes) > BLOCK - 64 or held > BLOCK_POSTINGS:
                    yield from close()
                    block, held = block + 1, 0
                    ids, names, tfs, sizes, lengths = [], [], [], [], []
        yield from close()

    path = scratch_path(docs.sparkSession, "length-stratified-index")
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, block bigint, place int, term string, n bigint, "
              "m binary, tf binary, times binary, docs binary")
    rows.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    return Index(stored.where("place is not null").select("block", "place", "id"),
                 stored.where("term is not null").drop("id", "place"), n_documents)


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class _Postings(NamedTuple):
    """A term's postings in a block: for each run its stratum, value and length, and the documents."""
    stratum: np.ndarray
    value: np.ndarray
    times: np.ndarray
    docs: np.ndarray
    bound_at: np.ndarray  # runs with the highest tf of their stratum


def _best(query: list[tuple[_Postings, int]], strata: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents of a block, of equal scores the lowest places."""
    bound = np.zeros(strata, dtype=np.int64)
    for p, repeats in query:
        bound[p.stratum[p.bound_at]] += repeats * p.value[p.bound_at]
    score = np.zeros(BLOCK, dtype=np.int64)

    def visit(chosen: np.ndarray) -> int:
        for p, repeats in query:
            taken = chosen[p.stratum]
            if taken.all():
                score[p.docs] += np.repeat(p.value * repeats, p.times)
            elif taken.any():
                score[p.docs[np.repeat(taken, p.times)]] += np.repeat(p.value[taken] * repeats, p.times[taken])
        return int(np.partition(score, -k)[-k])

    first = bound >= np.partition(bound, -min(k, strata))[-min(k, strata)]
    limit = max(visit(first), 1)
    rest = ~first & (bound >= limit)
    if rest.any():
        limit = max(visit(rest), 1)
    place = np.flatnonzero(score >= limit)
    place = place[np.lexsort((place, -score[place]))][:k]
    return place, score[place]


def _search_block(table: pa.Table, k: int) -> pa.Table:
    """The k best documents of one block for each query."""
    def numbers(column: str, kind: str) -> list[np.ndarray]:
        return [np.frombuffer(x, kind) for x in table.column(column).to_pylist()]

    norms = numbers("m", "<i8")
    strata = np.unique(np.concatenate(norms))
    queries: dict[int, list[tuple[_Postings, int]]] = {}
    for m, tf, times, docs, weight, asked in zip(
            norms, numbers("tf", "<i4"), numbers("times", "<u2"), numbers("docs", "<u2"),
            table.column("weight").to_pylist(), table.column("asked").to_pylist()):
        found = _Postings(np.searchsorted(strata, m), weight * impact(tf.astype(np.int64), m), times, docs,
                          np.append(_runs(m)[1:], len(m)) - 1)
        for query in asked:
            queries.setdefault(query["query"], []).append((found, query["repeats"]))
    out = [(q, *_best(parts, len(strata), k)) for q, parts in queries.items()]
    sizes = [len(place) for _, place, _ in out]
    return pa.table({"query": np.repeat(np.array([q for q, _, _ in out], dtype=np.int64), sizes),
                     "block": np.full(sum(sizes), table.column("block")[0].as_py()),
                     "place": np.concatenate([p for _, p, _ in out]).astype(np.int32),
                     "score": np.concatenate([s for _, _, s in out])})


def search(index: Index, queries: DataFrame, query_id: str = "item_id", text: str = "text", k: int = 20) -> DataFrame:
    """The k best documents for each query: (query id, rank, doc_id, score).

    Equal scores are ranked by ascending id, and documents without a score above 0 are left out. A query's
    terms count as often as they occur; a NULL text or one without terms finds nothing. Different texts with
    one id are queries of their own, repeated rows are one. Other columns are ignored.
    """
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(text).cast("string").alias("text")).distinct()
    asked = asked.withColumn("query", F.xxhash64("query_id", "text"))
    shares = max(1, -(-asked.count() // QUERIES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(q, t.decode(), n) for q, x in zip(batch.column("query").to_pylist(), batch.column("text").to_pylist())
                    for t, n in Counter(terms(x)).items()]
            yield pa.RecordBatch.from_pydict(dict(zip(("query", "term", "repeats"), zip(*rows))) if rows else {
                "query": pa.array([], pa.int64()), "term": pa.array([], pa.string()), "repeats": pa.array([], pa.int64())})

    wanted = (asked.select("query", "text").mapInArrow(count, "query bigint, term string, repeats bigint")
              .groupBy(F.pmod("query", F.lit(shares)).alias("share"), "term")
              .agg(F.collect_list(F.struct("query", "repeats")).alias("asked")))
    held = index.postings.join(wanted.select("term").distinct(), "term", "left_semi")
    weights = held.groupBy("term").agg(F.sum("n").alias("df")).select("term", F.floor(
        1000 * F.log(F.lit(2.0 * index.n_documents + 2) / (2 * F.col("df") + 1))).cast("bigint").alias("weight"))
    found = (index.postings.join(wanted.join(weights, "term"), "term")
             .groupBy("block", "share").applyInArrow(lambda t: _search_block(t, k), "query bigint, block bigint, place int, score bigint"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.join(index.documents, ["block", "place"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).join(asked.select("query", "query_id"), "query")
            .select(F.col("query_id").alias(query_id), "rank", F.col("id").alias("doc_id"), "score"))
