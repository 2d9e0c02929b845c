"""Finding test items of a benchmark inside training documents.

An item is short and a document may be long, so their similarity says little; what counts is the
share of the item's word shingles that the document contains. Items are parted by size: for each
size, a known number of an item's shingle hashes (its MinHash sketch) can't all be missing from a
document that contains enough of it. The sketch takes the hashes that the fewest items have, the
smallest first, so that an opening shared by many items doesn't make them all candidates. Documents
holding a sketch value are candidates, and candidates are verified by exact containment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.sizes import broadcast_if_small
from quarry.operators.joins import join_per_key


def _tokens(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def with_shingles(rows: DataFrame, text: str, words: int, out: str = "shingles",
                  shorter: Sequence[int] = ()) -> DataFrame:
    """Add the hashes of all runs of ``words`` lower-case words, repeated ones included. A text with
    fewer words has one shingle, its whole sequence; a text without words has none. Runs of each
    number of words in ``shorter`` are added as well.

    Explode the result with explode_outer: explode makes Spark test the size of the array first,
    for which it builds the array a second time."""
    none = F.array().cast("array<bigint>")

    def runs(length: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size("_words") - length),
                           lambda i: F.xxhash64(*[F.get("_words", i + d) for d in range(length)]))

    # The hash of an array is that of its elements in turn, so a whole text equals a run of its length.
    shingles = (F.when(F.size("_words") >= words, runs(words))
                .when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(none))
    if shorter:
        shingles = F.concat(shingles, *[F.when(F.size("_words") > n, runs(n)).otherwise(none) for n in shorter])
    return (rows.withColumn("_words", F.transform(_tokens(text), lambda w: F.xxhash64(w)))
            .withColumn(out, shingles).drop("_words"))


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", percent: int = 80,
               words: int = 5, shortest: int = 5) -> DataFrame:
    """One row (doc_id, text_hash, item_id, containment) for each document that contains at least
    ``percent`` of an item's distinct shingles.

    ``text_hash`` (xxhash64 of the text) tells rows apart that share a doc_id or have none;
    repeated rows give one result. Items without words are in no document. An item of fewer than
    ``words`` words is looked for as a whole: anywhere in a document if it has at least ``shortest``
    words, else only as a document's whole text, since a word or two may stand in any document.
    """
    length = F.size(_tokens(item_text))
    shorter = [r[0] for r in items.select(length.alias("n")).where(F.col("n").between(max(shortest, 1), words - 1))
               .distinct().collect()]  # fewer numbers than ``words``
    shingled = with_shingles(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("_text")),
                             "_text", words)
    parts = (shingled.select("item_id", F.explode_outer("shingles").alias("shingle")).where("shingle is not null").distinct()
             .withColumn("size", F.count("*").over(Window.partitionBy("item_id"))))
    # Of n shingles at least m must be there, so at most n - m are missing.
    needed = F.ceil(F.col("size") * percent / 100)
    shared = join_per_key(parts, parts.groupBy("shingle").agg(F.count("*").alias("items")), ["shingle"])
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("items", "shingle"))
    sketch = broadcast_if_small(shared.withColumn("place", place).where(F.col("place") <= F.col("size") - needed + 1)
                                .select("item_id", "shingle"))
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.col(text).alias("_text"))
    found = (with_shingles(keyed, "_text", words, shorter=shorter)
             .select("doc_id", "text_hash", F.explode_outer("shingles").alias("shingle"))
             .join(sketch, "shingle").select("doc_id", "text_hash", "item_id").distinct())
    wanted = broadcast_if_small(found.groupBy("doc_id", "text_hash").agg(F.collect_list("item_id").alias("items")))
    same = keyed["text_hash"].eqNullSafe(wanted["text_hash"]) & keyed["doc_id"].eqNullSafe(wanted["doc_id"])
    texts = keyed.join(wanted, same).select(keyed["doc_id"], keyed["text_hash"], "_text", "items")
    held = (with_shingles(texts, "_text", words, shorter=shorter)
            .select("doc_id", "text_hash", "items", F.explode_outer(F.array_distinct("shingles")).alias("shingle")))
    exact = (held.join(broadcast_if_small(parts), "shingle").where(F.array_contains("items", F.col("item_id")))
             .groupBy("doc_id", "text_hash", "item_id", "size").agg(F.countDistinct("shingle").alias("common")))
    return (exact.where(F.col("common") * 100 >= F.col("size") * percent)
            .select("doc_id", "text_hash", "item_id", (F.col("common") / F.col("size")).alias("containment")))
