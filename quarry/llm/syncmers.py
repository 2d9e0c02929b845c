"""Document fingerprints from closed syncmers.

A k-mer, here a run of K words, is chosen when the smallest of its inner runs of S words stands at
its start or end. This depends on the k-mer alone, not on its surroundings, so an unchanged passage
keeps all its anchors when the rest of a document is edited. Texts are matched by the positions of
their anchors: two anchors in a row, with the distance between them, make a link, and a passage that
two texts share gives both the same links wherever it stands. All links of a document are its
fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K, S = 5, 2
WHITE = r"[\x20\x09-\x0D]+"


def syncmers(docs: DataFrame, text: str, out: str = "anchors") -> DataFrame:
    """Add the text's anchors, an array of (place of the first word, hash).

    A text with fewer than K words has one anchor, its whole sequence of words; a text without
    words, NULL included, has none.
    """
    def inner(i: Column) -> Column:
        return F.get("_inner", i)

    def smallest_at_edge(i: Column) -> Column:
        return (F.least(*[inner(i + d) for d in range(K - S + 1)]) == inner(i)) | (
            F.least(*[inner(i + d) for d in range(K - S + 1)]) == inner(i + K - S))

    def anchor(i: Column) -> Column:
        return F.struct(i.alias("place"),
                        F.xxhash64(inner(i), inner(i + S), F.get("_words", i + K - 1)).alias("hash"))

    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), WHITE), lambda w: w != "")
    places = F.sequence(F.lit(0), F.size("_words") - K)
    whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64("_words").alias("hash")))
    return (docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_inner", F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1))))
            .withColumn(out, F.when(F.size("_words") >= K, F.transform(F.filter(places, smallest_at_edge), anchor))
                        .when(F.size("_words") > 0, whole).otherwise(F.slice(whole, 1, 0)))
            .drop("_words", "_inner"))


def fingerprint(anchors: str) -> Column:
    """The distinct links of a text as hashes, in order. A single anchor is a link by itself."""
    def link(b: Column, i: Column) -> Column:
        a = F.get(anchors, i)
        return F.xxhash64(a["hash"], b["hash"], b["place"] - a["place"])

    links = F.transform(F.slice(anchors, F.lit(2), F.size(anchors)), link)
    return F.sort_array(F.array_distinct(F.when(F.size(anchors) > 1, links).otherwise(
        F.transform(anchors, lambda a: a["hash"]))))


def as_text(print_: str) -> Column:
    """A fingerprint as hexadecimal text, empty for a text without words."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: str, b: str) -> Column:
    """The share of common links among all links of two texts, from 0 to 1. Two texts without words
    are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def range_of(rows: DataFrame, key: str, rows_in_range: int, most_ranges: int = 10_000) -> Column | None:
    """The number of the range that a whole-number key falls into, from 0 for the largest keys; NULL
    without a key. Ranges hold about equally many rows, however the keys are spread. None if no
    row has a key."""
    count = rows.agg(F.count(key)).first()[0]
    if not count:
        return None
    ranges = min(most_ranges, -(-count // rows_in_range))

    def listed(values: list, kind: str) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")

    shares = listed([i / ranges for i in range(1, ranges)] or [0.5], "double")
    limits = sorted(set(rows.agg(F.percentile_approx(key, shares, F.lit(10 * ranges))).first()[0]))
    steps = F.array(*[F.lit(2**i) for i in reversed(range(len(limits).bit_length()))])
    # Binary search: how many limits are below the key.
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(listed(limits, "bigint"), at + step - 1) < F.col(key), at + step).otherwise(at))
    return F.when(F.col(key).isNotNull(), (F.lit(len(limits)) - below).cast("bigint"))


def with_next(rows: DataFrame, key: str, carried: list[str], rows_in_range: int = 2_000) -> DataFrame:
    """Add ``next``, a struct of the carried columns of the row with the next smaller key; the
    smallest key is followed by the largest.

    The keys are cut into ranges that are sorted separately. The first row of each range also
    goes to the range before it, where it closes the sequence, so no range waits for another.
    Of rows with the same key, one follows the other. A row without a key follows itself.
    """
    in_range = range_of(rows, key, rows_in_range)
    if in_range is None:
        return rows.withColumn("next", F.struct(*carried))
    heads = (rows.where(F.col(key).isNotNull()).groupBy(in_range.alias("range"))
             .agg(F.max(key).alias(key)))
    order = Window.orderBy("range")  # one row for each range, at most 10,000
    last = heads.agg(F.max("range")).first()[0]
    heads = heads.select(key, F.coalesce(F.lag("range").over(order), F.lit(last)).alias("_before"))
    placed = (rows.join(F.broadcast(heads), key, "left")
              .withColumn("_range", F.coalesce(in_range, -1 - F.pmod(F.xxhash64(*carried), F.lit(1024))))
              .withColumn("_seat", F.explode(F.when(F.col("_before").isNull(), F.array(
                  F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")))).otherwise(F.array(
                      F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")),
                      F.struct(F.col("_before").alias("range"), F.lit(1).alias("guest")))))))
    follows = Window.partitionBy("_seat.range").orderBy("_seat.guest", F.col(key).desc())
    own = F.struct(*carried)
    return (placed.withColumn("next", F.when(F.col(key).isNull(), own).otherwise(F.lead(own).over(follows)))
            .where("_seat.guest = 0").drop("_before", "_range", "_seat"))


def edit_second_half(text: str, other: str) -> Column:
    """The text with its second half replaced by as much of the other text's beginning."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half),
                    F.substring(other, F.lit(1), half))
