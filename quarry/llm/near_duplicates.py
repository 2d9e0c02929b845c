"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

1. Each text becomes its shingle set's size, a digest of the set, and a sketch: the smallest
   values that one hash function gives to its shingles (``sketch_texts``). Documents with the same
   set form one class and go on as one.
2. Inverted lists of retained values give the overlaps. Two sets similar enough share most of
   their sketches, so a class whose values are mostly its own has no partner and drops out, and
   the others appear only in the lists of their rarest shared values: as many as two similar
   sketches can't all miss. Passages that half the corpus quotes are thus never a meeting place.
3. Within a list, the sketch of the union estimates the similarity of each two members. Those
   that may be similar enough are chained into families, with one link for each member.
4. Families are compared on their full shingle sets, block by block, and each block returns one
   link per member of a similar group. Components of these links are the result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import shingle_set
from quarry.llm.sizes import broadcast_if_small
from quarry.session import ensure_checkpoint_dir

SKETCH = 64
# Of 64 values in the sketch of a union, similar sets share 54 on average at a similarity of
# 0.85; fewer than 40 has a chance below one in a million (binomial tail).
MARGIN = 5.0


def least_shared(similarity: float, n: int) -> int:
    """The fewest sketch values that two sets of the given similarity share, one having n
    shingles. Sketches of small sets are the sets themselves, where the bound is exact."""
    expected = similarity * SKETCH
    bound = math.floor(expected - MARGIN * math.sqrt(expected * (1 - similarity)))
    return math.ceil(similarity * n - 1e-9) if n <= similarity * SKETCH else max(1, bound)


def set_digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sketch_texts(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (digest of the shingle set; NULL when empty) and sketch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for x in batch["text"]:
                s = shingle_set(x, words)
                out.append((len(s), set_digest(s), s[:SKETCH].view(np.int64)))
            n, key, sketch = zip(*out) if out else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": n, "set_key": key,
                                "sketch": sketch})
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>")


def families(classes: DataFrame, similarity: float, list_block: int = 1024) -> DataFrame:
    """Links (a, b) that join all classes (rep, n_shingles, sketch) that may be similar enough.

    A list with more than ``list_block`` members is joined to one family as it is, without
    estimates; the full comparison that follows settles it.
    """
    top = math.ceil(SKETCH / similarity)
    needs = classes.sparkSession.createDataFrame(
        [(n, least_shared(similarity, n)) for n in range(1, top + 1)], "n int, needed int")
    values = classes.select("rep", F.least("n_shingles", F.lit(top)).cast("int").alias("n"),
                            F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    shared = (values.withColumn("df", F.count("*").over(Window.partitionBy("value"))).where("df > 1")
              .groupBy("rep", "n", "held").agg(F.collect_list(F.struct("df", "value")).alias("shared"))
              .join(F.broadcast(needs), "n").where(F.size("shared") >= F.col("needed")))
    # Rarest first; values that only this class has would come before all of these.
    meeting = shared.select("rep", F.explode(F.slice(
        F.sort_array("shared"), F.lit(1),
        F.greatest(F.lit(0), F.size("shared") - F.col("needed") + 1))).alias("v"))
    lists = meeting.select("rep", "v.value", "v.df")
    with_sketch = (lists.where(F.col("df") <= list_block)
                   .join(classes.select("rep", "n_shingles", "sketch"), "rep")
                   .repartition("value").sortWithinPartitions("value", "rep"))
    least = similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / SKETCH)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            value = batch["value"].to_numpy()
            cuts = np.flatnonzero(np.diff(value)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            if last:
                yield _estimate(batch.iloc[:last], cuts[:-1], least)
            rest = batch.iloc[last:]  # its list may go on in the next batch
        if rest is not None and len(rest):
            yield _estimate(rest, np.empty(0, dtype=np.int64), least)

    small = with_sketch.mapInPandas(run, "a bigint, b bigint")
    large = (lists.where(F.col("df") > list_block)
             .select(F.col("rep").alias("a"), F.min("rep").over(Window.partitionBy("value")).alias("b"))
             .where("a <> b"))
    return small.union(large)


def _estimate(rows: pd.DataFrame, cuts: np.ndarray, least: float) -> pd.DataFrame:
    """For each list (rows between cuts), links to the smallest member of each similar group."""
    reps, sizes, sketches = (rows[c].to_numpy() for c in ("rep", "n_shingles", "sketch"))
    a, b, done = [], [], set()
    for lo, hi in zip([0, *cuts], [*cuts, len(rows)]):
        members = reps[lo:hi].tobytes()
        if hi - lo < 2 or members in done:  # lists of one family mostly have the same members
            continue
        done.add(members)
        s = [np.asarray(x).view(np.uint64) for x in sketches[lo:hi]]
        group = _groups(_union_estimate(s, sizes[lo:hi]) >= least)
        linked = group != np.arange(hi - lo)
        a.append(reps[lo:hi][linked])
        b.append(reps[lo:hi][group[linked]])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a
                        else {"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})


def _union_estimate(sketches: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Similarity of every two sets, estimated on the values that the sketch of their union can
    hold: those up to the smaller of both sketches' last values."""
    end = np.array([s[-1] if n > SKETCH else np.uint64(2**64 - 1) for s, n in zip(sketches, sizes)])
    common = _overlaps(sketches)
    below = np.stack([np.searchsorted(s, end, side="right") for s in sketches])
    union = below + below.T - common
    return common / np.maximum(union, 1)


def _overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of all intersections, as products of incidence matrices of ``width`` values each."""
    lengths = [len(s) for s in sets]
    values, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    keep = held[column] > 1
    row, column = row[keep], (np.cumsum(held > 1) - 1)[column[keep]]
    total = np.diag(np.array(lengths, dtype=np.int64))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), dtype=np.float32)
        part[row[lo:hi], column[lo:hi] - at] = 1
        common += np.rint(part @ part.T).astype(np.int64)
    np.fill_diagonal(common, 0)
    return common + total


def _groups(similar: np.ndarray) -> np.ndarray:
    """For each member, the first member that similar pairs connect it to."""
    group = np.full(len(similar), -1)
    for i in range(len(similar)):
        if group[i] < 0:
            todo = np.array([i])
            while len(todo):
                group[todo] = i
                todo = np.flatnonzero(similar[todo].any(axis=0) & (group < 0))
    return group


def _placed(members: DataFrame, block_shingles: int) -> DataFrame:
    """The members with the ``block`` of their family that they fall into, in the order of their sizes.

    Only sizes are put in order, one row for each size in a family; members of equal size are spread over
    the room that they take together by a hash, so no task handles a whole family."""
    room = F.col("n_shingles") + 400
    order = Window.partitionBy("family").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (members.groupBy("family", "n_shingles").agg(F.count("*").alias("held"))
             .withColumn("start", F.coalesce(F.sum(room * F.col("held")).over(order), F.lit(0))))
    place = F.col("start") + F.pmod(F.xxhash64("rep"), F.col("held")) * room
    return (members.join(broadcast_if_small(sizes), ["family", "n_shingles"])
            .withColumn("block", F.floor(place / block_shingles).cast("int")).drop("held", "start"))


def confirm(members: DataFrame, texts: DataFrame, percent: int, words: int,
            block_shingles: int = 400_000) -> DataFrame:
    """Links (a, b) between the members (rep, doc_id, set_key, family, n_shingles) of each family whose
    full sets have ``100 * intersection >= percent * union``, one for each member of a similar group.
    ``texts`` (doc_id, text) may have several texts for an id; the one with the member's set counts.

    A family larger than a block is cut into blocks by set size; each two blocks whose sizes allow the
    similarity are compared in a task of their own.
    """
    placed = _placed(members, block_shingles)
    blocks = placed.groupBy("family", "block").agg(F.min("n_shingles").alias("lo"),
                                                   F.max("n_shingles").alias("hi"))
    other = blocks.select("family", F.col("block").alias("with"), F.col("lo").alias("lo2"))
    tasks = (blocks.join(other, "family")
             .where((F.col("with") >= F.col("block")) & (F.col("hi") * 100 >= F.col("lo2") * percent)))
    seats = (tasks.select("family", "block", F.col("block").alias("one"), "with")
             .union(tasks.where("with > block").select("family", F.col("with").alias("block"),
                                                       F.col("block").alias("one"), "with")))
    seated = broadcast_if_small(placed.join(seats, ["family", "block"]).groupBy("rep", "doc_id", "set_key").agg(
        F.collect_list(F.struct("family", "one", "with")).alias("tasks")))
    rows = (texts.join(seated, "doc_id").select("rep", "set_key", "text", F.explode("tasks").alias("t"))
            .select("rep", "set_key", "text", "t.*"))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        found = {rep: shingles for rep, key, shingles in zip(
            batch["rep"], batch["set_key"], (shingle_set(x, words) for x in batch["text"])) if set_digest(shingles) == key}
        reps, sets = np.array(sorted(found), dtype=np.int64), [found[rep] for rep in sorted(found)]
        common = _overlaps(sets)
        sizes = np.diag(common)
        group = _groups(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
        linked = group != np.arange(len(reps))
        return pd.DataFrame({"a": reps[linked], "b": reps[group[linked]]})

    return rows.groupBy("family", "one", "with").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85,
                    words: int = 5, salts: int = 32) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when ``100 * intersection >= percent * union`` holds for their sets of
    ``words``-word shingles; component_id is the smallest doc_id reachable over links, and kept
    marks the document that has it. A text without words (NULL included) has no shingles and no
    links. Rows that repeat a doc_id get a row each, and each goes by its own text. A NULL doc_id takes part in no group: its
    component_id is NULL and it is kept. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = sketch_texts(docs, doc_id, text, words).checkpoint()
    known = sketched.where("doc_id is not null and set_key is not null")
    # Each different set is a class with a number of its own, whatever ids its documents have.
    classes = (known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
               .withColumn("rep", F.monotonically_increasing_id()).checkpoint())
    first = (known.select("set_key", "doc_id", "sketch").join(classes, ["set_key", "doc_id"])
             .select("rep", "n_shingles", "sketch").dropDuplicates(["rep"]))
    joined = connected_components(families(first, percent / 100))
    members = (joined.select(F.col("node").alias("rep"), F.col("component").alias("family"))
               .join(classes, "rep"))
    texts = (docs.where(F.col(doc_id).isNotNull())
             .select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")))
    groups = connected_components(confirm(members, texts, percent, words)).withColumnRenamed("node", "rep")
    smallest = groups.join(classes, "rep").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = (classes.join(groups.join(smallest, "component"), "rep", "left")
             .select("set_key", F.coalesce("smallest", "doc_id").alias("component_id"))
             # Copies of one text may be a large part of all rows, so each class stands ready in
             # several places and its documents spread over them.
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    return (sketched.select("doc_id", "n_shingles", "set_key",
                            F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
            .join(named, ["set_key", "salt"], "left")
            .select("doc_id", "n_shingles", F.when(
                F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
