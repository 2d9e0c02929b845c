"""A uniform shuffle into shards of exact sizes.

Drawing a shard for each row on its own gives uneven shards. Here the numbers of rows that go
from each block of the input to each shard are drawn first, from the multivariate hypergeometric
law that a true shuffle follows. Each block then permutes its rows and deals them out by these
numbers, and each shard permutes what it got.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows from each block (first axis) to each shard, with the given sums on both axes."""
    draw = np.random.Generator(np.random.PCG64(seed))
    left = np.array(shard_rows, dtype=np.int64)
    matrix = np.zeros((len(block_rows), len(left)), dtype=np.int64)
    for i, rows in enumerate(block_rows):
        # One shard after the other: of the rows that this block still has to deal out, those
        # for this shard follow the hypergeometric law over all places still free.
        free, todo = int(left.sum()), int(rows)
        for j, places in enumerate(left):
            others = free - int(places)
            if todo == 0:
                break
            n = todo if others == 0 else _hypergeometric(draw, int(places), others, todo)
            matrix[i, j] = n
            todo -= n
            free = others
        left -= matrix[i]
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` places, drawn from ``good + bad`` without putting back, are good ones.

    The chances of neighbouring numbers have a simple ratio, so they follow from the most likely number on,
    for populations of any size. Numbers more than 12 standard deviations away have no chance that a
    floating-point number could add to the others."""
    low, high = max(0, taken - bad), min(good, taken)
    if low == high:
        return low
    total = good + bad
    mode = min(max((taken + 1) * (good + 1) // (total + 2), low), high)
    spread = (taken * (good / total) * (bad / total) * ((total - taken) / max(1, total - 1))) ** 0.5
    reach = int(12 * spread) + 12
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    step = np.log(good - k[:-1]) + np.log(taken - k[:-1]) - np.log(k[1:]) - np.log(bad - taken + k[1:])
    height = np.concatenate([[0.0], np.cumsum(step)])
    chance = np.cumsum(np.exp(height - height.max()))
    return int(k[np.searchsorted(chance, draw.random() * chance[-1], side="right")])


def assign_shards(rows: DataFrame, key: list[str], shards: int, blocks: int = 512,
                  seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by at most one row; within these sizes every assignment and order is
    equally likely. The result depends only on the rows and the seed: blocks are made by a hash
    of the columns in ``key``, so a task that runs again deals out its rows as before. NULL keys
    and repeated rows count as rows like others. An empty table stays empty. Pass narrow rows;
    the texts themselves can be joined to their shard later. Columns with the names of the results are replaced.
    """
    rows = rows.drop("shard", "slot")
    ensure_checkpoint_dir(rows.sparkSession)
    mixed = (rows.withColumn("_order", F.xxhash64(F.lit(seed), *key))
             .withColumn("_block", F.pmod(F.xxhash64(F.lit(seed + 1), *key), F.lit(blocks)).cast("int")))
    counted = {r[0]: r[1] for r in mixed.groupBy("_block").count().collect()}  # at most ``blocks``
    block_rows = [counted.get(b, 0) for b in range(blocks)]
    total = sum(block_rows)
    shard_rows = [total // shards + (s < total % shards) for s in range(shards)]
    ends = communication_matrix(block_rows, shard_rows, seed).cumsum(axis=1)

    # First permutation: the place of a row in its block's random order tells its shard.
    table = rows.sparkSession.createDataFrame(
        [(b, [int(x) for x in ends[b]]) for b in range(blocks)], "_block int, _ends array<bigint>")
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_order", *key))
    dealt = (mixed.withColumn("_place", place).join(F.broadcast(table), "_block")
             .withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_place"))))
             .drop("_block", "_place", "_ends")
             # Second permutation: parts of a shard in turn, and rows at random within a part.
             .withColumn("_order", F.xxhash64(F.lit(seed + 2), *key))
             .withColumn("_part", F.pmod(F.shiftright("_order", 32), F.lit(blocks)).cast("int"))
             .checkpoint())
    parts = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "_part").count()  # at most shards x blocks rows
               .select("shard", "_part", F.coalesce(F.sum("count").over(parts), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order", *key))
    return (dealt.withColumn("_within", within).join(F.broadcast(offsets), ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_within") - 1)
            .select(*rows.columns, "shard", "slot"))
