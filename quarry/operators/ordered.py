"""Order-dependent scans within a key, bounded in task size.

A running value over one key (a file's lines, say) is usually a window partitioned by that key,
which sends the whole key to one task. When one key can hold a large share of all rows, that
task becomes the job. These operators cut each key into chunks of consecutive order values,
scan every chunk in its own window partition, and pass each chunk what came before it through
a small per-chunk summary. No task ever holds more than one chunk of rows.

The order column must be an integer (a line number or position); chunks are
``order div chunk_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def _chunked(df: DataFrame, order: str, chunk_size: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_size)).cast("bigint"))


def _join_chunks(df: DataFrame, chunks: DataFrame, keys: list[str]) -> DataFrame:
    # The rows are already hash-partitioned on (keys, chunk) by the chunk window, so this join
    # moves only the per-chunk table, one row per chunk (adaptive execution may broadcast it).
    return df.join(chunks, [*keys, "_chunk"], "left")


def carry_forward(df: DataFrame, keys: list[str], order: str, value: Column, out: str,
                  chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``out``: the latest non-NULL ``value`` at or before each row within its key, in
    ``order`` (NULL before the first). Like ``last(value, ignorenulls) over (partition by keys
    order by order)``, without one task per key.
    """
    tagged = F.when(value.isNotNull(), F.struct(F.col(order).alias("o"), value.alias("v")))
    df = _chunked(df, order, chunk_size).withColumn("_tag", tagged)
    running = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # The per-chunk summary is aggregated straight from the rows with map-side partial
    # aggregation, so only about one row per chunk and task is shuffled for it.
    chunks = df.groupBy(*keys, "_chunk").agg(F.max("_tag").alias("_last"))
    df = df.withColumn("_local", F.max("_tag").over(running))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_before", F.max("_last").over(earlier))
              .select(*keys, "_chunk", "_before"))
    out_col = F.coalesce(F.col("_local"), F.col("_before"))["v"]
    return (_join_chunks(df, chunks, keys).withColumn(out, out_col)
            .drop("_chunk", "_tag", "_local", "_before"))


def prefix_sum(df: DataFrame, keys: list[str], order: str, value: Column, out: str,
               inclusive: bool = False, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows before each row within its key, in
    ``order`` (and the row itself when ``inclusive``). Rows must have distinct order values
    within a key."""
    df = _chunked(df, order, chunk_size).withColumn("_val", F.coalesce(value.cast("bigint"),
                                                                          F.lit(0).cast("bigint")))
    upper = Window.currentRow if inclusive else -1
    running = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, upper)
    chunks = df.groupBy(*keys, "_chunk").agg(F.sum("_val").alias("_total"))
    df = df.withColumn("_local", F.coalesce(F.sum("_val").over(running), F.lit(0).cast("bigint")))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_before", F.coalesce(F.sum("_total").over(earlier),
                                                      F.lit(0).cast("bigint")))
              .select(*keys, "_chunk", "_before"))
    return (_join_chunks(df, chunks, keys)
            .withColumn(out, F.col("_local") + F.coalesce(F.col("_before"), F.lit(0).cast("bigint")))
            .drop("_chunk", "_val", "_local", "_before"))
