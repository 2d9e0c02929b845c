"""Running user-written Python logic on Spark: scalar functions, mappers, reducers and
combiners, in the style of a streaming map/reduce helper.

The user's functions work on plain Python values: NULL is None, whole numbers keep all 64 bits, and a
struct is a dict. Spark moves the data in Arrow batches, partitions it and shuffles it by key. A reducer
gets the rows of a key one after the other, so a key that may be very frequent needs no memory of its
size; with a combiner or a mergeable state it reaches its last step as a few partial results per task.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

MOST_STATES = 200_000  # keys that a task holds before it passes their partial results on


def ship_by_value(*functions: Callable | None) -> None:
    """Sends the modules of user functions to the executors by value, so the workers need not
    have those modules installed or on their path."""
    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", None) or "")
        if module is not None and module.__name__ not in ("__main__", "builtins"):
            if not module.__name__.startswith(("pyspark", "numpy", "pandas")):
                cloudpickle.register_pickle_by_value(module)


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*part), schema, strict=True)], schema=schema)


def _map_rows(df: DataFrame, fn: Callable[[Iterator[dict]], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Runs ``fn`` once per task, from its rows to any number of output tuples."""
    out = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)
    return df.mapInArrow(lambda batches: _batches_of(fn(_rows_of(batches)), arrow), out)


def apply_scalar(df: DataFrame, fn: Callable, column: str, return_type: str,
                 out: str | None = None) -> DataFrame:
    """Adds ``fn`` applied to every value of a column, run on Arrow batches."""
    ship_by_value(fn)
    arrow = to_arrow_type(DataType.fromDDL(return_type))

    def run(values):
        return pa.array([fn(v) for v in values.to_pylist()], arrow)

    # Real (not postponed) annotations mark this as an array-to-array Arrow UDF.
    run.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return df.withColumn(out or column, F.arrow_udf(run, return_type)(F.col(column)))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]],
                  schema: StructType | str) -> DataFrame:
    """A mapper: each input row (as a dict) gives any number of output tuples."""
    ship_by_value(fn)
    return _map_rows(df, lambda rows: (out for row in rows for out in fn(row)), schema)


def reduce_groups(df: DataFrame, keys: list[str], fn: Callable, schema: StructType | str,
                  order: tuple[str, ...] = ()) -> DataFrame:
    """A reducer: ``fn(key, rows)`` gets a key (a tuple for several key columns) and an iterator over
    its rows, as dicts, and gives any number of output tuples. NULL is a key like others. With ``order``,
    the rows of a key come sorted by these columns; Spark sorts them on disk where memory is short."""
    ship_by_value(fn)

    def run(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: tuple(row[k] for k in keys)):
            yield from fn(key if len(keys) > 1 else key[0], group)

    return _map_rows(df.repartition(*keys).sortWithinPartitions(*keys, *order), run, schema)


def map_reduce(df: DataFrame, mapper: Callable[[dict], Iterable[tuple]],
               reducer: Callable[[object, list], Iterable[tuple]],
               combiner: Callable[[object, list], Iterable[tuple]] | None = None,
               key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """Runs a mapper over every row, an optional combiner over each task's output per key,
    then the reducer per key. Mapper, combiner and reducer emit (key, value) pairs; the
    result is a (key, value) table."""
    ship_by_value(mapper, reducer, combiner)
    schema = f"key {key_type}, value {value_type}"

    def map_and_combine(rows: Iterator[dict]) -> Iterator[tuple]:
        pairs = (pair for row in rows for pair in mapper(row))
        if combiner is None:
            yield from pairs
            return
        held: dict = {}
        while part := list(islice(pairs, 100_000)):
            for key, value in part:
                held.setdefault(key, []).append(value)
            folded: dict = {}
            for key, values in held.items():
                for k, v in combiner(key, values):
                    folded.setdefault(k, []).append(v)
            held = folded
            if len(held) > MOST_STATES:
                yield from ((k, v) for k, values in held.items() for v in values)
                held = {}
        yield from ((k, v) for k, values in held.items() for v in values)

    return reduce_groups(_map_rows(df, map_and_combine, schema), ["key"],
                         lambda key, rows: reducer(key, [r["value"] for r in rows]), schema)


def aggregate_states(df: DataFrame, key: str, value: str, start: Callable[[], object],
                     add: Callable[[object, object], object], merge: Callable[[object, object], object],
                     finish: Callable[[object], tuple], schema: str) -> DataFrame:
    """A user aggregate with a mergeable state: (key, the columns of ``schema``).

    Each task starts a state per key and adds its values, NULL included; the states are shuffled by key,
    merged, and finished into a tuple of output columns. A NULL key is a group of its own.
    """
    ship_by_value(start, add, merge, finish)
    key_type = df.schema[key].dataType.simpleString()

    def fold(rows: Iterator[dict]) -> Iterator[tuple]:
        states: dict = {}
        for row in rows:
            k = row["key"]
            states[k] = add(states[k] if k in states else start(), row["value"])
            if len(states) > MOST_STATES:
                yield from ((k, pickle.dumps(s)) for k, s in states.items())
                states = {}
        yield from ((k, pickle.dumps(s)) for k, s in states.items())

    def finished(k: object, rows: Iterator[dict]) -> Iterator[tuple]:
        state = pickle.loads(next(rows)["state"])
        for row in rows:
            state = merge(state, pickle.loads(row["state"]))
        yield (k, *finish(state))

    partial = _map_rows(df.select(F.col(key).alias("key"), F.col(value).alias("value")), fold,
                        f"key {key_type}, state binary")
    return reduce_groups(partial, ["key"], finished, f"key {key_type}, {schema}").withColumnRenamed("key", key)


def combine_by_key(df: DataFrame, key: str, value: str, create: Callable[[object], object],
                   merge_value: Callable[[object, object], object],
                   merge_states: Callable[[object, object], object],
                   finish: Callable[[object], object], result_type: str) -> DataFrame:
    """The aggregate whose first value creates the state, like ``combineByKey``: (key, result)."""
    ship_by_value(create, merge_value, merge_states, finish)
    return aggregate_states(
        df, key, value, start=lambda: (),
        add=lambda state, v: (merge_value(state[0], v) if state else create(v),),
        merge=lambda a, b: (merge_states(a[0], b[0]),), finish=lambda state: (finish(state[0]),),
        schema=f"result {result_type}")
