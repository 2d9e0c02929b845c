"""Plan shape and partition independence.

Queries outside the user-function and model operators must plan without cartesian products,
nested-loop joins or Python evaluation; exact operators must give the same answer however
their input is partitioned.
"""

from __future__ import annotations

import pytest

from quarry.operators import  text
from quarry.plans import corpus, flights
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def test_scans_prune_columns_and_push_filters(spark, small):
    plan = corpus.word_count_nonword(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "StartsWith(file_name" in plan and "ReadSchema: struct<file_name:string,value:string>" in plan
    plan = flights.airport_flights_per_day(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(flight_date), GreaterThanOrEqual(flight_date" in plan


def _same(df_a, df_b):
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    return sorted(df_a.collect(), key=key) == sorted(df_b.collect(), key=key)
