"""Visits, funnels and hourly counts of impression events, against SQL and plain loops."""

from __future__ import annotations

import collections
import itertools
import json
import random

import pytest

from conftest import assert_same_rows
from quarry import streaming
from quarry.operators import visits
from quarry.plans import impressions as plan

EVENT = "cid string, sku string, action string, timestamp_ms bigint"


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_sessions_and_funnel_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(plan.visitor_sessions(spark, folder), folder, plan.VISITOR_SESSIONS_SQL)
    assert_same_rows(plan.product_conversion_funnel(spark, folder), folder, plan.PRODUCT_CONVERSION_FUNNEL_SQL)


@pytest.fixture(scope="module")
def made_up():
    """Events made up for the test, with many ties in time, gaps of exactly the limit and one busy visitor."""
    draw = random.Random(1)
    return [(draw.choice(["1", "1", "1", "2", "3", "anonymous", None]), draw.choice(["a", "B", "b", None]),
             draw.choice(["view", "VIEW", "add_cart", "purchase", "Purchase", "click", None]),
             draw.choice([None, *range(0, 4000, 10)])) for _ in range(900)]


@pytest.mark.parametrize("gap", [10, 25, 100])
def test_sessions_equal_a_plain_loop(spark, made_up, gap):
    want = []
    seen = sorted((c, t, (a or "").lower() == "purchase") for c, _, a, t in made_up if c not in (None, "anonymous") and t is not None)
    for cid, events in itertools.groupby(seen, lambda e: e[0]):
        visit = []
        for _, t, bought in events:
            if visit and t - visit[-1][0] > gap:
                want.append((cid, visit))
                visit = []
            visit.append((t, bought))
        want.append((cid, visit))
    got = visits.visitor_sessions(spark.createDataFrame(made_up, EVENT).repartition(3), gap).collect()
    assert sorted((r.cid, round(r.session_start.timestamp() * 1000), round(r.session_end.timestamp() * 1000), r.n_events, r.n_purchases) for r in got) == sorted(
        (c, v[0][0], v[-1][0], len(v), sum(b for _, b in v)) for c, v in want)
    assert len(want) > 5


def test_funnel_equals_a_plain_loop(spark, made_up):
    by = collections.defaultdict(list)
    few = made_up[:60] + [("9", "late", "purchase", 1), ("9", "late", "view", 2), ("9", "late", "add_cart", 2), ("9", "cart", "add_cart", 1)]
    for c, s, a, t in few:
        if c not in (None, "anonymous") and None not in (s, a, t):
            by[c, s.upper()].append((a.lower(), t))
    want = collections.defaultdict(lambda: [0, 0, 0])
    for (_, sku), events in by.items():
        after = 0
        for i, step in enumerate(("view", "add_cart", "purchase")):
            times = [t for a, t in events if a == step and t >= after]
            if not times:
                break
            after = min(times)
            want[sku][i] += 1
    got = visits.conversion_funnel(spark.createDataFrame(few, EVENT))
    assert {r.sku: list(r)[1:] for r in got.collect()} == want and want["LATE"] == [1, 1, 0]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_late_and_repeated_lines_over_restarts(spark, tmp_path, files_per_batch):
    # Made-up event lines, with a delivery retry in another file and an event three hours late.
    hour = 3_600_000
    events = [json.dumps({"timestamp": t, "action": a}) for t, a in (
        (5 * hour, "view"), (5 * hour + 1, "view"), (6 * hour - 1, "VIEW"), (8 * hour, "view"))]
    late = json.dumps({"timestamp": str(5 * hour + 2), "action": "view"})
    spool, table, progress = (str(tmp_path / x) for x in ("spool", "counts", "checkpoint"))
    (tmp_path / "spool").mkdir()
    arrivals = [[events[:2], events[1:3]], [events[3:] + ["not an event", '{"timestamp": 1}']], [[late, events[0]], [late]]]
    for i, files in enumerate(arrivals):
        for j, lines in enumerate(files):
            (tmp_path / "spool" / f"{i}-{j}.log").write_text("\n".join(lines) + "\n")
        streaming.count_hours(spark, spool, table, progress, files_per_batch)
    streaming.count_hours(spark, spool, table, progress, files_per_batch)
    got = streaming.read_counts(spark, table, streaming.HOURLY_COUNTS).collect()
    assert sorted((int(r.hour_start.timestamp() * 1000) // hour, r.action, r.n) for r in got) == [
        (5, "VIEW", 1), (5, "view", 3), (8, "view", 1)]
