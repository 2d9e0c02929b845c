"""Impression decoding, encoding, reports and the streaming jobs."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.operators import events as ops
from quarry.plans import impressions as plan
from quarry import streaming


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    from conftest import duckdb_rows
    names_rows = plan.decode_impressions(spark, folder).collect()
    _, want = duckdb_rows(folder, plan.DECODE_IMPRESSIONS_SQL)
    for r in names_rows:
        assert r.event_time is None or int(r.event_time.timestamp() * 1000) == r.timestamp_ms
    g = sorted((r[0], r[1], r[2], r[4], r[5], r[6], r[7]) for r in names_rows)
    w = sorted((r[0], r[1], r[2], r[4], r[5], r[6], r[7]) for r in want)
    assert g == w


@pytest.mark.parametrize("which", ["small", "odd"])
def test_crosstab_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(plan.impression_sku_action_crosstab(spark, folder), folder,
                     plan.IMPRESSION_SKU_ACTION_CROSSTAB_SQL)


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, value string")


def test_decode_rules(spark):
    # Made-up event lines for the test, including deliberately cut and malformed JSON.
    lines = _lines(spark, [
        '{"timestamp": 5, "ip": "a", "cid": "x", "sku": "K1-1", "action": "VIEW"}',
        '{"action": "view", "cid": 12, "timestamp": "7", "extra": 1}',
        '{"timestamp": "7x", "ip": 3, "cid": null, "sku": ["s"]}',
        '{"timestamp": 1', '', 'INFO banner', '[1, 2]', '{"a": 1} tail'])
    rows = ops.decode_events(lines, keep=("line_no",)).orderBy("line_no").collect()
    assert [r._decoded for r in rows] == [True, True, True] + [False] * 5
    assert (rows[0].timestamp_ms, rows[0].action) == (5, "VIEW")
    assert (rows[1].timestamp_ms, rows[1].cid, rows[1].ip) == (7, "12", None)
    assert (rows[2].timestamp_ms, rows[2].ip, rows[2].cid, rows[2].sku) == (None, None, None, None)


def test_encoding_is_python_json(spark):
    # Made-up event values for the test, with characters that need escaping.
    vals = ['plain', 'café', 'emoji \U0001F600', 'quote " back \\ nl \n tab \t', '\x01\x7f']
    df = spark.createDataFrame([(i, 10 ** 12 + i, v, v, v, v) for i, v in enumerate(vals)],
                               "line_no long, timestamp_ms long, ip string, cid string, sku string, action string")
    got = {r.line_no: r.value for r in ops.encode_events(df, keep=("line_no",)).collect()}
    for i, v in enumerate(vals):
        want = json.dumps({"timestamp": 10 ** 12 + i, "ip": v, "cid": v, "sku": v, "action": v})
        assert got[i] == want


def test_encode_round_trips(spark, odd):
    enc = plan.encode_impressions(spark, odd)
    back = ops.decoded_events(enc, keep=("file_name", "line_no"))
    orig = ops.decoded_events(spark.read.parquet(f"{odd}/impressions.parquet"),
                              keep=("file_name", "line_no")).where(
        "timestamp_ms is not null and ip is not null and cid is not null and sku is not null "
        "and action is not null")
    cols = ["file_name", "line_no", "timestamp_ms", "ip", "cid", "sku", "action"]
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(map(tuple, orig.select(cols).collect()))


def test_visitors_exact_when_small(spark, odd):
    got = {r.sku: r for r in plan.impression_visitors_approx(spark, odd).collect()}
    ev = ops.decoded_events(spark.read.parquet(f"{odd}/impressions.parquet"))
    exact = {r.sku: r for r in ev.where("sku is not null").groupBy("sku").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(ops.identified(ev), F.col("cid"))).alias("v")).collect()}
    assert set(got) == set(exact)
    for sku, r in got.items():
        assert r.n_events == exact[sku].n
        e = exact[sku].v
        assert abs(r.visitors - e) <= 0.05 * e and (e >= 100 or r.visitors == e)


def _spool(folder, name, lines):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    spool, sink, ckpt = (str(tmp_path / n) for n in ("spool", "sink", "ckpt"))
    os.makedirs(spool)
    start = time.time()
    # Made-up spool lines for the test.
    _spool(spool, "a.log", ["one", "", "two"])
    streaming.ingest_spool(spark, spool, sink, ckpt)
    streaming.ingest_spool(spark, spool, sink, ckpt)
    _spool(spool, "b.log", ["two"])
    streaming.ingest_spool(spark, spool, sink, ckpt)
    rows = streaming.read_ingested(spark, sink).collect()
    assert sorted(r.value for r in rows) == ["", "one", "two", "two"]
    assert all(start - 5 <= r.ingest_ts.timestamp() <= time.time() + 5 for r in rows)


def test_running_counts_survive_restart(spark, tmp_path):
    spool, table, ckpt = (str(tmp_path / n) for n in ("spool", "table", "ckpt"))
    os.makedirs(spool)
    # Made-up events for the test, with one line that is not JSON.
    _spool(spool, "a.log", ['{"action": "view"}', '{"action": "VIEW"}', "junk"])
    streaming.count_actions(spark, spool, table, ckpt)
    _spool(spool, "b.log", ['{"action": "view"}', '{"sku": "x"}'])
    streaming.count_actions(spark, spool, table, ckpt)
    streaming.count_actions(spark, spool, table, ckpt)
    got = {r.action: r.n for r in streaming.read_counts(spark, table).collect()}
    assert got == {"view": 2, "VIEW": 1}
    # A later batch that broke off while it was written is not read.
    (spark.createDataFrame([("view", 9, 2)], "action string, n bigint, rows bigint").write
     .parquet(f"{table}/batch=999999999999-broken"))
    assert {r.action: r.n for r in streaming.read_counts(spark, table).collect()} == got


def test_continuous_ingest_picks_up_new_files(spark, tmp_path):
    spool, sink, ckpt = (str(tmp_path / n) for n in ("spool", "sink", "ckpt"))
    os.makedirs(spool)
    _spool(spool, "a.log", ["one"])
    query = streaming.ingest_spool(spark, spool, sink, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        _spool(spool, "b.log", ["two"])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.value for r in streaming.read_ingested(spark, sink).collect()) == ["one", "two"]


def test_decoded_plus_quarantined_is_every_line(spark, odd, tmp_path):
    out = str(tmp_path / "decoded")
    events = plan.decode_impressions(spark, odd, out=out)
    bad = spark.read.parquet(f"{out}/decoded=false")
    assert events.count() + bad.count() == spark.read.parquet(f"{odd}/impressions.parquet").count()
    assert bad.where("file_name is null or line_no is null").count() == 0
