"""Web-log and retail queries against their SQL statements, plus hand-worked edge cases."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.operators import logs as log_ops
from quarry.plans import logs
from quarry.sources.access_log import MARKED_ACCESS_LOG_PATTERN, format_access_log, parse_access_log

QUERIES = [
    (logs, "parse_access_log", logs.PARSE_ACCESS_LOG_SQL),
    (logs, "format_access_log", logs.FORMAT_ACCESS_LOG_SQL),
    (logs, "access_status_counts", logs.ACCESS_STATUS_COUNTS_SQL),
    (logs, "top_requested_paths", logs.TOP_REQUESTED_PATHS_SQL),
    (logs, "hourly_traffic_report", logs.HOURLY_TRAFFIC_REPORT_SQL),
]


@pytest.mark.parametrize("module,name,sql", QUERIES, ids=[q[1] for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, module, name, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(module, name)(spark, folder), folder, sql)


def _log(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_log_fields_keep_quotes_and_absent_pair_is_null(spark):
    # Made-up log lines for the test, one of them deliberately not a log line.
    lines = ['h - u [10/Oct/2014:13:55:36 -0800] "GET /a?b=1 HTTP/1.0" 200 2326 "http://r/" "Agent 1"',
             'h - - [10/Oct/2014:13:55:36 -0800] "GET / HTTP/1.0" 404 -',
             'junk', 'h - - - "GET / HTTP/1.0" 200 5  ']
    rows = parse_access_log(_log(spark, lines)).collect()
    assert rows[0].request == '"GET /a?b=1 HTTP/1.0"' and rows[0].agent == '"Agent 1"'
    assert rows[0].referer == '"http://r/"'
    assert rows[1].size == "-" and rows[1].referer is None and rows[1].agent is None
    assert all(v is None for v in rows[2][1:])
    assert rows[3].referer == "" and rows[3].agent == ""


def test_log_fields_are_those_of_the_whole_pattern(spark):
    # Made-up log lines for the test: every mix of plain, empty and deliberately odd fields.
    starts = ["h i u", "  ", '"h - "u']
    times = ["-", "[]", '[a "b" - c]']
    requests = ["", "GET", '""', '"GET / - 1"', '"a\nb [x] 200 5"']
    ends = ["200 5", " ", "- -", "200 - ", '200 5  ', '200 5 - "a" b"', '200 5 "r" "s" "t"', "200 5x", "20- 5"]
    lines = _log(spark, [" ".join(x) for x in itertools.product(starts, times, requests, ends)] + ["", None])
    whole = re.compile(MARKED_ACCESS_LOG_PATTERN.replace(r"\z", r"\Z"))
    for row in parse_access_log(lines).collect():
        found = whole.search(row.value or "")
        expected = (*found.groups()[:7], *found.groups()[8:]) if found else (None,) * 9
        assert tuple(row[1:]) == expected
    plan = parse_access_log(lines).select("host")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract(value" in plan and plan.count('".*"') == 2  # the long pattern only tells whether a line matches


def test_format_round_trips(spark, small):
    raw = spark.read.parquet(f"{small}/access_log.parquet")
    once = parse_access_log(raw, keep_value=False).where("host is not null")
    again = parse_access_log(format_access_log(once), keep_value=False)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_strict_dates(spark):
    from quarry.functions.dates import parse_strict_datetime
    # Made-up date texts for the test, most of them deliberately malformed.
    vals = ["2013-02-28 10:00:00", "2013-02-30 10:00:00", "2013-2-28 10:00:00",
            "2013-02-28T10:00:00", "", None, "2013-02-28 24:00:00", "2013-02-28 10:00:60"]
    df = spark.createDataFrame([(v,) for v in vals], "date string")
    got = [r[0] is not None for r in df.select(parse_strict_datetime("date")).collect()]
    assert got == [True, False, False, False, False, False, False, False]


def test_log_table_is_filled_and_replaced(spark, small, odd):
    first = logs.parse_access_log(spark, small)
    rows = first.count()
    assert spark.table("log_data.apache_log").count() == rows
    again = logs.parse_access_log(spark, odd)
    table = spark.table("log_data.apache_log")
    assert table.columns == list(logs.FIELDS) and table.exceptAll(again.drop("value")).count() == 0
    assert table.count() == again.count() and first.count() == rows  # the first result stays


def test_log_times_apply_their_offset(spark):
    # Made-up times for the test, most of them deliberately wrong.
    times = ["[31/Dec/2013:23:10:00 -0800]", "[01/Jan/2014:07:10:00 +0000]", "[01/Jan/2014:12:40:00 +0530]",
             "[30/Feb/2014:00:00:00 +0000]", "[01/jan/2014:00:00:00 +0000]", "[1/Jan/2014:00:00:00 +0000]",
             "[01/Jan/2014:24:00:00 +0000]", "[01/Jan/2014:00:00:60 +0000]", "-", None]
    lines = _log(spark, [f'{h} - - {t} "GET / HTTP/1.0" {s} {b}' for t, h, s, b in zip(
        times, "aabcdefghi", (200, 503, 500, *[200] * 7), (1, "-", 5, *[9] * 7))])
    (row,) = log_ops.hourly_traffic(parse_access_log(lines)).collect()
    assert (row.hour_start.isoformat(), *row[1:]) == ("2014-01-01T07:00:00", 3, 2, 2, 6)


def test_hourly_traffic_leaves_out_odd_lines_without_parsing_again(spark):
    # Made-up log lines for the test, most of them deliberately broken.
    most = 2 ** 63 - 1
    lines = _log(spark, [f'a - - [01/Jan/2014:07:10:00 +0000] "GET / HTTP/1.0" 500 {most}',
                         *[f'a - - [31/Feb/2014:07:10:00 +0000] "GET / HTTP/1.0" 500 {most}'] * 2,
                         ' - - [01/Jan/2014:08:10:00 +0000] "GET / HTTP/1.0" 200 ', "not a log line", "", None])
    parsed = parse_access_log(lines, keep_value=False)
    report = log_ops.hourly_traffic(parsed)
    assert sorted((r.hour_start.hour, *r[1:]) for r in report.collect()) == [(7, 1, 1, 1, most), (8, 1, 1, 0, 0)]
    assert log_ops.hourly_traffic(parsed.withColumn("host", F.lit(None).cast("string"))).count() == 0
    assert log_ops.hourly_traffic(parsed.limit(0)).count() == 0
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in plan if "Filter" in step and "value#" in step]
