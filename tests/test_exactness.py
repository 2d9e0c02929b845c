"""Cases at the edges of exact matches, sizes and stored text. All values are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.dates import parse_strict_datetime
from quarry.functions.numbers import parse_truncated_int
from quarry.operators.events import decode_events, encode_events
from quarry.operators.joins import first_containing_box, join_per_key
from quarry.plans import flights, impressions
from quarry.sources.access_log import parse_access_log
from quarry.sources.sinks import sink_key_value, sink_single_file


def test_trailing_line_breaks_are_no_exact_match(spark):
    df = spark.createDataFrame([("2013-01-01 00:00:00\n", "12\n", "h - - - r 200 5\n"),
                                ("2013-01-01 00:00:00", "12", "h - - - r 200 5")], "d string, n string, v string")
    got = df.select(parse_strict_datetime("d").isNull(), parse_truncated_int("n").isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
    assert [r.host for r in parse_access_log(df, "v").collect()] == [None, "h"]


def test_one_complete_json_object_per_line(spark):
    lines = {'{"action":"a"} x}': False, '{"action":"a"}{"action":"b"}': False, '{"action":"a"},{"action":"b"}': False,
             '{"action":"a"}\t': True, ' {"action":"a"}\r': True, '["a"]': False, "": False, '{"action":"a"': False}
    df = spark.createDataFrame([(k,) for k in lines], "value string")
    got = {r.value: r._decoded for r in decode_events(df, keep=("value",)).collect()}
    assert {k: bool(v) for k, v in got.items()} == lines
    numbers = spark.createDataFrame([('{"timestamp":5.0,"cid":5.0}',), ('{"timestamp":"5\\n","cid":5}',),
                                     ('{"timestamp":5,"cid":"x"}',)], "value string")
    assert [(r.timestamp_ms, r.cid) for r in decode_events(numbers).collect()] == [(None, None), (None, "5"), (5, "x")]


def test_encoded_line_breaks_decode_again(spark):
    events = spark.createDataFrame([(1, "i\n", "c", "s\r", "a\n")],
                                   "timestamp_ms bigint, ip string, cid string, sku string, action string")
    back = decode_events(encode_events(events)).select(*events.columns).collect()
    assert back == events.collect()


def test_input_where_nothing_decodes(spark, tmp_path):
    spark.createDataFrame([("f", 1, "no json")], "file_name string, line_no bigint, value string").write.parquet(
        str(tmp_path / "impressions.parquet"))
    assert impressions.decode_impressions(spark, str(tmp_path)).collect() == []


def test_stored_text_comes_back_unchanged(spark, tmp_path):
    values = ["\\N", "\\\\N", None, "", "a\tb", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v for r in sink_key_value(df, str(tmp_path / "parts")).collect()} == set(values)


def test_single_file_is_stored_in_order(spark, tmp_path):
    sink_single_file(spark.range(50).repartition(7), str(tmp_path / "one"), ["id"])
    (file,) = (tmp_path / "one").glob("part-*")
    assert file.read_text().split() == [str(i) for i in range(50)]


def test_boxes_follow_one_path_at_any_number(spark):
    points = spark.createDataFrame([(1, .5, .5), (1, .5, .5), (2, 9., 9.)], "facility_id int, y double, x double")
    for n in (64, 65):
        boxes = spark.range(n).selectExpr("cast(id as int) area_id", "concat('b', id) address", "0D lat_min",
                                          "1D lat_max", "0D lon_min", "1D lon_max")
        got = first_containing_box(points, boxes, "y", "x").orderBy("facility_id").collect()
        assert [(r.facility_id, r._box_id) for r in got] == [(1, 0), (1, 0), (2, None)]


def test_frequent_keys_spread_over_tasks(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("k"))
    counts = rows.groupBy("k").agg(F.count("*").alias("n"))
    assert join_per_key(rows, counts, ["k"]).agg(F.count("*"), F.max("n")).first()[:] == (1000, 900)


def test_reports_keep_their_own_folder(spark, small, odd):
    first = flights.airline_report(spark, small)
    before = sorted(first.collect(), key=str)
    flights.flight_tables_load(spark, odd)
    flights.airline_report(spark, odd).collect()
    assert sorted(first.collect(), key=str) == before
