"""Readers and sinks: write a format from a test table, read it back, compare."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.sources import files, sinks


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_text_lines_and_whole_files(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet").where("file_name like 'prose/%'")
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    out = tmp_path / "text"
    os.makedirs(out)
    expected = {}
    for name in names:
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").collect()
        body = "\n".join(r.value.replace("\r", "") for r in rows)
        path = out / (name.replace("/", "_"))
        path.write_text(body)
        expected[str(path)] = body
    got_lines = files.scan_text_lines(spark, str(out)).count()
    assert got_lines == lines.count()
    whole = {r.file.replace("file:", ""): r.text for r in files.scan_whole_files(spark, str(out)).collect()}
    assert whole == expected


def test_quoted_csv_and_plain_delimited(spark, small, tmp_path):
    movies = spark.read.parquet(f"{small}/movies.parquet").select("movie_id", "title")
    movies.write.option("quote", '"').option("escape", '"').csv(str(tmp_path / "csv"))
    back = files.scan_csv(spark, str(tmp_path / "csv"), "movie_id bigint, title string")
    assert _rows(back) == _rows(movies)
    ratings = spark.read.parquet(f"{small}/ratings.parquet")
    text = ratings.select(F.concat_ws("::", *[F.col(c).cast("string") for c in ratings.columns]).alias("value"))
    text.write.text(str(tmp_path / "colons"))
    back = files.scan_delimited(spark, str(tmp_path / "colons"),
                                "user_id bigint, movie_id bigint, rating double, rated_at bigint", "::")
    assert _rows(back) == _rows(ratings)


def test_header_led_and_glob(spark, small, tmp_path):
    supplier = spark.read.parquet(f"{small}/supplier.parquet").select("s_suppkey", "s_name")
    supplier.write.option("header", True).csv(str(tmp_path / "hdr"))
    back = files.scan_with_header(spark, str(tmp_path / "hdr"), "key bigint, name string")
    assert _rows(back) == _rows(supplier)
    (tmp_path / "g").mkdir()
    (tmp_path / "g" / "a.pos").write_text("x\ny\n")
    (tmp_path / "g" / "b.txt").write_text("z\n")
    got = files.scan_glob(spark, str(tmp_path / "g"), "*.pos")
    assert sorted(r.value for r in got.collect()) == ["x", "y"]


def test_json_infers_nested_schema(spark, small, tmp_path):
    parking = spark.read.parquet(f"{small}/parking.parquet")
    parking.write.json(str(tmp_path / "json"))
    back = files.scan_json(spark, str(tmp_path / "json"))
    assert back.schema["location_1"].dataType.simpleString().startswith("struct<")
    assert back.count() == parking.count()


def test_sinks_round_trip_and_sort(spark, tmp_path):
    # Made-up values with characters that delimited text must protect.
    vals = [("a\r", 3), ("b\tc", 1), ("d\ne", 2), ('"q"', 5), ("", 4), (None, 6)]
    df = spark.createDataFrame(vals, "w string, n long")
    back = sinks.sink_key_value(df, str(tmp_path / "kv"))
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
    one = sinks.sink_single_file(df, str(tmp_path / "one"), order=[F.desc("n")])
    assert [r.n for r in one.collect()] == [6, 5, 4, 3, 2, 1]
    parts = [p for p in os.listdir(tmp_path / "one") if p.startswith("part-")]
    assert len(parts) == 1


def test_scratch_folders_live_under_the_shared_checkpoint_folder(spark):
    from quarry.session import ensure_checkpoint_dir, scratch_path, shared_path
    root = ensure_checkpoint_dir(spark).replace("file:", "")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert shared_path(spark, "tables") == shared_path(spark, "tables")


def test_sinks_never_replace_existing_files(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException
    df = spark.createDataFrame([("a", 1)], "w string, n long")
    target = tmp_path / "taken"
    target.mkdir()
    (target / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException):
        sinks.sink_key_value(df, str(target))
    assert (target / "keep.txt").read_text() == "mine"
