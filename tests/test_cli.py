"""The command-line runner writes a query's whole result."""

from __future__ import annotations


def test_runner_writes_result(spark, small, tmp_path):
    from quarry.__main__ import main
    out = str(tmp_path / "counts")
    main(["flights.airline_flight_counts", small, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["airline_code", "num_flights"]
    assert written.count() == spark.read.parquet(f"{small}/flights.parquet").select("airline_code").distinct().count()
