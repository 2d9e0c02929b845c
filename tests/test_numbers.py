"""Exact rounding of ratios at sizes where floating point and decimal quotients round wrongly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import ratio_half_up

PAIRS = [(50_000, 10_000_001), (-50_000, 10_000_001), (29, 200), (-29, 200), (1, 3), (0, 7), (5_000_000, 10_000_001),
         (1, 200), (2**45, 3), (7, 0), (None, 3)]


@pytest.mark.parametrize("decimals", [0, 2])
def test_ratios_round_half_up(spark, decimals):
    rows = spark.createDataFrame(PAIRS, "a bigint, b bigint").select("a", "b", ratio_half_up("a", "b", decimals).alias("r"))
    for a, b, r in rows.collect():
        if a is None or not b:
            assert r is None
            continue
        unit = 10**decimals
        whole = (2 * unit * abs(a) + b) // (2 * b) / unit
        assert r == (-whole if a < 0 else whole), (a, b)
    assert rows.where("a = 50000").first().r == 0 and rows.where(F.col("b") == 0).first().r is None
