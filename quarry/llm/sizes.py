"""Choosing a join by the measured size of a side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def broadcast_if_small(rows: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """The rows, computed once, and sent to every task if there are at most ``most_rows`` of them.
    For narrow rows that meet long texts: a larger side is joined by a shuffle as usual."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most_rows else rows
