"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 'yyyy-MM-dd HH:mm:ss': four-digit year, two digits for every other field.
STRICT_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def parse_strict_datetime(text: Column | str) -> Column:
    """A timestamp without time zone from text written exactly as 'yyyy-MM-dd HH:mm:ss' that
    names a real calendar time; NULL for any other text (other layouts, Feb 30, hour 24)."""
    c = F.col(text) if isinstance(text, str) else text
    parts = [F.regexp_extract(c, STRICT_DATETIME, i).cast("int") for i in range(1, 6)]
    seconds = F.regexp_extract(c, STRICT_DATETIME, 6).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(*parts, seconds)
    ok = c.rlike(STRICT_DATETIME) & (F.regexp_extract(c, STRICT_DATETIME, 6).cast("int") < 60)
    return F.when(ok, made)


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant)."""
    c = F.col(millis) if isinstance(millis, str) else millis
    return F.timestamp_millis(c)
