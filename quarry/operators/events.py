"""Impression events: decoding JSON lines, canonical encoding and per-product reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json import (json_epoch_millis_field, json_string_field,
                                   json_string_or_integer_field, parse_json_object)
from quarry.operators.joins import join_per_key
from quarry.operators.stats import crosstab

EVENT_FIELDS = ("timestamp_ms", "ip", "cid", "sku", "action")


def _barrier(df: DataFrame, keep: tuple[str, ...], columns: list[str]) -> DataFrame:
    """The same rows through a one-row ``inline`` per row. The optimizer cannot move a later
    filter below a generator, so it cannot copy the expressions that made ``columns`` into
    that filter and evaluate them twice."""
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def decode_events(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events from JSON lines, with ``_decoded`` telling whether the line is one JSON
    object. timestamp: a JSON integer or a string of digits (epoch ms); ip, sku, action: JSON
    strings; cid: a JSON string, or a JSON integer as text. Anything else is NULL; other keys
    are ignored and values keep their case.

    Each line is parsed once, behind a generator barrier, so filters applied to the events
    later never repeat the parsing; the fields are then typed in one projection, where repeated
    sub-expressions are shared and unused fields are pruned."""
    parsed = _barrier(lines.select(*keep, parse_json_object(value).alias("_obj"), F.col(value).alias("_text")),
                      keep, ["_obj", "_text"])
    obj, text = F.col("_obj"), F.col("_text")
    ts = json_epoch_millis_field(obj, "timestamp", text)
    typed = parsed.select(
        *keep, obj.isNotNull().alias("_decoded"), ts.alias("timestamp_ms"),
        F.timestamp_millis(ts).alias("event_time"),
        json_string_field(obj, "ip").alias("ip"),
        json_string_or_integer_field(obj, "cid", text).alias("cid"),
        json_string_field(obj, "sku").alias("sku"),
        json_string_field(obj, "action").alias("action"))
    return typed


def decoded_events(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the lines that decode, as typed events."""
    return decode_events(lines, value, keep).where("_decoded").drop("_decoded")


def _hex4(n: Column) -> Column:
    return F.lpad(F.lower(F.hex(n)), 4, "0")


def _escape_char(c: Column) -> Column:
    cp = F.ascii(c)
    hexes = _hex4
    high = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
    low = F.lit(0xDC00) + F.pmod(cp - F.lit(0x10000), F.lit(0x400))
    return (F.when(c == '"', F.lit('\\"'))
            .when(c == "\\", F.lit("\\\\"))
            .when(c == "\n", F.lit("\\n")).when(c == "\r", F.lit("\\r"))
            .when(c == "\t", F.lit("\\t")).when(cp == 8, F.lit("\\b")).when(cp == 12, F.lit("\\f"))
            .when(cp >= 0x10000, F.concat(F.lit("\\u"), hexes(high), F.lit("\\u"), hexes(low)))
            .when((cp < 0x20) | (cp >= 0x7F), F.concat(F.lit("\\u"), hexes(cp)))
            .otherwise(c))


def json_quote(s: Column) -> Column:
    """A JSON string literal with every non-ASCII character as a \\u escape (surrogate pairs
    above U+FFFF), as Python's json module writes it by default."""
    # Printable ASCII without quote or backslash needs no escaping: the common case skips the
    # per-character pass.
    plain = s.rlike(r'^[ !#-\[\]-~]*\z')
    chars = F.split(s, "")
    escaped = F.array_join(F.transform(chars, _escape_char), "")
    return F.concat(F.lit('"'), F.when(plain, s).otherwise(escaped), F.lit('"'))


def encode_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical JSON lines for events with all five fields present, keys in the order
    timestamp, ip, cid, sku, action, separated by ', ' and ': '."""
    complete = events.where(F.greatest(*[F.col(c).isNull() for c in EVENT_FIELDS]) == F.lit(False))
    value = F.concat(
        F.lit('{"timestamp": '), F.col("timestamp_ms").cast("string"),
        F.lit(', "ip": '), json_quote(F.col("ip")),
        F.lit(', "cid": '), json_quote(F.col("cid")),
        F.lit(', "sku": '), json_quote(F.col("sku")),
        F.lit(', "action": '), json_quote(F.col("action")), F.lit("}"))
    return complete.select(*keep, value.alias("value"))


def sku_action_crosstab(events: DataFrame) -> DataFrame:
    """Events per (sku, action) as written, zero-filled, over events with both fields."""
    kept = events.where(F.col("sku").isNotNull() & F.col("action").isNotNull())
    return crosstab(kept, "sku", "action")


def identified(events: DataFrame) -> Column:
    """True for events with a visitor id other than 'anonymous'."""
    return F.col("cid").isNotNull() & (F.col("cid") != "anonymous")


def visitors_per_sku(events: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Exact events and HyperLogLog++ distinct identified visitors per sku. Products whose
    estimate is below ``exact_below`` get their exact count instead, from a second pass over
    just those products' (sku, cid) pairs, so small counts are never off."""
    with_sku = events.where(F.col("sku").isNotNull())
    est = with_sku.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct(F.when(identified(with_sku), F.col("cid")), rsd).alias("approx"))
    small = est.where(F.col("approx") < exact_below).select("sku")
    seen = with_sku.where(identified(with_sku)).select("sku", "cid").distinct()
    exact = (join_per_key(seen, small, ["sku"], "left_semi")
             .groupBy("sku").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "sku", "left")
            .select("sku", "n_events",
                    F.when(F.col("approx") < exact_below, F.coalesce("exact", F.lit(0)))
                    .otherwise(F.col("approx")).cast("bigint").alias("visitors")))


def action_counts(events: DataFrame) -> DataFrame:
    """Decoded events per non-NULL action as written."""
    return (events.where(F.col("action").isNotNull()).groupBy("action")
            .agg(F.count(F.lit(1)).alias("n")))
