"""Web-server log reports over parsed access-log fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def status_counts(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per response status over lines that parsed; a size that is not
    digits ('-' or empty) counts 0 bytes."""
    size = F.when(F.col("size").rlike(r"^[0-9]+$"), F.col("size").try_cast("bigint"))
    return (parsed.where(F.col("host").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes")))


def request_paths(parsed: DataFrame) -> DataFrame:
    """The requested path of every parsed line whose request (without its surrounding quotes)
    is exactly three space-separated parts; cut before the first '?'."""
    req = F.col("request")
    bare = F.when(req.startswith('"') & req.endswith('"') & (F.length(req) >= 2),
                  F.expr("substring(request, 2, length(request) - 2)")).otherwise(req)
    parts = F.split(bare, " ", -1)
    return (parsed.where(F.col("host").isNotNull())
            .select(parts.alias("p")).where(F.size("p") == 3)
            .select(F.substring_index(F.get(F.col("p"), 1), "?", 1).alias("path")))


def top_paths(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested paths, ties by path in code-point order."""
    return (request_paths(parsed).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("path")).limit(k))


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
LOG_TIME = (r"\A\[[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-5][0-9]:[0-5][0-9] "
            r"[+-]([01][0-9]|2[0-3])[0-5][0-9]\]\z")


def log_time(text: Column) -> Column:
    """Epoch seconds of a time written exactly like ``[31/Jan/2014:23:10:00 -0800]``, with the offset
    applied; NULL for other texts and for times that don't exist. Each part has its fixed place in such a text."""
    def number(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(text, 5, 3)).cast("int")
    local = F.unix_seconds(F.try_make_timestamp(number(9, 4), month, number(2), number(14), number(17), number(20), F.lit("UTC")))
    offset = (number(24) * 60 + number(26)) * 60
    return F.when(text.rlike(LOG_TIME), local - F.when(F.substring(text, 23, 1) == "-", -offset).otherwise(offset))


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    """Load per UTC hour: requests, distinct hosts, server errors and bytes served. The lines of a host in an
    hour are first summed up in one row, so counting hosts doesn't gather the lines of a busy one.

    Lines without a host or a real time are left out after that first sum. A filter on the lines would be moved
    before the parsing of their text, and would parse it again for every part of the time."""
    size = F.coalesce(F.col("size").try_cast("bigint"), F.lit(0))
    at = F.when(F.col("host").isNotNull(), log_time(F.col("time")))
    per_host = (parsed.select("host", "status", size.alias("size"), at.alias("at"))
                .groupBy((F.col("at") - F.pmod("at", F.lit(3600))).alias("hour"), "host")
                .agg(F.count("at").alias("n"), F.count_if(F.col("status").rlike(r"\A5[0-9]{2}\z")).alias("errors"),
                     F.sum(F.when(F.col("at").isNotNull(), F.col("size"))).alias("bytes"))
                .where("n > 0"))
    return per_host.groupBy(F.timestamp_seconds("hour").alias("hour_start")).agg(
        F.sum("n").alias("n_requests"), F.count("*").alias("n_hosts"), F.sum("errors").alias("n_errors"),
        F.sum("bytes").alias("bytes"))
