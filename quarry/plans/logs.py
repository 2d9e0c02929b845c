"""Web-server log queries over ``access_log`` (one raw line per row, ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quarry.operators import logs as ops
from quarry.session import scratch_path, shared_path
from quarry.sources import catalog
from quarry.sources import access_log
from quarry.sources.access_log import FIELDS, MARKED_ACCESS_LOG_PATTERN
from quarry.sources.files import read_table

LOG_DATABASE = "log_data"
LOG_TABLE_SCHEMA = StructType([StructField(f, StringType()) for f in FIELDS])


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parses every raw line into nine text fields and loads them into the log table
    (created if absent, contents replaced); returns each raw line with its fields. Lines are
    parsed and written once: the table and the result read the same files."""
    path = scratch_path(spark, "access-log")
    access_log.parse_access_log(_lines(spark, folder)).write.parquet(path)
    app = spark.sparkContext.applicationId
    table = catalog.create_table(spark, LOG_DATABASE, "apache_log", LOG_TABLE_SCHEMA,
                                 shared_path(spark, f"warehouse-{app}/{LOG_DATABASE}.db/apache_log"))
    catalog.load_from_files(spark, table, path)
    return spark.read.parquet(path)


def format_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed log records written back as log lines."""
    return access_log.format_access_log(
        access_log.parse_access_log(_lines(spark, folder), keep_value=False))


def access_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per response status."""
    return ops.status_counts(access_log.parse_access_log(_lines(spark, folder), keep_value=False))


def top_requested_paths(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most requested paths."""
    return ops.top_paths(access_log.parse_access_log(_lines(spark, folder), keep_value=False), k)


def hourly_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct hosts, server errors and bytes per UTC hour."""
    return ops.hourly_traffic(access_log.parse_access_log(_lines(spark, folder), keep_value=False))


_P = MARKED_ACCESS_LOG_PATTERN


_GROUPS = "[" + ", ".join(f"'g{i}'" for i in range(1, 11)) + "]"

_PARSED_SQL = f"""
  parsed AS (
    SELECT value, m,
           CASE WHEN m THEN g.g1 END AS host, CASE WHEN m THEN g.g2 END AS identity,
           CASE WHEN m THEN g.g3 END AS "user", CASE WHEN m THEN g.g4 END AS time,
           CASE WHEN m THEN g.g5 END AS request, CASE WHEN m THEN g.g6 END AS status,
           CASE WHEN m THEN g.g7 END AS size,
           CASE WHEN m AND g.g8 = ' ' THEN g.g9 END AS referer,
           CASE WHEN m AND g.g8 = ' ' THEN g.g10 END AS agent
    FROM (SELECT value, regexp_matches(value, '{_P}') AS m,
                 regexp_extract(value, '{_P}', {_GROUPS}) AS g FROM access_log) l)
"""

PARSE_ACCESS_LOG_SQL = f"""
WITH {_PARSED_SQL}
SELECT value, host, identity, "user", time, request, status, size, referer, agent FROM parsed
"""

FORMAT_ACCESS_LOG_SQL = f"""
WITH {_PARSED_SQL}
SELECT concat_ws(' ', host, identity, "user", time, request, status, size)
       || CASE WHEN referer IS NOT NULL THEN ' ' || referer || ' ' || agent ELSE '' END AS value
FROM parsed WHERE m
"""

ACCESS_STATUS_COUNTS_SQL = f"""
WITH {_PARSED_SQL}
SELECT status, count(*) AS n,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END), 0)
            AS BIGINT) AS bytes
FROM parsed WHERE m GROUP BY status
"""

TOP_REQUESTED_PATHS_SQL = f"""
WITH {_PARSED_SQL},
  bare AS (
    SELECT CASE WHEN length(request) >= 2 AND starts_with(request, '"') AND ends_with(request, '"')
                THEN substr(request, 2, length(request) - 2) ELSE request END AS r
    FROM parsed WHERE m)
SELECT split_part(string_split(r, ' ')[2], '?', 1) AS path, count(*) AS n
FROM bare WHERE len(string_split(r, ' ')) = 3
GROUP BY path ORDER BY n DESC, path LIMIT 20
"""

HOURLY_TRAFFIC_REPORT_SQL = f"""
WITH {_PARSED_SQL},
  timed AS (
    SELECT *, TRY_CAST(CASE WHEN regexp_full_match(
                 time, '\\[[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}(:[0-9]{{2}}){{3}} [+-][0-9]{{4}}\\]')
               THEN try_strptime(time, '[%d/%b/%Y:%H:%M:%S %z]') END AS TIMESTAMPTZ) AS instant
    FROM parsed WHERE m)
SELECT make_timestamp((epoch_us(instant) // 3600000000) * 3600000000) AS hour_start, count(*) AS n_requests,
       count(DISTINCT host) AS n_hosts, count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]')) AS n_errors,
       sum(coalesce(TRY_CAST(size AS BIGINT), 0))::BIGINT AS bytes
FROM timed WHERE instant IS NOT NULL GROUP BY 1
"""
