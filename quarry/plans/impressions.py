"""Impression event queries over ``impressions`` (file_name, line_no, value: one spooled line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import events as ops
from quarry.operators import visits
from quarry.session import ensure_checkpoint_dir, scratch_path
from quarry.sources.files import read_table

_KEYS = ("file_name", "line_no")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "impressions")


def decode_impressions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed events for every line that is one JSON object. Every line is parsed once and
    written, in one pass, to ``<out>/decoded=true`` (the events) or ``<out>/decoded=false``
    (the quarantine of lines that do not decode, with file_name, line_no and the raw value);
    the events are returned as stored."""
    decoded = ops.decode_events(_lines(spark, folder), "value", keep=(*_KEYS, "value"))
    root = out or scratch_path(spark, "impressions-decoded")
    (decoded.withColumnRenamed("_decoded", "decoded")
     .write.mode("errorifexists").partitionBy("decoded").parquet(root))
    stored = spark.read.schema(decoded.schema.simpleString()[7:-1].replace(":", " ").replace("_decoded", "decoded"))
    return stored.parquet(root).where("decoded").select(
        *_KEYS, "timestamp_ms", "event_time", "ip", "cid", "sku", "action")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return ops.decoded_events(_lines(spark, folder), "value", keep=_KEYS)


def encode_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical JSON lines for the complete decoded events."""
    return ops.encode_events(_events(spark, folder), keep=_KEYS)


def impression_sku_action_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled event counts by product and action."""
    return ops.sku_action_crosstab(_events(spark, folder))


def impression_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Events and approximate distinct identified visitors per product."""
    return ops.visitors_per_sku(_events(spark, folder))


def _delivered_once(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events, where lines with equal text are one event that was delivered again."""
    return ops.decoded_events(_lines(spark, folder).select("value").distinct())


def visitor_sessions(spark: SparkSession, folder: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Visits of identified visitors, separated by ``gap_ms`` without an event, with purchases."""
    return visits.visitor_sessions(_delivered_once(spark, folder), gap_ms)


def product_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors per product who viewed it, then put it in the cart, then bought it."""
    ensure_checkpoint_dir(spark)
    return visits.conversion_funnel(_delivered_once(spark, folder).checkpoint())


def abandoned_carts(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """Products that identified visitors left in their carts for a day or longer."""
    return visits.abandoned_carts(_events(spark, folder), as_of_ms)


_DECODE_SQL = """
  obj AS (
    SELECT file_name, line_no, j, coalesce(json_type(j) = 'OBJECT', false)
           AND starts_with(ltrim(j), '{') AND ends_with(rtrim(j), '}') AS ok
    FROM (SELECT file_name, line_no, CASE WHEN json_valid(value) THEN value END AS j
          FROM impressions) v),
  ev AS (
    SELECT file_name, line_no,
           CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT)
                WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS timestamp_ms,
           CASE WHEN json_type(j, '$.ip') = 'VARCHAR' THEN json_extract_string(j, '$.ip') END AS ip,
           CASE WHEN json_type(j, '$.cid') = 'VARCHAR' THEN json_extract_string(j, '$.cid')
                WHEN json_type(j, '$.cid') IN ('UBIGINT', 'BIGINT')
                THEN json_extract(j, '$.cid')::VARCHAR END AS cid,
           CASE WHEN json_type(j, '$.sku') = 'VARCHAR' THEN json_extract_string(j, '$.sku') END AS sku,
           CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END AS action
    FROM obj WHERE ok)
"""

DECODE_IMPRESSIONS_SQL = f"""
WITH {_DECODE_SQL}
SELECT file_name, line_no, timestamp_ms, make_timestamp(timestamp_ms * 1000) AS event_time,
       ip, cid, sku, action FROM ev
"""

IMPRESSION_SKU_ACTION_CROSSTAB_SQL = f"""
WITH {_DECODE_SQL},
  kept AS (SELECT sku, action FROM ev WHERE sku IS NOT NULL AND action IS NOT NULL)
SELECT s.sku, a.action,
       (SELECT count(*) FROM kept k WHERE k.sku = s.sku AND k.action = a.action) AS n
FROM (SELECT DISTINCT sku FROM kept) s, (SELECT DISTINCT action FROM kept) a
"""

VISITOR_SESSIONS_SQL = f"""
WITH once AS (SELECT min(file_name) AS file_name, min(line_no) AS line_no, value FROM impressions GROUP BY value),
  {_DECODE_SQL.replace("FROM impressions", "FROM once")},
  seen AS (SELECT cid, timestamp_ms AS t, lower(action) = 'purchase' AS bought FROM ev
           WHERE timestamp_ms IS NOT NULL AND cid <> 'anonymous'),
  cut AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY cid ORDER BY t) > 1800000, true)::INT AS new FROM seen),
  numbered AS (SELECT *, sum(new) OVER (PARTITION BY cid ORDER BY t) AS visit FROM cut)
SELECT cid, make_timestamp(min(t) * 1000) AS session_start, make_timestamp(max(t) * 1000) AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE bought) AS n_purchases
FROM numbered GROUP BY cid, visit
"""

PRODUCT_CONVERSION_FUNNEL_SQL = f"""
WITH once AS (SELECT min(file_name) AS file_name, min(line_no) AS line_no, value FROM impressions GROUP BY value),
  {_DECODE_SQL.replace("FROM impressions", "FROM once")},
  seen AS (SELECT cid, upper(sku) AS sku, lower(action) AS action, timestamp_ms AS t FROM ev
           WHERE timestamp_ms IS NOT NULL AND cid <> 'anonymous' AND sku IS NOT NULL AND action IS NOT NULL),
  viewed AS (SELECT cid, sku, min(t) AS t FROM seen WHERE action = 'view' GROUP BY cid, sku),
  carted AS (SELECT s.cid, s.sku, min(s.t) AS t FROM seen s JOIN viewed v USING (cid, sku)
             WHERE s.action = 'add_cart' AND s.t >= v.t GROUP BY s.cid, s.sku),
  bought AS (SELECT s.cid, s.sku, min(s.t) AS t FROM seen s JOIN carted c USING (cid, sku)
             WHERE s.action = 'purchase' AND s.t >= c.t GROUP BY s.cid, s.sku)
SELECT v.sku, count(*) AS n_viewed, count(c.t) AS n_carted, count(b.t) AS n_purchased
FROM viewed v LEFT JOIN carted c USING (cid, sku) LEFT JOIN bought b USING (cid, sku) GROUP BY v.sku
"""

HOURLY_EVENTS_SQL = f"""
WITH once AS (SELECT min(file_name) AS file_name, min(line_no) AS line_no, value FROM impressions GROUP BY value),
  {_DECODE_SQL.replace("FROM impressions", "FROM once")}
SELECT make_timestamp((timestamp_ms - timestamp_ms % 3600000) * 1000) AS hour_start, action, count(*) AS n
FROM ev WHERE timestamp_ms IS NOT NULL AND action IS NOT NULL GROUP BY 1, 2
"""

ABANDONED_CARTS_SQL = f"""
WITH {_DECODE_SQL},
  seen AS (SELECT cid, upper(sku) AS sku, lower(action) AS action, timestamp_ms AS t FROM ev
           WHERE timestamp_ms IS NOT NULL AND cid <> 'anonymous' AND sku IS NOT NULL AND action IS NOT NULL),
  latest AS (SELECT DISTINCT ON (cid, sku) cid, sku, action, t FROM seen
             WHERE action IN ('add_cart', 'remove_cart', 'purchase') ORDER BY cid, sku, t DESC, action = 'add_cart')
SELECT cid, sku, make_timestamp(t * 1000) AS left_at FROM latest
WHERE action = 'add_cart' AND t <= (SELECT max(t) FROM seen) - 86400000
"""
