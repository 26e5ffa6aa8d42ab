"""Message parsing, metric-table reconciliation, quota alerts and late-event analysis over tables.

The streaming jobs themselves live in ``tessera.streaming``; the batch queries here use the same
parsing and windowing rules on stored tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as msg
from tessera.operators.metering import utc_hour_start
from tessera.session import fresh_dir, read_table, table_path
from tessera.streaming import metering as sm

DIMENSIONS = {"user": ("user_total_bytes", "user_bytes_total"),
              "antenna": ("antenna_total_bytes", "antenna_bytes_total"),
              "app": ("app_total_bytes", "app_bytes_total")}


def device_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.parse_events(read_table(spark, tables_dir, "device_messages"))


def invalid_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.quarantine(read_table(spark, tables_dir, "device_messages"))


def resent_usage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far resent device messages inflate hourly usage, and the quota violations that they alone cause."""
    return msg.resent_usage(read_table(spark, tables_dir, "device_messages"), read_table(spark, tables_dir, "subscribers"))


def stream_quota_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for devices over their hourly quota, from the stored messages read as a stream.

    Alerts and checkpoint are kept below ``out_dir``; with the same folder a later call reads only new messages.
    """
    out = out_dir or fresh_dir(spark, "quota_alerts")
    alerts = os.path.join(out, "alerts")
    sm.await_all([sm.start_quota_alerts(
        sm.message_stream(spark, [table_path(tables_dir, "device_messages")]), read_table(spark, tables_dir, "subscribers"),
        alerts, os.path.join(out, "checkpoint"), trigger={"availableNow": True})])
    return spark.read.parquet(alerts)


def reconcile_metrics(metrics: DataFrame) -> DataFrame:
    """Per UTC hour, dimension and id: the 5-minute stream totals against the hourly batch
    total, listing keys where a side is missing or the totals differ.

    Exact repeated rows count once. Both sides are aggregated to (hour, dimension, id)
    first, so the full outer join is between two aggregated tables.
    """
    rows = metrics.dropDuplicates()
    kind = F.lit(None).cast("string")
    side = F.lit(None).cast("string")
    for dim, (five, hourly) in DIMENSIONS.items():
        kind = F.when(F.col("type").isin(five, hourly), F.lit(dim)).otherwise(kind)
        side = (F.when(F.col("type") == five, F.lit("five"))
                .when(F.col("type") == hourly, F.lit("hour")).otherwise(side))
    tagged = rows.select(utc_hour_start(F.col("timestamp")).alias("hour"), kind.alias("dimension"),
                         side.alias("side"), "id", "value", "timestamp").where(F.col("dimension").isNotNull())
    five = (tagged.where(F.col("side") == "five").groupBy("hour", "dimension", "id")
            .agg(F.sum("value").alias("five_minute_total")))
    hourly = (tagged.where((F.col("side") == "hour") & (F.col("timestamp") == F.col("hour")))
              .groupBy("hour", "dimension", "id").agg(F.sum("value").alias("hourly_total")))
    both = five.join(hourly, ["hour", "dimension", "id"], "full_outer")
    diff = F.col("five_minute_total") - F.col("hourly_total")
    return (both.where(F.col("five_minute_total").isNull() | F.col("hourly_total").isNull() | (diff != 0))
            .select("hour", "dimension", "id", F.col("five_minute_total").cast("bigint"),
                    F.col("hourly_total").cast("bigint"), diff.cast("bigint").alias("difference")))


def metric_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_metrics(read_table(spark, tables_dir, "usage_metrics"))


def late_event_losses(events: DataFrame, streamed: DataFrame) -> DataFrame:
    """What late events cost: per app and 5-minute window the stream's total, the bytes of all valid
    ``events``, and the bytes that arrived after the window had closed.

    ``streamed`` are the stream's metric rows for apps; a window that it never emitted has total 0.
    """
    start = F.window("event_time", "5 minutes").start.alias("timestamp")
    every = (events.groupBy(start, F.col("app").alias("id"))
             .agg(F.sum("bytes").alias("all_bytes"), F.count("*").alias("events")))
    own = streamed.select("timestamp", "id", F.col("value").alias("total"))
    return (every.join(own, ["timestamp", "id"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
            .select("timestamp", "id", "events", "total", "all_bytes",
                    (F.col("all_bytes") - F.col("total")).alias("dropped")))


def late_events(events: DataFrame, losses: DataFrame) -> DataFrame:
    """The events that a 5-minute window stream dropped, each with the totals of its window.

    ``events`` carry the ``watermark`` of the micro-batch that read them: an event is dropped if its window had
    ended by then. ``losses`` are the rows of ``late_event_losses``; a window that lost nothing has one row without an event.
    """
    window = F.window("event_time", "5 minutes")
    late = events.withColumn("_window", window).where(F.col("_window.end") <= F.col("watermark")).select(
        F.col("_window.start").alias("timestamp"), F.col("app").alias("id"), "msg_id", "event_time", "bytes", "watermark")
    return losses.join(late, ["timestamp", "id"], "left")


QUOTA_ALERTS_SQL = msg._CHECK + """,
e AS (SELECT json_extract_string(js, '$.id') AS id, CAST(json_extract(js, '$.bytes') AS BIGINT) AS bytes, msg_id, m.broker_time,
             date_trunc('hour', make_timestamp(CAST(json_extract(js, '$.timestamp') AS BIGINT) * 1000000)) AS timestamp
      FROM t JOIN device_messages m USING (msg_id) WHERE reason IS NULL),
r AS (SELECT *, CAST(sum(bytes) OVER (PARTITION BY id, timestamp ORDER BY broker_time, msg_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS usage FROM e)
SELECT s.id, s.email, s.quota, r.timestamp, r.msg_id, r.broker_time, r.usage
FROM (SELECT DISTINCT * FROM subscribers) s JOIN r ON s.id = r.id AND r.usage > s.quota
QUALIFY row_number() OVER (PARTITION BY s.id, s.name, s.email, s.quota, r.timestamp ORDER BY r.broker_time, r.msg_id) = 1
"""

METRIC_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM usage_metrics),
t AS (SELECT date_trunc('hour', timestamp) AS hour,
             CASE WHEN type IN ('user_total_bytes','user_bytes_total') THEN 'user'
                  WHEN type IN ('antenna_total_bytes','antenna_bytes_total') THEN 'antenna'
                  WHEN type IN ('app_total_bytes','app_bytes_total') THEN 'app' END AS dimension,
             type LIKE '%_total_bytes' AS five, id, value, timestamp FROM r),
f AS (SELECT hour, dimension, id, CAST(sum(value) AS BIGINT) AS v FROM t WHERE five AND dimension IS NOT NULL GROUP BY ALL),
h AS (SELECT hour, dimension, id, CAST(sum(value) AS BIGINT) AS v FROM t WHERE NOT five AND dimension IS NOT NULL AND timestamp = hour GROUP BY ALL)
SELECT coalesce(f.hour, h.hour) AS hour, coalesce(f.dimension, h.dimension) AS dimension, coalesce(f.id, h.id) AS id,
       f.v AS five_minute_total, h.v AS hourly_total, f.v - h.v AS difference
FROM f FULL OUTER JOIN h ON f.hour = h.hour AND f.dimension = h.dimension AND f.id = h.id
WHERE f.v IS NULL OR h.v IS NULL OR f.v <> h.v
"""
