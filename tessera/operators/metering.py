"""Hourly usage metering over the event archive.

The archive holds one row per device event with the UTC hour in the partition columns
``year, month, day, hour``. Totals are long-format metric rows ``(timestamp, id, value, type)``
where ``timestamp`` is the start of the UTC hour and ``type`` names the metric.

All totals are sums, so Spark aggregates them partially inside each map task before the
shuffle: a device that sends a third of all events still contributes one row per map task
and hour, never a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMNS = ["year", "month", "day", "hour"]

# Metric names written by the hourly batch job, keyed by the archive column they group on.
HOURLY_METRIC_TYPES = {
    "id": "user_bytes_total",
    "antenna_id": "antenna_bytes_total",
    "app": "app_bytes_total",
}

METRIC_COLUMNS = ["timestamp", "id", "value", "type"]


def hour_start(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """UTC timestamp of the start of the hour given by its calendar fields."""
    return F.make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of the day of ``ts``, whatever the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def _partition_present() -> Column:
    cond = None
    for name in PARTITION_COLUMNS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def hourly_bytes(archive: DataFrame, key: str, metric_type: str) -> DataFrame:
    """Sum of ``bytes`` per UTC hour and ``key`` as metric rows of type ``metric_type``.

    Rows with a null partition column, key or byte count are ignored; repeated rows count.
    """
    totals = (archive
              .where(_partition_present() & F.col(key).isNotNull() & F.col("bytes").isNotNull())
              .groupBy(*PARTITION_COLUMNS, key)
              .agg(F.sum("bytes").alias("value")))
    return totals.select(
        hour_start(*[F.col(c) for c in PARTITION_COLUMNS]).alias("timestamp"),
        F.col(key).alias("id"),
        F.col("value").cast("bigint").alias("value"),
        F.lit(metric_type).alias("type"))


def hourly_bytes_by_user(archive: DataFrame) -> DataFrame:
    """Total bytes per device and UTC hour (metric ``user_bytes_total``)."""
    return hourly_bytes(archive, "id", HOURLY_METRIC_TYPES["id"])


def hourly_bytes_by_antenna(archive: DataFrame) -> DataFrame:
    """Total bytes per antenna and UTC hour (metric ``antenna_bytes_total``)."""
    return hourly_bytes(archive, "antenna_id", HOURLY_METRIC_TYPES["antenna_id"])


def hourly_bytes_by_app(archive: DataFrame) -> DataFrame:
    """Total bytes per app and UTC hour (metric ``app_bytes_total``)."""
    return hourly_bytes(archive, "app", HOURLY_METRIC_TYPES["app"])


def hourly_metrics(archive: DataFrame, metric_types: dict[str, str] | None = None) -> DataFrame:
    """All hourly totals in one long metric table, from a single scan and a single shuffle.

    Each event is unpivoted into one ``(type, id)`` pair per metric before grouping, which is
    the same as a union of the per-metric aggregates but reads the archive once.
    """
    metric_types = metric_types or HOURLY_METRIC_TYPES
    pairs = F.array(*[
        F.struct(F.lit(mtype).alias("type"), F.col(col).alias("id"))
        for col, mtype in metric_types.items()])
    totals = (archive
              .where(_partition_present() & F.col("bytes").isNotNull())
              .select(*PARTITION_COLUMNS, "bytes", F.inline(pairs))
              .where(F.col("id").isNotNull())
              .groupBy(*PARTITION_COLUMNS, "type", "id")
              .agg(F.sum("bytes").alias("value")))
    return totals.select(
        hour_start(*[F.col(c) for c in PARTITION_COLUMNS]).alias("timestamp"),
        "id", F.col("value").cast("bigint").alias("value"), "type")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (a shuffle on every column)."""
    return df.dropDuplicates()


def quota_violations(user_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Hours in which a device used more than its subscriber's quota.

    ``user_totals`` are ``hourly_bytes_by_user`` rows; ``users`` has ``id, email, quota``.
    Exact repeated user rows count once; usage equal to the quota is no violation and
    devices without a user row drop out (inner join). The join is an equi-join on ``id``
    with the quota test as a residual condition, so Spark plans a hash join; adaptive
    execution turns it into a broadcast join only when the user side is measured small.
    """
    quota_users = (distinct_rows(users).where(F.col("quota").isNotNull())
                   .select("id", "email", "quota"))
    joined = user_totals.alias("t").join(
        quota_users.alias("u"),
        (F.col("t.id") == F.col("u.id")) & (F.col("t.value") > F.col("u.quota")),
        "inner")
    return joined.select(
        F.col("u.email").alias("email"),
        F.col("t.value").alias("usage"),
        F.col("u.quota").alias("quota"),
        F.col("t.timestamp").alias("timestamp"))


# DuckDB statements stating what the hourly metering queries return over the raw tables.
HOURLY_BYTES_BY_USER_SQL = """
SELECT make_timestamp(year, month, day, hour, 0, 0.0) AS timestamp, id,
       CAST(sum(bytes) AS BIGINT) AS value, 'user_bytes_total' AS type
FROM usage_archive
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
  AND id IS NOT NULL AND bytes IS NOT NULL
GROUP BY year, month, day, hour, id
"""

HOURLY_BYTES_BY_ANTENNA_SQL = """
SELECT make_timestamp(year, month, day, hour, 0, 0.0) AS timestamp, antenna_id AS id,
       CAST(sum(bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type
FROM usage_archive
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
  AND antenna_id IS NOT NULL AND bytes IS NOT NULL
GROUP BY year, month, day, hour, antenna_id
"""

HOURLY_BYTES_BY_APP_SQL = """
SELECT make_timestamp(year, month, day, hour, 0, 0.0) AS timestamp, app AS id,
       CAST(sum(bytes) AS BIGINT) AS value, 'app_bytes_total' AS type
FROM usage_archive
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
  AND app IS NOT NULL AND bytes IS NOT NULL
GROUP BY year, month, day, hour, app
"""

HOURLY_METRICS_ALL_SQL = (
    HOURLY_BYTES_BY_USER_SQL + " UNION ALL " + HOURLY_BYTES_BY_ANTENNA_SQL
    + " UNION ALL " + HOURLY_BYTES_BY_APP_SQL)

HOURLY_QUOTA_VIOLATIONS_SQL = """
WITH t AS (""" + HOURLY_BYTES_BY_USER_SQL + """),
u AS (SELECT DISTINCT * FROM subscribers)
SELECT u.email, t.value AS usage, u.quota, t.timestamp
FROM t JOIN u ON t.id = u.id AND u.quota IS NOT NULL AND t.value > u.quota
"""

HOURLY_METRICS_ALL_SQL_FOR_HOUR = (
    "SELECT * FROM (" + HOURLY_METRICS_ALL_SQL + ") WHERE timestamp = TIMESTAMP '2026-10-03 14:00:00'")

SUBSCRIBER_PROVISIONING_SQL = "SELECT DISTINCT id, name, email, quota FROM subscribers"
