"""Hourly metering jobs: archive hour → hourly totals → quota violations → tables.

Each function that takes ``(spark, tables_dir)`` reads the input tables from a folder of
Parquet tables (``<name>.parquet``) and returns the result DataFrame.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from tessera.operators import metering as m
from tessera.session import fresh_dir, read_table
from tessera.sources.archive import archive_hour_scan, archive_scan, parse_hour, hour_filter
from tessera.sources.tables import append_new_rows, overwrite_partitions, read_or_empty

USER_TABLE_SCHEMA = StructType([
    StructField("id", StringType()), StructField("name", StringType()),
    StructField("email", StringType()), StructField("quota", LongType())])

HOUR_KEY = "hour_key"

DONE_HOURS_SCHEMA = StructType([StructField(HOUR_KEY, StringType()), StructField("archive_rows", LongType()),
                                StructField("finished_at", TimestampType())])
METRIC_SCHEMA = f"timestamp timestamp, id string, value long, type string, {HOUR_KEY} string"
LIMIT_SCHEMA = f"email string, usage long, quota long, timestamp timestamp, {HOUR_KEY} string"


def hourly_bytes_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per device and UTC hour over the whole archive."""
    return m.hourly_bytes_by_user(read_table(spark, tables_dir, "usage_archive"))


def hourly_bytes_by_antenna(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per antenna and UTC hour over the whole archive."""
    return m.hourly_bytes_by_antenna(read_table(spark, tables_dir, "usage_archive"))


def hourly_bytes_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per app and UTC hour over the whole archive."""
    return m.hourly_bytes_by_app(read_table(spark, tables_dir, "usage_archive"))


def hourly_metrics_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hourly totals as one long metric table."""
    return m.hourly_metrics(read_table(spark, tables_dir, "usage_archive"))


def hourly_quota_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device-hour above its subscriber's quota, over all hours."""
    archive = read_table(spark, tables_dir, "usage_archive")
    users = read_table(spark, tables_dir, "subscribers")
    return m.quota_violations(m.hourly_bytes_by_user(archive), users)


def _with_hour_key(df: DataFrame) -> DataFrame:
    hour = F.lpad(m.utc_hour(F.col("timestamp")).cast("string"), 2, "0")
    return df.withColumn(HOUR_KEY, F.concat(m.utc_date(F.col("timestamp")).cast("string"), F.lit("T"), hour))


def provision_users(spark: SparkSession, subscribers: DataFrame, db_dir: str,
                    table: str = "user_metadata") -> DataFrame:
    """Create the user table if absent and add the subscriber rows it does not hold yet.

    Exact repeated rows are stored once; a second run, or a run after a partial load,
    adds nothing. Returns the table after the load.
    """
    path = os.path.join(db_dir, table)
    rows = subscribers.select(*[F.col(f.name).cast(f.dataType) for f in USER_TABLE_SCHEMA])
    append_new_rows(spark, rows, path)
    return spark.read.parquet(path)


def subscriber_provisioning(spark: SparkSession, tables_dir: str, db_dir: str | None = None) -> DataFrame:
    """Load the subscribers table into a user table in ``db_dir`` (a new folder by default)."""
    db_dir = db_dir or fresh_dir(spark, "db")
    return provision_users(spark, read_table(spark, tables_dir, "subscribers"), db_dir)


def _replace_hours(rows: DataFrame, hours: list[datetime], path: str) -> None:
    """Replace the rows of exactly these hours. An hour keeps one row without a timestamp, so that
    hours which no longer have any result are replaced as well; readers leave that row out."""
    spark = rows.sparkSession
    blank = spark.createDataFrame([(_key(h),) for h in hours], f"{HOUR_KEY} string")
    keyed = _with_hour_key(rows)
    overwrite_partitions(keyed.unionByName(blank, allowMissingColumns=True), path, [HOUR_KEY])


def _key(hour: datetime) -> str:
    return hour.strftime("%Y-%m-%dT%H")


def _write_hour_tables(archive: DataFrame, users: DataFrame, db_dir: str, hours: list[datetime]) -> None:
    violations = m.quota_violations(m.hourly_bytes_by_user(archive), users)
    _replace_hours(m.hourly_metrics(archive), hours, os.path.join(db_dir, "bytes_hourly"))
    _replace_hours(violations, hours, os.path.join(db_dir, "user_quota_limit"))


def _users_table(spark: SparkSession, db_dir: str, table: str = "user_metadata") -> DataFrame:
    return read_or_empty(spark, os.path.join(db_dir, table), USER_TABLE_SCHEMA)


def read_bytes_hourly(spark: SparkSession, db_dir: str, hour: str | datetime | None = None) -> DataFrame:
    """Rows of table ``bytes_hourly``, optionally of one hour only (a partition read)."""
    df = spark.read.schema(METRIC_SCHEMA).parquet(os.path.join(db_dir, "bytes_hourly")).where("timestamp IS NOT NULL")
    if hour is not None:
        df = df.where(F.col(HOUR_KEY) == _key(parse_hour(hour)))
    return df.select(*m.METRIC_COLUMNS)


def read_quota_limits(spark: SparkSession, db_dir: str) -> DataFrame:
    """Rows of table ``user_quota_limit``."""
    path = os.path.join(db_dir, "user_quota_limit")
    return (spark.read.schema(LIMIT_SCHEMA).parquet(path).where("timestamp IS NOT NULL")
            .select("email", "usage", "quota", "timestamp"))


def run_hourly_metering(spark: SparkSession, db_dir: str, archive_root: str,
                        hour: str | datetime) -> DataFrame:
    """The hourly batch job for one UTC hour.

    Reads only that hour's archive partition and the user table in ``db_dir``, then
    replaces that hour's rows in tables ``bytes_hourly`` and ``user_quota_limit``
    (dynamic partition overwrite keyed by the hour), so a rerun never doubles rows, results
    that no longer hold disappear, and other hours stay untouched. An hour without events gives
    no rows. Returns ``bytes_hourly`` for the hour.
    """
    archive = archive_hour_scan(spark, archive_root, hour)
    _write_hour_tables(archive, _users_table(spark, db_dir), db_dir, [parse_hour(hour)])
    return read_bytes_hourly(spark, db_dir, hour)


def archive_hours(spark: SparkSession, archive_root: str) -> dict[datetime, int]:
    """UTC hours that hold archive rows with all partition columns set, and how many rows."""
    parts = archive_scan(spark, archive_root).groupBy(*m.PARTITION_COLUMNS).count().dropna().collect()
    return {datetime(r["year"], r["month"], r["day"], r["hour"]): r["count"] for r in parts}


def run_hourly_backfill(spark: SparkSession, db_dir: str, archive_root: str,
                        hours_per_run: int = 24) -> DataFrame:
    """Run the hourly job for every archive hour, resumable after a stop.

    Hours are processed in batches of ``hours_per_run``: each batch is one Spark job that
    reads only its hours' partitions and replaces their rows, then records the hours with
    their archive rows in table ``finished_hours``. A restarted backfill skips recorded hours
    unless late events have reached their archive since; a batch that was cut off before it was
    recorded is simply replaced when rerun.
    """
    done_path = os.path.join(db_dir, "finished_hours")
    done = {(r[HOUR_KEY], r["archive_rows"]) for r in read_or_empty(spark, done_path, DONE_HOURS_SCHEMA)
            .groupBy(HOUR_KEY).agg(F.max("archive_rows").alias("archive_rows")).collect()}
    rows = archive_hours(spark, archive_root)
    todo = [h for h in sorted(rows) if (_key(h), rows[h]) not in done]
    users = _users_table(spark, db_dir)
    for start in range(0, len(todo), hours_per_run):
        batch = todo[start:start + hours_per_run]
        archive = archive_scan(spark, archive_root).where(reduce(or_, map(hour_filter, batch)))
        _write_hour_tables(archive, users, db_dir, batch)
        marks = spark.createDataFrame([(_key(h), rows[h]) for h in batch], [HOUR_KEY, "archive_rows"])
        append_new_rows(spark, marks.withColumn("finished_at", F.current_timestamp()),
                        done_path, keys=[HOUR_KEY, "archive_rows"])
    return read_bytes_hourly(spark, db_dir)
