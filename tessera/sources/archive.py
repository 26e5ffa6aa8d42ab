"""The hourly event archive: Parquet files partitioned by UTC ``year/month/day/hour``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metering import PARTITION_COLUMNS

ARCHIVE_COLUMNS = ["id", "antenna_id", "bytes", "app", "event_time"]


def parse_hour(hour: str | datetime) -> datetime:
    """A UTC hour from an ISO date-time (``2026-10-03T14:00Z``); minutes and seconds are dropped."""
    if isinstance(hour, str):
        text = hour.strip().replace("Z", "+00:00")
        hour = datetime.fromisoformat(text)
    if hour.tzinfo is None:
        hour = hour.replace(tzinfo=timezone.utc)
    return hour.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def hour_filter(hour: datetime):
    """Equality on the four partition columns, which lets Spark prune to one folder."""
    h = parse_hour(hour)
    return ((F.col("year") == h.year) & (F.col("month") == h.month)
            & (F.col("day") == h.day) & (F.col("hour") == h.hour))


ARCHIVE_SCHEMA = ("id string, antenna_id string, bytes long, app string, event_time timestamp, "
                  "year int, month int, day int, hour int")


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive below ``root``, partition columns included; it may hold no file yet."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root)


def archive_hour_scan(spark: SparkSession, root: str, hour: str | datetime) -> DataFrame:
    """Rows of one UTC hour, reading only that hour's partition folder.

    Rows with null partition columns never match. Columns come back in archive order
    (data columns, then partition columns) with repeated rows kept.
    """
    df = archive_scan(spark, root).where(hour_filter(hour))
    return df.select("id", "antenna_id", "bytes", "app", *PARTITION_COLUMNS, "event_time")


def write_archive(events: DataFrame, root: str, mode: str = "append") -> None:
    """Write parsed events partitioned by their UTC hour fields.

    Rows are dealt by hour before the write: a quiet hour gives one file, a busy one is split
    over several tasks.
    """
    events.hint("rebalance", *PARTITION_COLUMNS).write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(root)
