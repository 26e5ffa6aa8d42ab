"""Streaming metering: device messages → hourly-partitioned archive, quarantine and
5-minute byte totals appended to the metric table.

Every sink is its own streaming query with its own checkpoint, started from one source
definition. The archive and quarantine use Spark's file sink (exactly-once through its
commit log). Window totals are stateful aggregations with a 6-minute event-time watermark
in append mode, so a window is written once, after the watermark passes its end; they
reach the metric table through ``foreachBatch`` with a keyed anti-join, so a micro-batch
replayed after a failure writes nothing twice.
"""

from __future__ import annotations

import os
import threading
import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tessera.operators.messages import parse_events, quarantine
from tessera.operators.metering import METRIC_COLUMNS, PARTITION_COLUMNS, utc_date, utc_hour
from tessera.session import ROCKSDB
from tessera.sources.tables import null_safe_key_match, table_exists
from tessera.streaming.alerts import quota_alerts

MESSAGE_SCHEMA = StructType([
    StructField("msg_id", LongType()), StructField("topic", StringType()),
    StructField("topic_partition", IntegerType()), StructField("topic_offset", LongType()),
    StructField("broker_time", TimestampType()), StructField("msg_key", BinaryType()),
    StructField("value", BinaryType())])

# Metric names of the 5-minute stream totals, keyed by the event column they group on.
STREAM_METRIC_TYPES = {
    "app": "app_total_bytes",
    "id": "user_total_bytes",
    "antenna_id": "antenna_total_bytes",
}

WINDOW = "5 minutes"
WATERMARK = "6 minutes"
WATERMARK_DELAY = timedelta(minutes=6)
METRIC_KEY = ["timestamp", "id", "type"]
METRIC_DATE = "metric_date"
#: Most files that one micro-batch adds to an hour of the archive.
HOUR_FILES = 4


def message_stream(spark: SparkSession, paths: list[str], fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from files (folders, or single files) as one stream.

    Several paths are unioned, which lets a bounded replay add an end-of-input marker
    from a folder of its own.
    """
    streams = []
    for path in paths:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if os.path.isfile(path):
            base, name = os.path.split(path)
            reader = reader.option("basePath", base)
            path = os.path.join(base, name[:-1] + f"[{name[-1]}]")
        streams.append(reader.load(path))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def kafka_message_stream(spark: SparkSession, servers: str, topic: str = "devices",
                         starting_offsets: str = "earliest") -> DataFrame:
    """Messages from a Kafka topic in the same shape as ``message_stream`` (needs the Kafka
    connector on the classpath). ``msg_id`` is derived from partition and offset."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("msg_id"),
        "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_time"), F.col("key").alias("msg_key"), "value")


def with_hour_partitions(events: DataFrame) -> DataFrame:
    """Add the UTC year, month, day and hour of ``event_time`` (whatever the session zone)."""
    day = utc_date(F.col("event_time"))
    return events.select("id", "antenna_id", "bytes", "app", "event_time",
                         F.year(day).alias("year"), F.month(day).alias("month"),
                         F.dayofmonth(day).alias("day"), utc_hour(F.col("event_time")).alias("hour"))


def window_totals(events: DataFrame, key: str, metric_type: str, window: str = WINDOW,
                  watermark: str = WATERMARK) -> DataFrame:
    """Tumbling event-time window sums of ``bytes`` per ``key`` as metric rows.

    ``events`` carries an ``is_marker`` column. End-of-input markers must reach the
    watermark operator, and any filter on a plain column would be pushed below it, so
    marker groups are recognised by an aggregate (``max(is_marker)``) and dropped after
    the aggregation instead.
    """
    grouped = (events.withWatermark("event_time", watermark)
               .groupBy(F.window("event_time", window),
                        F.when(~F.col("is_marker"), F.col(key)).alias("_key"))
               .agg(F.sum("bytes").alias("value"), F.max("is_marker").alias("_marker")))
    return grouped.where(~F.col("_marker")).select(
        F.col("window.start").alias("timestamp"), F.col("_key").alias("id"),
        F.col("value").cast("bigint").alias("value"), F.lit(metric_type).alias("type"))


_TABLE_LOCK = threading.Lock()


def append_metric_rows(rows: DataFrame, path: str) -> None:
    """Append metric rows whose ``(timestamp, id, type)`` is not yet in the table.

    The table is partitioned by ``metric_date``; only the dates present in ``rows`` are
    read for the key check, so the check costs as much as the new rows' days, not the
    whole table. Appends of one process take turns from the key check to the commit, since file
    commits into one folder share its temporary area; the rows are computed before, side by side.
    """
    spark = rows.sparkSession
    rows = rows.select(*METRIC_COLUMNS).withColumn(METRIC_DATE, utc_date(F.col("timestamp")))
    new = rows.persist()
    try:
        dates = [r[0] for r in new.select(METRIC_DATE).distinct().collect()]
        with _TABLE_LOCK:
            if table_exists(spark, path):
                if not dates:
                    return
                existing = (spark.read.parquet(path).where(F.col(METRIC_DATE).isin(dates))
                            .select(*METRIC_KEY).distinct())
                new = new.join(existing, null_safe_key_match(new, existing, METRIC_KEY), "left_anti")
            new.hint("rebalance", METRIC_DATE).write.mode("append").partitionBy(METRIC_DATE).parquet(path)
    finally:
        rows.unpersist()


def read_metric_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*METRIC_COLUMNS)


def load_metric_table(rows: DataFrame, path: str) -> None:
    """Write existing metric rows (repeats and conflicts kept as they are) into a table."""
    (rows.select(*METRIC_COLUMNS).withColumn(METRIC_DATE, utc_date(F.col("timestamp")))
     .write.mode("append").partitionBy(METRIC_DATE).parquet(path))


class MetricTableSink:
    """``foreachBatch`` writer that appends each micro-batch with ``append_metric_rows``.

    Several metric queries may share one table.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        append_metric_rows(batch, self.path)


_START_LOCK = threading.Lock()
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _writer(df: DataFrame, name: str, checkpoint: str, trigger: dict | None):
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w


def _start(df: DataFrame, writer, path: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` over ``df`` with its rows and state in ``partitions``, by default one per core of the cluster.

    Every micro-batch opens and commits the state of each partition, however little it holds, so the session's
    number for batch jobs, if higher, would cost most of the time. State goes to RocksDB unless the session names
    another store than Spark's default, which keeps every open window on the heap. A checkpoint keeps the number
    and the store it began with.
    """
    spark = df.sparkSession
    with _START_LOCK:
        own = {key: spark.conf.get(key) for key in (SHUFFLE_PARTITIONS, STATE_STORE)}
        cores = max(8, spark.sparkContext.defaultParallelism)
        spark.conf.set(SHUFFLE_PARTITIONS, str(partitions or min(int(own[SHUFFLE_PARTITIONS]), cores)))
        if own[STATE_STORE].endswith(".HDFSBackedStateStoreProvider"):
            spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            return writer.start(path)
        finally:
            for key, value in own.items():
                spark.conf.set(key, value)


def start_archive(events: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Archive valid events as Parquet partitioned by UTC year/month/day/hour.

    Rows are dealt by hour first, so that a micro-batch adds at most ``HOUR_FILES`` files to an hour.
    """
    rows = with_hour_partitions(events.where(~F.col("is_marker")))
    part = F.pmod(F.xxhash64("id", "antenna_id", "event_time", "bytes"), F.lit(HOUR_FILES))
    rows = rows.repartition(*PARTITION_COLUMNS, part)
    writer = _writer(rows, "event_archive", checkpoint, trigger).format("parquet").partitionBy(*PARTITION_COLUMNS)
    return _start(rows, writer.outputMode("append"), root, partitions)


def start_quarantine(messages: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    rows = quarantine(messages)
    return _start(rows, _writer(rows, "message_quarantine", checkpoint, trigger).format("parquet").outputMode("append"), root)


def start_window_totals(events: DataFrame, key: str, metric_type: str, table: str,
                        checkpoint: str, trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    totals = window_totals(events, key, metric_type)
    writer = _writer(totals, metric_type, checkpoint, trigger).outputMode("append").foreachBatch(MetricTableSink(table))
    return _start(totals, writer, partitions=partitions)


def start_quota_alerts(messages: DataFrame, subscribers: DataFrame, root: str, checkpoint: str,
                       trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write an alert as soon as a device goes over a subscriber's hourly quota.

    The file sink and the state commit together, so a restarted query neither loses nor repeats alerts.
    """
    alerts = quota_alerts(messages, subscribers)
    return _start(alerts, _writer(alerts, "quota_alerts", checkpoint, trigger).format("parquet").outputMode("append"), root, partitions)


def start_metering_streams(messages: DataFrame, db_dir: str, storage_dir: str,
                           checkpoint_dir: str, trigger: dict | None = None,
                           metrics: dict[str, str] | None = None, archive: bool = True,
                           quarantine_sink: bool = True, partitions: int | None = None) -> list[StreamingQuery]:
    """Start the archive, quarantine and window-total queries over one message source.

    Tables: ``<db_dir>/bytes`` (metric rows); files: ``<storage_dir>/data`` (archive) and
    ``<storage_dir>/quarantine``. One checkpoint folder per query below ``checkpoint_dir``;
    restarting with the same folders resumes without loss or repeats. ``partitions`` is the number of
    state partitions, by default one per core; a stream that will move to a larger cluster can start with more.
    """
    events = parse_events(messages, keep_markers=True)
    metrics = STREAM_METRIC_TYPES if metrics is None else metrics
    table = os.path.join(db_dir, "bytes")
    queries = []
    if archive:
        queries.append(start_archive(events, os.path.join(storage_dir, "data"),
                                     os.path.join(checkpoint_dir, "archive"), trigger, partitions))
    if quarantine_sink:
        queries.append(start_quarantine(messages, os.path.join(storage_dir, "quarantine"),
                                        os.path.join(checkpoint_dir, "quarantine"), trigger))
    for key, mtype in metrics.items():
        queries.append(start_window_totals(events, key, mtype, table,
                                           os.path.join(checkpoint_dir, mtype), trigger, partitions))
    return queries


def _progress_watermark(progress: dict) -> datetime | None:
    mark = (progress or {}).get("eventTime", {}).get("watermark")
    if not mark:
        return None
    return datetime.fromisoformat(mark.replace("Z", "+00:00"))


def batch_watermark(query: StreamingQuery) -> datetime | None:
    """Watermark of the latest micro-batch that read messages; windows that ended by then dropped its events."""
    marks = [_progress_watermark(p) for p in query.recentProgress if p["numInputRows"]]
    return marks[-1] if marks else None


def drain(queries: list[StreamingQuery], final_watermark: datetime | None = None,
          timeout_s: float = 3600.0, poll_s: float = 0.2) -> None:
    """Finish a bounded replay: process everything available, then, for stateful queries,
    wait until a micro-batch has run with the watermark at or past ``final_watermark``
    (that batch emits every window closed by it). All queries are stopped afterwards.
    """
    deadline = time.monotonic() + timeout_s
    try:
        for q in queries:
            q.processAllAvailable()
        if final_watermark is not None:
            for q in queries:
                if not q.name or q.name not in STREAM_METRIC_TYPES.values():
                    continue
                while True:
                    if q.exception() is not None:
                        raise q.exception()
                    marks = [_progress_watermark(p) for p in q.recentProgress]
                    if any(m is not None and m >= final_watermark for m in marks) and \
                            not q.status["isTriggerActive"]:
                        break
                    if time.monotonic() > deadline:
                        raise TimeoutError(f"query {q.name} did not reach the final watermark")
                    time.sleep(poll_s)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries to finish; stop all and re-raise if any fails."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until_stopped(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Run until a query stops or fails; then stop the others (a failure is re-raised)."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
