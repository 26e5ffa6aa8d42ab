"""Alerts for subscribers whose device goes over its hourly quota, from the live message stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators.messages import is_marker, with_validation
from tessera.operators.metering import utc_hour_start

PEAKS = "id string, hour long, msg_id long, arrived long, before long, usage long"
HOUR_STATE = "ids array<string>, totals array<long>, peaks array<long>"
LOWEST = np.iinfo(np.int64).min


def new_peaks(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Messages that lift a device's total of one hour above all its earlier totals, with the peak ``before``.

    The state holds the total and the peak of every device of the group in that hour.
    """
    ids, totals, peaks = state.get if state.exists else ([], [], [])
    known = pd.DataFrame({"total": np.array(totals, dtype="int64"), "peak": np.array(peaks, dtype="int64")}, index=pd.Index(ids, dtype=object))
    events = pd.concat(batches).sort_values(["id", "arrived", "msg_id"], ignore_index=True)
    device = events["id"]
    events["usage"] = events.groupby("id")["bytes"].cumsum() + known["total"].reindex(device, fill_value=0).to_numpy()
    carried = known["peak"].reindex(device, fill_value=LOWEST).to_numpy()
    peak = np.maximum(events.groupby("id")["usage"].cummax().to_numpy(), carried)
    first = ~device.duplicated().to_numpy()
    events["before"] = np.where(first, carried, np.roll(peak, 1))
    last = ~device.duplicated(keep="last").to_numpy()
    known = pd.concat([known.drop(device[last], errors="ignore"),
                       pd.DataFrame({"total": events["usage"][last].to_numpy(), "peak": peak[last]}, index=device[last])])
    state.update((known.index.tolist(), known["total"].tolist(), known["peak"].tolist()))
    yield events[events["usage"] > events["before"]].assign(hour=key[0])[["id", "hour", "msg_id", "arrived", "before", "usage"]]


def quota_alerts(messages: DataFrame, subscribers: DataFrame, device_groups: int = 16) -> DataFrame:
    """One row per subscriber and UTC hour: the first message after which the device's bytes exceed the quota.

    ``messages`` is a stream in order of ``broker_time``, then ``msg_id``; within a micro-batch any order
    will do, and where it is cut makes no difference. Late and resent messages count, so the totals of past
    hours are kept for good. Repeated subscriber rows count once; without a quota there is no alert.

    The devices of an hour are dealt to ``device_groups`` groups, each with one state, so that Python is called
    once per group rather than per device. Take more groups for more devices, but keep the number over
    restarts. A task holds what one micro-batch brings for a group, which the source's limit per trigger bounds.
    """
    events = with_validation(messages).where(F.col("reason").isNull() & ~is_marker()).select(
        F.unix_seconds(utc_hour_start(F.col("event_time"))).alias("hour"), F.pmod(F.xxhash64("id"), F.lit(device_groups)).alias("group"),
        "id", "msg_id", F.unix_micros("broker_time").alias("arrived"), "bytes")
    peaks = events.groupBy("hour", "group").applyInPandasWithState(new_peaks, PEAKS, HOUR_STATE, "append", GroupStateTimeout.NoTimeout)
    limits = subscribers.where("quota IS NOT NULL").distinct()
    return peaks.join(limits, "id").where("before <= quota AND quota < usage").select(
        "id", "email", "quota", F.timestamp_seconds("hour").alias("timestamp"), "msg_id",
        F.timestamp_micros("arrived").alias("broker_time"), "usage")
