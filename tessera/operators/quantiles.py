"""Exact quantiles and ranks of groups of any size, in bounded memory per task.

Built-in exact percentiles keep every distinct value of a group in one aggregation buffer,
which fails for a large group of a high-cardinality column. Quantiles are found by counting
instead, in a few passes that leave the values where they are, with linear interpolation at
position (n − 1)·p of the sorted values. Ranks of all values need them sorted, which many
tasks share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Steps that a range is counted by in one pass.
BUCKETS = 1 << 16
MAX_DOUBLE = 1.7976931348623157e308


def ranked_values(df: DataFrame, keys: Sequence[str], value: str,
                  partitions: int | None = None) -> DataFrame:
    """Every non-null value with its 0-based rank within its group and the group size ``n``
    (columns ``*keys, _v, _rank, n``). Ranks come from per-partition counts over balanced,
    range-partitioned data, so no task sorts more than one partition."""
    keys = list(keys)
    spark = df.sparkSession
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    ranged = cut_lineage(vals.withColumn("_tie", F.rand(7))
                         .repartitionByRange(parts, *keys, "_v", "_tie").sortWithinPartitions(*keys, "_v")
                         .select(*keys, "_v", F.spark_partition_id().alias("_pid")))
    counts = ranged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(*keys)).alias("n"))
    local = Window.partitionBy("_pid", *keys).orderBy("_v")
    return ranged.join(offsets, [*keys, "_pid"]).select(
        *keys, "_v", (F.row_number().over(local) - 1 + F.col("_off")).alias("_rank"), "n")


def bucket(value: Column, low: Column, high: Column) -> Column:
    """Place of ``value`` among ``BUCKETS`` equal steps from ``low`` to ``high``; infinities and NaN have
    places of their own, NaN last."""
    low, high = F.greatest(low, F.lit(-MAX_DOUBLE)), F.least(high, F.lit(MAX_DOUBLE))
    share = F.when(high - low <= MAX_DOUBLE, (value - low) / (high - low)).otherwise(
        (value / 2 - low / 2) / (high / 2 - low / 2))
    return (F.when(F.isnan(value), BUCKETS + 2).when(value > MAX_DOUBLE, BUCKETS + 1).when(value < -MAX_DOUBLE, -1)
            .otherwise(F.floor(share * BUCKETS)))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """One row per group with ``n`` and ``q`` (an array of the quantiles at ``probs``).

    Null values are skipped; groups without values or with a null key do not appear. The range of each
    wanted rank is narrowed until a single value is left: values are counted by steps of the range,
    and the step that holds the rank becomes the next range. Only these counts are shuffled.
    """
    keys = list(keys)
    whole_table = not keys
    if whole_table:
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(F.array(*[end(place).cast("long") for place in places for end in (F.floor, F.ceil)]))
    wanted = cut_lineage(values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
                         .select(*keys, "n", F.explode(ranks).alias("_rank"), F.lit(0).cast("long").alias("_below"), "_low", "_high"))
    while not (wide := wanted.where("_low < _high")).isEmpty():
        ranges = wide.select(*keys, "_low", "_high", "_below").distinct()
        counts = (values.join(ranges, keys).where("_v BETWEEN _low AND _high")
                  .groupBy(*keys, "_low", "_below", bucket(F.col("_v"), F.col("_low"), F.col("_high")).alias("_step"))
                  .agg(F.count("*").alias("_n"), F.min("_v").alias("_least"), F.max("_v").alias("_most")))
        upto = F.col("_below") + F.sum("_n").over(Window.partitionBy(*keys, "_low").orderBy("_step"))
        steps = counts.select(*keys, "_low", (upto - F.col("_n")).alias("_start"), upto.alias("_end"), "_least", "_most")
        narrowed = (wide.join(steps, [*keys, "_low"]).where("_rank >= _start AND _rank < _end")
                    .select(*keys, "n", "_rank", F.col("_start").alias("_below"), F.col("_least").alias("_low"),
                            F.col("_most").alias("_high")))
        wanted = cut_lineage(wanted.where("_low >= _high").unionByName(narrowed))
    at = F.map_from_entries(F.collect_list(F.struct("_rank", "_low")))
    found = wanted.where(reduce(Column.__and__, [F.col(key).isNotNull() for key in keys])).groupBy(*keys, "n").agg(at.alias("_at"))
    lower, upper = ([F.element_at("_at", end(place).cast("long")) for place in places] for end in (F.floor, F.ceil))
    q = F.array(*[low + (high - low) * (place - F.floor(place)) for low, high, place in zip(lower, upper, places)])
    out = found.select(*keys, "n", q.alias("q"))
    return out.drop("_all") if whole_table else out
