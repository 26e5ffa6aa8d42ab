"""Pick documents by id without moving the texts of all the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of ids. Their number is fixed, so the ones in use fit every task.
BUCKETS = 1 << 20


def marked(rows: DataFrame, ids: DataFrame, how: str, key: str = "doc_id", buckets: int = BUCKETS) -> DataFrame:
    """Rows whose ``key`` shares a hash bucket with (``left_semi``), or with none of (``left_anti``),
    the keys in ``ids``.

    A shared bucket lets some other rows through, so an exact join has to follow on the first kind;
    it then moves few rows when ``ids`` are few.
    """
    def bucket(frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(frame[key]), F.lit(buckets))

    used = ids.select(bucket(ids).alias("_bucket")).distinct()
    return rows.join(F.broadcast(used), bucket(rows) == used["_bucket"], how)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among ``ids``."""
    return marked(docs, ids, "left_anti").unionByName(
        marked(docs, ids, "left_semi").join(ids.select("doc_id"), "doc_id", "left_anti"))
