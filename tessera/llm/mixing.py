"""A time-varying training curriculum: how much of each source to take, and where each document goes.

Every source has a token target and a weight schedule over the run (a ramp from a starting to a
closing rate). A source's documents form one stream in hashed order, repeated as often as its
target asks. The integral of its schedule is its cumulative demand; inverting that at a
document's place in the stream gives the moment at which the run reaches the document. Sorting
by that moment yields the training order.

All of it is column arithmetic. A source's stream is cut into hash buckets of a few thousand
documents, so running totals need only small windows plus one total per bucket, however large
the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, read_table

#: Relative weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: Rate of a source at the start and at the end of the run, in the same repeating order.
SOURCE_RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: Documents whose running total one window computes.
BUCKET_DOCUMENTS = 4096


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   ramps: tuple[tuple[float, float], ...] = SOURCE_RAMPS,
                   share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """Token target of each source: ``share`` of all tokens split by weight, at most
    ``max_passes`` times the source's own size.

    What a full source cannot take goes to the others by weight. With sources ordered by how
    soon they fill up, the common rate per unit of weight is the largest value of (what is left
    after the fuller ones) / (weight that is left); each source takes that rate or its limit.
    Sources are ordered by code point with null last; the table has one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("source_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1

    def cycled(values) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))

    sources = sources.select("*", cycled(weights).alias("weight"), cycled([r[0] for r in ramps]).alias("begin"),
                             cycled([r[1] for r in ramps]).alias("end"))
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    limit = F.lit(max_passes) * F.col("source_size")
    before = F.coalesce(F.sum(limit).over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    rate = (F.lit(share) * F.sum("source_size").over(everything) - before) / left
    return (sources.withColumn("rate", rate)
            .withColumn("target", F.least(limit.cast("double"), F.max("rate").over(everything) * F.col("weight")))
            .drop("rate", "weight"))


def moment(done: Column, begin: Column, end: Column) -> Column:
    """Time in [0, 1] at which a source whose rate ramps from ``begin`` to ``end`` has met the
    share ``done`` of its demand: the inverse of (begin t + (end - begin) t^2 / 2) / ((begin + end) / 2)."""
    reached = F.sqrt(begin * begin + (end * end - begin * begin) * done)
    return F.coalesce(F.try_divide((begin + end) * done, begin + reached), F.lit(0.0))


def curriculum(docs: DataFrame, targets: DataFrame, max_passes: int = 2) -> DataFrame:
    """Training order of ``docs`` (doc_id, source, size) under ``targets`` (see ``source_targets``).

    Returns one row per document, range-sorted by ``position``: doc_id, size, source_size,
    target, ``taken`` (tokens used, repeats counted), ``position`` (moment of first use, null
    if unused) and ``positions`` (one per pass). The document at which a source meets its
    target is cut there, so a source's taken tokens equal its rounded target. Documents without
    words take nothing. Equal rows are separate documents.
    """
    same = docs["source"].eqNullSafe(targets["source"])
    placed = (docs.join(targets, same, "left").drop(targets["source"])
              .withColumn("order", F.xxhash64("doc_id"))
              .withColumn("bucket", F.pmod("order", F.ceil(F.col("source_docs") / BUCKET_DOCUMENTS))))
    totals = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("of"), F.col("bucket").alias("at"),
                           F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    running = (Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (placed.withColumn("inner", F.coalesce(F.sum("size").over(running), F.lit(0)))
              .join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")), "left"))
    goal = F.round("target").cast("long")
    passes = [F.col("offset") + F.col("inner") + F.lit(p) * F.col("source_size") for p in range(max_passes)]
    taken = [F.greatest(F.lit(0), F.least(F.col("size"), goal - start)).cast("long") for start in passes]
    positions = F.array(*[F.when(t > 0, moment(F.try_divide(start, goal), F.col("begin"), F.col("end")))
                          for t, start in zip(taken, passes)])
    return (placed.withColumn("taken", sum(taken[1:], taken[0]))
            .withColumn("positions", F.filter(positions, lambda p: p.isNotNull()))
            .withColumn("position", F.get("positions", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "position", "positions")
            .sort(F.col("position").asc_nulls_last(), "doc_id"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Curriculum over a table of documents (doc_id, text, source), sized by their words.

    A null text has size 0; a null source is a source of its own; an empty table gives no rows.
    """
    sized = cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return curriculum(sized, source_targets(sized))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curriculum of the table ``documents``."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
