"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

A tree halves the vectors at each level along a random direction, at the median of each branch.
A query walks down all trees at once: one priority queue holds the branches it left aside in any of
them, cheapest first, until enough leaves were opened. The priority of the last one then tells every
part of the forest which leaves the query has opened, so the queue itself never travels. Vectors in
those leaves are compared exactly.

Branches and leaves follow from the row count, so all tasks are of bounded size. Copies of a vector
lie in one leaf whatever the splits; of those only the smallest ids can be among the nearest.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.selection import marked
from tessera.session import read_table, shared_value

#: Vectors in a leaf, in a part of a tree that one task compares, and queries that meet it there.
LEAF_ROWS = 64
PART_ROWS = 1 << 15
PART_QUERIES = 1 << 16
#: Vectors that the splits are learned from, and how many of them a branch needs for a median of its own.
SAMPLE_ROWS = 20_000
BRANCH_ROWS = 16
#: Leaves that a query opens at least, if there are so many.
LEAST_LEAVES = 64
#: Queries whose products with all points of a part are held at once.
STEP_QUERIES = 128
RESULT = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


@dataclass
class Tree:
    """Random directions by level and, per level, the split of each branch or one split for all."""

    directions: np.ndarray
    splits: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, seed: int) -> Tree:
        rng, size = np.random.default_rng(seed), sample.shape[1]
        turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-depth // size))]
        tree = cls(np.hstack(turns or [np.zeros((size, 0))])[:, :depth], [])
        branch = np.zeros(len(sample), dtype=np.int64)
        for level, values in enumerate((sample @ tree.directions).T):
            split = np.array([np.median(values)])
            if len(sample) >= BRANCH_ROWS << level:
                order, rows = np.lexsort((values, branch)), np.bincount(branch, minlength=1 << level)
                middle = np.minimum(np.cumsum(rows) - rows + rows // 2, len(values) - 1)
                split = np.where(rows > 0, values[order][middle], split)
            tree.splits.append(split)
            branch = 2 * branch + (values > split[branch % len(split)])
        return tree

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the leaf that each vector lies in."""
        branch = np.zeros(len(vectors), dtype=np.int64)
        for values, split in zip((vectors @ self.directions).T, self.splits):
            branch = 2 * branch + (values > split[branch % len(split)])
        return branch

    def costs(self, vectors: np.ndarray, top: int = 0, bottom: int | None = None, part: int = 0) -> np.ndarray:
        """What each query pays to reach every branch of level ``bottom`` below branch ``part`` of level ``top``:
        the distances to all splits that it has to cross."""
        bottom = len(self.splits) if bottom is None else bottom
        projected, branches, cost = vectors @ self.directions, np.zeros(1, dtype=np.int64), np.zeros((len(vectors), 1))
        for level in range(bottom):
            margin = projected[:, level:level + 1] - self.splits[level][branches % len(self.splits[level])]
            branches = np.stack([2 * branches, 2 * branches + 1], axis=1).ravel()
            cost = np.stack([cost + np.maximum(margin, 0), cost + np.maximum(-margin, 0)], axis=2).reshape(len(vectors), -1)
            if level < top:
                side = part >> (top - 1 - level) & 1
                branches, cost = branches[side:side + 1], cost[:, side:side + 1]
        return cost


def last_priorities(trees: list[Tree], queries: np.ndarray, most: int) -> list[float]:
    """Priority of the last leaf that each query opens, of ``most`` in all trees together."""
    depth, found = len(trees[0].splits), []
    splits = [[split.tolist() for split in tree.splits] for tree in trees]
    for values in np.stack([queries @ tree.directions for tree in trees], axis=1).tolist():
        queue, opened, cost = [(0.0, tree, 0, 0) for tree in range(len(trees))], 0, 0.0
        while queue and opened < most:
            cost, tree, level, branch = heapq.heappop(queue)
            for level in range(level, depth):
                split = splits[tree][level]
                margin = values[tree][level] - split[branch % len(split)]
                branch = 2 * branch + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, level + 1, branch ^ 1))
            opened += 1
        found.append(cost * (1 + 1e-9) + 1e-12)
    return found


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix of doubles."""
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)


def usable_vectors(table: DataFrame, key: str, vector: str, asked: Column) -> tuple[DataFrame, Row]:
    """Vectors that can be compared (id, vector, asked), one per id, and how many there are: ``rows``,
    those ``asked`` for, and their common ``size``, which is the one that most vectors have."""
    values = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), asked.alias("asked")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < float("inf")) & F.exists("vector", lambda x: x != 0))
    sizes = (values.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked"))
             .orderBy(F.desc("rows"), "size").first()) or Row(size=1, rows=0, asked=0)
    values = values.where(F.size("vector") == sizes["size"])
    again = values.groupBy("id").count().where("count > 1").select("id")
    return marked(values, again, "left_anti", "id").unionByName(
        marked(values, again, "left_semi", "id").groupBy("id").agg(F.max("vector").alias("vector"), F.max("asked").alias("asked"))
    ), sizes


def without_spare_copies(values: DataFrame, most: int) -> DataFrame:
    """The ``most`` smallest ids of each set of equal vectors."""
    values = values.withColumns({"high": F.xxhash64("vector"), "low": F.xxhash64(F.lit(1), "vector")})
    place = F.row_number().over(Window.partitionBy("high", "low").orderBy("id"))
    full = (values.select("id", "high", "low").withColumn("place", place).where(F.col("place") == most)
            .select("high", "low", F.col("id").alias("last")))
    return marked(values, full, "left_anti", "high").unionByName(
        marked(values, full, "left_semi", "high").join(full, ["high", "low"], "left")
        .where("last IS NULL OR id <= last").drop("last"))


def compare(points: pa.Table, queries: pa.Table, tree: Tree, top: int, part: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest of each query among the points in leaves that it has opened in this part."""
    size = tree.directions.shape[0]
    leaf, ids = np.asarray(points["leaf"]) - (part << (len(tree.splits) - top)), np.asarray(points["id"])
    vectors = matrix(points["vector"].combine_chunks(), size)
    for at in range(0, len(queries) if len(points) else 0, STEP_QUERIES):
        some = queries.slice(at, STEP_QUERIES)
        asked, own = matrix(some["vector"].combine_chunks(), size), np.asarray(some["id"])
        opened = tree.costs(asked, top, part=part) <= np.asarray(some["last"])[:, None]
        near = np.flatnonzero(opened.any(axis=0)[leaf])
        scores = np.where(opened[:, leaf[near]] & (own[:, None] != ids[near]), asked @ vectors[near].T, -np.inf)
        least = np.partition(scores, -k, axis=1)[:, -k] if len(near) > k else np.full(len(own), -np.inf)
        # products of a matrix may differ in the last digit between equal vectors: take all that come close
        slack = 1e-12 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        row, column = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        column = near[column]
        exact = (asked[row] * vectors[column]).sum(axis=1)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield pa.RecordBatch.from_arrays([pa.array(own[row[first]]), pa.array(ids[column[first]]), pa.array(exact[first])],
                                         names=["query_id", "id", "score"])


def nearest(table: DataFrame, asked: Column, k: int = 20, trees: int = 2, share: float = 0.75, key: str = "vec_id",
            vector: str = "embedding", seed: int = 0) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``asked`` holds.

    A query opens as many leaves, in all trees together, as hold ``share`` of the rows. Vectors without
    any structure need a large share for a high recall; clustered ones get by with little. Recall is best
    where vectors are about equally long. Returns
    query_id, rank, ``key`` and score, exact for each pair; equal scores go to the smaller id. A row is no
    neighbour of itself. Vectors that are null, zero, of unusual length or hold null or non-finite
    components take no part. Of rows that share an id only the greatest vector counts.
    """
    spark = table.sparkSession
    values, sizes = usable_vectors(table, key, vector, asked)
    rows = max(sizes["rows"], 1)
    depth, top = (max(0, math.ceil(math.log2(rows / most))) for most in (LEAF_ROWS, PART_ROWS))
    groups = -(-sizes["asked"] // PART_QUERIES) or 1
    points = without_spare_copies(values, k + 1)
    sample = matrix(points.where(F.pmod(F.xxhash64("id"), F.lit(rows)) < SAMPLE_ROWS).select("vector").toArrow()["vector"]
                    .combine_chunks(), sizes["size"])
    forest = shared_value(spark, [Tree.fit(sample, depth, seed + i) for i in range(trees)])
    most, size, kind = max(LEAST_LEAVES, math.ceil(share * (1 << depth))), sizes["size"], values.schema["vector"].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, tree in enumerate(forest() if batch.num_rows else []):
                leaf = tree.leaves(matrix(batch.column("vector"), size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(leaf), number)), pa.array(leaf >> (depth - top)), pa.array(leaf), *batch.columns],
                    names=["tree", "part", "leaf", "id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"), size)
                last = np.array(last_priorities(forest(), vectors, most))
                for number, tree in enumerate(forest()):
                    row, part = np.nonzero(tree.costs(vectors, bottom=top) <= last[:, None])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), number)), pa.array(part), pa.array(last[row]), *batch.take(pa.array(row)).columns],
                        names=["tree", "part", "last", "id", "vector"])

    def meet(keys: tuple, some: pa.Table, queries: pa.Table) -> pa.Table:
        tree, part, _ = (value.as_py() for value in keys)
        return pa.Table.from_batches(compare(some, queries, forest()[tree], top, part, k), RESULT)

    cells = ["tree", "part", "group"]
    planted = (points.select("id", "vector").mapInArrow(plant, f"tree long, part long, leaf long, id long, vector {kind}")
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    queries = (values.where("asked").select("id", "vector").mapInArrow(ask, f"tree long, part long, last double, id long, vector {kind}")
               .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")))
    found = planted.groupBy(cells).cogroup(queries.groupBy(cells)).applyInArrow(meet, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
