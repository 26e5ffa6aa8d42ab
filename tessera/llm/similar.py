"""Group documents whose word shingles overlap almost completely, exactly and without all pairs.

The join follows the usual index of rare shingles, with two ways to skip work on related sets:

* Index lists are blocks of entries with their set size and position. A block whose positions rule
  out the required overlap, or that holds a single set, is skipped as a whole. The other blocks
  only pass on which sets they tie together, never the pairs.
* Within such a tied family, the overlaps of one set with all others are computed once; the next,
  highly similar set derives its own from them by the few shingles in which the two differ.

Sets that are equal count once throughout, whatever number of documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.selection import marked
from tessera.llm.words import encode_words, hash_strings, shingle_hashes, steps, whole_groups
from tessera.session import cut_lineage, read_table

#: Size of the table that tells common shingles from rare ones; any content keeps results right.
COUNTER_BITS = 18
#: Bins of the histogram that bounds how much two sets can overlap.
HISTOGRAM_BINS = 32
#: Bits of a sketch: in each of so many parts of the hash range, one bit of the smallest shingle's hash.
#: Sets of similarity s differ in (1 - s) / 2 of them. Ten standard deviations more never occur (the
#: chance is below 1e-13, as for equal hashes of different shingles), but unrelated sets differ in half.
SKETCH_BITS = 256
#: Entries of one index list, and shingles of one family, that a task compares at once.
SETS_PER_PART = 2000
#: Bits of a shingle's hash that name its index list. Lists that share a name only cost comparisons.
LIST_BITS = 40
#: Buckets that tell lists of several entries from the many with one, before entries are moved.
LIST_BUCKETS = 1 << 22
SHINGLES_PER_PART = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and the bounds of each text."""
    numbers, bounds, distinct = encode_words(texts, lower=True)
    hashes, owner = shingle_hashes(hash_strings(distinct)[numbers], bounds, words, whole=True)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap at which sets of sizes ``a`` and ``b`` link."""
    return -(-percent * (a + b) // (100 + percent))


def most_different(percent: int) -> float:
    """Sketch bits in which sets that link differ at most."""
    share = (100 - percent) / 200
    return SKETCH_BITS * share + 10 * (SKETCH_BITS * share * (1 - share)) ** 0.5


def shingle_counter(docs: DataFrame, words: int) -> np.ndarray:
    """Occurrences of all shingles of all documents in a fixed number of hash buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in steps(batches):
            hashes, _ = shingle_sets(batch.column("text"), words)
            totals += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                  minlength=1 << COUNTER_BITS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    found = (docs.select("text").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counter = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counter[np.asarray(found["bucket"])] = np.asarray(found["n"])
    return counter


def summarise(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``n_shingles``, a digest ``same`` of its set, the rarest shingles that any set
    linked with it must share one of (``prefix``), and an ``outline``: a coarse histogram of all its
    shingles, which bounds overlaps of short texts, and a sketch, which tells long ones apart."""
    counter = docs.sparkSession.sparkContext.broadcast(shingle_counter(docs, words))

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            hashes, bounds = shingle_sets(batch.column("text"), words)
            n = np.diff(bounds)
            owner = np.repeat(np.arange(len(n)), n)
            rarity = counter.value[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
            order = np.lexsort((hashes, rarity, owner))
            length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            in_prefix = np.arange(len(hashes)) - bounds[owner] < length[owner]
            bins = np.bincount(owner * HISTOGRAM_BINS + (hashes % np.uint64(HISTOGRAM_BINS)).astype(np.int64),
                               minlength=len(n) * HISTOGRAM_BINS)
            bins = np.minimum(bins, np.iinfo(np.uint16).max).astype(np.uint16).reshape(len(n), -1)
            # hashes ascend within a text, so the smallest of each part is written last
            bits = np.zeros(len(n) * SKETCH_BITS, dtype=np.uint8)
            bits[(owner * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64))[::-1]] = (
                hashes >> np.uint64(16) & np.uint64(1))[::-1]
            outlines = np.hstack([bins.view(np.uint8), np.packbits(bits.reshape(-1, SKETCH_BITS), axis=1)])
            lists = (hashes[order][in_prefix] >> np.uint64(64 - LIST_BITS)).astype(np.int64)
            prefixes = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                                pa.array(lists))
            same = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(same, pa.binary()),
                 prefixes, pa.array([row.tobytes() for row in outlines], pa.binary())],
                names=["doc_id", "n_shingles", "same", "prefix", "outline"])

    return docs.select("doc_id", "text").mapInArrow(
        summary, "doc_id long, n_shingles long, same binary, prefix array<long>, outline binary")


class Forest:
    """Union of numbered sets; each root is its tree's smallest number."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def tie(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        self.parent[max(a, b)] = min(a, b)

    def ties(self, ids: np.ndarray) -> pa.RecordBatch:
        """Each tied set with the root of its tree."""
        roots = np.array([self.root(i) for i in range(len(ids))], dtype=np.int64)
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[roots[moved]])], names=["a", "b"])


def in_part_pairs(rows: DataFrame, parts: str) -> DataFrame:
    """Deal each row to every pair of parts that its own part is in (columns first, second), so
    that a group cut into ``parts`` still brings any two of its rows together."""
    own = F.pmod(F.xxhash64("set"), F.col(parts))
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(parts) - 1)))
            .withColumn("first", F.least("own", "other").cast("long"))
            .withColumn("second", F.greatest("own", "other").cast("long")).drop("own", "other", parts))


def candidate_ties(sets: DataFrame, percent: int) -> DataFrame:
    """Ties (a, b) that connect all sets (set, n_shingles, prefix, outline) which may link."""
    entries = sets.select("set", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    near = F.col("n") - F.col("place") >= F.ceil(F.lit(2 * percent) * F.col("n") / (100 + percent))
    blocks = cut_lineage(entries.groupBy("shingle").agg(F.count("*").alias("entries"), F.max(near).alias("near"))
                         .where("entries > 1 AND near")
                         .select("shingle", F.ceil(F.col("entries") / SETS_PER_PART).alias("parts")))
    listed = (marked(entries, blocks, "left_semi", "shingle", LIST_BUCKETS).join(blocks, "shingle")
              .join(sets.select("set", "outline"), "set"))
    listed = in_part_pairs(listed, "parts").withColumn("one", F.lit(1))
    keys, unlike = ["shingle", "first", "second"], most_different(percent)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys, "one", 200_000):
            ids, at = np.unique(np.asarray(table.column("set")), return_inverse=True)
            forest = Forest(len(ids))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
            n, place = np.asarray(table.column("n")), np.asarray(table.column("place"))
            order = np.lexsort((n, group))
            group, n, left, at = group[order], n[order], (n - place)[order], at[order]
            outline = np.frombuffer(b"".join(table.column("outline").to_pylist()), dtype=np.uint8)
            outline = outline.reshape(len(n), -1)[order]
            histogram = np.ascontiguousarray(outline[:, :2 * HISTOGRAM_BINS]).view(np.uint16)
            sketch = np.ascontiguousarray(outline[:, 2 * HISTOGRAM_BINS:]).view(np.uint64)
            step, i = 1, np.arange(len(n) - 1)
            while len(i):
                i = i[i + step < len(n)]
                i = i[(group[i] == group[i + step]) & (100 * n[i] >= percent * n[i + step])]
                need = needed(n[i], n[i + step], percent)
                likely = np.minimum(left[i], left[i + step]) >= need
                a, need = i[likely], need[likely]
                shared = np.minimum(histogram[a], histogram[a + step]).astype(np.int64)
                shared[shared == np.iinfo(np.uint16).max] = np.iinfo(np.int32).max
                a = a[shared.sum(axis=1) >= need]
                a = a[np.bitwise_count(sketch[a] ^ sketch[a + step]).sum(axis=1) <= unlike]
                for x, y in np.unique(np.stack([at[a], at[a + step]], axis=1), axis=0).tolist():
                    forest.tie(x, y)
                step += 1
            yield forest.ties(ids)

    return (listed.select(*keys, "set", "n", "place", "outline", "one").repartition(*keys)
            .sortWithinPartitions(*keys).mapInArrow(tie, "a long, b long"))


def link_family(shingles: np.ndarray, bounds: np.ndarray, percent: int, forest: Forest, at: np.ndarray) -> None:
    """Tie all linked sets of one family.

    An index from shingles to sets gives the overlaps of one set with all others. They carry over
    to the next set, corrected by the lists of the shingles that only one of the two has.
    """
    numbers = np.unique(shingles, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(at)), np.diff(bounds))
    members = owner[np.argsort(numbers, kind="stable")]
    sizes = np.bincount(numbers)
    starts, n = np.cumsum(sizes) - sizes, np.diff(bounds)

    def holders(some: np.ndarray) -> np.ndarray:
        length = sizes[some]
        inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        return np.bincount(members[np.repeat(starts[some], length) + inside], minlength=len(at))

    previous, overlap = numbers[:0], np.zeros(len(at), dtype=np.int64)
    for i in range(len(at) - 1):
        own = numbers[bounds[i]:bounds[i + 1]]
        gone, new = np.setdiff1d(previous, own, True), np.setdiff1d(own, previous, True)
        overlap = overlap - holders(gone) + holders(new) if len(gone) + len(new) < len(own) else holders(own)
        previous = own
        for j in np.flatnonzero(overlap[i + 1:] >= needed(n[i], n[i + 1:], percent)) + i + 1:
            forest.tie(int(at[i]), int(at[j]))


def exact_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect each group of truly linked sets, given the tied sets' families."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            hashes, bounds = shingle_sets(batch.column("text"), words)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("parts"),
                                              batch.column("doc_id").cast(pa.int64()),
                                              pa.array(np.diff(bounds), pa.int64()), lists],
                                             names=["family", "parts", "set", "n", "shingles"])

    parts = (families.groupBy("family").agg(F.sum("n_shingles").alias("total"))
             .select("family", F.ceil(F.col("total") / SHINGLES_PER_PART).alias("parts")))
    members = families.join(parts, "family").select(F.col("set").alias("doc_id"), "family", "parts")
    sets = (marked(docs.select("doc_id", "text"), members, "left_semi").join(members, "doc_id")
            .select("family", "parts", "doc_id", "text")
            .mapInArrow(rebuild, "family long, parts long, set long, n long, shingles array<long>"))
    keys = ["family", "first", "second"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys, "n", SHINGLES_PER_PART):
            ids, at = np.unique(np.asarray(table.column("set")), return_inverse=True)
            forest = Forest(len(ids))
            lists = table.column("shingles").combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            shingles = np.asarray(lists.flatten())
            bounds = np.concatenate([[0], np.cumsum(np.asarray(table.column("n")))])
            for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
                link_family(shingles[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start],
                            percent, forest, at[start:end])
            yield forest.ties(ids)

    return (in_part_pairs(sets, "parts").repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "set", "n", "shingles").mapInArrow(link, "a long, b long"))


def similar_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct shingles of ``words`` words (A-Z lower-cased), or its whole
    sequence when it has fewer. Returns doc_id, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links reach. A document without words (null and empty texts) links with nothing.
    doc_id must be unique.
    """
    summary = cut_lineage(summarise(docs, words, percent))
    first = cut_lineage(summary.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("set"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"))  # stored, so that the join can split a digest that very many share
    owned = cut_lineage(summary.select("doc_id", "n_shingles", "same").join(first, "same", "left")
                        .select("doc_id", "n_shingles", F.coalesce("set", "doc_id").alias("set")))
    leading = owned.where("doc_id = set AND n_shingles > 0").select("set")
    sets = summary.withColumnRenamed("doc_id", "set").join(leading, "set")
    families = components(candidate_ties(sets, percent)).select(F.col("id").alias("set"),
                                                                F.col("component").alias("family"))
    families = cut_lineage(families.join(owned.where("doc_id = set").select("set", "n_shingles"), "set"))
    linked = components(exact_links(docs, families, words, percent))
    return (owned.join(linked.withColumnRenamed("id", "set"), "set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "set").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 90% of their three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)
