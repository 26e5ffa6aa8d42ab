"""Remove every byte covered by a long string that occurs elsewhere in the corpus, exactly.

The corpus is parsed into phrases at content-defined places. Every start of a ``length``-byte string
belongs to the smallest rolling hash inside that string (its trigger); the starts that share a
trigger form a phrase, written out with the ``length - 1`` bytes that follow. Equal strings have
equal triggers, so they can only meet in phrases with the same trigger.

Copied text repeats whole phrases, and the dictionary holds each of them once. Only phrases that
share a trigger with a different phrase need a closer look: the suffix array of these dictionary
entries, to a depth of ``length`` bytes, puts equal strings next to each other. As phrases overlap
by that depth, the order of the parse behind them cannot change the outcome. A trigger whose entries
outgrow one suffix array, such as a short line in ever new surroundings, has its strings counted by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.selection import marked
from tessera.llm.words import mix, steps, text_bytes, whole_groups
from tessera.session import cut_lineage, read_table

#: Bytes of one rolling hash.
TRIGGER_BYTES = 32
#: Bytes that one step parses; a cut between steps only splits a phrase.
STEP_BYTES = 1_000_000
#: Bytes of dictionary entries that one suffix array covers. Triggers with more are settled string by string.
DICTIONARY_BYTES = 2_000_000

BASE = np.uint64(0x5851F42D4C957F2D)
INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
PHRASES = "doc_id long, begin long, n_starts int, trigger long, phrase long"


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` bytes."""
    powers = np.full(len(data), BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * powers, out=prefix[1:])
    back = np.full(len(data) - length + 1, INVERSE)
    back[0] = 1
    return mix((prefix[length:] - prefix[:-length]) * np.multiply.accumulate(back))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of texts that lie behind each other: owner, first start, number of starts, trigger
    hash and digest. Texts shorter than ``length`` have none."""
    for at in range(0, max(len(data) - length + 1, 0), STEP_BYTES):
        part = data[at:at + STEP_BYTES + length - 1]
        hashes = rolling_hashes(part, TRIGGER_BYTES)
        low = np.uint64((1 << 21) - 1)
        smallest = window_minimum((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64),
                                  length - TRIGGER_BYTES + 1)
        trigger = (smallest & low).astype(np.int64)
        owner = np.searchsorted(bounds, at + np.arange(len(trigger)), side="right") - 1
        inside = at + np.arange(len(trigger)) + length <= bounds[owner + 1]
        new = np.ones(len(trigger), dtype=bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(trigger)) - 1
        first, last = first[inside[first]], last[inside[first]]
        raw = part.tobytes()
        digest = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b], seed) for a, b, seed in zip(
            first.tolist(), (last + length).tolist(), (trigger[first] - first).tolist())), np.uint64, len(first))
        yield owner[first], at + first - bounds[owner[first]], last - first + 1, hashes[trigger[first]], digest


def parse(docs: DataFrame, length: int) -> DataFrame:
    """The parse: one row per phrase occurrence."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            ids = np.asarray(batch.column("doc_id"))
            for owner, begin, n, trigger, digest in phrases(*text_bytes(batch.column("text")), length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner], pa.int64()), pa.array(begin, pa.int64()), pa.array(n, pa.int32()),
                     pa.array(trigger.view(np.int64)), pa.array(digest.view(np.int64))],
                    names=["doc_id", "begin", "n_starts", "trigger", "phrase"])

    return docs.select("doc_id", "text").mapInArrow(cut, PHRASES)


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` in the order of their next ``depth`` bytes (64 at least), and whether
    each equals the one before it. Positions without that many bytes count as ending in zeros."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + len(data)]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        equal = np.concatenate([[False], key[order][1:] == key[order][:-1]])
        if known >= depth:
            return order, equal
        rank = np.empty(len(data), dtype=np.uint64)
        rank[order] = np.cumsum(~equal)
        step = min(known, depth - known)
        following = np.zeros(len(data), dtype=np.uint64)
        following[:len(data) - step] = rank[step:]
        key = (rank << np.uint64(32)) | following
        known += step


def repeated_starts(dictionary: DataFrame, length: int) -> DataFrame:
    """Which starts of each dictionary entry (trigger, phrase, n, bytes) begin a string that occurs
    more than once: rows of trigger, phrase, and a run ``start`` to ``stop`` within the entry."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["trigger"], "size", DICTIONARY_BYTES):
            data, bounds = text_bytes(table.column("bytes").combine_chunks())
            order, equal = suffix_order(data, length)
            entry = np.repeat(np.arange(table.num_rows), np.diff(bounds))
            is_start = np.arange(len(data)) + length <= bounds[entry + 1]
            order, group = order[is_start[order]], np.cumsum(~equal)[is_start[order]]
            copies = np.bincount(group, np.asarray(table.column("n"))[entry[order]])
            again = np.zeros(len(data) + 1, dtype=bool)
            again[order] = copies[group] > 1
            edge = np.zeros(len(data) + 1, dtype=bool)
            edge[bounds[:-1]] = True
            starts = np.flatnonzero(again & (edge | ~np.roll(again, 1)))
            stops = np.flatnonzero(again & (np.roll(edge, -1) | ~np.roll(again, -1))) + 1
            of = entry[starts]
            yield pa.RecordBatch.from_arrays(
                [table.column(name).combine_chunks().take(pa.array(of)) for name in ("trigger", "phrase")]
                + [pa.array(starts - bounds[of]), pa.array(stops - bounds[of])],
                names=["trigger", "phrase", "start", "stop"])

    return (dictionary.repartition("trigger").sortWithinPartitions("trigger")
            .mapInArrow(search, "trigger long, phrase long, start long, stop long"))


def counted_starts(dictionary: DataFrame, length: int) -> DataFrame:
    """``repeated_starts`` for triggers with any number of entries: each string goes by its 128-bit
    digest, so the strings of one trigger spread over all tasks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                entries = batch.column("bytes").to_pylist()
                n = np.array([len(data) - length + 1 for data in entries])
                digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(data[i:i + length]) for data in entries
                                                  for i in range(len(data) - length + 1)]), dtype=np.int64)
                of = pa.array(np.repeat(np.arange(len(n)), n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).take(of) for name in ("trigger", "phrase", "n")]
                    + [pa.array(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)),
                       pa.array(digests[::2]), pa.array(digests[1::2])],
                    names=["trigger", "phrase", "n", "start", "high", "low"])

    strings = cut_lineage(dictionary.mapInArrow(
        cut, "trigger long, phrase long, n long, start long, high long, low long"))
    again = cut_lineage(strings.groupBy("high", "low").agg(F.sum("n").alias("copies")).where("copies > 1")
                        .select("high", "low"))
    order = Window.partitionBy("trigger", "phrase").orderBy("start")
    return (strings.join(again, ["high", "low"])
            .select("trigger", "phrase", "start", (F.col("start") - F.row_number().over(order)).alias("run"))
            .groupBy("trigger", "phrase", "run").agg(F.min("start").alias("start"), (F.max("start") + 1).alias("stop"))
            .drop("run"))


def write_out(docs: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """Bytes of dictionary entries, read at one occurrence (doc_id, begin, n_starts) each."""
    wanted = entries.groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "n_starts", "trigger", "phrase", "n")).alias("entries"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            for text, rows in zip(batch.column("text"), batch.column("entries")):
                data, rows = text.as_py().encode("utf-8"), pa.RecordBatch.from_struct_array(rows.values)
                spans = zip(rows.column("begin").to_pylist(), rows.column("n_starts").to_pylist())
                found = pa.array([data[begin:begin + n + length - 1] for begin, n in spans], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("trigger"), rows.column("phrase"), rows.column("n"),
                     pa.array([len(v) for v in found.to_pylist()], pa.int64()), found],
                    names=["trigger", "phrase", "n", "size", "bytes"])

    return (marked(docs, wanted, "left_semi").select("doc_id", "text").join(wanted, "doc_id")
            .select("text", "entries").mapInArrow(read, "trigger long, phrase long, n long, size long, bytes binary"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Per document with repeats: ``spans``, possibly overlapping byte ranges (begin, end) covered
    by strings of ``length`` bytes that also start elsewhere."""
    occurrences = parse(docs, length)
    shared = cut_lineage(occurrences.groupBy("trigger")  # stored, so that the join can split a frequent trigger
                         .agg(F.count("*").alias("n"), F.min("phrase").alias("least"), F.max("phrase").alias("most"))
                         .where("n > 1").select("trigger", (F.col("least") == F.col("most")).alias("alike")))
    repeated = cut_lineage(occurrences.join(shared, "trigger"))
    entries = cut_lineage(repeated.where("NOT alike").groupBy("trigger", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "begin", "n_starts")).alias("one"))
        .select("trigger", "phrase", "n", "one.*"))
    large = cut_lineage(entries.groupBy("trigger").agg(F.sum(F.col("n_starts") + (length - 1)).alias("size"))
                        .where(F.col("size") > DICTIONARY_BYTES).select("trigger"))
    if large.isEmpty():
        partly = repeated_starts(write_out(docs, entries, length), length)
    else:  # one row of ``large`` stands for many of ``entries``, so it fits every task
        few, many = (entries.join(F.broadcast(large), "trigger", how) for how in ("left_anti", "left_semi"))
        partly = repeated_starts(write_out(docs, few, length), length).unionByName(
            counted_starts(write_out(docs, many, length), length))
    whole = repeated.where("alike").select("doc_id", "begin", (F.col("begin") + F.col("n_starts")).alias("stop"))
    runs = whole.unionByName(repeated.where("NOT alike").join(partly, ["trigger", "phrase"]).select(
        "doc_id", (F.col("begin") + F.col("start")).alias("begin"), (F.col("begin") + F.col("stop")).alias("stop")))
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("begin", (F.col("stop") + (length - 1)).alias("end")))).alias("spans"))


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut out of each document (doc_id, text) all bytes covered by repeated strings.

    Matches stay within a document, but the other occurrence may be in the same one, overlaps
    included. Returns one row per document: doc_id, ``n_bytes`` of the UTF-8 text, ``removed`` (the
    maximal removed ranges) and ``kept``, the other bytes; a cut may fall inside a character. A
    null text counts as empty. doc_id must be unique.
    """
    spans = cut_lineage(repeated_spans(docs, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            removed, kept, sizes = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("spans")):
                data, merged = (text.as_py() or "").encode("utf-8"), []
                if ranges.is_valid:
                    begin, end = (np.asarray(ranges.values.field(name)) for name in ("begin", "end"))
                    end = np.maximum.accumulate(end)
                    new = np.concatenate([[True], begin[1:] > end[:-1]])
                    merged = list(zip(begin[new].tolist(), end[np.append(new[1:], True)].tolist()))
                borders = [0] + [x for pair in merged for x in pair] + [len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
                removed.append([{"begin": a, "end": b} for a, b in merged])
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, kind),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    docs = docs.select("doc_id", "text")
    nothing = F.lit(None).cast(spans.schema["spans"].dataType)
    rows = (marked(docs, spans, "left_semi").join(spans, "doc_id", "left").unionByName(
        marked(docs, spans, "left_anti").withColumn("spans", nothing)))
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<begin:long,end:long>>, kept binary")


def document_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of ``documents`` without strings of 200 bytes that occur twice."""
    result = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return result.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                         F.sha2("kept", 256).alias("kept_sha256"))
