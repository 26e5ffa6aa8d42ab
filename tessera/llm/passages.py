"""Remove lines and sentences that an earlier document already holds.

Text is cut into units: lines, and within a line the sentences, since copied passages often start
or end inside a line. Sentences too short to count by themselves form units with their neighbours,
one from each short sentence on and one up to it, so that a copied run of them is found wherever it
starts. Units are compared by digests of their normalised words across the whole
table; the earliest occurrence stays and all later ones go, with their original offsets returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import steps
from tessera.session import cut_lineage, read_table

#: Passages of fewer words recur by chance and always stay.
MIN_WORDS = 5
#: A unit ends at a line break, or at closing punctuation before white space.
UNIT_END = re.compile(r"[.!?]+(?=\s)|[。！？]+[」』”’）]*|\n")
EDGES = ".,;:!?\"'()[]。！？，、；：「」『』“”‘’（）"
#: Characters of scripts without spaces; two of the first kind or four of the second count as a word.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")
LETTERS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")


def unit_digests(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of every unit: sentences of at least ``min_words`` words, and the
    shortest runs of that length that start or end with a shorter one.

    Case, white space and punctuation at word edges do not count.
    """
    begin, spaced, sentences = 0, text.isascii(), []
    for end in [match.end() for match in UNIT_END.finditer(text)] + [len(text)]:
        words = text[begin:end].lower().split()
        if words:
            size = len(words)
            if not spaced:
                part = text[begin:end]
                size = max(size, len(DENSE.findall(part)) // 2 + len(LETTERS.findall(part)) // 4)
            sentences.append((begin, end, size, " ".join([word.strip(EDGES) for word in words])))
        begin = end
    runs = set()
    for i, (_, _, size, _) in enumerate(sentences):
        if size >= min_words:
            runs.add((i, i))
            continue
        for step in (1, -1):
            total, j = size, i
            while total < min_words and 0 <= j + step < len(sentences):
                j += step
                total += sentences[j][2]
            if total >= min_words:
                runs.add((min(i, j), max(i, j)))
    for i, j in sorted(runs):
        key = " ".join([sentence[3] for sentence in sentences[i:j + 1]])
        yield sentences[i][0], sentences[j][1], xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass"))


def text_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per unit of each document: doc_id, offsets ``begin`` and ``end``, and a 128-bit
    digest as two longs. A null or empty text has none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows = [(doc, begin, end, int.from_bytes(digest[:8], "big", signed=True),
                     int.from_bytes(digest[8:], "big", signed=True))
                    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for begin, end, digest in unit_digests(text or "", min_words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                names=["doc_id", "begin", "end", "high", "low"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, begin int, end int, high long, low long")


def repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document that holds repeats: ``removed``, the units that occur earlier (in a smaller
    doc_id, or further up), each with its offsets and the document of the first occurrence. Of units
    that overlap, later ones count from where the earlier end.

    Counting combines on the map side, and the join meets one row per digest, so a line that
    a third of all documents share does not multiply. The first occurrences are stored, which lets
    Spark split the join where very many units have one digest.
    """
    units = text_units(docs, min_words)
    first = cut_lineage(units.groupBy("high", "low")
                        .agg(F.min(F.struct("doc_id", "begin", "end")).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"))
    before = Window.partitionBy("doc_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    return (units.join(first, ["high", "low"])
            .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("begin") >= F.col("first.end")))
            .withColumn("begin", F.greatest("begin", F.max("end").over(before)))
            .where("begin < end")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("begin", "end", F.col("first.doc_id").alias("first_doc_id"))))
                 .alias("removed")))


def without_spans(rows: DataFrame) -> DataFrame:
    """Cut the spans in ``removed`` (sorted, apart from each other) out of ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            place = batch.schema.get_field_index("text")
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                if spans:
                    ends = [0] + [span["end"] for span in spans]
                    begins = [span["begin"] for span in spans] + [len(text)]
                    text = "".join(text[end:begin] for end, begin in zip(ends, begins))
                texts.append(text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return rows.mapInArrow(cut, rows.schema)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents (doc_id, text and any others) without their repeated units, plus ``removed``.

    ``removed`` is null where nothing was repeated; such texts are unchanged, null and empty ones
    included. Rows that share a doc_id count as one document.
    """
    docs = docs.drop("removed")
    return without_spans(docs.join(repeated_units(docs, min_words), "doc_id", "left"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` without its repeated units: what went, from where, and the text left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_removed = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long")
    return remove_repeats(docs).select("doc_id", n_removed.alias("n_removed"), "removed", "text")
