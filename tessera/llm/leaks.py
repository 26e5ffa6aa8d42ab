"""Find test items inside documents by minimum hashes, and confirm each by exact shingle containment.

A document contains an item when it holds at least 80% of the item's distinct five-word
shingles. It can then miss only a fifth of them, so one of the item's smallest-hash shingles must
be present once the sketch holds more than that fifth. Sketch length therefore follows the item's
size, items of one size sharing one length, and no containing document is overlooked however long
it is; fixed-length signatures of whole documents lose short items in long texts.

Items under five words are found by their whole word sequence. In scripts written without spaces
each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.selection import without
from tessera.llm.words import encode_words, hash_strings, shingle_hashes, steps, sums, text_bytes, unspaced_chars
from tessera.session import cut_lineage, read_table, shared_value

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Most characters of items whose shingles are sent to every task at once; more go in further passes.
ITEM_CHARS_PER_PASS = 50_000_000
#: Bits of the table that rules out most document shingles with one lookup.
FILTER_BITS = 22
#: Punctuation ignored at either end of a word.
EDGES = ".,;:!?\"'()[]"

#: Characters that count as words, and the punctuation between them.
UNSPACED = ("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
            "\U00020000-\U0003ffff])")
MARKS = "[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65“”‘’…]"

SCHEMA = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, with case and edge punctuation ignored, and the bounds of each text."""
    data, bounds = text_bytes(texts)
    dense, letters = unspaced_chars(data)
    unspaced = sums(dense | letters, bounds) > 0
    if unspaced.any():
        texts, chosen = pc.fill_null(texts.cast(pa.large_string()), ""), pa.array(unspaced)
        apart = pc.replace_substring_regex(texts.filter(chosen), MARKS, " ")
        texts = pc.replace_with_mask(texts, chosen, pc.replace_substring_regex(apart, UNSPACED, r" \1 "))
    numbers, bounds, distinct = encode_words(texts, lower=True)
    return hash_strings(pc.ascii_trim(distinct, EDGES))[numbers], bounds


class ItemIndex:
    """Shingle sets of test items and, per item size, the sketch that every containing text must hit."""

    def __init__(self, items: pa.Table, min_containment: float) -> None:
        words, bounds = text_words(items.column("text").combine_chunks())
        hashes, owner = shingle_hashes(words, bounds, SHINGLE_WORDS)
        worded = sums(words != hash_strings(pa.array([""]))[0], bounds) > 0
        hashes, owner = hashes[worded[owner]], owner[worded[owner]]
        self.ids = np.asarray(items.column("item_id"))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.hashes, owner = hashes[new], owner[new]
        self.sizes = np.bincount(owner, minlength=len(self.ids))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.needed = np.ceil(min_containment * self.sizes - 1e-9).astype(np.int64)
        rank = np.arange(len(owner)) - self.starts[owner]
        sketch = rank < (self.sizes - self.needed + 1)[owner]
        by_hash = np.argsort(self.hashes[sketch], kind="stable")
        self.sketch, self.sketch_item = self.hashes[sketch][by_hash], owner[sketch][by_hash]
        self.possible = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.possible[self.sketch >> np.uint64(64 - FILTER_BITS)] = True
        self.short = {}
        for n in range(1, SHINGLE_WORDS):
            whole, item = shingle_hashes(words, bounds, n)
            own = (np.diff(bounds) == n)[item] & worded[item]
            if own.any():
                order = np.argsort(whole[own], kind="stable")
                self.short[n] = whole[own][order], item[own][order]
                self.sizes[item[own]] = 1

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and number of shared shingles of every containment; a short item is one shingle."""
        found = [self.find_long(*shingle_hashes(words, bounds, SHINGLE_WORDS))]
        for n, (whole, item) in self.short.items():
            hashes, owner = shingle_hashes(words, bounds, n)
            low = np.searchsorted(whole, hashes, side="left")
            hits = np.searchsorted(whole, hashes, side="right") - low
            at = np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
            pairs = np.unique(np.repeat(owner, hits) * len(self.ids) + item[at])
            found.append((pairs // len(self.ids), pairs % len(self.ids), np.ones(len(pairs), dtype=np.int64)))
        return tuple(np.concatenate(column) for column in zip(*found))

    def find_long(self, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for items of five words and more."""
        maybe = np.flatnonzero(self.possible[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.sketch, hashes[maybe], side="left")
        hits = np.searchsorted(self.sketch, hashes[maybe], side="right") - low
        at = np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        pairs = np.unique(np.repeat(owner[maybe], hits) * len(self.ids) + self.sketch_item[at])
        texts, items = pairs // max(len(self.ids), 1), pairs % max(len(self.ids), 1)
        shared = np.zeros(len(pairs), dtype=np.int64)
        for i, text in enumerate(texts):
            if i == 0 or text != texts[i - 1]:
                own = hashes[np.searchsorted(owner, text):np.searchsorted(owner, text, side="right")]
            start = self.starts[items[i]]
            shared[i] = np.isin(self.hashes[start:start + self.sizes[items[i]]], own).sum()
        found = shared >= self.needed[items]
        return texts[found], items[found], shared[found]


def contained_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Every pair of a document (doc_id, text) and a test item (item_id, text) that it contains.

    Returns doc_id, item_id, the shared and total distinct shingles of the item, and their ratio.
    An item of one to four words is contained where its words follow each other, and counts as one
    shingle. Null and empty texts, and items of punctuation only, match nothing.
    Repeated rows on either side give repeated pairs. The items go to every task, in as many
    passes over the documents as their total length asks; documents are never shuffled.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = int(chars // ITEM_CHARS_PER_PASS) + 1
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        index = shared_value(spark, ItemIndex(part.toArrow(), min_containment))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index()
            for batch in steps(batches):
                texts, at, shared = known.find(*text_words(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()).take(pa.array(texts)),
                     pa.array(known.ids[at], pa.int64()), pa.array(shared, pa.int64()),
                     pa.array(known.sizes[at], pa.int64()), pa.array(shared / known.sizes[at], pa.float64())],
                    names=[field.split()[0] for field in SCHEMA.split(", ")])

        found.append(docs.select("doc_id", "text").mapInArrow(search, SCHEMA))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item, all columns kept."""
    return without(docs, cut_lineage(contained_items(docs, items).select("doc_id").distinct()))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` contained in rows of ``documents``."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
