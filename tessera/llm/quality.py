"""Line-first cleaning: judge each line, drop those that fail, then judge what is left of the document.

A line fails when it is punctuation rather than prose, a row of menu entries, a bare label,
capitals throughout, one word over and over, or a known boilerplate phrase. A document is rejected when the failing lines
held too much of its text, or when its base measures (length, repeated passages) already fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.words import encode_words, hash_strings, shingle_hashes, steps, sums, text_bytes, unspaced_chars
from tessera.session import read_table

#: Phrases that mark a line as site furniture, in lower case.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "sign up for our newsletter", "subscribe to our", "lorem ipsum",
               "click here", "share on facebook", "follow us on", "skip to content")
#: A document needs this many words (runs without white space, in any script), and at most this share of them in repeated windows.
MIN_WORDS = 20
MAX_REPEATED = 0.3
WINDOW = 8
#: Share of its word characters that a document may lose with its failing lines.
MAX_LOST = 0.3

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SPACES = b" \t\n\x0b\x0c\r"
#: A line that ends in one of these marks is a sentence, however short.
ENDS = r"""[.!?:;"')…»”’。！？：；）」』｡؟۔।]\s*$"""

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, n_failed_lines long, "
          "lost_chars long, clean_text string")


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table that is 1 for the given bytes."""
    table = np.zeros(256, dtype=np.uint8)
    table[list(members)] = 1
    return table


def repeated_words(words: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Per text, how many words lie in a ``k``-word window that the text holds more than once."""
    hashes, owner = shingle_hashes(words, bounds, k)
    runs = np.maximum(np.diff(bounds) - k + 1, 0)
    first = np.arange(len(hashes)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(bounds[:-1], runs)
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(bounds[-1] + 1, dtype=np.int32)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + k, -1)
    return sums(np.cumsum(cover)[:-1] > 0, bounds)


def word_counts(n_words: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each text, where text without spaces counts as a word per two Chinese or Japanese
    characters or four letters of other scripts."""
    dense, letters = (sums(chars, bounds) for chars in unspaced_chars(data))
    return np.maximum(n_words, dense // 2 + letters // 4)


def failing_lines(lines: pa.Array, numbers: np.ndarray, word_bounds: np.ndarray,
                  word_chars: np.ndarray) -> np.ndarray:
    """Which lines are not prose, given their words' numbers; lines without words never fail."""
    n_words = np.diff(word_bounds)
    again = np.zeros(len(numbers), dtype=np.int64)
    again[1:] = numbers[1:] == numbers[:-1]
    again[word_bounds[:-1][n_words > 0]] = 0
    data, bounds = text_bytes(lines)
    count = {name: sums(byte_class(members)[data], bounds) for name, members in (
        ("punctuation", PUNCTUATION), ("bars", b"|>"), ("capitals", bytes(range(65, 91))),
        ("small", bytes(range(97, 123))))}
    length = word_counts(n_words, data, bounds)
    caseless = sum(sums(chars, bounds) for chars in unspaced_chars(data))
    ended = np.asarray(pc.match_substring_regex(lines, ENDS))
    phrases = pc.match_substring_regex(lines, "(?i)" + "|".join(BOILERPLATE))
    punctuation = (count["punctuation"] > length) | (2 * count["punctuation"] > word_chars)
    menu = (count["bars"] >= 3) & (4 * count["bars"] >= length)
    label = (length <= 3) & ~ended
    capitals = (n_words >= 4) & (count["capitals"] > count["small"] + caseless)
    stutter = 2 * sums(again, word_bounds) > n_words
    return (n_words > 0) & (punctuation | menu | label | capitals | stutter | np.asarray(phrases))


def clean_step(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Measures, verdict and remaining text of each document in the batch."""
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    numbers, bounds, distinct = encode_words(texts)
    data, byte_bounds = text_bytes(texts)
    in_word = (byte_class(SPACES)[data] == 0) & ((data & 0xC0) != 0x80)
    n_words, word_chars = np.diff(bounds), sums(in_word, byte_bounds)
    repeated = repeated_words(hash_strings(distinct)[numbers], bounds, WINDOW)

    lists = pc.split_pattern(texts, "\n")
    lines, line_bounds = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    line_bounds = line_bounds - line_bounds[0]
    owner = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    line_numbers, line_word_bounds, _ = encode_words(lines)
    line_words = np.diff(line_word_bounds)
    line_data, line_bytes = text_bytes(lines)
    line_chars = sums((byte_class(SPACES)[line_data] == 0) & ((line_data & 0xC0) != 0x80), line_bytes)
    worded = line_words > 0
    pairs = np.unique(owner[worded] * len(lines) + np.asarray(lines.dictionary_encode().indices)[worded])
    duplicates = (np.bincount(owner[worded], minlength=len(texts))
                  - np.bincount(pairs // max(len(lines), 1), minlength=len(texts)))

    failed = failing_lines(lines, line_numbers, line_word_bounds, line_chars)
    lost = np.bincount(owner, weights=line_chars * failed, minlength=len(texts)).astype(np.int64)
    left = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(~failed)])[line_bounds], pa.int32()),
        lines.filter(pa.array(~failed)).cast(pa.string()))
    base_failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
    kept = ~base_failed & (lost <= MAX_LOST * word_chars)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64())]
        + [pa.array(v, pa.int64()) for v in (n_words, word_chars, sums(byte_class(SYMBOLS)[data], byte_bounds),
                                             duplicates, repeated)]
        + [pa.array(base_failed), pa.array(kept), pa.array(sums(failed, line_bounds), pa.int64()),
           pa.array(lost), pc.binary_join(left, "\n")],
        names=[field.split()[0] for field in SCHEMA.split(", ")])


def clean_by_lines(docs: DataFrame) -> DataFrame:
    """Clean each document (doc_id, text) by lines and say whether to keep it.

    Returns one row per input row, repeated rows included: the base measures, ``base_failed``,
    ``kept``, how many lines failed, the word characters lost with them, and ``clean_text``, the
    remaining lines. A null or blank text has no words, fails the base rules and is not kept.
    Documents never meet, so nothing is shuffled and any length of text stays in its own task.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            yield clean_step(batch)

    return docs.select("doc_id", "text").mapInArrow(clean, SCHEMA)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first verdict on every row of ``documents``."""
    return clean_by_lines(read_table(spark, tables_dir, "documents"))
