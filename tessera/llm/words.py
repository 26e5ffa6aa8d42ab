"""Words of whole text columns as NumPy arrays, shared by the operators that read every word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Arrow splits and numbers the words of a batch; everything after that works
on integer arrays, so no Python statement runs once per word of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: The same definition for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Characters of text that one step works on; a longer text forms a step of its own.
STEP_CHARS = 2_000_000


def text_steps(batch: pa.RecordBatch, step_chars: int = STEP_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``step_chars`` bytes of text (one row at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + step_chars, side="right")))
        yield batch.slice(start, end - start)
        start = end


def steps(batches: Iterable[pa.RecordBatch], step_chars: int = STEP_CHARS) -> Iterator[pa.RecordBatch]:
    """``text_steps`` of every non-empty batch. Memory that Arrow keeps for later goes back in between,
    as workers live on after their task."""
    for batch in batches:
        if batch.num_rows:
            yield from text_steps(batch, step_chars)
            pa.default_memory_pool().release_unused()


def encode_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number the words of each text.

    Returns the word numbers of all texts in order, the bounds of each text in that array
    (one more than there are texts), and the distinct words. A null text has no words.
    ``lower`` lower-cases A-Z only.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat = lists.flatten()
    full = np.asarray(pc.greater(pc.binary_length(flat), 0))
    kept = np.concatenate([[0], np.cumsum(full)])
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    words = (flat if full.all() else flat.filter(pa.array(full))).dictionary_encode()
    numbers, distinct = np.asarray(words.indices, dtype=np.int64), words.dictionary
    if lower:
        lowered = pc.ascii_lower(distinct).dictionary_encode()
        numbers, distinct = np.asarray(lowered.indices, dtype=np.int64)[numbers], lowered.dictionary
    return numbers, kept[offsets - offsets[0]], distinct


def hash_strings(values: pa.Array) -> np.ndarray:
    """64-bit xxh3 digests of strings."""
    return np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values.cast(pa.large_binary()).to_pylist()),
                       dtype=np.uint64, count=len(values))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int,
                   whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words within each text, with the text's index for each.

    ``words`` holds word hashes. With ``whole``, a text of 1 to ``k - 1`` words gives one hash
    of its whole sequence; otherwise it gives none.
    """
    n = np.diff(bounds)
    runs = np.maximum(n - k + 1, 0)
    owner = np.repeat(np.arange(len(n)), runs)
    first = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(bounds[:-1], runs)
    out = np.full(len(first), k, dtype=np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[first + i])
    if whole:
        short = np.flatnonzero((n > 0) & (n < k))
        tails = np.empty(len(short), dtype=np.uint64)
        for j, text in enumerate(short):
            h = np.full(1, n[text], dtype=np.uint64)
            for word in words[bounds[text]:bounds[text + 1]]:
                h = mix(h * np.uint64(0x9E3779B97F4A7C15) + word)
            tails[j] = h[0]
        out, owner = np.concatenate([out, tails]), np.concatenate([owner, short])
    return out, owner


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array and the bounds of each text in it; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(bounds):
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def unspaced_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which UTF-8 bytes begin a character of a script written without spaces: Chinese characters and
    Japanese syllables in the first result, Thai, Lao, Burmese and Khmer letters in the second."""
    after = np.append(data[1:], np.uint8(0)) if len(data) else data
    dense = ((data >= 0xE4) & (data <= 0xE9)) | ((data == 0xE3) & (after >= 0x81)) | ((data == 0xF0) & (after >= 0xA0))
    letters = (((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
               | ((data == 0xE1) & ((after <= 0x81) | (after == 0x9E) | (after == 0x9F))))
    return dense, letters


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds, 0 where they are equal."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], size: str,
                 most: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the start of each group, from batches sorted by ``keys``.

    A table ends when its column ``size`` sums to ``most``, so a partition is never held whole.
    """
    held, total = [], 0

    def ready(final: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        table = pa.Table.from_batches(held).combine_chunks()
        columns = np.stack([np.asarray(table.column(key)) for key in keys])
        starts = np.concatenate([[0], np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1])
        end = table.num_rows if final else int(starts[-1])
        return table.slice(0, end), starts if final else starts[:-1], table.slice(end)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            total += int(np.asarray(batch.column(size)).sum())
            if total >= most:
                table, starts, rest = ready(final=False)
                if table.num_rows:
                    yield table, starts
                held, total = rest.to_batches(), int(np.asarray(rest.column(size)).sum())
    if held:
        yield ready(final=True)[:2]
