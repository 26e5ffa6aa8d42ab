"""Cut documents into prefix, middle and suffix, so that a model learns to fill the gap.

Cuts fall after whole words, whose number is only known once a text was read. Texts are therefore
split into chunks where a rolling hash of the last bytes says so, which gives copied passages the
same chunks wherever they stand. What a chunk adds to the count is looked up by its content and
measured once; sums over the chunks then lead to the one chunk that holds a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.repeats import rolling_hashes
from tessera.llm.words import steps, sums, text_bytes
from tessera.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the hash of this many bytes has its low bits at zero, every 512 bytes on average.
WINDOW = 16
CHUNK_MASK = np.uint64(511)
#: Bytes hashed at once, and bytes of chunks that a task remembers before it starts afresh.
STEP_BYTES = 1 << 20
CACHE_BYTES = 1 << 26
#: White space: space and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks of ``data`` end, its own end left out."""
    found = [at + WINDOW + np.flatnonzero((rolling_hashes(part, WINDOW) & CHUNK_MASK) == 0)
             for at in range(0, len(data) - WINDOW + 1, STEP_BYTES)
             for part in (data[at:at + STEP_BYTES + WINDOW - 1],)]
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def word_ends(chunk: bytes) -> np.ndarray:
    """Offsets behind the words that end inside the chunk, so before its last byte."""
    space = SPACES[np.frombuffer(chunk, dtype=np.uint8)]
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def characters(text: bytes) -> int:
    """Code points that begin in ``text``."""
    return int(((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80).sum())


class Chunks:
    """Counts of the texts in one batch, summed up from remembered chunks."""

    def __init__(self, texts: pa.Array, known: dict[bytes, tuple[int, int, bool, bool]]) -> None:
        data, self.texts = text_bytes(texts)
        self.raw = data.tobytes()
        self.bounds = np.union1d(chunk_ends(data), self.texts)
        counts = np.array([known.get(chunk) or known.setdefault(chunk, self.measure(chunk)) for chunk in (
            self.raw[a:b] for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()))],
            dtype=np.int64).reshape(-1, 4)
        inside, self.characters, first, last = counts.T
        # a word at the end of a chunk ends there if white space or another text follows
        follows = np.append(first[1:] == 0, True) | np.isin(self.bounds[1:], self.texts)
        self.ends = np.concatenate([[0], np.cumsum(inside + ((last == 1) & follows))])
        self.first = np.searchsorted(self.bounds, self.texts)
        words = np.diff(self.ends[self.first])
        closing = np.zeros(len(words), dtype=np.int64)
        full = np.diff(self.texts) > 0
        closing[full] = last[self.first[1:][full] - 1] == 0
        self.tokens = words + closing

    @staticmethod
    def measure(chunk: bytes) -> tuple[int, int, bool, bool]:
        """Words that end inside, code points, and whether the first and last byte belong to a word."""
        return len(word_ends(chunk)), characters(chunk), not SPACES[chunk[0]], not SPACES[chunk[-1]]

    def cut(self, text: int, tokens: int) -> int:
        """Offset in ``raw`` behind so many tokens of a text."""
        if tokens == 0:
            return int(self.texts[text])
        if tokens == self.tokens[text]:
            return int(self.texts[text + 1])
        wanted = self.ends[self.first[text]] + tokens
        chunk = int(np.searchsorted(self.ends, wanted)) - 1
        begin, end = self.bounds[chunk:chunk + 2].tolist()
        places, nth = word_ends(self.raw[begin:end]), int(wanted - self.ends[chunk])
        return begin + int(places[nth - 1]) if nth <= len(places) else end


def rearrange(docs: DataFrame) -> DataFrame:
    """Apply ``form`` (plain, psm or spm) to each ``text``, cut after the tokens that the numbers
    ``first`` and ``second`` choose: columns doc_id, n, form, prefix_chars, middle_chars, output."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[int, int, bool, bool]] = {}
        for batch in steps(batches):
            if sum(map(len, known)) > CACHE_BYTES:
                known.clear()
            chunks = Chunks(batch.column("text"), known)
            parts, output = [], []
            for i, (form, a, b) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("form", "first", "second")))):
                begin, end = chunks.texts[i:i + 2].tolist()
                if form == "plain":
                    parts.append((None, None))
                    output.append(chunks.raw[begin:end])
                    continue
                places = int(chunks.tokens[i]) + 1
                low, high = (chunks.cut(i, place) for place in sorted((a % places, b % places)))
                prefix, middle, suffix = chunks.raw[begin:low], chunks.raw[low:high], chunks.raw[high:end]
                parts.append((characters(prefix), characters(middle)))
                pieces = ((b"<P>", prefix, b"<S>", suffix) if form == "psm" else (b"<S>", suffix, b"<P>", prefix))
                output.append(b"".join((*pieces, b"<M>", middle)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chunks.tokens, pa.int64()), batch.column("form"),
                 *(pa.array(column, pa.int64()) for column in zip(*parts)), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.mapInArrow(work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                 "output string")


def infill(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the documents (doc_id, text) for learning to fill gaps.

    Returns one row per input row: doc_id, ``n`` tokens (words with the white space before them,
    and white space at the end), ``form``, the lengths ``prefix_chars`` and ``middle_chars``, and the
    text ``output``. ``suffix_first`` percent of the rearranged texts have form spm (suffix, prefix,
    middle), the others psm (prefix, suffix, middle). Empty and null texts and those that contain one
    of the markers stay plain, with null lengths. All choices follow from ``seed`` and doc_id, so
    reruns and repeated rows agree. Texts never meet: nothing is shuffled.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    return rearrange(docs.select(F.col("doc_id").cast("long"), text.alias("text"), form.alias("form"),
                                 draw(0).alias("first"), draw(1).alias("second")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(order)


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every row of ``documents`` as rearranged and as restored from that."""
    made = infill(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
