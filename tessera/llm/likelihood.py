"""Probability of a text, summed over all ways to split its words into pieces of a fixed vocabulary.

An existing subword vocabulary supplies the pieces and their starting weights; expectation
maximisation over the training words fits the weights. A word's probability is the marginal over
its lattice of segmentations, by a forward recursion in log space. A word seen in training is also
an arc of its own, with its share of all occurrences; the pieces get a share for each distinct word
(one occurrence in which it was new), so unseen words keep a proper probability.

Texts are numbered once, in chunks with a vocabulary each. Only distinct words meet in a shuffle:
they are counted, scored once for the whole corpus, and sent back to the chunks that use them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import held_out
from tessera.llm.words import encode_words, mix, steps, sums
from tessera.session import fresh_dir, read_table, shared_value

#: Mark that begins every word in the piece vocabulary.
WORD_MARK = "▁"
#: Steps of expectation maximisation over the training words.
EM_STEPS = 3
#: Text that shares one vocabulary; larger chunks send fewer distinct words through the shuffles.
CHUNK_CHARS = 16_000_000
#: Distinct words whose lattices are built at once.
WORDS_PER_STEP = 50_000
FILTER_BITS = 20

CHUNKS = ("chunk long, doc_ids array<long>, bounds array<long>, words binary, "
          "distinct array<string>, trained array<long>")
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass
class Pieces:
    """Pieces by the hash of their characters, with log weights in two groups: pieces that begin a
    word, and continuations, which share theirs with the event that the word ends."""

    keys: np.ndarray
    lengths: np.ndarray
    begins: np.ndarray
    weights: np.ndarray
    ends: float

    def fitted(self, counts: np.ndarray, words: float) -> "Pieces":
        """The same pieces with weights from expected counts over ``words`` words."""
        counts = counts + 1e-3
        totals = np.where(self.begins, counts[self.begins].sum(), counts[~self.begins].sum() + words)
        return Pieces(self.keys, self.lengths, self.begins, np.log(counts / totals),
                      float(np.log(words / totals[~self.begins][0])))


def extend(keys: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Hashes of character runs made one character longer."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + points.astype(np.uint64) + np.uint64(1))


def read_pieces(path: str) -> Pieces:
    """Pieces of a SentencePiece model, in order of their hashes.

    Log probabilities of a unigram model are taken as they are; the scores of a merge vocabulary
    are ranks, which start as weights in inverse proportion. The last entry stands for characters
    without a piece, which are spelled in bytes.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    texts = [model.id_to_piece(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    weights = np.exp(scores) if scores.min() > -100 else 1 / (2 - scores)
    keys = np.zeros(len(ids), dtype=np.uint64)
    lengths = np.array([len(text) for text in texts])
    for at in range(lengths.max()):
        longer = lengths > at
        keys[longer] = extend(keys[longer], np.array([ord(text[at]) for text in texts if len(text) > at]))
    order = np.argsort(keys)
    begins = np.array([text.startswith(WORD_MARK) for text in texts])[order]
    return Pieces(keys[order], lengths[order], np.append(begins, False), np.zeros(len(ids) + 1), 0.0).fitted(
        np.append(weights[order], weights.min()) / weights.sum(), 0.5)


class Lattice:
    """All segmentations of a batch of distinct words. Words lie behind each other as nodes, one
    before each character and one at the end; ``arcs`` has a piece, or -1, per length and node."""

    def __init__(self, words: pa.Array, pieces: Pieces) -> None:
        texts = [WORD_MARK + word for word in words.to_pylist()]
        self.order = np.argsort([-len(text) for text in texts], kind="stable")
        texts = [texts[i] for i in self.order]
        self.lengths = np.array([len(text) for text in texts])
        self.first = np.cumsum(self.lengths + 1) - self.lengths - 1
        points = np.frombuffer("\0".join(texts + [""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.nodes, self.ends = len(points), pieces.ends
        possible = np.zeros(1 << FILTER_BITS, dtype=bool)
        possible[pieces.keys >> np.uint64(64 - FILTER_BITS)] = True
        room = np.repeat(self.first + self.lengths, self.lengths + 1) - np.arange(len(points))
        keys, self.arcs, self.weights = np.zeros(len(points), dtype=np.uint64), [], []
        for length in range(1, min(int(pieces.lengths.max()), int(self.lengths.max())) + 1):
            nodes = np.flatnonzero(room >= length)
            keys[nodes] = extend(keys[nodes], points[nodes + length - 1])
            nodes = nodes[possible[keys[nodes] >> np.uint64(64 - FILTER_BITS)]]
            found = np.minimum(np.searchsorted(pieces.keys, keys[nodes]), len(pieces.keys) - 1)
            hit = (pieces.keys[found] == keys[nodes]) & (pieces.lengths[found] == length)
            arcs = np.full(len(points), -1, dtype=np.int32)
            arcs[nodes[hit]] = found[hit]
            weights = np.where(arcs >= 0, pieces.weights[arcs], -np.inf)
            if length == 1:
                spelled = (arcs < 0) & (room >= 1)
                arcs[spelled] = len(pieces.keys)
                size = 1 + (points >= 0x80).astype(int) + (points >= 0x800) + (points >= 0x10000)
                weights[spelled] = pieces.weights[-1] - size[spelled] * np.log(256)
            self.arcs.append(arcs)
            self.weights.append(weights)

    def forward(self) -> np.ndarray:
        """Log probability of reaching each node from its word's start, over all paths."""
        reach = np.full(self.nodes, -np.inf)
        reach[self.first] = 0
        for at in range(1, int(self.lengths.max()) + 1):
            node = self.first[:np.searchsorted(-self.lengths, -at, side="right")] + at
            for length in range(1, min(at, len(self.arcs)) + 1):
                reach[node] = np.logaddexp(reach[node], reach[node - length] + self.weights[length - 1][node - length])
        return reach

    def backward(self) -> np.ndarray:
        """Log probability of each node's way to the end of its word, over all paths."""
        rest = np.full(self.nodes, -np.inf)
        rest[self.first + self.lengths] = self.ends
        for left in range(1, int(self.lengths.max()) + 1):
            long_enough = np.searchsorted(-self.lengths, -left, side="right")
            node = (self.first + self.lengths)[:long_enough] - left
            for length in range(1, min(left, len(self.arcs)) + 1):
                rest[node] = np.logaddexp(rest[node], rest[node + length] + self.weights[length - 1][node])
        return rest

    def marginals(self) -> np.ndarray:
        """Log probability of each word, in the order given."""
        out = np.empty(len(self.lengths))
        out[self.order] = self.forward()[self.first + self.lengths] + self.ends
        return out

    def expected(self, counts: np.ndarray, n_pieces: int) -> np.ndarray:
        """Expected uses of each piece when word ``i`` occurs ``counts[i]`` times."""
        reach, rest = self.forward(), self.backward()
        scale = np.repeat(np.log(counts[self.order]) - rest[self.first], self.lengths + 1)
        uses = np.zeros(n_pieces)
        for length, (arcs, weights) in enumerate(zip(self.arcs, self.weights), start=1):
            node = np.flatnonzero(arcs >= 0)
            uses += np.bincount(arcs[node], np.exp(reach[node] + weights[node] + rest[node + length] + scale[node]),
                                n_pieces)
        return uses


def pack(numbers: np.ndarray) -> bytes:
    """Compress word numbers; equal bytes of all numbers lie together, as the high ones hardly vary."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it from there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_words(docs: DataFrame, training: Column) -> DataFrame:
    """Texts as word numbers, in chunks that each have a vocabulary with its training counts."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(steps(batches, CHUNK_CHARS)):
            words, bounds, distinct = encode_words(batch.column("text"), lower=True)
            trained = np.repeat(np.asarray(batch.column("training")), np.diff(bounds))
            counts = np.bincount(words[trained], minlength=len(distinct))
            ids, bounds, distinct, counts = (
                pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in (
                    batch.column("doc_id").cast(pa.int64()), bounds, distinct.cast(pa.string()), counts.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + i]), ids, bounds, pa.array([pack(words)], pa.binary()), distinct, counts],
                names=["chunk", "doc_ids", "bounds", "words", "distinct", "trained"])

    return docs.select("doc_id", "text", training.alias("training")).mapInArrow(number, CHUNKS)


def fit_pieces(words: DataFrame, pieces: Pieces, em_steps: int = EM_STEPS) -> Pieces:
    """Piece weights that suit the distinct training ``words``, each counted once as unseen words
    resemble rare ones; only sums per piece reach the driver."""
    total = words.count()
    for _ in range(em_steps if total else 0):
        known = shared_value(words.sparkSession, pieces)

        def expect(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            pieces = known()
            uses = np.zeros(len(pieces.weights))
            for batch in batches:
                for start in range(0, batch.num_rows, WORDS_PER_STEP):
                    part = batch.column("word").slice(start, WORDS_PER_STEP)
                    uses += Lattice(part, pieces).expected(np.ones(len(part)), len(uses))
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])

        totals = (words.select("word").mapInArrow(expect, "piece long, uses double")
                  .groupBy("piece").agg(F.sum("uses").alias("uses")))
        counts, found = np.zeros(len(pieces.weights)), totals.toArrow()
        counts[np.asarray(found["piece"])] = np.asarray(found["uses"])
        pieces = pieces.fitted(counts, total)
    return pieces


def score_documents(docs: DataFrame, training: Column, piece_model: str) -> DataFrame:
    """Log10 probability of each document (doc_id, text), learning from rows where ``training`` holds.

    Text is lower-cased (A-Z); tokens are its words and one end. Returns one row per input row:
    doc_id, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (word
    frequencies with one added) and ``score`` (the lattice model). A null text counts as empty: its
    only token is the end. Without training rows every word is spelled by the starting weights.
    """
    spark = docs.sparkSession
    chunks = stored(number_words(docs, training), "numbered-texts")
    own = chunks.select("chunk", F.posexplode(F.arrays_zip("distinct", "trained")).alias("number", "entry")).select(
        "chunk", "number", F.col("entry.distinct").alias("word"), F.col("entry.trained").alias("n"))
    words = stored(own.groupBy("word").agg(F.sum("n").alias("n")), "words")
    texts = docs.where(training).count()
    seen = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = seen[0] + texts, seen[1] + (texts > 0)
    total_weight = max(tokens + kinds, 1)
    fitted = shared_value(spark, fit_pieces(words.where("n > 0"), read_pieces(piece_model)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = fitted()
        for batch in batches:
            for start in range(0, batch.num_rows, WORDS_PER_STEP):
                part = batch.slice(start, WORDS_PER_STEP)
                n = np.asarray(part.column("n"), dtype=float)
                lattice = Lattice(part.column("word"), pieces).marginals()
                with np.errstate(divide="ignore"):
                    whole = np.log(n / total_weight)
                log10p = np.logaddexp(whole, np.log(max(kinds, 1) / total_weight) + lattice) / np.log(10)
                yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), pa.array(log10p)],
                    names=["word", "n", "log10p"])

    scored = words.mapInArrow(score, "word string, n long, log10p double")
    sent_back = (own.select("chunk", "number", "word").join(scored, "word").groupBy("chunk")
                 .agg(F.sort_array(F.collect_list(F.struct("number", "n", "log10p"))).alias("values"))
                 .select("chunk", F.col("values.n").alias("n"), F.col("values.log10p").alias("log10p")))
    end = np.log10(max(texts, 1) / total_weight)
    base_end = np.log10((texts + 1) / (tokens + kinds + 1))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, bounds, n, log10p = (
                    np.asarray(batch.column(name)[i].values) if batch.column(name)[i].is_valid else np.empty(0)
                    for name in ("doc_ids", "bounds", "n", "log10p"))
                numbers = unpack(batch.column("words")[i].as_py())
                base = np.log10((n + 1) / (tokens + kinds + 1))
                add = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[numbers])])[bounds])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(np.diff(bounds) + 1),
                     pa.array(sums(n[numbers] > 0, bounds) + int(texts > 0)),
                     pa.array(add(base) + base_end), pa.array(add(log10p) + end)],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return (chunks.select("chunk", "doc_ids", "bounds", "words").join(sent_back, "chunk", "left")
            .select("doc_ids", "bounds", "words", "n", "log10p").mapInArrow(total, SCORES)
            .withColumn("train_tokens", F.lit(tokens).cast("long")))


def document_likelihoods(spark: SparkSession, tables_dir: str, piece_model: str | None = None) -> DataFrame:
    """Probabilities of all ``documents``, learned from six sevenths of them. The piece vocabulary
    defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    piece_model = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = score_documents(read_table(spark, tables_dir, "documents"), ~held_out(7), piece_model)
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
