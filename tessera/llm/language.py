"""Identify the languages of a document as a mixture.

Labelled texts give each language a character-trigram model. A word's likelihood under a language
is the product over its trigrams. Expectation maximisation then estimates which share of a
document's words each language wrote, and the set of languages grows only while the likelihood
gains more than the penalty for another proportion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import encode_words, mix, steps, sums
from tessera.session import read_table

#: Trigrams are counted in this many hash buckets (2 to this power).
BUCKET_BITS = 16
#: Most labelled documents that one language's model learns from, chosen by hash of doc_id.
TRAINING_DOCUMENTS = 20_000
#: Steps of expectation maximisation for each set of languages.
EM_STEPS = 8
#: Bytes of text whose words a step holds with their likelihoods, a number per word and language.
LIKELIHOOD_BYTES = 2_000_000
UNKNOWN = "und"

SHARE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())])
FOUND = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                      T.StructField("languages", T.ArrayType(SHARE))])


def word_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character trigram of each word, edges marked, and each word's bounds."""
    lowered = pc.utf8_lower(words.cast(pa.large_string()))
    first, last, between = (pa.scalar(mark, pa.large_string()) for mark in ("\x02", "\x03", ""))
    padded = pc.binary_join_element_wise(first, lowered, last, between)
    lengths = np.asarray(pc.utf8_length(padded), dtype=np.int64)
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum(lengths)
    inside = np.ones(len(points), dtype=bool)
    inside[np.concatenate([ends - 1, ends - 2])] = False
    at = np.flatnonzero(inside)
    keys = points[at].astype(np.uint64)
    for step in (1, 2):
        keys = (keys << np.uint64(21)) | points[at + step]
    bounds = np.concatenate([[0], ends - 2 * np.arange(1, len(ends) + 1)])
    return (mix(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), bounds


def learn_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Trigram log likelihoods, buckets by languages, from texts with a non-null ``lang``.

    Each language learns from all its documents or, beyond ``max_documents``, from a hashed
    sample of about that many. Tasks return one small count table per language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.empty((1 << BUCKET_BITS, 0))
    share = F.element_at(F.create_map(*[F.lit(v) for name in languages
                                        for v in (name, min(1.0, max_documents / sizes[name]))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.int64)
        for batch in steps(batches, LIKELIHOOD_BYTES):
            numbers, bounds, distinct = encode_words(batch.column("text"))
            if not len(numbers):
                continue
            owner = np.repeat([languages.index(name) for name in batch.column("lang").to_pylist()], np.diff(bounds))
            trigrams, word_bounds = word_trigrams(distinct)
            of_word = np.repeat(np.arange(len(distinct)), np.diff(word_bounds))
            for language in np.unique(owner):
                weights = np.bincount(numbers[owner == language], minlength=len(distinct))
                totals[language] += np.bincount(trigrams, weights=weights[of_word],
                                                minlength=1 << BUCKET_BITS).astype(np.int64)
        language, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(language, pa.int32()), pa.array(bucket, pa.int32()),
                                          pa.array(totals[language, bucket])], names=["language", "bucket", "n"])

    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    found = (sample.select("text", "lang").mapInArrow(count, "language int, bucket int, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts[np.asarray(found["bucket"]), np.asarray(found["language"])] = np.asarray(found["n"])
    return languages, np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * (1 << BUCKET_BITS)))


def mixture(likelihood: np.ndarray, times: np.ndarray, bounds: np.ndarray, allowed: np.ndarray,
            em_steps: int = EM_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each document, and its log likelihood under them.

    ``likelihood`` has a row per distinct word of a document (scaled so that its largest value is 1),
    ``times`` says how often the word stands there, ``allowed`` which languages each document may use.
    """
    n = np.maximum(sums(times, bounds), 1)[:, None]
    owner = np.repeat(np.arange(len(allowed)), np.diff(bounds))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(em_steps):
        parts = likelihood * shares[owner]
        parts *= (times / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
        shares = np.stack([np.bincount(owner, parts[:, k], len(allowed)) for k in range(parts.shape[1])], axis=1) / n
        shares = np.where(allowed, np.maximum(shares, 1e-6), 0)
        shares /= shares.sum(axis=1, keepdims=True)
    fit = np.log(np.maximum((likelihood * shares[owner]).sum(axis=1), 1e-300))
    return shares, np.bincount(owner, times * fit, len(allowed))


def choose_languages(likelihood: np.ndarray, times: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Proportions under the language set of largest penalised likelihood, per document.

    Languages join in order of their share in the mixture of all (equal ones by name); each costs half the logarithm
    of the number of words, and one that does not earn it ends the search for that document.
    """
    documents, languages = len(bounds) - 1, likelihood.shape[1]
    shares, _ = mixture(likelihood, times, bounds, np.ones((documents, languages), dtype=bool))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    penalty = 0.5 * np.log(np.maximum(sums(times, bounds), 2))
    best, best_fit = np.zeros((documents, languages)), np.full(documents, -np.inf)
    open_ = np.flatnonzero(np.diff(bounds) > 0)
    for size in range(1, languages + 1):
        if not len(open_):
            break
        lengths = np.diff(bounds)[open_]
        own = np.concatenate([[0], np.cumsum(lengths)])
        words = np.arange(own[-1]) + np.repeat(bounds[open_] - own[:-1], lengths)
        tried, fit = mixture(likelihood[words], times[words], own, rank[open_] < size, EM_STEPS if size > 1 else 1)
        fit -= size * penalty[open_]
        better = fit > best_fit[open_]
        best[open_[better]], best_fit[open_[better]] = tried[better], fit[better]
        open_ = open_[better]
    return best


def identify_languages(docs: DataFrame, languages: list[str], model: np.ndarray,
                       carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Language of each document (text) under a model from ``learn_languages``.

    Returns one row per input row: the columns in ``carry``, ``lang_pred`` (the language of the largest share), ``score``
    (that share) and all chosen languages with their shares. A text that is null, has no letter,
    or meets a model without languages gives ``und`` with score 0 and no languages.
    """
    known = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, LIKELIHOOD_BYTES):
            lettered = np.asarray(pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False))
            numbers, bounds, distinct = encode_words(batch.column("text"))
            shares = np.zeros((batch.num_rows, len(languages)))
            if len(numbers) and languages:
                trigrams, word_bounds = word_trigrams(distinct)
                logs = np.add.reduceat(known.value[trigrams], word_bounds[:-1], axis=0)
                likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
                owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
                pairs, times = np.unique(owner * len(distinct) + numbers, return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(distinct))
                shares = choose_languages(likelihood[pairs % len(distinct)], times, bounds)
            shares[~lettered] = 0
            top = shares.argmax(axis=1) if languages else np.zeros(batch.num_rows, dtype=int)
            chosen = [sorted(((languages[k], float(row[k])) for k in np.flatnonzero(row > 1e-3)), key=lambda x: -x[1])
                      for row in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in carry]
                + [pa.array([languages[k] if found else UNKNOWN for k, found in zip(top, chosen)], pa.string()),
                   pa.array([found[0][1] if found else 0.0 for found in chosen], pa.float64()),
                   pa.array([[{"lang": name, "share": share} for name, share in found] for found in chosen],
                            pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                names=[*carry, *FOUND.names])

    rows = docs.select(*dict.fromkeys([*carry, "text"]))
    return rows.mapInArrow(identify, T.StructType([rows.schema[name] for name in carry] + FOUND.fields))


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: its checksum leaves remainder 2."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    languages, model = learn_languages(docs.where(~held_out(4)))
    return identify_languages(docs, languages, model).select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "languages")
