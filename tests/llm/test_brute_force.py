"""Corpus operators against plain versions that look at everything one by one."""

import math
import random
import re

import numpy as np

from tessera.llm import language, licences, passages


def plain_mixture(words: list[list[float]], allowed: list[int], steps: int) -> tuple[list[float], float]:
    """Expectation-maximisation over every single word."""
    shares = [1 / len(allowed) if k in allowed else 0.0 for k in range(len(words[0]))]
    for _ in range(steps):
        sums = [0.0] * len(shares)
        for word in words:
            whole = sum(p * share for p, share in zip(word, shares))
            for k, share in enumerate(shares):
                sums[k] += word[k] * share / whole
        shares = [max(s / len(words), 1e-6) if k in allowed else 0.0 for k, s in enumerate(sums)]
        shares = [share / sum(shares) for share in shares]
    return shares, sum(math.log(sum(p * share for p, share in zip(word, shares))) for word in words)


def test_language_sets_match_a_search_word_by_word():
    draw = np.random.default_rng(3)
    sizes, languages = [1, 2, 7, 30, 30, 60], 4
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    likelihood = draw.random((bounds[-1], languages)) ** 6
    for document in (3, 5):  # half of the words speak for one language, half for another
        own = np.arange(bounds[document], bounds[document + 1])
        likelihood[own, np.where(own % 2, 1, 2)] = 1
    likelihood = np.maximum(likelihood / likelihood.max(axis=1, keepdims=True), 1e-9)
    times = draw.integers(1, 5, bounds[-1])
    found = language.choose_languages(likelihood, times, bounds)
    for document in range(len(sizes)):
        words = [likelihood[i].tolist() for i in range(bounds[document], bounds[document + 1]) for _ in range(times[i])]
        shares, _ = plain_mixture(words, list(range(languages)), language.EM_STEPS)
        order = sorted(range(languages), key=lambda k: -shares[k])
        best, best_fit = None, -math.inf
        for size in range(1, languages + 1):
            tried, fit = plain_mixture(words, order[:size], language.EM_STEPS)
            fit -= size * 0.5 * math.log(max(len(words), 2))
            if fit <= best_fit:
                break
            best, best_fit = tried, fit
        assert np.allclose(found[document], best, atol=1e-6)
    assert {int((row > 0).sum()) for row in found} >= {1, 2}


def test_repeated_sentences_match_a_walk_through_all_texts(spark):
    draw = random.Random(5)
    pool = [" ".join(draw.choice("red blue green small large old new".split()) for _ in range(draw.randint(5, 9))) for _ in range(60)]
    docs, expected, seen = [], {}, set()
    for doc in range(40):
        text = kept = ""
        for _ in range(draw.randint(0, 12)):
            sentence = draw.choice(pool)
            written = draw.choice([sentence, sentence.upper(), sentence.replace(" ", "  ", 1)]) + draw.choice([".", "!", "?"])
            if text and not text.endswith("\n"):
                written = " " + written
            text += written
            if sentence not in seen:
                kept += written
            seen.add(sentence)
            if draw.random() < 0.3:
                text, kept = text + "\n", kept + "\n"
        docs.append((doc, text))
        expected[doc] = kept
    docs, expected = [*docs, (40, None)], {**expected, 40: None}
    found = passages.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {row["doc_id"]: row["text"] for row in found} == expected
    texts = dict(docs)
    for row in found:
        cut = sum(span["end"] - span["begin"] for span in row["removed"] or [])
        assert len(texts[row["doc_id"]] or "") - cut == len(row["text"] or "")


def test_licences_match_a_comparison_with_each(spark):
    draw = random.Random(7)
    # made-up licence texts, for this test only
    known = {name: " ".join(draw.choice("use copy modify share this work freely without notice".split()) for _ in range(12))
             for name in ("first", "second", "third")}

    def plain(text: str) -> str:
        lines = [line for line in text.lower().split("\n") if not line.startswith("copyright")]
        return " ".join(re.findall("[a-z]+", " ".join(lines)))

    docs = []
    for doc in range(60):
        lines = []
        for _ in range(draw.randint(1, 4)):
            words = draw.choice([*known.values(), "some other line of text"]).split()
            line = "".join(word + draw.choice([" ", ", ", "  ", " - "]) for word in words)
            lines.append(draw.choice([line, line.upper(), line.title()]))
        if doc % 3 == 0:  # one licence, wrapped, below its notice
            words = draw.choice(list(known.values())).split()
            lines = ["Copyright (c) 2020 Somebody", " ".join(words[:5]), " ".join(words[5:])]
        docs.append((doc, "\n".join(lines)))
    expected = set()
    for doc, text in docs:
        lines = text.split("\n")
        for name, licence in known.items():
            expected |= {(doc, 0, name)} if plain(text) == licence else set()
            expected |= {(doc, i, name) for i, line in enumerate(lines, 1) if len(lines) > 1 and plain(line) == licence}
    table = spark.createDataFrame([(name, True, text) for name, text in known.items()], "licence string, permissive boolean, text string")
    found = licences.find_licences(spark.createDataFrame([*docs, (60, None), (61, "")], "doc_id long, text string"),
                                   licences.licence_digests(table)).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in found) == sorted(expected)
    assert len(expected) > 40
