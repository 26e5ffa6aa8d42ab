"""Operators that judge each document by itself, against plain Python on small invented rows."""

import os
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from tessera.llm import language, leaks, licences, quality

DOCS = "doc_id long, text string, n long, kept string"


@pytest.fixture(scope="module")
def odd_texts():
    # invented texts, some of them damaged on purpose
    line = "The quick brown fox jumps over the lazy dog near the river bank."
    return [None, "", " \n\t ", "word", line, "\n".join([line] * 4), "A\x0bB\x1cC D é ü 漢字 𝄞 " * 9,
            "Home | News | About | Contact | Help | Login\n" + line, line.upper() * 3, "$$$ ### a %% b" * 20,
            "one two three four five six seven eight nine ten " * 6, line + "\nAccept our cookie policy now please.",
            "x" * 300_000 + " " + line * 40]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_measures(text):
    text, tokens = text or "", words(text)
    windows = [tuple(tokens[i:i + 8]) for i in range(len(tokens) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(tokens) < 900 else None
    lines = [x for x in text.split("\n") if words(x)]
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            None if repeated is None else len(repeated))


def test_line_cleaning_measures_and_verdicts(spark, odd_texts):
    rows = [(i, text, 1, "other") for i, text in enumerate(odd_texts)]
    found = {r["doc_id"]: r for r in quality.clean_by_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(odd_texts):
        r, expected = found[i], base_measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"]) == expected[:4]
        if expected[4] is not None:
            assert r["n_repeat_words"] == expected[4]
            assert r["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r["kept"] and r["base_failed"])
    assert found[7]["clean_text"] == odd_texts[4] and found[7]["n_failed_lines"] == 1
    assert found[11]["clean_text"] == odd_texts[4]
    assert not found[8]["kept"] and not found[9]["kept"] and found[0]["clean_text"] == ""


def test_line_cleaning_keeps_sentences_without_spaces(spark):
    # invented lines
    lines = [f"第{i}天我們沿著河邊走了很久{end}" for i, end in enumerate("。！？”’…" * 4)]
    thai = "วันนี้อากาศดีมากเราจึงเดินเล่นริมแม่น้ำ"
    texts = ["\n".join(lines), "\n".join(["好。", "真的！", "是嗎？", *lines]), "\n".join([*lines, "首頁"]),
             "".join(lines), "\n".join(thai + str(i) for i in range(9)), "好。"]
    rows = [(i, text, 1, "other") for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in quality.clean_by_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i]["kept"] for i in range(6)] == [True] * 3 + [False] * 3
    assert [found[i]["n_failed_lines"] for i in range(6)] == [0, 0, 1, 0, 0, 0]
    assert found[0]["clean_text"] == found[2]["clean_text"] == texts[0]


def test_line_cleaning_of_an_empty_table(spark):
    assert quality.clean_by_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_contained_items_match_brute_force(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    longer = " ".join(f"w{i}" for i in range(40))
    items = [(1, item), (2, longer), (3, "too few words"), (4, None), (5, item), (6, ". " * 9)]
    inside = " ".join(f"filler{i}" for i in range(30_000))
    docs = [(1, f"{inside} {item} {inside}"), (2, item.upper().replace("kappa", "kappa,")), (3, None), (4, ""),
            (5, " ".join(longer.split()[:36])), (6, " ".join(longer.split()[:30])), (7, inside), (8, "too few words"),
            (1, item), (9, ". " * 12)]
    found = leaks.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))

    def shingles(text, n):
        tokens = [w.strip(leaks.EDGES).lower() for w in words(text)]
        return {tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)}

    expected = []
    for i, q in items:
        n = min(len(words(q)), 5) if (q or "").strip(" .") else 0
        for d, x in docs if n else []:
            shared, size = len(shingles(x, n) & shingles(q, n)), len(shingles(q, n))
            if shared >= 0.8 * size:
                expected.append((d, i, shared, size))
    expected.sort()
    assert sorted((r[0], r[1], r[2], r[3]) for r in found.collect()) == expected
    assert {d for d, *_ in expected} == {1, 2, 5, 8}


def test_contained_items_without_spaces(spark):
    # invented questions
    items = [(1, "哪一條河流經過這座城市？"), (2, "แม่น้ำสายใดไหลผ่านเมืองนี้"), (3, "河流"), (4, "?!"), (5, "Who won?")]
    docs = [(1, "題目：哪一條河流經過這座城市?答案在後面。"), (2, "ก่อนแม่น้ำสายใดไหลผ่านเมืองนี้หลัง"), (3, "這座城市沒有河。"),
            (4, "Tell me who won, please ?!"), (5, "who has won")]
    found = leaks.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (1, 3), (2, 2), (4, 5)]


def test_contained_items_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.contained_items(docs, none).count() == 0
    assert leaks.without_leaks(docs, none).count() == 1
    assert leaks.contained_items(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_licences_in_any_spelling(spark):
    docs = [(1, "Copyright (c) 2020 Somebody\n" + licences.MIT_TERMS.upper()), (2, "Text.\nreleased under the MIT licence!"),
            (3, "Licensed under the Apache License, Version 2.0, or not"), (4, None), (5, ""), (6, "Copyright 2021 X"),
            (7, "All rights reserved.\nAll rights reserved."), (8, "Licensed under CC BY-NC 4.0.")]
    digests = licences.licence_digests(licences.known_licences(spark))
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string"), digests)
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in found.collect()) == [
        (1, 0, "MIT"), (2, 2, "MIT"), (7, 1, "all-rights-reserved"), (7, 2, "all-rights-reserved"),
        (8, 0, "CC-BY-NC-4.0")]


def test_full_licences_alone_and_inside_documents(spark):
    # invented documents around real licence texts
    known = {r["licence"]: r["text"] for r in licences.known_licences(spark).collect() if len(r["text"]) > 1000}
    bsd, apache = known["BSD-3-Clause"], known["Apache-2.0"]
    rewrapped = "\n\n".join(textwrap.fill(" ".join(part.split()), 60) for part in re.split(r"\n\s*\n", apache.strip()))
    lines = textwrap.fill(" ".join(licences.MIT_TERMS.split()), 70)
    docs = [(1, apache), (2, f"About this.\n\nCopyright (c) 2020, Somebody\n\n{bsd}\n\nThe end."), (3, rewrapped),
            (4, f"Manual\n\n{lines}\n\nThe end."), (5, "Words.\n\n" + bsd.split("\n\n")[0]),
            (6, f"Manual\n\n{rewrapped}\n\nThe end.")]
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string"),
                                   licences.licence_digests(licences.known_licences(spark))).collect()
    assert {(r["doc_id"], r["line"], r["paragraph"], r["licence"]) for r in found} == {
        (1, 0, None, "Apache-2.0"), (2, None, 2, "BSD-3-Clause"), (3, 0, None, "Apache-2.0"),
        (4, None, 2, "MIT"), (6, None, 2, "Apache-2.0")}


def test_language_accuracy_on_held_out_documents(spark):
    found = language.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    right, n = (found.where("held_out").join(docs, "doc_id")
                .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first())
    assert n > 200 and right > 0.97


def test_languages_of_mixed_and_odd_texts(spark):
    # invented sample sentences
    english, german = "the cat and the dog went to that house ", "der hund und die katze gehen nicht nach haus "
    rows = [(i, text * 20, name) for i in range(8) for text, name in ((english, "en"), (german, "de"))]
    languages, model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert languages == ["de", "en"]
    docs = [(1, english * 30 + german * 10), (2, german), (3, None), (4, ""), (5, "123 $$$ 456"), (6, "katze " * 200_000)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_languages(docs, languages, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert abs(found[1]["score"] - 0.75) < 0.05 and len(found[1]["languages"]) == 2 and len(found[2]["languages"]) == 1
    nothing = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, *nothing).collect()} == {"und"}
