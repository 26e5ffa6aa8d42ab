"""Infilling against a plain statement of its rules, on small texts made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tessera.llm import infilling

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    text = text or ""
    tokens = TOKEN.findall(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_follows_its_rules_and_can_be_undone(spark, monkeypatch):
    monkeypatch.setattr(infilling, "STEP_BYTES", 700)
    rng = random.Random(4)
    passage = "".join(rng.choice("abcé  \n\t风") for _ in range(3000))
    texts = [None, "", " ", "\n\n", "a", " a", "a ", "aa bb", "x<P>y z", "<<P", "a<S", "x" * 5000, " " * 3000]
    for _ in range(60):
        start, end = sorted((rng.randrange(3000), rng.randrange(3000)))
        texts.append(rng.choice(["", " ", "<", "é"]) + passage[start:end] + rng.choice(["", "\v", "\xa0", "<S"]))
    texts += ["a few plain words <"] * 40
    rows = [(i, text, "kept out") for i, text in enumerate(texts)]
    made = infilling.infill(spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(2))
    found = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[1:6] == expected(r["doc_id"], texts[r["doc_id"]]), r["doc_id"]
        assert r["back"] == (texts[r["doc_id"]] or "")


def test_infilling_of_an_empty_table_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(3, "one two three four")] * 3 + [(None, "five")], "doc_id long, text string")
    assert infilling.infill(docs.limit(0)).count() == 0
    found = infilling.infill(docs).collect()
    assert len(found) == 4 and len({r for r in found if r["doc_id"] == 3}) == 1
