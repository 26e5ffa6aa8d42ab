"""Operators that compare documents with each other, against brute force on small invented rows."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import captures, likelihood, mixing, passages, repeats, similar
from tessera.llm.components import components

DOCS = "doc_id long, text string, source string, n long, bucket string"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, f"s{i % 3}" if i % 7 else None, 1, "x") for i, text in enumerate(texts)], DOCS)


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(1, 2), (2, 1), (3, 3), (39, 500)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 500: 7, 1: 1, 2: 1}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def copied_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "ONE", "one two", "one two"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 120, 300]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("words,percent,part", [(3, 90, 2000), (5, 80, 2000), (3, 90, 3)])
def test_similar_groups_match_brute_force(spark, copied_texts, monkeypatch, words, percent, part):
    monkeypatch.setattr(similar, "SETS_PER_PART", part)
    monkeypatch.setattr(similar, "SHINGLES_PER_PART", part * 1000)
    sets = []
    for text in copied_texts:
        tokens = (text or "").lower().split()
        runs = [tuple(tokens[i:i + words]) for i in range(len(tokens) - words + 1)]
        sets.append(set(runs) or ({tuple(tokens)} if tokens else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = similar.similar_groups(documents(spark, copied_texts), words, percent).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == [
        (i, len(s), root[i]) for i, s in enumerate(sets)]


def test_similar_groups_of_an_empty_table(spark):
    assert similar.similar_groups(documents(spark, ["a"]).limit(0), 3, 90).count() == 0


def test_repeated_units_keep_the_first_and_give_offsets(spark):
    a, b = "This sentence has quite enough words.", "Another line that many texts seem to share."
    texts = [f"{a} Only here, in the first one.\n{b}", f"Start of two is not seen. {a.upper()}\n\n{b} End.", None, "", b,
             "Short one.\nShort one.", f"{b}\n{b}"]
    found = {r["doc_id"]: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    assert found[0]["text"] == texts[0] and found[0]["removed"] is None
    assert found[1]["text"].split() == "Start of two is not seen. End.".split()
    for i, r in found.items():
        for span in r["removed"] or []:
            assert texts[i][span["begin"]:span["end"]].strip().lower() in (a.lower(), b.lower())
            assert span["first_doc_id"] == 0
    assert found[2]["text"] is None and found[3]["text"] == "" and found[5]["text"] == texts[5]
    assert found[4]["text"].strip() == found[6]["text"].strip() == ""
    assert passages.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_repeated_passages_of_short_sentences_and_text_without_spaces(spark):
    # invented texts
    short = "Wait!! Who? Me. Not you. Yes! Go on. Stop."
    chinese, thai = "昨天下午我們一起去了河邊的公園。那裡有很多人在放風箏！", "วันนี้อากาศดีมากเราจึงเดินเล่นริมแม่น้ำ"
    texts = [f"Here it all begins. {short} Then something else follows it.", f"One. Two. {short} Three.",
             f"前言。{chinese}", f"{chinese}另外一句。", thai, f"{thai}\nnew", "No. " * 5, "No. " * 7, "Me. Not"]
    found = {r["doc_id"]: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    left = [found[i]["text"].strip() for i in range(len(texts))]
    assert left == [texts[0], "One. Two. Three.", texts[2], "另外一句。", thai, "new", texts[6].strip(), "", "Me. Not"]
    for r in found.values():
        spans = r["removed"] or []
        assert all(a["end"] <= b["begin"] for a, b in zip(spans, spans[1:]))


def test_documents_without_repeats_stay_in_the_result(spark, tmp_path):
    line = "This sentence has quite enough words."
    texts = [line, "Nothing here was ever said before.", line, None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: (r["n_removed"], r["text"]) for r in passages.document_repeats(spark, str(tmp_path)).collect()}
    assert found == {0: (0, texts[0]), 1: (0, texts[1]), 2: (1, ""), 3: (0, None)}


@pytest.mark.parametrize("most", [2_000_000, 600])
def test_repeated_strings_match_brute_force(spark, monkeypatch, most):
    sort, largest = repeats.repeated_starts, []

    def measured(dictionary, length):
        largest.append(dictionary.groupBy("trigger").agg(F.sum("size").alias("size")).agg(F.max("size")).first()[0] or 0)
        return sort(dictionary, length)

    monkeypatch.setattr(repeats, "DICTIONARY_BYTES", most)
    monkeypatch.setattr(repeats, "repeated_starts", measured)
    rng, length = random.Random(3), 70
    block = "".join(rng.choice("abcdé") for _ in range(400))
    texts = [None, "", "short", block, block[:200] + "x" + block[200:], "a" * 300, "y" + block[100:169],
             block[90:300] + "é" * 100, "".join(rng.choice("ab") for _ in range(500)), block[50:121], "zz" + block[50:121]]
    line = "".join(rng.choice("abcdefgh") for _ in range(50))
    texts += ["".join(rng.choice("abcd") for _ in range(60)) + line + rng.choice("xyz") * 30 for _ in range(20)]
    seen, data = {}, [(text or "").encode() for text in texts]
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    found = {r["doc_id"]: r for r in repeats.remove_repeated_strings(documents(spark, texts), length).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(data):
        gone = {j + k for j in range(len(text) - length + 1) if seen[text[j:j + length]] > 1 for k in range(length)}
        assert found[i]["kept"] == bytes(x for j, x in enumerate(text) if j not in gone)
        assert len(found[i]["removed"]) == sum(j - 1 not in gone for j in gone)
        assert found[i]["n_bytes"] == len(text)
    assert max(largest) <= most


def test_suffix_order_is_lexicographic():
    data = np.frombuffer(b"banana bandana banana bandana" * 9, dtype=np.uint8)
    order, equal = repeats.suffix_order(data, 70)
    keys = [data.tobytes()[i:i + 70].ljust(70, b"\0") for i in order]
    assert keys == sorted(keys) and equal.tolist() == [False] + [a == b for a, b in zip(keys, keys[1:])]


def test_curriculum_meets_its_targets(spark, copied_texts):
    docs = documents(spark, copied_texts)
    found = mixing.mix_documents(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(copied_texts)}
    assert {r["doc_id"]: r["size"] for r in found} == sizes
    own = {s: sum(r["size"] for r in found if r["source"] == s) for s in ("s0", "s1", "s2", None)}
    weight, target, free = dict(zip(own, (3, 1, 2, 3))), {}, dict(own)
    while free:  # fill the sources that reach their limit, share what is left
        rate = (1.5 * sum(own.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = [s for s in free if rate * weight[s] > 2 * own[s]]
        for s in full or list(free):
            target[s] = min(2 * own[s], rate * weight[s])
            free.pop(s)
    for s in own:
        rows = [r for r in found if r["source"] == s]
        assert all(math.isclose(r["target"], target[s], rel_tol=1e-9) and r["source_size"] == own[s] for r in rows)
        assert abs(sum(r["taken"] for r in rows) - target[s]) <= 1
    assert all(0 <= r["taken"] <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"]) for r in found)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_curriculum_is_sorted_by_position(spark, copied_texts):
    places = [r["position"] for r in mixing.mix_documents(documents(spark, copied_texts)).collect()]
    used = [p for p in places if p is not None]
    assert used == sorted(used) == places[:len(used)]


def test_revisits_match_a_search_backwards(spark):
    rng, rows = random.Random(11), []
    for i in range(300):
        kind = rng.choice(["response", "revisit", "revisit"])
        url = rng.choice(["http://www.Site.example:80/a/?b=2&a=1#x", "https://site.example/a?a=1&b=2&utm_source=q",
                          "http://other.example/", None])
        rows.append((f"r{i:03}", kind, url, rng.choice([rng.randrange(400_000), None]) if i % 9 == 0 else rng.randrange(400_000),
                     rng.choice([200, 200, 206, 404]) if kind == "response" else 304,
                     {"ETag": f'W/"{rng.randrange(2)}"', "Content-Length": str(i), "X-Seen": str(i)} if i % 5 else None))
    table = spark.createDataFrame(rows, "record_id string, kind string, url string, t long, status int, headers map<string,string>")
    found = {r["record_id"]: r for r in captures.resolve_revisits(
        table.withColumn("captured_at", F.timestamp_seconds("t")), period_seconds=50_000).collect()}
    assert len(found) == sum(r[1] == "revisit" for r in rows)
    for name, kind, url, t, _, headers in rows:
        if kind == "revisit":
            earlier = [(r[3], r[0], r[5] or {}) for r in rows if r[1] == "response" and r[4] == 200 and None not in (url, t, r[2], r[3])
                       and ("other" in r[2]) == ("other" in url) and r[3] < t]
            last = max(earlier, key=lambda r: r[:2], default=None)
            got, headers = found[name], headers or {}
            if last is None:
                assert got["outcome"] == "missing"
            elif "ETag" in headers and "ETag" in last[2] and headers["ETag"] != last[2]["ETag"]:
                assert got["outcome"] == "changed" and got["response_id"] is None
            else:
                assert got["outcome"] == "resolved" and got["response_id"] == last[1]
                assert got["headers"].get("content-length") == last[2].get("Content-Length")
                assert got["headers"].get("x-seen") == headers.get("X-Seen", last[2].get("X-Seen"))


@pytest.fixture(scope="module")
def piece_file():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_lattice_sums_over_all_segmentations(piece_file):
    import sentencepiece

    pieces = likelihood.read_pieces(piece_file)
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    known = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i) and not model.is_control(i)}
    weight = {}
    for text in known:
        key = np.zeros(1, dtype=np.uint64)
        for character in text:
            key = likelihood.extend(key, np.array([ord(character)]))
        at = np.searchsorted(pieces.keys, key[0])
        if at < len(pieces.keys) and pieces.keys[at] == key[0]:
            weight[text] = math.exp(pieces.weights[at])

    def total(text):
        spelled = math.exp(pieces.weights[-1]) * 256.0 ** -len(text[:1].encode()) if text and text[0] not in weight else 0
        return math.exp(pieces.ends) if not text else sum(
            weight[text[:i]] * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in weight) + (
            spelled * total(text[1:]) if spelled else 0)

    words = ["the", "unseen", "ab", "naïve", "𝄞x", "internal"]
    found = likelihood.Lattice(pa.array(words), pieces).marginals()
    assert np.allclose(found, [math.log(total("▁" + word)) for word in words])
    assert math.isclose(np.exp(pieces.weights[pieces.begins]).sum(), 1, rel_tol=1e-6)


def test_likelihoods_of_odd_texts(spark, piece_file):
    texts = ["the cat sat on the mat", "The cat", None, "", "unheard words", "x" * 3000, "the " * 50_000]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in likelihood.score_documents(docs, F.col("doc_id") < 4, piece_file).collect()}
    counts = {"the": 3, "cat": 2, "sat": 1, "on": 1, "mat": 1}
    tokens = sum(counts.values()) + 4
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        uses = [counts.get(word, 0) for word in words] + [4]
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (
            len(uses), sum(c > 0 for c in uses), tokens)
        assert math.isclose(found[i]["base_score"], sum(math.log10((c + 1) / (tokens + 7)) for c in uses), rel_tol=1e-9)
        assert found[i]["score"] < 0
    assert found[2]["score"] == found[3]["score"] > found[1]["score"] > found[4]["score"]
    assert likelihood.score_documents(docs.limit(0), F.lit(True), piece_file).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(2)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) + "."
    item, line = fresh(20), fresh(12)
    clean = [fresh(60) for _ in range(12)]
    texts = clean + [clean[0], clean[1].replace("a", "a", 1) + " tail", None, "", "123 456", f"{fresh(40)} {item} {fresh(40)}",
                     f"{fresh(30)}\n{line}", f"{fresh(30)}\n{line}"]
    rows = [(i, text, "en" if i % 2 else None, "s", len(text or ""), 0.5) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, position double"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(12)) | {18, 19}
    assert all(found[i]["text"] == clean[i] and found[i]["lang"] == "en" for i in range(12))
    assert all(r["position"] == 0.5 and 0 <= r["training_position"] <= 1 for r in found.values())
    assert line in found[18]["text"] and line not in found[19]["text"]
    assert hashlib.sha256(found[18]["text"].encode()).digest() == hashlib.sha256(texts[18].encode()).digest()
