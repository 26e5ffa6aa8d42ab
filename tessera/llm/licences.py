"""Recognise known licences by the digest of their normalised text.

Whole texts, single lines and paragraphs are reduced to what identifies a licence: case, punctuation
and copyright lines go, and equivalent spellings become one. One hash join against the digests of the
known texts then finds them all, however many licences are known. A licence of several paragraphs
inside a longer text is found where all of its paragraphs follow each other.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

#: Spellings that mean the same in a licence; the second form is kept.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sub license", "sublicense"),
    ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"),
    ("acknowledgement", "acknowledgment"), ("authorisation", "authorization"), ("authorised", "authorized"),
    ("favour", "favor"), ("fulfil", "fulfill"), ("organisation", "organization"), ("whilst", "while"),
    ("non commercial", "noncommercial"), ("per cent", "percent"), ("analogue", "analog"),
    ("v2 0", "version 2 0"), ("v3", "version 3"), ("distributed under", "licensed under"),
    ("released under", "licensed under"), ("available under", "licensed under"),
)

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence identifier, whether it allows reuse in a training corpus, and a text or usual notice of it.
KNOWN_LICENCES = (
    ("MIT", True, MIT_TERMS),
    ("MIT", True, "MIT License\n\n" + MIT_TERMS),
    ("MIT", True, "The MIT License (MIT)\n\n" + MIT_TERMS),
    ("ISC", True, ISC_GRANT + ISC_NOTICE + ISC_DISCLAIMER),
    ("ISC", True, "ISC License\n\n" + ISC_GRANT + ISC_NOTICE + ISC_DISCLAIMER),
    ("0BSD", True, ISC_GRANT + ISC_DISCLAIMER),
    ("MIT", True, "Licensed under the MIT License."),
    ("Apache-2.0", True, "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", True, "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", True, "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", True, "Licensed under the Mozilla Public License, version 2.0."),
    ("GPL-2.0", False, "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", False, "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", False, "Licensed under the GNU General Public License, version 3."),
    ("CC0-1.0", True, "Licensed under CC0 1.0."),
    ("CC-BY-4.0", True, "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", True, "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", False, "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", False, "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", True, "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", False,
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("all-rights-reserved", False, "All rights reserved."),
)


#: Full texts beside this module, each named by its licence, and whether they allow reuse.
FULL_TEXTS = (("Apache-2.0", True), ("BSD-2-Clause", True), ("BSD-3-Clause", True), ("CC0-1.0", True), ("MPL-2.0", True),
              ("GPL-2.0", False), ("GPL-3.0", False), ("LGPL-2.1", False), ("LGPL-3.0", False))
#: Copies often leave out the instructions behind this line.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: A line that names a copyright holder, unlike running text or a list item that starts the same way.
NOTICE = (r"(?im)^[^\w\n]*(copyright\b(?!\s+(holders?|owners?|notices?|licen[sc]es?|laws?|interests?|statements?|"
          r"treaty|rights?|permission|disclaimers?|and|or|in|on|by|as|is|to|of|for|status|resulting|conditions|"
          r"doctrines|grants?|material|protection)\b)|\(c\)\s*(copyright|\d)|©).*$")


def with_digests(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` by the digests of its units: the whole text, each line and each
    paragraph, without copyright lines, case, punctuation and spelling variants.

    Adds ``line`` and ``paragraph`` (both from 1; 0 and null for the whole text), ``paragraphs``,
    their number, and ``wrapped``, whether the unit has several lines. Each step is a column of its
    own, so it runs once.
    """
    any_spelling = r"\b(" + "|".join(spelling for spelling, _ in EQUIVALENT_SPELLINGS) + r")\b"
    common = F.col("text")
    for spelling, kept in EQUIVALENT_SPELLINGS:
        common = F.regexp_replace(common, rf"\b{spelling}\b", kept)
    words = (texts.withColumn("text", F.lower(F.regexp_replace("text", NOTICE, "")))
             .withColumn("text", F.regexp_replace("text", r"[^\p{L}\p{N}\n]+", " "))
             .withColumn("text", F.regexp_replace("text", " ?\n ?", "\n"))
             .withColumn("varied", F.col("text").rlike(any_spelling.replace(" ", r"\s+")))
             .withColumn("lines", F.split("text", "\n"))
             .withColumn("text", F.btrim("text", F.lit("\n ")))
             .withColumn("blocks", F.split("text", "\n\n+")))
    n_lines = F.when(F.size("lines") > 1, F.size("lines")).otherwise(0)
    blocks = F.when(F.size("blocks") > 1, F.col("blocks")).otherwise(F.array().cast("array<string>"))
    kept = [name for name in texts.columns if name != "text"]
    at, n = F.col("at"), F.col("n_lines")
    return (words.select(*kept, "varied", n_lines.alias("n_lines"), F.size("blocks").alias("paragraphs"), F.posexplode(
                F.concat(F.array("text"), F.when(n_lines > 0, F.col("lines")).otherwise(F.array().cast("array<string>")),
                         blocks)).alias("at", "text"))
            .withColumn("wrapped", F.contains("text", F.lit("\n")))
            .withColumn("text", F.trim(F.when(F.col("wrapped"), F.regexp_replace("text", "\n+", " ")).otherwise(F.col("text"))))
            .where("text != ''")
            .withColumn("text", F.when(F.col("varied") & F.col("text").rlike(any_spelling), common).otherwise(F.col("text")))
            .select(*kept, F.when(at <= n, at).alias("line"), F.when(at > n, at - n).alias("paragraph"), "paragraphs",
                    "wrapped", F.sha2("text", 256).alias("digest")))


def licence_digests(known: DataFrame) -> DataFrame:
    """Digests of every known licence (licence, permissive, text); equal texts count once.

    Each text has a row for the whole (``part`` 1 of ``parts`` 1) and, if it has several paragraphs,
    one for each of them; ``whole`` is the digest of the whole text.
    """
    units = with_digests(known.select("licence", "permissive", "text", F.xxhash64("text").alias("id")))
    whole = (units.where("line = 0").groupBy(F.col("digest").alias("whole"))
             .agg(F.min("licence").alias("licence"), F.min("permissive").alias("permissive"), F.min("id").alias("id")))
    parts = units.where("line = 0 OR paragraph IS NOT NULL").select(
        "id", "digest", F.coalesce("paragraph", F.lit(1)).alias("part"),
        F.when(F.col("line") == 0, 1).otherwise(F.col("paragraphs")).alias("parts")).distinct()
    return parts.join(whole, "id").select("digest", "licence", "permissive", "whole", "part", "parts")


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences listed in this module and the full texts beside it."""
    known = list(KNOWN_LICENCES)
    for name, permissive in FULL_TEXTS:
        text = (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")
        known.append((name, permissive, text))
        if TERMS_END in text:
            known.append((name, permissive, text[:text.index(TERMS_END)] + TERMS_END))
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(permissive).alias("permissive"),
                              F.lit(text).alias("text")) for name, permissive, text in known])
    return spark.range(1).select(F.inline(rows))


def find_licences(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Licences that are a document's whole text, one of its lines or some of its paragraphs.

    Returns doc_id, ``line`` (from 1; 0 for the whole text) or else ``paragraph``, the first one
    (from 1, those without words left out), the digest, the licence and whether it is permissive.
    A null or empty text, or one without words, matches nothing. Equal lines are matched each;
    repeated rows of ``docs`` give repeated matches. A licence known in a longer and a shorter form
    is returned for each form that matches.
    """
    units = with_digests(docs.where(F.col("text").isNotNull()).select("doc_id", "text"))
    fits = F.when(F.col("paragraph").isNull(), F.col("parts") == 1).otherwise(
        (F.col("parts") < F.col("paragraphs")) & ((F.col("parts") > 1) | F.col("wrapped")))
    return (units.join(digests, "digest").where(fits)
            .groupBy("doc_id", "line", (F.col("paragraph") - F.col("part") + 1).alias("paragraph"),
                     "whole", "licence", "permissive", "parts")
            .agg(F.count("*").alias("n"), F.size(F.collect_set("part")).alias("found")).where("found = parts")
            .select("doc_id", "line", "paragraph", F.col("whole").alias("digest"), "licence", "permissive",
                    F.explode(F.array_repeat(F.lit(0), (F.col("n") / F.col("parts")).cast("int"))).alias("copy"))
            .drop("copy"))


def document_licences(spark: SparkSession, tables_dir: str, known: DataFrame | None = None) -> DataFrame:
    """Licences in ``documents``, from the table ``known`` (licence, permissive, text) or else this
    module's. Licence texts are few, so their digests fit every executor."""
    return find_licences(read_table(spark, tables_dir, "documents"),
                         F.broadcast(licence_digests(known_licences(spark) if known is None else known)))
