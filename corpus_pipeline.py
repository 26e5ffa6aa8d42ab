"""From raw documents to a training corpus, in stages that each write their result as a table.

Documents without a language go, one document of each group of near copies stays, repeated lines
and sentences are cut, documents that hold test items go, and what remains gets its place in a
curriculum. A stage starts from the stored result of the one before it, so a run that loses
executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, leaks, mixing, passages, selection, similar
from tessera.session import cut_lineage, fresh_dir, read_table

#: Near copies share this percentage of their shingles of so many words.
SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with an identified language, which also fills a missing ``lang``."""
    languages, model = language.learn_languages(docs)
    whole = docs.select(F.struct("*").alias("document"), "text")
    found = language.identify_languages(whole, languages, model, carry=("document",))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(
        *[(F.coalesce("document.lang", "lang_pred") if name == "lang" else F.col("document")[name]).alias(name)
          for name in docs.columns])


def without_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = similar.similar_groups(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    return selection.without(docs, cut_lineage(groups.where("doc_id != component_id").select("doc_id")))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines and sentences that an earlier one holds; those with no word left go."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    whole = docs.select(F.struct(*docs.drop("text").columns).alias("document"), "doc_id", "text")
    return (passages.remove_repeats(whole).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*[new.get(name, F.col("document")[name]).alias(name) for name in docs.columns]))


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    return leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark")).select(*docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the mix takes, sorted by when training first reaches them.

    ``position``, ``positions`` and ``taken`` come along, or ``training_position`` and so on where the
    documents have such a column. Rows that share a doc_id get the same, earliest place.
    """
    names = {name: f"training_{name}" if name in docs.columns else name for name in ("position", "positions", "taken")}
    plan = (mixing.mix_documents(docs).where("taken > 0").groupBy("doc_id")
            .agg(F.min(F.struct(*[F.col(name).alias(new) for name, new in names.items()])).alias("place"))
            .select("doc_id", "place.*"))
    return docs.join(plan, "doc_id").sort(names["position"], "doc_id")


STAGES = [
    ("language", with_language),
    ("near copies", without_similar),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_leaks),
    ("curriculum", in_training_order),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results are stored in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
