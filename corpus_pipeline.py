"""Prepare the documents of a data folder as training text, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns their languages and token ids. ``run``
writes every stage's result as Parquet in the shared folder and hands it to
the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm import credentials, decontamination, language, near_duplicates, tokens
from moderato.llm.common import materialise, read


def _by_text() -> Column:
    """A key for each text under its ``doc_id``: ids need not be unique or present. Keys sort by id, missing ids last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))


def known_language(spark: SparkSession, docs: DataFrame, root: str, least_share: float = 0.65) -> DataFrame:
    """Keep documents with ``least_share`` of their letters in one language; fill in a missing ``lang``.

    Documents without a letter go. If no document tells its language, all others stay.
    """
    model = language.fit(docs)
    found = language.label(docs.where(F.col("text").rlike(r"\p{L}")), model, "_found")
    if model.languages:
        found = found.where(F.col("_found.score") >= least_share)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    groups = near_duplicates.near_duplicates(docs.withColumn("doc_id", _by_text()))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key"))
    return docs.withColumn("key", _by_text()).join(first, "key", "left_semi").dropDuplicates(["key"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents contaminated by benchmark items."""
    found = decontamination.contamination(docs.withColumn("doc_id", _by_text()), read(spark, root, "benchmark"))
    contaminated = found.where("contaminated").select(F.col("doc_id").alias("key"))
    return docs.withColumn("key", _by_text()).join(contaminated, "key", "left_anti").select(*docs.columns)


def without_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    clean = credentials.redact(docs, credentials.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``lang``, packed token ``ids`` and their number, so that training can mix languages by tokens."""
    ids = tokens.encode(docs.withColumn("doc_id", F.struct("doc_id", "lang")), tokens.load())
    return ids.select("doc_id.*", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("credentials", without_credentials),
    ("tokens", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), f"corpus-{name}")
    return docs
