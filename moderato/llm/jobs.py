"""Corpus jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm import chat, credentials, decontamination, filter_audit, language, near_duplicates, near_vectors, pages, phrases, quality_rules, quality_trees, surrogates, tokens
from moderato.llm.common import read


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = decontamination.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def rule_filter(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether fixed and learned quality rules keep it."""
    return quality_rules.filter_by_rules(read(spark, root, "documents"), read(spark, root, "labels"))


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    documents = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score of every document, learned from the labels outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, root, "labels").where(~held_out)
    scored = quality_trees.score_quality(read(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = pages.extract(read(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as turns and report what can be read back from the result."""
    return chat.digests(chat.format_conversations(chat.text_messages(rows)))


def credential_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every credential in every document, as counts by kind and as spans."""
    documents = read(spark, root, "documents")
    found = credentials.scan(documents, credentials.fit(documents))

    def written(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "likely")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate vectors that every embedding belongs to, and how many others it links to."""
    return near_vectors.near_vectors(read(spark, root, "embeddings"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from every language, in every order that they could run in."""
    return filter_audit.audit_filters(read(spark, root, "documents"), read(spark, root, "labels"))


def set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words stand together more often than apart."""
    return phrases.collocations(read(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    definition = tokens.load()
    decoded = tokens.decode(tokens.encode(read(spark, root, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def surrogate_texts(spark: SparkSession, root: str, key: str = "change this key for every release") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.pseudonymise(read(spark, root, "documents"), key)
