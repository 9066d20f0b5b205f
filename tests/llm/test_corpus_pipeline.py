"""Every stage works on what the one before kept, and clean documents stay."""

from pyspark.sql import functions as F

import corpus_pipeline
from moderato.llm.common import read


def test_stages(spark, sf001):
    docs = read(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    first = docs
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).persist()
        kept = docs.count()
        assert 0.6 * before <= kept <= before, name
        if name != "tokens":
            assert docs.columns == columns
            before = kept
    assert docs.where("n_tokens = 0").count() == 0
    assert docs.join(first, "doc_id", "left_anti").count() == 0


def test_documents_without_language_or_own_id_stay(spark, sf001, documents):
    item = read(spark, sf001, "benchmark").where("text is not null").orderBy(F.desc(F.length("text"))).first().text
    prose = [" ".join(f"{w}{a}" for w in "stone river cloud meadow lantern harbour".split()) for a in "abcdef"]
    rows = [(None, prose[0]), (None, prose[1]), (1, prose[2]), (1, prose[3]), (1, prose[3]), (2, prose[3]), (3, "12 ?"), (4, None)]
    rows += [(5, item), (5, prose[4]), (None, item + " x"), (None, prose[5])]
    docs = documents(rows).withColumn("lang", F.lit(None).cast("string"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).persist()
        if name == "language":
            assert docs.count() == len(rows) - 2
    expected = {(None, prose[0]), (None, prose[1]), (1, prose[2]), (1, prose[3]), (5, prose[4]), (None, prose[5])}
    kept = [(r.doc_id, r.text) for r in docs.collect()]
    assert set(kept) == expected and len(kept) == len(expected)
    assert corpus_pipeline.encoded(spark, docs, sf001).where("n_tokens > 0").count() == len(expected)


def test_language_decides_what_later_stages_get(spark, sf001):
    docs = read(spark, sf001, "documents").select("doc_id", "text", "lang", "source", "n_chars").persist()
    en, de = (docs.where((F.col("lang") == x) & (F.length("text") > 400)).orderBy("doc_id").first() for x in ("en", "de"))
    half = [f"{en.text[:400]} {de.text[:400]}", en.text, de.text]  # the first is made up of two documents
    made = spark.createDataFrame([(-i, t, None, "made", len(t)) for i, t in enumerate(half, 1)], docs.schema)
    kept = corpus_pipeline.known_language(spark, docs.unionByName(made), sf001).where("doc_id < 0").persist()
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(-2, "en"), (-3, "de")}
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.encoded(spark, kept, sf001).collect()} == {(-2, "en"), (-3, "de")}
