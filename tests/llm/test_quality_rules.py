"""Text statistics against plain counts, and rules against held-out labels."""

import re

from pyspark.sql import functions as F

from moderato.llm import jobs, quality_rules
from moderato.llm.common import read


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics(spark, odd, documents):
    odd_texts = [None, "", " \n\t\x0b", "a", "x\n\nx\n x\nx", "a b c d e f g h " * 3, "é # $ <|> " * 9, "w " * 5000]
    for docs in (read(spark, odd, "documents"), documents(list(enumerate(odd_texts)) * 2)):
        got = quality_rules.text_statistics(docs).select("doc_id", *COUNTS).collect()
        expected = [(r.doc_id, *brute(r.text)) for r in docs.collect()]
        assert sorted(map(tuple, got)) == sorted(expected)


def test_rules_hold_on_unseen_documents(spark, sf01):
    labels = read(spark, sf01, "labels")
    docs = read(spark, sf01, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    judged = quality_rules.filter_by_rules(docs, labels.where(~unseen))
    rows = judged.join(labels.where(unseen), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.97 * len(good)
    assert sum(junk) <= 0.2 * len(junk)


def test_no_labels_and_empty_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    text = " ".join(f"w{i}" for i in range(30))
    rows = quality_rules.filter_by_rules(documents([(1, text), (2, None), (3, "a b")]), none).collect()
    assert {r.doc_id: r.kept for r in rows} == {1: True, 2: False, 3: False}
    assert quality_rules.filter_by_rules(documents([]), none).count() == 0


def test_job_keeps_clean_documents(spark, sf001):
    rows = jobs.rule_filter(spark, sf001).collect()
    assert len(rows) == read(spark, sf001, "documents").count()
    assert all(not r.kept for r in rows if r.base_failed)
