"""Languages of held-out documents, mixed texts and odd rows."""

import string
import tracemalloc
from itertools import batched, islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from moderato.llm import jobs, language
from moderato.llm.common import read


def test_held_out_accuracy(spark, sf01):
    rows = jobs.language_labels(spark, sf01).join(read(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    unseen = rows.where(F.col("held_out") & F.col("lang").isNotNull()).collect()
    assert len(unseen) > 150
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in unseen)


def test_mixed_text_and_scripts(spark, documents):
    rows = [(1, "the house of the king and the other things that were there " * 4, "en")]
    rows += [(2, "der könig und das haus sind nicht mit den anderen dingen zusammen " * 4, "de")]
    rows += [(3, "дом короля и другие вещи которые там были " * 4, "ru")]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    texts = [(1, rows[0][1] + rows[1][1]), (2, "книга"), (3, None), (4, "12 -- ?"), (5, ""), (5, "книга"), (6, "日本")]
    got = language.identify(documents(texts), model).collect()
    assert len(got) == len(texts)
    by_id = {r.doc_id: r for r in got if r.doc_id != 5}
    assert [(s.lang, s.words) for s in by_id[1].spans] == [("en", 48), ("de", 48)]
    assert by_id[2].lang_pred == "ru"
    assert (by_id[3].lang_pred, by_id[4].lang_pred, by_id[3].score) == ("und", "und", 0)
    assert by_id[6].lang_pred in ("de", "en", "ru")


def test_nothing_learned(spark, documents):
    model = language.fit(documents([]))
    assert [r.lang_pred for r in language.identify(documents([(1, "some text")]), model).collect()] == ["und"]
    assert language.identify(documents([]), model).count() == 0


def test_numbers_are_no_letters(spark, documents):
    rows = [(i, f"the and of house {i}" if i % 2 else f"der und das haus {i}") for i in range(40)]
    learned = documents(rows).selectExpr("doc_id", "text", "if(doc_id % 2 = 1, 'en', 'de') AS lang")
    odd = documents([(1, "½ ² 12 Ⅳ"), (2, "² house and the"), (3, "_ 7"), (4, None)])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, language.fit(learned)).collect()}
    assert {i for i, (lang, _) in got.items() if lang == "und"} == {1, 3, 4}
    assert got[2][0] == "en"


def test_many_different_words_take_little_memory():
    """Vocabularies grow with the corpus; what a task holds must not."""
    languages = ["de", "en", "es", "fr"]
    scripts = np.ones((len(language.SCRIPT_NAMES), len(languages)), dtype=bool)
    model = language.Model(languages, np.arange(1, 1000), np.zeros((1000, 4)), scripts, np.zeros(4))
    words = map("".join, product(string.ascii_lowercase, repeat=8))  # made up, each occurs once
    texts = pa.array([" ".join(w) for w in batched(islice(words, 225_000), 150)])
    labeller = language.Labeller(model, switch_penalty=12.0)
    tracemalloc.start()
    try:
        done = sum(len(found) for _, found in language._labelled(texts, labeller))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert done == len(texts)
    assert peak < 60_000_000


def test_a_filter_on_labels_labels_no_text_again(spark, documents, capsys):
    rows = documents([(1, "the house and the king"), (2, "das haus und der koenig")])
    model = language.fit(rows.selectExpr("doc_id", "text", "if(doc_id = 1, 'en', 'de') AS lang"))
    found = language.label(rows, model, "found").where("found.score >= 0.5").select("doc_id", "found.lang_pred")
    assert {tuple(r) for r in found.collect()} == {(1, "en"), (2, "de")}
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
