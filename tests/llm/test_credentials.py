"""Credential spans against plain pattern matching. All credentials here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from moderato.llm import credentials, jobs
from moderato.llm.common import read

PATTERNS = (
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    r"AKIA[A-Z0-9]+",
    r"[0-9a-f]+",
)


def brute(text):
    out = []
    for kind, (pattern, least) in enumerate(zip(PATTERNS, (8, 16, 32), strict=True)):
        for m in re.finditer(pattern, text or ""):
            if len(m.group(2) if kind == 0 else m.group()) >= least:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_base_spans():
    chance = random.Random(3)
    bits = ["password", "TOKEN", "api_key", "secret", "=", ":", " ", '"', "AKIA", "AKIA7QX2", "0f" * 9, "é", "ſ", "-", "abc12345", "Z9"]
    for _ in range(4000):
        text = "".join(chance.choice(bits) for _ in range(chance.randrange(12)))
        assert credentials.base_spans(text) == brute(text), text


def test_automaton_learns_a_format():
    chance = random.Random(1)
    made = lambda: "AKIA" + "".join(chance.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    automaton = credentials.Automaton([credentials.symbols(made()) for _ in range(200)])
    assert len(automaton.states) > 1
    accepted = [automaton.score(credentials.symbols(made())) >= automaton.floor for _ in range(200)]
    assert sum(accepted) >= 180
    for other in ("relationships2", "mail7", "4425414259157784", "0641917ea4e9feb9cda8"):
        assert automaton.score(credentials.symbols(other)) < automaton.floor


def test_scan_and_redact(spark, odd, documents):
    docs = read(spark, odd, "documents")
    automata = credentials.fit(docs)
    assert automata
    rows = {(r.doc_id, r.text) for r in docs.collect()}
    found = credentials.scan(docs, automata).collect()
    assert len(found) == docs.count()
    texts = dict(rows)
    for r in found:
        base = [(s.start, credentials.KINDS.index(s.kind), s.end) for s in r.spans if s.kind != "likely"]
        assert base == brute(texts[r.doc_id])
    assert jobs.credential_scan(spark, odd).where("n_assign > 0").count() > 0
    clean = credentials.redact(documents([(1, "a password=abcdef0123 b"), (2, None), (3, "")]), automata)
    assert clean.columns == documents([]).columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "a [credential] b", 2: None, 3: ""}


def test_short_and_dotted_credentials_are_scored_whole():
    chance = random.Random(5)
    digits = lambda n: "".join(chance.choice("0123456789") for _ in range(n))
    made = lambda: f"zk{digits(4)}.{digits(4)}"
    automata = [credentials.Automaton([credentials.symbols(made()) for _ in range(200)])]
    assert credentials.all_spans("use zk1234.5678. Then go", automata) == [(4, 3, 15)]
    assert credentials.all_spans("use zk1234.5678.", automata + [credentials.Automaton(["gggg0000"] * 9)]) == [(4, 3, 15)]
    assert credentials.all_spans("see.wxyz1234.", [credentials.Automaton(["gggg0000"] * 9)]) == [(4, 3, 12)]
    assert credentials.all_spans("chapter12 and version.2.10", automata) == []


def test_rare_formats_are_learned_from_a_large_table(spark):
    rare = F.concat(F.lit("key AKIA"), F.upper(F.substring(F.md5(F.col("id").cast("string")), 1, 16)))
    docs = spark.range(1_000_000).select(F.when(F.col("id") % 250_000 == 77, rare).otherwise("plain words").alias("text"))
    assert len(credentials.fit(docs)) == 1


def test_nothing_to_learn(spark, documents):
    assert credentials.fit(documents([])) == []
    assert credentials.scan(documents([(1, "abc")]), []).first().spans == []
