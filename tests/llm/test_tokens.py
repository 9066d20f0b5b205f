"""Ids and decoded texts against the tokenizer itself."""

import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from moderato.llm import jobs, tokens
from moderato.llm.common import read


def expected(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out = []
    for doc, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        out.append((doc, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    return sorted(out, key=repr)


def run(docs, **options):
    definition = tokens.load()
    rows = tokens.decode(tokens.encode(docs, definition, **options), definition).collect()
    return sorted(((r.doc_id, np.frombuffer(r.ids, dtype="<u4").tolist(), r.text) for r in rows), key=repr)


def test_cutting_agrees_with_the_tokenizer():
    cutter = tokens.Cutter(tokens.load())
    tokenizer = cutter.tokenizer
    chance = random.Random(4)
    bits = ["'s", "'", "S", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "é", "İ", "Σ", "ß", "_", "12", "²", "…", "\x1c", "\x85"]
    bits += [" ", " ", "\n", "!!", "日本", "👍🏽", "​", "x", "ǅ", "×", "<|", "|>"]
    for _ in range(3000):
        text = "".join(chance.choice(bits) for _ in range(chance.randrange(9)))
        ids = [i for w in cutter.words(text) for i in tokenizer.encode(w, add_special_tokens=False).ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_are_encoded_a_few_at_a_time():
    tokenizer = Tokenizer.from_str(tokens.load())
    sizes = []

    class Watched:
        def encode_batch(self, words, **options):
            sizes.append(len(words))
            return tokenizer.encode_batch(words, **options)

    words = [f"word{i}" for i in range(2500)]
    got = tokens._encode_words(Watched(), words)
    assert got == [np.array(tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() for w in words]
    assert max(sizes) <= 1000


def test_given_documents(spark, odd):
    docs = read(spark, odd, "documents")
    got = {(r.doc_id, r.n_tokens) for r in jobs.token_digests(spark, odd).collect()}
    want = expected([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert got == {(d, len(i)) for d, i, _ in want}
    encoded = tokens.encode(docs, tokens.load(), block_characters=200_000)
    assert {(r.doc_id, r.ids) for r in encoded.collect()} == {(d, np.array(i, dtype="<u4").tobytes()) for d, i, _ in want}


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Hello  world's 42 <|endoftext|>"), (5, "é 日本 👍"), (6, "a " * 30_000)]
    assert run(documents(rows)) == expected(rows)
    assert run(documents(rows), block_characters=1) == expected(rows)
    assert run(documents([])) == []


def test_decoding_takes_no_python_process(spark):
    tokenizer = Tokenizer.from_str(tokens.load())
    ids = tokenizer.encode("Hello  world's 42 <|endoftext|>", add_special_tokens=False).ids
    encoded = spark.createDataFrame([(1, b"", ids), (2, b"", [])], "doc_id bigint, ids binary, id_list array<int>")
    texts = tokens.decode(encoded, tokens.load())
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert not re.search("InPandas|InArrow|EvalPython", plan)
    assert {r.doc_id: r.text for r in texts.collect()} == {1: tokenizer.decode(ids, skip_special_tokens=False), 2: ""}
