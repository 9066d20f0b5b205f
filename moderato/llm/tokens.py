"""Byte-pair encoding by distinct words, and decoding by a table of pieces.

A byte-pair vocabulary encodes every word on its own, so each distinct word
needs to be encoded only once. Texts are cut into words in blocks; a block holds
its distinct words and, for every text, their numbers in order. The words of all
blocks meet in one table, where each is encoded once, and the ids return to
their blocks, where they are put in place by number. What moves between tasks
is distinct words, never the words of all texts one by one. A bounded table of
frequent words, encoded beforehand, goes to every task, so these do not move at all.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words of texts that hold only ASCII and Latin letters, in lower case.
_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|[0-9]|(?:[^\s\w]|_)+")
_NOT_PLAIN = re.compile("[^\t\n\r\x20-\x7eÀ-ȷ]")


def load(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition; ``path`` is its folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Cutter:
    """Cuts texts into the words that the tokenizer would encode one by one."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _plain(self, text: str) -> list[str]:
        if not _NOT_PLAIN.search(text):
            return _WORD.findall(text.lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[s:e] for _, (s, e) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)  # special tokens stand at odd places
        return list(chain.from_iterable([p] if i % 2 else self._plain(p) for i, p in enumerate(parts)))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed byte planes; small numbers leave the upper planes empty."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def frequent_words(documents: DataFrame, definition: str, sample_documents: int, most: int) -> list[str]:
    """Words that occur more than once in a bounded sample of texts, most frequent first, ``most`` at most.

    They only decide which words need not travel, so the sample affects the work, never the result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Cutter(definition)
        for frame in batches:
            found = Counter(chain.from_iterable(cutter.words(t or "") for t in frame["text"]))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": object, "n": "int64"})

    fraction = min(1.0, sample_documents / max(documents.count(), 1))
    counts = documents.select("text").sample(fraction, seed=1).mapInPandas(run, "word string, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def _blocks(documents: DataFrame, definition: str, frequent: list[str], characters: int) -> DataFrame:
    """One row per block: its documents, the number of words of each, all word numbers, and the words not in ``frequent``.

    A word of ``frequent`` has its place there as number; the others follow.
    The number of a block depends on its content and place only, so that a task
    that runs again gives the same blocks.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(definition)
        known = {word: i for i, word in enumerate(frequent)}
        place = TaskContext.get().partitionId() << 32

        def block(ids: list, numbers: list[np.ndarray], seen: dict[str, int]) -> pa.RecordBatch:
            flat = np.concatenate(numbers)
            rare = list(seen)[len(known) :]
            often = np.argsort(-np.bincount(flat, minlength=len(seen))[len(known) :], kind="stable")
            rank = np.arange(len(seen))
            rank[len(known) + often] = np.arange(len(known), len(seen))
            content = xxhash.xxh64(flat.tobytes(), seed=place)
            content.update("\n".join(rare).encode())
            row = {
                "block": int(np.uint64(content.intdigest()).astype(np.int64)),
                "doc_ids": ids,
                "lengths": list(map(len, numbers)),
                "numbers": _pack(rank[flat]),
                "words": [rare[i] for i in often],
            }
            return pa.RecordBatch.from_pylist([row], layout)

        def empty() -> tuple[list, list[np.ndarray], dict[str, int], int]:
            return [], [], defaultdict(count(len(known)).__next__, known), 0  # a new word gets the next number

        ids, numbers, seen, size = empty()
        for batch in batches:
            layout = pa.schema(
                {
                    "block": pa.int64(),
                    "doc_ids": pa.list_(batch.schema.field("doc_id").type),
                    "lengths": pa.list_(pa.int32()),
                    "numbers": pa.binary(),
                    "words": pa.list_(pa.string()),
                }
            )
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text.as_py() or ""
                ids.append(doc_id.as_py())
                words = cutter.words(text)
                numbers.append(np.fromiter(map(seen.__getitem__, words), dtype=np.uint32, count=len(words)))
                size += len(text)
                if size >= characters:
                    yield block(ids, numbers, seen)
                    place += 1
                    ids, numbers, seen, size = empty()
        if ids:
            yield block(ids, numbers, seen)

    return documents.select("doc_id", "text").mapInArrow(
        run, f"block long, doc_ids array<{key}>, lengths array<int>, numbers binary, words array<string>"
    )


def _encode_words(tokenizer: Tokenizer, words: list[str], at_once: int = 1000) -> list[bytes]:
    """The ids of every word; what the tokenizer gives for one takes about a kilobyte, so few are held at once."""
    parts = (words[i : i + at_once] for i in range(0, len(words), at_once))
    found = chain.from_iterable(tokenizer.encode_batch(part, add_special_tokens=False) for part in parts)
    return [np.array(e.ids, dtype="<u4").tobytes() for e in found]


def encode(
    documents: DataFrame,
    definition: str,
    block_characters: int = 6_000_000,
    sample_documents: int = 5_000,
    most_frequent: int = 100_000,
) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``id_list`` (the same as an array) of every whole text.

    The ids are those that the tokenizer itself gives without adding special
    tokens. Every input row gives one output row; null, empty and blank texts
    have no ids. ``documents`` is read more than once and must give the same
    rows in the same order each time, as a stored table does; otherwise the job stops with an error.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    frequent = frequent_words(documents, definition, sample_documents, most_frequent)
    frequent_ids = _encode_words(Tokenizer.from_str(definition), frequent)
    blocks = _blocks(documents, definition, frequent, block_characters)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only cost time
        tokenizer = Tokenizer.from_str(definition)
        last, last_ids = None, b""
        for frame in batches:  # equal words follow each other, also from one batch to the next
            code, words = pd.factorize(frame["word"])
            ids = [last_ids] if len(words) and words[0] == last else []
            ids += _encode_words(tokenizer, list(words[len(ids) :]))
            if ids:
                last, last_ids = words[-1], ids[-1]
            found = np.array([*ids, None], dtype=object)[code]
            yield pd.DataFrame({"home": frame["block"], "number": frame["number"], "ids": found})

    places = blocks.select("block", F.posexplode("words").alias("number", "word"))
    table = places.repartition("word").sortWithinPartitions("word")
    back = table.mapInPandas(encoded, "home long, number int, ids binary")

    def put_in_place(found: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if len(own) != 1 or len(found) != own["n_words"].iloc[0]:
            raise RuntimeError("documents changed while they were encoded; store them as a table first")
        every = frequent_ids + found.sort_values("number")["ids"].tolist()
        flat = np.frombuffer(b"".join(every), dtype="<u4")
        sizes = np.fromiter(map(len, every), dtype=np.int64, count=len(every)) // 4
        starts = np.cumsum(sizes) - sizes
        lists = []
        numbers = _unpack(own["numbers"].iloc[0])
        at = 0
        for n in own["lengths"].iloc[0]:
            words = numbers[at : at + n]
            at += n
            size = sizes[words]
            first = np.repeat(starts[words] - (np.cumsum(size) - size), size)
            lists.append(flat[first + np.arange(len(first))].view("<i4"))
        doc_ids, id_list = (pd.Series(list(x), dtype=object) for x in (own["doc_ids"].iloc[0], lists))
        return pd.DataFrame({"doc_id": doc_ids, "ids": [x.tobytes() for x in lists], "id_list": id_list})

    own = blocks.select("block", "doc_ids", "lengths", "numbers", F.size("words").alias("n_words"))
    return back.groupBy("home").cogroup(own.groupBy("block")).applyInPandas(
        put_in_place, f"doc_id {key}, ids binary, id_list array<int>"
    )


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for, as the tokenizer itself decodes them, special tokens included.

    The table of pieces has one entry per id of the vocabulary, so it goes to
    every task whole and each id of ``id_list`` is looked up by place. Spark's own
    functions do this: a Python process for decoding, beside the one that puts
    the ids together, would take an executor's memory twice.
    """
    tokenizer = Tokenizer.from_str(definition)
    table = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    pieces = F.from_json(F.lit(json.dumps(table)), "array<string>")
    text = F.array_join(F.transform("id_list", lambda i: F.get(pieces, i)), " ")
    return encoded.select("doc_id", "ids", text.alias("text"))
