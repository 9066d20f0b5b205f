"""Language of documents, with the spans of mixed-language texts.

A naive Bayes model over letter n-grams scores every word in every language.
The script of a word narrows its candidates to the languages that were seen in
that script. Viterbi then labels the words of a text, paying a penalty for
every switch, so that short borrowed words stay in the language around them.

Training counts n-grams in Spark over a bounded sample of each language and
keeps a bounded number of them, so the model stays small at any corpus size.
Labelling reads each text once, in the task that holds it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")

#: First code point of each range of letters and the script it belongs to.
SCRIPTS = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
)
_STARTS = [s for s, _ in SCRIPTS]
SCRIPT_NAMES = sorted({n for _, n in SCRIPTS})
_SCRIPT_AT = [SCRIPT_NAMES.index(n) for _, n in SCRIPTS]


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case.

    The pattern also takes fractions, raised numbers and the like for letters;
    the few words that hold any are cut there.
    """
    found = _WORD.findall(text.lower())
    if "".join(found).isalpha():
        return found
    return ["".join(run) for word in found for letters, run in groupby(word, str.isalpha) if letters]


def script_of(word: str) -> int:
    """The script of a word's first letter, as its place in ``SCRIPT_NAMES``."""
    return _SCRIPT_AT[bisect_right(_STARTS, ord(word[0])) - 1]


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter triples of all ``words`` with their ends marked, as numbers, and the place of each word's first.

    A number of 0 stands where a triple would reach into the next word.
    """
    marked = "^" + "$^".join(words) + "$"
    letters = np.frombuffer(marked.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    triples = (letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:]
    end = ord("$")
    triples[(letters[:-2] == end) | (letters[1:-1] == end)] = 0
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    return triples, np.cumsum(lengths) - lengths


@dataclass
class Model:
    """Log-likelihoods of sorted n-grams (the last row is for unseen ones) and the languages of each script."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    by_script: np.ndarray
    prior: np.ndarray = field(default_factory=lambda: np.zeros(0))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams by language; a script counts as the negative number of its place."""
    for frame in batches:
        for lang, texts in frame.groupby("lang")["text"]:
            words = Counter(chain.from_iterable(words_of(t) for t in texts))
            if not words:
                continue
            triples, starts = grams(list(words))
            times = np.fromiter(words.values(), dtype=np.int64, count=len(words))
            each = np.repeat(times, np.diff(starts, append=len(triples)))
            scripts = np.array([-1 - script_of(w) for w in words])
            found, place = np.unique(np.concatenate([triples, scripts]), return_inverse=True)
            n = np.bincount(place, np.concatenate([each, times])).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "gram": found, "n": n})[found != 0]


def fit(labelled: DataFrame, sample_per_language: int = 500, grams_per_language: int = 20_000) -> Model:
    """Learn from ``text`` and ``lang``; rows without either are ignored.

    About ``sample_per_language`` documents of each language are read, chosen
    by a hash of their text, and its ``grams_per_language`` most frequent
    n-grams kept.
    """
    known = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros(0, dtype=np.int64), np.zeros((1, 0)), np.zeros((len(SCRIPT_NAMES), 0), dtype=bool))
    parts = 1_000_000
    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(parts, -(-parts * sample_per_language // n))).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share)
    counts = sample.mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= grams_per_language).collect()

    languages = sorted(sizes)
    column = {lang: i for i, lang in enumerate(languages)}
    seen = np.array(sorted({r["gram"] for r in rows if r["gram"] > 0}), dtype=np.int64)
    place = {int(g): i for i, g in enumerate(seen)}
    table = np.zeros((len(seen) + 1, len(languages)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for r in rows:
        if r["gram"] < 0:
            scripts[-1 - r["gram"], column[r["lang"]]] = r["n"]
        else:
            table[place[r["gram"]], column[r["lang"]]] = r["n"]
    table += 0.5
    weights = np.log(table / table.sum(axis=0))
    by_script = scripts / np.maximum(scripts.sum(axis=0), 1) >= 0.01
    by_script[~by_script.any(axis=1)] = True  # a script that nobody was seen to use excludes nobody
    prior = np.log([sizes[x] for x in languages])
    return Model(languages, seen, weights, by_script, prior)


class Labeller:
    """Labels the words of many texts at once.

    Words become numbers as soon as their text is cut, so the words of many
    texts take little memory. Numbers and scores are kept from one call to the
    next until there are more than ``memory`` of them.
    """

    def __init__(self, model: Model, switch_penalty: float, memory: int = 150_000):
        self.model, self.penalty, self.memory = model, switch_penalty, memory
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.letters = np.zeros(0, dtype=np.int32)
        self.scores = np.zeros((0, len(self.model.languages)), dtype=np.float32)

    def _score(self, words: list[str]) -> np.ndarray:
        """One row per word: log-likelihood by language, far down for languages of another script."""
        model = self.model
        triples, starts = grams(words)
        at = np.searchsorted(model.grams, triples)
        known = np.append(model.grams, -1)[at] == triples
        weights = model.weights[np.where(known, at, len(model.grams))]
        weights[triples == 0] = 0
        scores = np.add.reduceat(weights, starts, axis=0)
        allowed = model.by_script[np.fromiter(map(script_of, words), dtype=np.int64, count=len(words))]
        return np.where(allowed, scores, scores.min() - 50).astype(np.float32)

    def _numbers(self, text: str) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int32, count=len(words))

    def _learn(self, at_once: int = 20_000) -> None:
        """Score the words that have a number only; what is computed for a word is far larger than its scores."""
        new = list(islice(self.known, len(self.letters), None))
        parts = [new[i : i + at_once] for i in range(0, len(new), at_once)]
        self.letters = np.concatenate([self.letters, np.fromiter(map(len, new), dtype=np.int32, count=len(new))])
        self.scores = np.concatenate([self.scores, *map(self._score, parts)])

    def label(self, texts: Iterable[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The language number and the letters of every word of each text.

        All texts advance together, one word a step, the longest first.
        """
        if len(self.known) > self.memory:
            self._forget()
        numbers = [self._numbers(t) for t in texts]
        if not any(map(len, numbers)):
            return [(n, n) for n in numbers]
        self._learn()
        order = sorted(range(len(numbers)), key=lambda i: -len(numbers[i]))
        lengths = np.array([len(numbers[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        rows = np.concatenate([numbers[i] for i in order])
        switch = np.empty(len(rows), dtype=np.int8 if len(self.model.languages) < 128 else np.int32)
        stays = np.empty((len(rows), len(self.model.languages)), dtype=bool)
        total = np.tile(self.model.prior * 1e-6, (len(numbers), 1))
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than t words
        for t, n in enumerate(active):
            at, now = starts[:n] + t, total[:n]
            best = now.max(axis=1, keepdims=True) - self.penalty
            switch[at] = now.argmax(axis=1)
            stays[at] = now >= best
            total[:n] = np.maximum(now, best) + self.scores[rows[at]]
        labels = np.empty(len(rows), dtype=switch.dtype)
        state = total.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            at = starts[: active[t]] + t
            own = state[: active[t]]
            labels[at] = own
            state[: active[t]] = np.where(stays[at, own], own, switch[at])
        out: list[tuple[np.ndarray, np.ndarray]] = [(labels[:0], rows[:0])] * len(numbers)
        for place, i in enumerate(order):
            out[i] = labels[starts[place] : starts[place] + lengths[place]], self.letters[numbers[i]]
        return out


def _portions(texts: pa.Array, characters: int = 2_000_000) -> Iterator[list[int]]:
    """Places of texts in groups of about ``characters``, the longest first.

    Memory then does not follow the length of texts, and a long one does not
    keep short ones waiting.
    """
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    group: list[int] = []
    size = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        group.append(i)
        size += lengths[i]
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def _labelled(texts: pa.Array, labeller: Labeller) -> Iterator[tuple[list[int], list[tuple[np.ndarray, np.ndarray]]]]:
    """Places of texts, and the labels and letters of their words, portion by portion."""
    for part in _portions(texts):
        yield part, labeller.label((texts[i].as_py() or "" if labeller.model.languages else "") for i in part)


def _main_language(names: list[str], labels: np.ndarray, letters: np.ndarray) -> tuple[str, float]:
    """The language with the most letters and its share of them."""
    if not len(labels):
        return UNKNOWN, 0.0
    by_language = np.bincount(labels, weights=letters, minlength=len(names))
    top = int(by_language.argmax())
    return names[top], float(by_language[top] / by_language.sum())


def _spans(names: list[str], labels: np.ndarray) -> list[dict]:
    """The runs of words in one language."""
    cuts = np.flatnonzero(np.diff(labels, prepend=-1))
    runs = np.diff(cuts, append=len(labels))
    return [{"lang": names[labels[c]], "words": int(n)} for c, n in zip(cuts, runs, strict=True)]


def _as_columns(main: Iterable[tuple[str, float]]) -> dict[str, pa.Array]:
    names, shares = zip(*main, strict=True) if (main := list(main)) else ((), ())
    return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(shares, pa.float64())}


RESULT = "lang_pred string, score double, spans array<struct<lang: string, words: int>>"


def identify(documents: DataFrame, model: Model, switch_penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every document.

    ``spans`` lists the runs of words in one language in text order,
    ``lang_pred`` is the language with the most letters and ``score`` its
    share of them. A text that is null, empty or without letters is ``und``
    with score 0 and no spans, and so is every text if nothing was learned.
    Every input row gives one output row; on equal shares the language with
    the lower name wins.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller, names = Labeller(model, switch_penalty), model.languages
        spans = pa.list_(pa.struct({"lang": pa.string(), "words": pa.int32()}))
        for batch in batches:
            for part, found in _labelled(batch["text"], labeller):
                columns = {
                    "doc_id": batch["doc_id"].take(pa.array(part)),
                    **_as_columns(_main_language(names, *x) for x in found),
                    "spans": pa.array([_spans(names, labels) for labels, _ in found], spans),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, {RESULT}")


def label(documents: DataFrame, model: Model, into: str, switch_penalty: float = 12.0) -> DataFrame:
    """``documents`` with a column ``into`` that holds ``lang_pred`` and ``score`` as ``identify`` gives them."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = Labeller(model, switch_penalty)
        for texts in batches:
            main = [(UNKNOWN, 0.0)] * len(texts)
            for part, found in _labelled(texts, labeller):
                for i, x in zip(part, found, strict=True):
                    main[i] = _main_language(model.languages, *x)
            columns = _as_columns(main)
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    # Spark would label every text a second time for a filter on a deterministic result.
    return documents.withColumn(into, predicted.asNondeterministic()("text"))
