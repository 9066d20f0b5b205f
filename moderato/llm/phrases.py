"""Set phrases of every language: words that stand together far more often than apart.

Words are numbered by frequency. Pairs of neighbouring numbers are then counted
in a square grid: tiles where frequent words meet are so full that a pair's
place in the tile is its address in an array of counts; everywhere else pairs
are sorted and equal ones counted. Frequent pairs are numbered by frequency in
turn, and neighbouring pairs, which overlap in one word, make phrases of three
words, and those phrases of four.

A phrase is never more frequent than its parts, so words and pairs under the
least count take no part in longer phrases.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from moderato.llm.common import UPPER, Scratch, materialise

_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_PLAIN = bytes.maketrans(UPPER.encode() + b"\t" + _BREAKS, UPPER.lower().encode() + b" " + b"\n" * len(_BREAKS))
_NONE, _GAP = -1, -2  # no phrase goes past _NONE; _GAP stands for nothing at all
_UNRANKED = 1 << 62
_SIDE, _FULL_TILES = 1024, 4


def _slices(texts: list[str | None], size: int = 1_000_000) -> Iterator[bytes]:
    """The texts in lower case with every break as a line feed, in slices of about ``size`` bytes that end at breaks."""
    data = "\n".join(t or "" for t in texts).encode().translate(_PLAIN)
    at = 0
    while at < len(data):
        end = data.find(b"\n", at + size)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def _word_counts(documents: DataFrame) -> DataFrame:
    """``lang, word, n``, and the number of all words of a language where ``word`` is null."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for lang, texts in frame.groupby("lang")["text"]:
                found: Counter[bytes] = Counter()
                for data in _slices(texts.to_list()):
                    found.update(data.replace(b"\n", b" ").split(b" "))
                found.pop(b"", None)
                words = pd.DataFrame({"lang": lang, "word": [w.decode() for w in found], "n": list(found.values())})
                yield pd.concat([words, pd.DataFrame({"lang": [lang], "word": [None], "n": [found.total()]})])

    counted = documents.mapInPandas(run, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


class Words(dict):
    """The numbers of the ranked words of one language; what an unranked word becomes depends on ``complete``."""

    def __init__(self, numbers: dict[bytes, int], lang: str, complete: bool):
        super().__init__(numbers | {b"\n": _NONE, b"": _GAP})
        self._lang, self._complete = lang.encode() + b"\n", complete

    def __missing__(self, word: bytes) -> int:
        return _NONE if self._complete else hash(self._lang + word) & (_UNRANKED - 1) | _UNRANKED


class Ranked(NamedTuple):
    """Keys of frequent pairs, sorted, with their ranks; ``complete`` if these are all frequent pairs."""

    keys: np.ndarray
    ranks: np.ndarray
    complete: bool


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for pairs without a rank, apart from all ranks."""
    h = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((h ^ (h >> np.uint64(32))) & np.uint64(_UNRANKED - 1)).astype(np.int64) | _UNRANKED


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for every pair: the two side by side, or mixed if one has no rank."""
    keys = a << 31
    keys |= b
    unranked = np.flatnonzero((a | b) >= 1 << 31)
    keys[unranked] = _mixed(a[unranked], b[unranked])
    return keys


def _joined(units: np.ndarray, pairs: Ranked) -> np.ndarray:
    """The number of the pair that begins at every place, ``_NONE`` where no frequent pair does."""
    a, b = units[:-1], units[1:]
    out = np.full(len(a), _NONE)
    both = np.flatnonzero((a >= 0) & (b >= 0))
    a, b = a[both], b[both]
    if len(pairs.keys):
        keys = _keys(a, b)
        place = np.minimum(np.searchsorted(pairs.keys, keys), len(pairs.keys) - 1)
        found = pairs.keys[place] == keys
        out[both[found]] = pairs.ranks[place[found]]
        if not pairs.complete:
            out[both[~found]] = _mixed(a[~found], b[~found])
    return out


def pair_counts(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """``a, b, n``: how often each pair of numbers occurs."""
    found = []
    rest = (a | b) < 1 << 31
    others = np.flatnonzero(~rest)  # a side without a rank
    top = np.flatnonzero((a | b) < _SIDE * _FULL_TILES)
    tile = (a[top] // _SIDE) * _FULL_TILES + b[top] // _SIDE
    for t in np.flatnonzero(np.bincount(tile, minlength=1) * 8 >= _SIDE**2):
        inside = top[tile == t]
        rest[inside] = False
        counts = np.bincount(a[inside] % _SIDE * _SIDE + b[inside] % _SIDE)
        used = np.flatnonzero(counts)
        found.append((t // _FULL_TILES * _SIDE + used // _SIDE, t % _FULL_TILES * _SIDE + used % _SIDE, counts[used]))
    keys = a[rest] << 31
    keys |= b[rest]
    keys.sort()  # in place, and both sides can be read from a key
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    n = np.diff(starts, append=len(keys))
    keys = keys[starts]
    found.append((keys >> 31, keys & ((1 << 31) - 1), n))
    _, first, n = np.unique(_mixed(a[others], b[others]), return_index=True, return_counts=True)
    found.append((a[others[first]], b[others[first]], n))
    del keys, starts
    return pd.DataFrame({c: np.concatenate([part[i] for part in found]) for i, c in enumerate("abn")}, copy=False)


def neighbours(units: np.ndarray, levels: list[Ranked]) -> tuple[np.ndarray, np.ndarray]:
    """Both sides of every pair of neighbours among the phrases that ``levels`` lead to from ``units``."""
    for pairs in levels:
        units = _joined(units, pairs)
    both = np.flatnonzero((units[:-1] >= 0) & (units[1:] >= 0))
    return units[both], units[both + 1]


def _pairs(documents: DataFrame, words: dict[str, Words], levels: list[Ranked], tokens: int = 2_000_000) -> DataFrame:
    """``a, b, n``: pairs of neighbours among the phrases that ``levels`` lead to.

    Words become pairs slice by slice, so that only the pairs of ``tokens`` words wait to be counted.
    """

    def counted(waiting: list[tuple[np.ndarray, np.ndarray]], rows: int = 100_000) -> Iterator[pd.DataFrame]:
        a, b = map(np.concatenate, zip(*waiting, strict=True))
        waiting.clear()
        found = pair_counts(a, b)
        del a, b
        for at in range(0, len(found), rows):  # a frame goes to Spark whole, and is held there too
            yield found.iloc[at : at + rows]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for frame in batches:
            for lang, texts in frame.groupby("lang")["text"]:
                if lang not in words:
                    continue
                for data in _slices(texts.to_list()):
                    split = data.replace(b"\n", b" \n ").split(b" ")
                    ids = np.fromiter(map(words[lang].__getitem__, split), dtype=np.int64, count=len(split))
                    waiting.append(neighbours(ids[ids != _GAP], levels))
                    size += len(ids)
                    if size >= tokens:
                        yield from counted(waiting)
                        size = 0
        if waiting:
            yield from counted(waiting)

    return documents.mapInPandas(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


@F.pandas_udf(LongType())
def _unranked(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_mixed(a.to_numpy(), b.to_numpy()))


def _rank_words(frequent: DataFrame, ranked: int) -> tuple[dict[str, Words], DataFrame]:
    """Numbers of the ``ranked`` most frequent words by language, and ``unit, lang, words, n`` of every frequent word."""
    top = frequent.orderBy(F.desc("n"), "lang", "word").limit(ranked + 1).toArrow().slice(0, ranked + 1)
    complete = top.num_rows <= ranked
    by_lang: dict[str, dict[bytes, int]] = defaultdict(dict)
    for i, (lang, word) in enumerate(zip(top["lang"].to_pylist()[:ranked], top["word"].to_pylist(), strict=False)):
        by_lang[lang][word.encode()] = i
    langs = [r["lang"] for r in frequent.select("lang").distinct().collect()]
    words = {lang: Words(by_lang[lang], lang, complete) for lang in langs}

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            units = [words[lang][w.encode()] for lang, w in zip(frame["lang"], frame["word"], strict=True)]
            yield frame.assign(unit=units, words=[[w] for w in frame["word"]])[["unit", "lang", "words", "n"]]

    return words, frequent.mapInPandas(number, "unit long, lang string, words array<string>, n long")


def _rank_pairs(frequent: DataFrame, ranked: int) -> tuple[Ranked, DataFrame]:
    """The ``ranked`` most frequent pairs, and ``unit, a, b, n`` of every frequent pair."""
    top = frequent.orderBy(F.desc("n"), "a", "b").limit(ranked + 1).toArrow()
    complete = top.num_rows <= ranked
    top = top.slice(0, ranked)
    a, b = top["a"].to_numpy(), top["b"].to_numpy()
    keys = _keys(a, b)
    order = np.argsort(keys)
    pairs = Ranked(keys[order], order, complete)
    known = frequent.sparkSession.createDataFrame(
        pd.DataFrame({"a": a, "b": b, "unit": np.arange(len(a))}), "a long, b long, unit long"
    )
    named = frequent.join(known, ["a", "b"], "left")
    return pairs, named.select(F.coalesce("unit", _unranked("a", "b")).alias("unit"), "a", "b", "n")


def _longer(shorter: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases one word longer than ``shorter``, each made of the two that ``pairs`` name.

    ``starts`` and ``ends`` hold how often the first and last 1, 2, ... words occur.
    """
    left = shorter.select(F.col("unit").alias("a"), "lang", "words", "starts")
    right = shorter.select(F.col("unit").alias("b"), F.element_at("words", -1).alias("word"), "ends")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select(
            "unit",
            "a",
            "b",
            "lang",
            F.array_append("words", F.col("word")).alias("words"),
            "n",
            F.array_append("starts", F.col("n")).alias("starts"),
            F.array_append("ends", F.col("n")).alias("ends"),
        )
    )


def _scored(phrases: DataFrame, longer: DataFrame | None, size: int, keep_under: int) -> DataFrame:
    """``lang, phrase, a`` and the cut with the lowest score, without phrases that mostly stand inside a longer one."""
    if longer is not None:
        around = longer.select(F.explode(F.array("a", "b")).alias("unit"), F.col("n").alias("around"))
        around = around.groupBy("unit").agg(F.max("around").alias("around"))
        alone = F.col("around").isNull() | (100 * F.col("around") < keep_under * F.col("n"))
        phrases = phrases.join(around, "unit", "left").where(alone)
    cuts = []
    for k in range(1, size):
        first, rest = F.get("starts", F.lit(k - 1)), F.get("ends", F.lit(size - k - 1))
        # whole numbers throughout; the product can pass 64 bits
        share = F.call_function(
            "div", F.col("n").cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)"), (first + rest).cast("decimal(19,0)")
        )
        cuts.append(F.struct(share.cast("long").alias("score"), F.lit(k).alias("k"), first.alias("l"), rest.alias("r")))
    lowest = F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]
    return phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), lowest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def collocations(
    documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, inside: int = 80, ranked: int = 500_000
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what white space parts; no phrase crosses a punctuation mark or a
    line end. A phrase of 2 to ``longest`` words counts if it occurs ``a >= least``
    times. Cut in two, its parts occur ``l`` and ``r`` times; the score is
    ``2,000,000 a / (l + r)``, rounded down, at the cut where that is lowest, the
    first such cut. Phrases that stand inside a longer one in ``inside`` of a
    hundred cases are left out. ``n`` is the number of words of the language.

    The ``ranked`` most frequent words and phrases have numbers that every task
    knows; beyond that, hashes take their place, with the same result. A null
    text is empty, a null language is ``und``, repeated rows count again, and an
    empty table gives no rows.
    """
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    often = F.col("n") >= least
    with Scratch(documents.sparkSession) as scratch:
        counts = scratch.keep(_word_counts(docs).where(often | F.col("word").isNull()))
        words, named = _rank_words(counts.where(F.col("word").isNotNull()), ranked)
        ones = F.array("n")
        phrases = [scratch.keep(named.withColumns({"starts": ones, "ends": ones}))]
        levels: list[Ranked] = []
        for _ in range(2, longest + 1):
            pairs, units = _rank_pairs(scratch.keep(_pairs(docs, words, levels).where(often)), ranked)
            levels.append(pairs)
            phrases.append(scratch.keep(_longer(phrases[-1], units)))
        scored = None
        for size in range(2, longest + 1):
            found = _scored(phrases[size - 1], phrases[size] if size < longest else None, size, inside)
            scored = found if scored is None else scored.unionByName(found)
        best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        first = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        totals = counts.where(F.col("word").isNull()).select("lang", "n")
        result = first.join(F.broadcast(totals), "lang").select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
        )
        return materialise(result, "phrases")
