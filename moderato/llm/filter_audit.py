"""How text filters overlap: what each removes in every order that they could run in.

With five filters there are 32 sets of filters that may have run so far. A
document is reduced to a word of 32 bits, one for each set that it survives.
Adding up the bits of all words place by place gives the survivors of every
set, and those counts answer all questions about any order of the filters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.llm.common import Scratch, materialise

FILTERS = "ABCDE"
_SETS = 1 << len(FILTERS)
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
# bit s of word f tells whether a document that fails the filters in f survives those in s
SURVIVAL = np.array([sum(1 << s for s in range(_SETS) if not s & f) for f in range(_SETS)], dtype=np.uint32)


def failures(text: str | None) -> int:
    """Which of the first four filters a text fails, one bit for each.

    A: fewer than 100 words; B: under 80% distinct words; C: over 10% capitals
    A-Z; D: a character that prose rarely holds.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 10 * len(text)) << 2
        | (len(raw.translate(None, _SYMBOLS)) < len(raw)) << 3
    )


def place_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have a one in each place, lowest place first.

    Three words at a time are added without carrying into the next place:
    sums stay, carries count double in the next round.
    """
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            k = len(words) // 3
            a, b, c = words[: 3 * k].reshape(3, k)
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * k :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _facts(documents: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` and a ``digest`` that only equal texts share."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            failed = [failures(t) for t in frame["text"]]
            digests = [blake2b((t or "").encode(), digest_size=16).digest() for t in frame["text"]]
            yield frame[["doc_id", "part"]].assign(failed=failed, digest=digests)

    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    return rows.mapInPandas(run, f"doc_id {key}, part string, failed int, digest binary")


def _survivors(rows: DataFrame) -> DataFrame:
    """``part, good, toxic, filters, n``: the documents that survive each set of filters."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            words = SURVIVAL[frame["failed"].to_numpy()]
            for (part, good, toxic), places in frame.groupby(["part", "good", "toxic"]).indices.items():
                yield pd.DataFrame(
                    {"part": part, "good": good, "toxic": toxic, "filters": range(_SETS), "n": place_counts(words[places])}
                )

    counted = rows.select("part", "good", "toxic", "failed").mapInPandas(
        run, "part string, good boolean, toxic boolean, filters int, n long"
    )
    every = F.sum("n").alias("every")
    return counted.groupBy("part", "filters").agg(
        every, *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def _steps() -> Column:
    """An array of order, step, the filters that ran before and the bit of the one that runs now."""
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            out.append({"filter_order": "".join(FILTERS[i] for i in order), "step": step, "before": before, "now": 1 << f})
            before |= 1 << f
    return F.from_json(F.lit(json.dumps(out)), "array<struct<filter_order: string, step: int, before: int, now: int>>")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For every ``part`` (language), ``filter_order`` and ``step``: what the filter of that step does there.

    ``kept`` and ``removed`` count documents after and in the step,
    ``redundant`` those that fail the filter but are gone already,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the labelled ones that the step removes, and ``shapley``
    what the filter removes in all orders together. Filters A to D are those of
    ``failures``; E removes a text that a smaller ``doc_id`` also has.

    A null text counts as an empty one and a null language as ''. A document
    without an id or without a label is counted too; the first never fails E.
    Rows that repeat an id and its text each count, and none makes another
    fail E. Repeated labels of a document count once. An empty table gives no rows.
    """
    with Scratch(documents.sparkSession) as scratch:
        return materialise(_audited(scratch.keep(_facts(documents)), labels), "filter-audit")


def _audited(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """What ``audit_filters`` returns, from the ``facts`` of every document."""
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    rows = (
        facts.join(first, ["digest", "doc_id"], "left")
        .join(marked, "doc_id", "left")
        .select(
            "part",
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
            (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed"),
        )
    )
    kinds = ("every", "good", "toxic")
    counts = _survivors(rows).groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("filters", *kinds))).alias("survivors")
    )
    each = counts.select("part", "survivors", F.inline(_steps()))

    def left(filters: Column, kind: str = "every") -> Column:
        return F.get("survivors", filters)[kind]

    before, now = F.col("before"), F.col("now")
    after = before.bitwiseOR(now)
    removed = left(before) - left(after)
    others = F.lit(_SETS - 1) - now
    size = len(FILTERS)
    swings = []
    for s in range(_SETS):
        ran = s.bit_count()
        if ran < size:
            orders = factorial(ran) * factorial(size - 1 - ran)
            removes = left(F.lit(s)) - left(F.lit(s).bitwiseOR(now))  # nothing if the filter is in s already
            swings.append(orders * removes)
    return each.select(
        "part",
        "filter_order",
        "step",
        left(after).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(now) - removed).alias("redundant"),
        (left(others) - left(F.lit(_SETS - 1))).alias("unique_fails"),
        (left(before, "good") - left(after, "good")).alias("good_lost"),
        (left(before, "toxic") - left(after, "toxic")).alias("toxic_lost"),
        sum(swings[1:], swings[0]).alias("shapley"),
    )
