"""Find benchmark passages inside documents.

An item is cut into windows of consecutive words. A window occurs in a
document only if all of its shingles do, so one necessary shingle, the
rarest in the corpus, is enough to look for (a prefix of length one under the
order of rarity). Its place in the window fixes where the window would have to
start; starts that do not fit the document are dropped and the rest compared
word by word.

The document side is never shuffled: its shingles meet a broadcast block of
windows inside one generated stage, and only true occurrences leave it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.llm.common import ascii_lower, same_row

#: What stands between words: ASCII characters that are neither letters nor digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def cut(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN, -1), "")


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case."""
    return cut(ascii_lower(text))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of ``size`` words with the ids of the items holding them.

    An item with fewer words is one window; one without words has none.
    """
    known = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        known.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _shingle(array: Column, at: Column, width: int) -> Column:
    """Hash of the ``width`` words of ``array`` from index ``at`` (0-based)."""
    return F.xxhash64(*[F.get(array, at + i) for i in range(width)])


def occurrences(documents: DataFrame, windows: DataFrame, shingle_words: int, block: int) -> DataFrame:
    """Every place where a window occurs: the document's key, ``start``, ``length`` and ``items``.

    ``documents`` has ``doc_id``, ``text_key`` and ``words``. Windows are
    broadcast ``block`` at a time, so what is sent stays bounded however many
    there are.
    """
    count, shortest = windows.agg(F.count("*"), F.min(F.size("window"))).first()
    width = min(shingle_words, shortest or shingle_words)
    blocks = max(1, math.ceil(count / block))
    placed = (
        windows.select(
            "*",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.size("window") - width), lambda i: _shingle(F.col("window"), i, width)
                )
            ).alias("place", "shingle"),
        )
    )
    # outer: Spark would otherwise cut every text twice, once to skip those without words
    shingles = documents.select("*", F.posexplode_outer("words").alias("at", "word")).select(
        "*", _shingle(F.col("words"), F.col("at"), width).alias("shingle")
    )
    found = None
    for i in range(blocks):
        part = placed if blocks == 1 else placed.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i)
        known = part.select("shingle").distinct()
        frequency = shingles.select("shingle").join(F.broadcast(known), "shingle").groupBy("shingle").count()
        rarest = (
            part.join(frequency, "shingle")
            .groupBy("window", "items")
            .agg(
                F.count("*").alias("present"),
                F.min(F.struct("count", "place", "shingle")).alias("rarest"),
            )
            # a shingle that no document has rules its window out
            .where(F.col("present") == F.size("window") - width + 1)
            .select("window", "items", "rarest.place", "rarest.shingle")
        )
        start = F.col("at") - F.col("place")
        length = F.size("window")
        hits = (
            shingles.join(F.broadcast(rarest), "shingle")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", start + 1, length) == F.col("window"))
            .select("doc_id", "text_key", start.alias("start"), length.alias("length"), "items")
        )
        found = hits if found is None else found.unionAll(hits)
    return found


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted (start, length) spans."""

    def step(acc: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        new = F.greatest(end - F.greatest(acc["reach"], s["start"]), F.lit(0))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(acc["reach"], end).alias("reach"))

    return F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), step, lambda acc: acc["n"].cast("long")
    )


def contamination(
    documents: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 2,
    block: int = 500_000,
) -> DataFrame:
    """Per document, the words that lie inside benchmark windows.

    Returns ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``; a
    document is contaminated when at least ``min_percent`` in a hundred of its words are hit.
    Every input row gives one output row. A null or wordless text has no
    words and is clean; repeated rows are judged alike; rows that share a
    ``doc_id`` but not their text are judged each by its own text; items
    without text or words match nothing, and a null ``item_id`` marks words
    but is not listed.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    hits = (
        occurrences(keyed, item_windows(items, window_words), shingle_words, block)
        .groupBy("doc_id", "text_key")
        .agg(
            _covered(F.array_sort(F.collect_set(F.struct("start", "length")))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
    )
    counted = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.size(cut(F.col("text"))).cast("long").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(hits, same_row(counted, hits, "doc_id", "text_key"), "left").select(
        counted["doc_id"],
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"),
    )
