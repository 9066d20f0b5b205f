"""Groups of documents whose word shingles overlap by a given Jaccard similarity, exactly.

Jaccard distance is a metric, so documents can be joined region by region
around pivots. Nearly all documents lie at distance 1 from any given pivot,
though, and a pivot says nothing about them. The first regions are therefore
spanned by rare shingles: two sets that are similar enough share several of
their rarest, and the sets that share one form a region named after one of
them. Sets that share too few of their rare shingles with any others take no
further part.

A region that is too large for one task is parted again: its sets go to the
nearest of several pivots, and those near a border are copied across it as the
triangle inequality demands. Regions of close copies do not shrink that way;
they are cut into blocks, and every two blocks are joined. Within a task, one
set after another is the pivot: it links all sets in its reach, and distances
to earlier pivots rule out sets that cannot be in reach.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moderato.llm.common import Scratch, materialise
from moderato.llm.components import components

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PIVOTS = 8
_SHARED = 9


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words, A-Z in lower case; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    width = min(width, len(h))
    out = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out = (out + h[k : len(h) - width + 1 + k]) * _FACTOR
        out ^= out >> np.uint64(31)
    return np.unique(out)


def set_id(s: np.ndarray) -> int:
    """A number for a set of shingles, whatever their order."""
    mixed = (s ^ (s >> np.uint64(17))).sum(keepdims=True) * _FACTOR ^ np.uint64(len(s))
    return int(mixed.view(np.int64)[0])


def _same_hashes_everywhere() -> None:
    if os.environ.get("PYTHONHASHSEED", "random") == "random":
        raise RuntimeError("executors must share one PYTHONHASHSEED; Spark sets it unless told otherwise")


class Frequent(NamedTuple):
    """Shingles of many texts, sorted; how often each was seen; and the set that names its region."""

    shingle: np.ndarray
    seen: np.ndarray
    home: np.ndarray


def frequent_shingles(documents: DataFrame, width: int, sample_documents: int, least: int, most: int) -> Frequent:
    """Shingles found in at least ``least`` different texts of a bounded sample, ``most`` at most.

    They only decide which shingles count as rare and how regions are named,
    so the sample affects the work, never the result.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _same_hashes_everywhere()
        for frame in batches:
            sets = [s for s in (shingles(t, width) for t in frame["text"]) if len(s)]
            if not sets:
                continue
            every, owner = np.concatenate(sets), np.repeat([set_id(s) for s in sets], [len(s) for s in sets])
            order = np.lexsort((owner, every))
            every, owner = every[order], owner[order]
            first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
            n = np.diff(np.r_[first, len(every)])
            found = first[n > 1]
            yield pd.DataFrame({"shingle": every[found].view(np.int64), "n": n[n > 1], "home": owner[found]})

    parts = 1_000_000
    share = min(parts, -(-parts * sample_documents // max(documents.count(), 1)))
    texts = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share).distinct()
    # few tasks see many texts each; what a task sees only once is left out
    counts = texts.coalesce(8).mapInPandas(count, "shingle long, n long, home long")
    total = counts.groupBy("shingle").agg(F.sum("n").alias("n"), F.min("home").alias("home"))
    rows = total.where(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(most).toArrow()
    shingle, n, home = (rows[c].to_numpy() for c in ("shingle", "n", "home"))
    order = np.argsort(shingle.view(np.uint64))
    return Frequent(shingle.view(np.uint64)[order], n[order], home[order])


def _needed(n: int, percent: int) -> int:
    """How many of a set's rarest shingles to look at.

    A similar set shares ``percent`` in a hundred of the ``n`` shingles, so
    only the others can be missing among the rarest; the rest of those looked
    at, a tenth of the set or ``_SHARED`` if that is more, are shared.
    """
    least = -(-percent * n // 100)
    return n - least + min(max(_SHARED, n // 10 + 1), least)


def _shared(n: Column, percent: int) -> Column:
    """How many of the shingles looked at a set shares with any similar set, which may be a little smaller."""
    most = F.least(F.greatest(F.lit(_SHARED), F.floor(n / 10) + 1), F.ceil(percent * n / 100))
    return F.floor(percent * (most - 1) / 100) + 1


def _prints(documents: DataFrame, width: int, percent: int, frequent: Frequent) -> DataFrame:
    """``doc_id``, set size ``n``, ``set_id`` (equal for equal sets) and the rarest shingles, of which a partner must share some.

    Frequent shingles come last. Each is given by the region that it belongs to.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _same_hashes_everywhere()
        for frame in batches:
            rows = []
            for text in frame["text"]:
                s = shingles(text, width)
                n, name, homes = len(s), set_id(s), np.zeros(0, dtype=np.int64)
                needed = _needed(n, percent)
                if len(frequent.shingle) and n:
                    place = np.minimum(np.searchsorted(frequent.shingle, s), len(frequent.shingle) - 1)
                    often = frequent.shingle[place] == s
                    place, s = place[often], s[~often]
                    if len(s) < needed:
                        order = np.lexsort((place, frequent.seen[place]))
                        homes = frequent.home[place[order][: needed - len(s)]]
                rows.append((n, name, s[:needed].view(np.int64), homes))
            out = pd.DataFrame(rows, columns=["n", "set_id", "rare", "homes"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id {key}, n int, set_id long, rare array<long>, homes array<long>"
    )


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """``region, set_id, n``: the distinct sets that may have a similar one, in every region where they may meet it.

    Sets of a rare shingle are sorted by size and parted wherever the next is
    too large to be similar to the one before. A region is named after its
    first set, so copies that share many shingles meet in few regions.

    Sets that share too few shingles with others are dropped. A set also stays
    away from regions that hold fewer than half of the shingles it must share:
    what two similar sets leave out together is then less than what they share.
    """
    cells = sets.select(F.explode("rare").alias("shingle"), "set_id", "n")
    by_size = Window.partitionBy("shingle").orderBy("n", "set_id")
    too_large = 100 * F.col("smaller") < percent * F.col("n")
    parted = (
        cells.withColumn("smaller", F.lag("n").over(by_size))
        .withColumn("larger", F.lead("n").over(by_size))
        .withColumn("starts", F.col("smaller").isNull() | too_large)
        .withColumn("region", F.last(F.when(F.col("starts"), F.col("set_id")), ignorenulls=True).over(by_size))
        .where(~F.col("starts") | (100 * F.col("n") >= percent * F.col("larger")))
    )
    frequent = sets.select(F.explode("homes").alias("region"), "set_id", "n")
    met = parted.select("region", "set_id", "n").unionByName(frequent)
    weighed = met.groupBy("set_id", "n", "region").agg(F.count("*").alias("cells"))
    least_first = Window.partitionBy("set_id").orderBy("cells", "region").rowsBetween(Window.unboundedPreceding, 0)
    needed = _shared(F.col("n"), percent)
    return (
        weighed.withColumn("so_far", F.sum("cells").over(least_first))
        .withColumn("all", F.sum("cells").over(Window.partitionBy("set_id")))
        .where((F.col("all") >= needed) & (2 * F.col("so_far") > needed - 1))
        .select("region", "set_id", "n")
    )


def _send(wanted: DataFrame, sets: DataFrame, texts: DataFrame, width: int, small: int, scratch: Scratch) -> DataFrame:
    """The shingles of every set in ``wanted`` (``region, part, pivot, set_id``), sorted by region and part, pivots first.

    A text is read and cut once, however many regions ask for its set.
    """
    asked = wanted.groupBy("set_id").agg(F.collect_list(F.struct("region", "part", "pivot")).alias("to"))
    asked = scratch.keep(asked.join(sets, "set_id").select("doc_id", "set_id", "to"))
    found = texts.select("doc_id", "text").join(F.broadcast(asked) if asked.count() <= small else asked, "doc_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _same_hashes_everywhere()
        for frame in batches:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                cuts = [shingles(t, width) for t in part["text"]]
                # another text may carry the same document id
                same = np.array([set_id(s) == i for s, i in zip(cuts, part["set_id"], strict=True)], dtype=bool)
                yield part[["set_id", "to"]].assign(shingles=[s.tobytes() for s in cuts])[same]

    kind = "array<struct<region: long, part: int, pivot: boolean>>"
    sent = found.select("set_id", "to", "text").mapInPandas(cut, f"set_id long, to {kind}, shingles binary")
    each = sent.select(F.explode("to").alias("to"), "set_id", "shingles").select("to.*", "set_id", "shingles")
    return each.repartition("region", "part").sortWithinPartitions("region", "part", F.desc("pivot"), "set_id")


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows of ``_send``, one frame for every region and part; a set that repeats within one comes once."""
    rest = None
    for frame in batches:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        new = (frame[["region", "part"]] != frame[["region", "part"]].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield frame.iloc[a:b].drop_duplicates("set_id")
        rest = frame.iloc[starts[-1] :] if len(starts) else None
    if rest is not None:
        yield rest.drop_duplicates("set_id")


def join_region(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of places whose links, taken together, connect exactly the sets that links connect."""
    n = np.array([len(s) for s in sets])
    ends = np.cumsum(n)
    starts = ends - n
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    member = np.zeros(codes.max() + 1, dtype=bool)
    group, links = np.arange(len(sets)), []
    distances: list[np.ndarray] = []
    reach = 1 - percent / 100 + 1e-9
    for p in range(len(sets) - 1):
        open_ = (group != group[p]) & (100 * np.minimum(n, n[p]) >= percent * np.maximum(n, n[p]))
        open_[:p] = False
        for d in distances:
            open_ &= np.abs(d - d[p]) <= reach
        if not open_.any():
            continue
        own = codes[starts[p] : ends[p]]
        member[own] = True
        both = np.add.reduceat(member[codes], starts, dtype=np.int64)
        member[own] = False
        near = open_ & (100 * both >= percent * (n + n[p] - both))
        for g in np.unique(group[near]):
            links.append((p, int(np.flatnonzero(near & (group == g))[0])))
            group[group == g] = group[p]
        if len(distances) < _PIVOTS:
            distances.append(1 - both / (n + n[p] - both))
    return links


def _links(sent: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the sets of every region and part."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _groups(batches):
            ids = frame["set_id"].to_numpy()
            found = join_region([np.frombuffer(s, dtype=np.uint64) for s in frame["shingles"]], percent)
            yield pd.DataFrame([(ids[p], ids[q]) for p, q in found], columns=["a", "b"], dtype="int64")

    return sent.mapInPandas(run, "a long, b long")


def _nearest(sent: DataFrame, percent: int) -> DataFrame:
    """``region, set_id, n, pivot``: every set under its nearest pivot, and under others whose sets it may reach.

    A set within reach of one whose nearest pivot is p lies at most twice the
    reach farther from p than from its own nearest pivot.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = 2 * (1 - percent / 100) + 1e-9
        here, pivots = None, []
        for frame in batches:
            rows = []
            for region, part, pivot, name, s in frame.itertuples(index=False):
                s = np.frombuffer(s, dtype=np.uint64)
                if here != (region, part):
                    here, pivots = (region, part), []
                if pivot:
                    pivots.append((name, s))
                    continue
                both = [len(np.intersect1d(s, t, assume_unique=True)) for _, t in pivots]
                away = [1 - b / (len(s) + len(t) - b) for b, (_, t) in zip(both, pivots, strict=True)]
                rows += [(region, name, len(s), p) for d, (p, _) in zip(away, pivots, strict=True) if d <= min(away) + margin]
            yield pd.DataFrame(rows, columns=["region", "set_id", "n", "pivot"])

    return sent.select("region", "part", "pivot", "set_id", "shingles").mapInPandas(
        run, "region long, set_id long, n int, pivot long"
    )


def _parted(regions: DataFrame, percent: int, most: int, send, scratch: Scratch) -> DataFrame:
    """``region, part, pivot, set_id`` for ``_send``, with no more than about ``most`` shingles in any part."""
    done = []
    while True:
        sizes = regions.groupBy("region").agg(F.sum("n").alias("total"))
        large = scratch.keep(sizes.where(F.col("total") > most))
        if large.isEmpty():
            break
        done.append(regions.join(large, "region", "left_anti").select("region", F.lit(0).alias("part"), "set_id"))
        inside = regions.join(large, "region")
        first = Window.partitionBy("region").orderBy("set_id")
        pivots = inside.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= _PIVOTS)
        parts = F.ceil(F.col("total") / most).cast("int")
        asked = inside.select(
            "region", F.pmod(F.xxhash64("set_id"), parts).cast("int").alias("part"), F.lit(False).alias("pivot"), "set_id"
        ).unionByName(
            pivots.select("region", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("pivot"), "set_id")
        )
        near = scratch.keep(_nearest(send(asked), percent))
        shares = near.groupBy("region", "pivot").agg(F.sum("n").alias("share")).groupBy("region").agg(F.max("share").alias("share"))
        dense = large.join(shares, "region").where(2 * F.col("share") > F.col("total")).select("region", "total")
        blocks = F.ceil(2 * F.col("total") / most).cast("int")
        block = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
        # block i meets block j in part i * blocks + j, the smaller first
        meets = F.transform(
            F.sequence(F.lit(0), blocks - 1), lambda j: F.least(block, j) * blocks + F.greatest(block, j)
        )
        done.append(regions.join(dense, "region").select("region", F.explode(meets).alias("part"), "set_id"))
        regions = scratch.keep(
            near.join(dense, "region", "left_anti").select(F.xxhash64("region", "pivot").alias("region"), "set_id", "n")
        )
    done.append(regions.select("region", F.lit(0).alias("part"), "set_id"))
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every.withColumn("pivot", F.lit(False))


def _grouped(
    documents: DataFrame, width: int, percent: int, sample_documents: int, small: int, most: int, scratch: Scratch
) -> DataFrame:
    """What ``near_duplicates`` returns, over tables that last as long as ``scratch``."""
    frequent = frequent_shingles(documents, width, sample_documents, least=4, most=200_000)
    prints = scratch.keep(_prints(documents, width, percent, frequent))
    known = prints.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    sets = scratch.keep(known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    one_each = F.broadcast(sets) if sets.count() <= small else sets
    regions = scratch.keep(_regions(known.join(one_each, ["set_id", "doc_id"], "left_semi"), percent))

    def send(wanted: DataFrame) -> DataFrame:
        return _send(wanted, sets, documents, width, small, scratch)

    links = scratch.keep(_links(send(_parted(regions, percent, most, send, scratch)), percent))
    groups = components(links, scratch).toDF("set_id", "component")

    named = sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    heads = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(heads, "component").select("set_id", "component_id")
    return prints.join(by_set, "set_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), _component_of_row().alias("component_id")
    )


def _component_of_row() -> Column:
    """Rows without words or without an id stand for themselves."""
    grouped = (F.col("n") > 0) & F.col("doc_id").isNotNull()
    return F.when(grouped, F.col("component_id")).otherwise(F.col("doc_id"))


def near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    sample_documents: int = 20_000,
    small: int = 1_000_000,
    region_shingles: int = 1_000_000,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` in a hundred or more; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Every input row gives one output
    row. Texts that are null, empty or without words link with nothing; equal
    texts always link; rows that share a ``doc_id`` but not their text are
    grouped each by its own text; rows with a null ``doc_id`` keep it and stand alone.
    Lists of up to ``small`` sets to compare are broadcast, longer ones are joined by shuffle.
    A region of more than ``region_shingles`` shingles is parted among tasks.
    """
    with Scratch(documents.sparkSession) as scratch:
        grouped = _grouped(documents, width, percent, sample_documents, small, region_shingles, scratch)
        return materialise(grouped, "near-duplicates")
