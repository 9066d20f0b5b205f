"""Groups of near-duplicate vectors, found by sorting them along random hashes.

The signs of random projections, put one after another, give every vector a
word of bits; close vectors agree in most of them. A pass sorts all vectors of
a label by such words and compares each with the next ones in that order.
Every pass draws new projections, so a pair that is parted in one order stands
together in another. The links of all passes make groups, and inside a group
all links are then counted, block by block.

Equal vectors are one vector with several copies throughout, so many copies of
one vector cost no more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.llm.common import Scratch, materialise
from moderato.llm.components import components

_BITS = 62
_ORDER = ["edge", "size", "pass", "label", "word", "node"]
_GROUP = ["edge", "size", "pass", "label"]


def passes_needed(vectors: int, cosine: float, window: int, recall: float) -> int:
    """Passes after which a pair at the threshold has stood within one window with probability ``recall``.

    Two vectors stand that close once they share about as many leading bits as
    part the vectors of a label into stretches of one window.
    """
    same_bit = 1 - math.acos(cosine) / math.pi
    together = same_bit ** (max(0.0, math.log2(max(vectors, 1) / window)) + 1)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and not all are zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal size as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _words(nodes: DataFrame, passes: int, kind: str) -> DataFrame:
    """Every vector once a pass, with the word of bits that it is sorted by."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64)
        for frame in batches:
            for size, part in frame.groupby(frame["vector"].map(len)):
                units = _units(part["vector"])
                for n in range(passes):
                    directions = np.random.default_rng([n, size]).standard_normal((size, _BITS))
                    word = (units @ directions > 0) @ weights
                    yield part.assign(**{"edge": -1, "size": size, "pass": n, "word": word})[[*_ORDER, "vector"]]

    schema = f"edge int, size int, pass int, label {kind}, word long, node long, vector array<double>"
    return nodes.select("label", "node", "vector").mapInPandas(run, schema)


def forest(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Places of the links that still connect all that the links ``a[i], b[i]`` connect, without cycles."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        if (one := root(x)) != (other := root(y)):
            parent[one] = other
            kept.append(i)
    return kept


def _compared(ordered: DataFrame, cosine: float, window: int) -> DataFrame:
    """Links ``a, b`` between neighbours, and rows at the ends of partitions, whose ``a`` and ``b`` are null.

    The last rows of a partition and the first of the next carry the same ``edge``.
    """
    columns = ordered.columns

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in frame.groupby("size"):
            units, node = _units(part["vector"]), part["node"].to_numpy()
            group = part.groupby(_GROUP).ngroup().to_numpy()
            for k in range(1, min(window, len(part) - 1) + 1):
                near = np.einsum("ij,ij->i", units[:-k], units[k:]) >= cosine
                i = np.flatnonzero(near & (group[:-k] == group[k:]))
                found.append(np.stack([node[i], node[i + k]], axis=1))
        a, b = np.concatenate(found or [np.zeros((0, 2), np.int64)]).T
        kept = forest(a, b)
        return pd.DataFrame({**dict.fromkeys(columns), "a": a[kept], "b": b[kept]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here = TaskContext.get().partitionId()
        head = tail = None
        for frame in batches:
            if not len(frame):
                continue
            if head is None or len(head) < window:
                head = pd.concat([head, frame.head(window)]).head(window)
            joined = pd.concat([tail, frame], ignore_index=True)
            yield links(joined)
            tail = joined.tail(window)
        if tail is not None:
            yield pd.concat([head.assign(edge=here - 1), tail.assign(edge=here)]).assign(a=None, b=None)

    row = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInPandas(run, f"{row}, a long, b long")


def _links(nodes: DataFrame, passes: int, cosine: float, window: int, rows: int, scratch: Scratch) -> DataFrame:
    """Links ``a, b`` that connect all neighbours found in any pass."""
    words = _words(nodes, passes, nodes.schema["label"].dataType.simpleString())
    parts = max(1, math.ceil(rows * passes / 50_000))
    found = scratch.keep(
        _compared(words.repartitionByRange(parts, *_ORDER).sortWithinPartitions(*_ORDER), cosine, window)
    )
    borders = found.where(F.col("a").isNull()).drop("a", "b")
    across = _compared(borders.repartition("edge").sortWithinPartitions(*_ORDER), cosine, window)
    both = found.select("a", "b").unionByName(across.select("a", "b"))
    return scratch.keep(both.where(F.col("a").isNotNull()).distinct())


def _counted(members: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """``node, links``: the copies that every vector links to within its ``component``.

    A group is cut into blocks, and every two blocks meet in one task.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block, blocks = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("blocks")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.least(block, j) * blocks + F.greatest(block, j))
    sent = members.join(sizes, "component").select(
        "component", F.explode(meets).alias("part"), block.alias("block"), "node", "copies", "vector"
    )

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        units, block, copies = _units(frame["vector"]), frame["block"].to_numpy(), frame["copies"].to_numpy()
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
        if block.min() != block.max():  # pairs inside a block are counted where it meets itself
            near &= block[:, None] != block[None, :]
        return pd.DataFrame({"node": frame["node"], "links": near @ copies})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in batches:
            frame = pd.concat([rest, frame], ignore_index=True)
            place = frame[["component", "part"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1)]) if len(frame) else [0]
            whole = [count(frame.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            if whole:
                yield pd.concat(whole)
            rest = frame.iloc[starts[-1] :]
        if rest is not None and len(rest):
            yield count(rest)

    ordered = sent.repartition("component", "part").sortWithinPartitions("component", "part")
    return ordered.mapInPandas(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(
    vectors: DataFrame, cosine: float = 0.93, window: int = 32, recall: float = 0.995, block_rows: int = 2048
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of one label link when their cosine, in double precision, is at
    least ``cosine``. ``recall`` is the chance to find a pair that has no other
    neighbours and lies exactly at the threshold; closer pairs and members of
    groups are found more surely, and no pair below the threshold links.
    ``component_id`` is the smallest ``vec_id`` reachable by links and ``kept``
    marks that one.

    A vector that is null, empty, all zero or holds a null or non-finite
    component links with nothing, nor does a row without a label or an id or
    vectors of different sizes. Every row counts as a vector of its own, also
    when it repeats another in full.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    print_ = [F.xxhash64("vector").alias("print"), F.hash("vector").alias("check")]
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    with Scratch(vectors.sparkSession) as scratch:
        distinct = rows.where(usable).groupBy("label", "vector").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = scratch.keep(distinct.withColumn("node", F.monotonically_increasing_id()))
        sizes = nodes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
        passes = passes_needed(sizes[0] or 0, cosine, window, recall)
        links = _links(nodes, passes, cosine, window, sizes[1] or 0, scratch)
        groups = components(links, scratch).toDF("node", "component")

        members = scratch.keep(groups.join(nodes, "node"))
        heads = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
        linked = members.select("node", "component").join(heads, "component").join(_counted(members, cosine, block_rows), "node")
        named = nodes.join(linked, "node", "left").select(
            "label",
            *print_,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
        known = named.where((F.col("n_links") > 0))
        keyed = rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), *print_)
        component = F.coalesce("component_id", "vec_id")
        result = keyed.join(known, ["label", "print", "check"], "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return materialise(result, "near-vectors")
