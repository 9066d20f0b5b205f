"""Quality scores from gradient-boosted trees over text statistics.

Statistics of every document are computed once. A bounded sample of labelled
rows trains shallow trees on binned values (histograms of gradients), which are
then flattened into arrays: scoring walks all rows of a batch down each tree
together, one array lookup a level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.llm.common import materialise

FEATURES = (
    "log_words",
    "chars_per_word",
    "distinct_share",
    "same_as_previous",
    "symbol_share",
    "digit_share",
    "upper_share",
    "stops_per_word",
    "line_repeats",
    "words_per_line",
)
_UPPER = re.compile(r"[A-Z]+")
_DIGIT = re.compile(r"[0-9]+")
_SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]+")


def statistics(text: str | None) -> tuple[float, ...]:
    """The features of one whole text; all are 0 for a text without words."""
    text = text or ""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, letters = len(words), sum(map(len, words))
    lines = [x for x in text.split("\n") if x.strip()]
    return (
        float(np.log(n)),
        letters / n,
        len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        sum(map(len, _SYMBOL.findall(text))) / letters,
        sum(map(len, _DIGIT.findall(text))) / letters,
        sum(map(len, _UPPER.findall(text))) / letters,
        (text.count(".") + text.count(",")) / n,
        1 - len(set(lines)) / len(lines),
        n / len(lines),
    )


@dataclass
class Trees:
    """All trees as arrays over (tree, node); node i has children 2i+1 and 2i+2, leaves fill the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float, bins: int, damping: float = 1.0) -> Trees:
    """Fit ``trees`` of ``depth`` levels to labels ``y`` in 0 and 1 by their logistic gradients."""
    features, inner = x.shape[1], 2**depth - 1
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    rate_of_ones = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    out = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base, depth)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            own = node - first
            best = np.full(count, 1e-6)
            split = np.full((count, 2), -1)
            for f, e in enumerate(edges):
                cell = own * (bins + 1) + binned[:, f]
                g = np.bincount(cell, gradient, count * (bins + 1)).reshape(count, -1).cumsum(axis=1)
                h = np.bincount(cell, weight, count * (bins + 1)).reshape(count, -1).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + damping) + rest_g**2 / (rest_h + damping) - g[:, -1:] ** 2 / (h[:, -1:] + damping)
                gain = np.where((h >= 0.5) & (rest_h >= 0.5), gain, 0)[:, : len(e)]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    top = gain[np.arange(count), at]
                    better = top > best
                    best[better] = top[better]
                    split[better] = np.stack([np.full(count, f), at], axis=1)[better]
            for k in np.flatnonzero(split[:, 0] >= 0):
                out.feature[t, first + k] = split[k, 0]
                out.threshold[t, first + k] = edges[split[k, 0]][split[k, 1]]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node])
        ends = node - inner
        g, h = np.bincount(ends, gradient, inner + 1), np.bincount(ends, weight, inner + 1)
        out.leaf[t] = rate * g / (h + damping)
        total += out.leaf[t, ends]
    return out


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        out = pd.DataFrame([statistics(t) for t in frame["text"]], columns=list(FEATURES), dtype="float64")
        out.insert(0, "doc_id", frame["doc_id"].to_numpy())
        yield out


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = 20_000,
    threshold: float = 0.3,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 32,
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` (0 or 1) of every document.

    Trains on at most about ``training_rows`` rows of ``labels`` (``doc_id,
    quality``), chosen by a hash. Every input row gives one output row; null
    and empty texts share one score. Null labels are ignored; with no labelled
    document every score is 0.5.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{f} double" for f in FEATURES)
    stats = materialise(
        documents.select("doc_id", "text").mapInPandas(_measure, f"doc_id {key}, {columns}"), "quality-statistics"
    )
    known = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    count = known.count()
    share = min(1.0, training_rows / max(count, 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", "quality"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = stats.join(chosen, "doc_id").select(*FEATURES, "quality").orderBy(*FEATURES, "quality").toPandas()
    model = None
    if len(sample):
        x = sample[list(FEATURES)].to_numpy(dtype=float)
        model = boost(x, sample["quality"].to_numpy(dtype=float), trees, depth, rate, bins)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            x = frame[list(FEATURES)].to_numpy(dtype=float)
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score, "predicted": (score >= threshold).astype(int)})

    return stats.mapInPandas(predict, f"doc_id {key}, score double, predicted int")
