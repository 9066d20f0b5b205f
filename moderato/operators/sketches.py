"""Bounded-memory summaries computed inside Spark tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def misra_gries(df: DataFrame, key: list[str], k: int) -> DataFrame:
    """Per task, a Misra-Gries summary of ``key`` with at most ``k`` counters.

    Returns rows ``key..., _count``; summing ``_count`` per key over all tasks
    undercounts the true frequency by at most ``N / (k + 1)`` (the summaries
    are mergeable). Each task holds at most ``k`` counters plus one batch.
    """
    fields = [f for f in df.schema.fields if f.name in key]
    schema = T.StructType([*fields, T.StructField("_count", T.LongType())])
    names = list(key)

    def summarise(batches):
        import pandas as pd

        counts: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for k_, c in pdf.groupby(names, dropna=False).size().items():
                k_ = k_ if isinstance(k_, tuple) else (k_,)
                counts[k_] = counts.get(k_, 0) + int(c)
            if len(counts) > k:
                # Subtract the (k+1)-th largest count from every counter.
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {kk: c - cut for kk, c in counts.items() if c > cut}
        if counts:
            rows = [(*kk, c) for kk, c in counts.items()]
            yield pd.DataFrame(rows, columns=[*names, "_count"])

    return df.select(*key).mapInPandas(summarise, schema)
