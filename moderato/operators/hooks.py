"""Run user code on state changes, once per change.

``deliver`` writes new rows to a numbered folder of its log, hands exactly those
to an action and then marks the delivery as done. If it is stopped in between,
the next run hands the same rows over again under the same number, before
anything newer. An action that keeps the numbers it has worked off therefore
acts on every row once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from moderato.streaming import batches


def deliver(rows: DataFrame, key: list[str], log: str, action: Callable[[DataFrame, int], None]) -> int:
    """Call ``action`` on deliveries left undone and on the rows never delivered; return the number of rows."""
    spark = rows.sparkSession

    def hand_over(number: int, folder: str) -> int:
        delivery = spark.read.parquet(folder)
        action(delivery, number)
        batches.write_batch_once(delivery.select(*key), f"{log}/done", number)
        return delivery.count()

    prepared = batches.committed_batches(spark, f"{log}/prepared")
    done = {number for number, _ in batches.committed_batches(spark, f"{log}/done")}
    count = sum(hand_over(number, folder) for number, folder in prepared if number not in done)
    pending = rows
    if prepared:
        pending = rows.join(spark.read.parquet(*[f for _, f in prepared]).select(*key), key, "left_anti")
    pending = pending.persist()
    if not pending.isEmpty():
        number = prepared[-1][0] + 1 if prepared else 0
        count += hand_over(number, batches.write_batch_once(pending, f"{log}/prepared", number))
    pending.unpersist()
    return count
