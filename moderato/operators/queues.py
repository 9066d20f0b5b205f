"""Review queues: ordered, paged lists of records per (type, state).

A queue is ordered oldest first (``created``), ties broken by ``id``. Pages
hold ``page_size`` records (4 by default).

Two ways to number rows, chosen by how many rows are needed:

* ``top_positions``: the first k rows of each queue. ``row_number() <= k``
  lets Spark keep only the top k per queue in every map task before the
  shuffle, so even a queue holding a third of the table moves k rows.
* ``rank_in_groups``: every row of every queue (full exports). The rows are
  range-partitioned on the sort order, so a huge queue is spread over many
  tasks; each task numbers its rows locally and a small per-partition count
  table supplies the offsets. No task ever holds a whole queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.sources.tables import KEY
from moderato.sources.writers import checkpoint

PAGE_SIZE = 4
QUEUE_ORDER = ["created", "id"]

# Display order of the plain types in the merged all-types queue; other types
# follow alphabetically.
TYPE_ORDER = ["PageComment", "ProductReview", "ForumReply"]

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_positions(df: DataFrame, group_cols: list[str], order_cols: list[str], k: int) -> DataFrame:
    """Rows at positions ``0 .. k-1`` of each group, with a ``position`` column."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .withColumn("position", (F.col("_rn") - 1).cast("long"))
        .drop("_rn")
    )


def busy_keys(log: DataFrame, key: list[str], most: int) -> DataFrame:
    """Keys that have more than ``most`` rows in ``log``."""
    return log.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*key)


def first_in_groups(log: DataFrame, key: list[str], order: str, n: int) -> tuple[DataFrame, DataFrame]:
    """The first ``n`` rows of every key, and all others.

    For ``n`` below 1,000 Spark drops later rows in every task before it ranks
    them, so no task sorts all rows of a busy key.
    """
    last = top_positions(log.select(*key, order), key, [order], n).groupBy(*key).agg(F.max(order).alias("_last"))
    cut = log.join(last, key)
    early = F.col(order) <= F.col("_last")
    return cut.where(early).drop("_last"), cut.where(~early).drop("_last")


def rank_in_groups(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Add a consecutive 0-based ``position`` within each group, for all rows.

    ``order_cols`` must order the rows of a group totally.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _PART_SHIFT))
    )
    # Materialise once so that counting and numbering see the same partitions.
    ranged = checkpoint(ranged)
    stats = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition and group; groups can be as many as records, so Spark picks the join by size.
    joined = ranged.join(stats.drop("_n"), ["_part", *group_cols])
    return joined.withColumn(
        "position", (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long")
    ).drop("_mid", "_part", "_first", "_offset")


def totals_before(df: DataFrame, group_cols: list[str], order: str, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their sums over all earlier rows of the group.

    ``order`` is unique within a group. A large group is spread over tasks:
    each adds up its own range, and the totals of earlier ranges are added.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(df.repartitionByRange(n, *group_cols, order).withColumn("_part", F.spark_partition_id()))
    groups = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", *group_cols).agg(*(F.sum(c).alias(f"_{c}") for c in columns))
    offsets = parts.select("_part", *group_cols, *(F.coalesce(F.sum(f"_{c}").over(groups), F.lit(0)).alias(f"_{c}") for c in columns))
    rows = Window.partitionBy("_part", *group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    own = ranged.withColumns({c: F.coalesce(F.sum(c).over(rows), F.lit(0)) for c in columns})
    summed = own.join(offsets, ["_part", *group_cols]).withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns})
    return summed.select(*df.columns)


def with_page(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    return df.withColumn("page", F.floor(F.col("position") / page_size).cast("long"))


def page(classified: DataFrame, state: str = st.UNAPPROVED, page: int = 0, page_size: int = PAGE_SIZE) -> DataFrame:
    """Page ``page`` of every type's ``state`` queue."""
    if page < 0:
        raise ValueError("page must be >= 0")
    queue = classified.where(F.col("state") == state)
    lo = page * page_size
    top = top_positions(queue, ["item_type"], QUEUE_ORDER, lo + page_size)
    return top.where(F.col("position") >= lo)


def page_info(classified: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows and pages of every (type, state) queue, empty queues included."""
    counts = classified.groupBy("item_type", "state").agg(F.count(F.lit(1)).alias("total_rows"))
    queues = (
        classified.select("item_type")
        .distinct()
        .select("item_type", F.explode(F.array(*[F.lit(s) for s in st.STATES])).alias("state"))
    )
    info = queues.join(counts, ["item_type", "state"], "left").withColumn(
        "total_rows", F.coalesce(F.col("total_rows"), F.lit(0)).cast("long")
    )
    pages = F.ceil(F.col("total_rows") / page_size).cast("long")
    return info.withColumns(
        {
            "total_pages": pages,
            "more_than_one_page": pages > 1,
            "has_next_after_first": pages > 1,
        }
    )


def clamped_page(classified: DataFrame, requested: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Serve ``requested`` or, past the end, the last page; never below 0.

    Only the first ``(requested + 1) * page_size`` rows of a queue can be on
    the served page, so the per-queue top-k keeps the shuffle bounded.
    """
    counts = classified.groupBy("item_type", "state").agg(F.count(F.lit(1)).alias("_rows"))
    served = counts.withColumn(
        "page",
        F.greatest(
            F.lit(0),
            F.least(F.lit(requested), F.ceil(F.col("_rows") / page_size).cast("long") - 1),
        ).cast("long"),
    ).drop("_rows")
    top = top_positions(classified, ["item_type", "state"], QUEUE_ORDER, (requested + 1) * page_size)
    return top.join(F.broadcast(served), ["item_type", "state"]).where(
        F.floor(F.col("position") / page_size) == F.col("page")
    )


def type_rank(type_order: list[str] = TYPE_ORDER):
    """Position of a type in the merged queue; unknown types sort after, by name."""
    expr = F.lit(len(type_order))
    for i, name in reversed(list(enumerate(type_order))):
        expr = F.when(F.col("item_type") == name, F.lit(i)).otherwise(expr)
    return expr


def merged_queue(classified: DataFrame, state: str = st.UNAPPROVED, type_order: list[str] = TYPE_ORDER) -> DataFrame:
    """One queue across all types: type by type, each oldest first, numbered."""
    queue = classified.where(F.col("state") == state).withColumn("_type_rank", type_rank(type_order))
    ranked = rank_in_groups(queue, [], ["_type_rank", "item_type", *QUEUE_ORDER])
    return with_page(ranked).drop("_type_rank")


def full_queues(classified: DataFrame) -> DataFrame:
    """Every record with its queue position and page."""
    return with_page(rank_in_groups(classified, ["item_type", "state"], QUEUE_ORDER))


def refill(before_page: DataFrame, after_page: DataFrame) -> DataFrame:
    """Rows shown on the refreshed page that were not on the previous one."""
    return after_page.join(before_page.select(*KEY), KEY, "left_anti")
