"""Declared schemas and readers for the moderation tables.

Every table is read with its declared schema rather than an inferred one, so
a file with a drifted type fails loudly instead of silently changing the
plan. ``root`` is a folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["item_type", "id"]
VERSION_KEY = ["item_type", "id", "version"]

ORIGIN = T.StructType(
    [
        T.StructField("ip_hash", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("locale", T.StringType()),
    ]
)

ATTACHMENT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("mime", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "submissions": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("item_type", T.StringType()),
            T.StructField("created", T.TimestampType()),
            T.StructField("last_edited", T.TimestampType()),
            T.StructField("spam_score", T.DoubleType()),
            T.StructField("moderation_score", T.DoubleType()),
            T.StructField("author_id", T.LongType()),
            T.StructField("parent_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("tags", T.ArrayType(T.StringType())),
            T.StructField("origin", ORIGIN),
        ]
    ),
    "revisions": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("item_type", T.StringType()),
            T.StructField("version", T.LongType()),
            T.StructField("created", T.TimestampType()),
            T.StructField("last_edited", T.TimestampType()),
            T.StructField("author_id", T.LongType()),
            T.StructField("spam_score", T.DoubleType()),
            T.StructField("moderation_score", T.DoubleType()),
            T.StructField("title", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "revision_extras": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("item_type", T.StringType()),
            T.StructField("version", T.LongType()),
            T.StructField("word_count", T.IntegerType()),
            T.StructField("attachment", ATTACHMENT),
            T.StructField("categories", T.ArrayType(T.StringType())),
        ]
    ),
    "thresholds": T.StructType(
        [
            T.StructField("item_type", T.StringType()),
            T.StructField("moderation_threshold", T.DoubleType()),
            T.StructField("spam_threshold", T.DoubleType()),
            T.StructField("updated", T.TimestampType()),
        ]
    ),
    "decisions": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("item_type", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("expected_state", T.StringType()),
            T.StructField("command", T.StringType()),
            T.StructField("moderator_id", T.LongType()),
            T.StructField("issued_at", T.TimestampType()),
        ]
    ),
    "revision_edits": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("item_type", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("version", T.LongType()),
            T.StructField("reset_scores", T.BooleanType()),
            T.StructField("spam_score", T.DoubleType()),
            T.StructField("moderation_score", T.DoubleType()),
            T.StructField("author_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("edited_at", T.TimestampType()),
        ]
    ),
    "guestbook_entries": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("created", T.TimestampType()),
            T.StructField("page_ref", T.LongType()),
            T.StructField("author_name", T.StringType()),
            T.StructField("email_hash", T.StringType()),
            T.StructField("message", T.StringType()),
        ]
    ),
    "guestbook_decisions": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("id", T.LongType()),
            T.StructField("expected_state", T.StringType()),
            T.StructField("command", T.StringType()),
            T.StructField("moderator_id", T.LongType()),
            T.StructField("issued_at", T.TimestampType()),
        ]
    ),
}

# Record types whose history is versioned; commands naming them are replayed
# against the version history instead of the plain table.
VERSIONED_TYPES = ("WikiPage", "ForumTopic")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def null_nan(df: DataFrame, *columns: str) -> DataFrame:
    """Turn NaN into NULL so that NaN never sorts highest or passes a threshold."""
    null = F.lit(None).cast("double")
    return df.withColumns({c: F.nanvl(F.col(c), null) for c in columns})


def plain_records(submissions: DataFrame) -> DataFrame:
    """One row per (item_type, id); copies collapse and NaN scores become NULL.

    Repeated rows are full copies, so keeping any one of them is exact. The
    de-duplication hash-partitions by the record key, which later joins and
    groupings on the same key reuse without another shuffle.
    """
    return null_nan(submissions.dropDuplicates(KEY), "spam_score", "moderation_score")


def version_history(revisions: DataFrame) -> DataFrame:
    """The version history with NaN scores as NULL.

    A history holds each (item_type, id, version) once, so no
    de-duplication shuffle is spent on it.
    """
    return null_nan(revisions, "spam_score", "moderation_score")


def distinct_commands(decisions: DataFrame) -> DataFrame:
    """One row per command: rows equal in ``seq`` are delivered copies."""
    return decisions.dropDuplicates(["seq"])


def records(spark: SparkSession, root: str) -> DataFrame:
    return plain_records(read_table(spark, root, "submissions"))


def history(spark: SparkSession, root: str) -> DataFrame:
    return version_history(read_table(spark, root, "revisions"))


def read_view(spark: SparkSession, path: str, view: str, thresholds: DataFrame | None = None) -> DataFrame:
    """Read a moderated Parquet table through a view (``approved`` by default).

    Under literal thresholds the view's score predicate reaches the Parquet
    scan as pushed filters.
    """
    from moderato.operators.classify import filter_view

    # Filter on the raw scores first (NaN-safe), so the comparison is pushed
    # to the scan, then turn NaN into NULL.
    raw = spark.read.parquet(path)
    return null_nan(filter_view(raw, view, thresholds), "spam_score", "moderation_score")
