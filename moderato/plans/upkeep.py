"""Jobs that rewrite the stored tables as a whole: new thresholds, removal of an author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.operators import classify as cl
from moderato.operators import versions as vs
from moderato.sources.tables import KEY, VERSION_KEY, history, null_nan, read_table, records
from moderato.sources.writers import write_dataset

NEW_MODERATION_THRESHOLD = 2.0
NEW_SPAM_THRESHOLD = 8.0
_POLICY = ["t_mod", "t_spam"]


def keep_states(classified: DataFrame, t_mod: float, t_spam: float) -> DataFrame:
    """Scores under which every row keeps its ``state`` at the new thresholds.

    Scores that already do so stay. Adds ``changed``, true where they did not.
    """
    s, m, state = F.col("spam_score"), F.col("moderation_score"), F.col("state")
    new_mod, new_spam, zero = F.lit(t_mod), F.lit(t_spam), F.lit(0.0)
    spam = F.when(state == st.SPAM, new_spam).when((state == st.APPROVED) | (s >= new_spam), zero).otherwise(s)
    moderation = F.when(state == st.APPROVED, new_mod).when((state == st.SPAM) | (m >= new_mod), zero).otherwise(m)
    changed = st.plain_state(t_spam=new_spam, t_mod=new_mod) != state
    return classified.withColumns(
        {
            "changed": changed,
            "spam_score": F.when(changed, spam).otherwise(s),
            "moderation_score": F.when(changed, moderation).otherwise(m),
        }
    )


def migrate_policy(
    spark: SparkSession, root: str, t_mod: float = NEW_MODERATION_THRESHOLD, t_spam: float = NEW_SPAM_THRESHOLD
) -> DataFrame:
    """Scores of all records and versions under new thresholds that leave every state as it is."""
    thresholds, scores = read_table(spark, root, "thresholds"), ["spam_score", "moderation_score"]
    plain = records(spark, root).select(*KEY, F.lit(None).cast("long").alias("version"), *scores)
    items = plain.unionByName(history(spark, root).select(*VERSION_KEY, *scores))
    return keep_states(cl.classify(items, thresholds), t_mod, t_spam).select(*VERSION_KEY, *scores, "state", "changed")


def run_migrate_policy(
    spark: SparkSession, root: str, out: str,
    t_mod: float = NEW_MODERATION_THRESHOLD, t_spam: float = NEW_SPAM_THRESHOLD,
) -> dict[str, str]:
    """Write the plain table, the history and the thresholds of the new policy to the new folder ``out``."""
    thresholds = read_table(spark, root, "thresholds")

    def moved(df: DataFrame) -> DataFrame:
        return keep_states(cl.classify(df, thresholds), t_mod, t_spam).select(*df.columns)

    types = thresholds.select("item_type")
    for name in ("submissions", "revisions"):
        types = types.unionByName(read_table(spark, root, name).select("item_type").distinct())
    policy = types.distinct().select(
        "item_type",
        F.lit(t_mod).alias("moderation_threshold"),
        F.lit(t_spam).alias("spam_threshold"),
        F.current_timestamp().alias("updated"),
    )
    return {
        "records": write_dataset(moved(records(spark, root)), f"{out}/records", ["item_type"]),
        "history": write_dataset(moved(history(spark, root)), f"{out}/history", ["item_type"]),
        "thresholds": write_dataset(policy, f"{out}/thresholds"),
    }


def purge_author(spark: SparkSession, root: str, author_id: int = 1) -> DataFrame:
    """Records that one author's removal deletes or takes versions from, and what the public then sees."""
    thresholds, scores = read_table(spark, root, "thresholds"), ["spam_score", "moderation_score"]
    theirs = F.col("author_id").eqNullSafe(F.lit(author_id))
    none = F.lit(None).cast("long")
    plain = cl.classify(records(spark, root).where(theirs).select(*KEY, *scores), thresholds).select(
        *KEY, F.lit(1).cast("long").alias("removed"), F.lit(0).cast("long").alias("remaining"),
        none.alias("old_version"), none.alias("new_version"),
        F.when(F.col("state") == st.APPROVED, "removed").otherwise("none").alias("public_change"),
    )
    versions = vs.classify_versions(history(spark, root).select(*VERSION_KEY, "author_id", *scores), thresholds)
    approved = F.col("state") == st.APPROVED
    old, new = F.col("old_version"), F.col("new_version")
    versioned = (
        versions.groupBy(*KEY)
        .agg(
            F.count_if(theirs).alias("removed"),
            F.count_if(~theirs).alias("remaining"),
            F.max(F.when(approved, F.col("version"))).alias("old_version"),
            F.max(F.when(approved & ~theirs, F.col("version"))).alias("new_version"),
        )
        .where(F.col("removed") > 0)
        .withColumn(
            "public_change",
            F.when(old.eqNullSafe(new), "none").when(new.isNull(), "removed").otherwise("replaced"),
        )
    )
    return plain.unionByName(versioned)


def run_purge_author(spark: SparkSession, root: str, out: str, author_id: int = 1) -> dict[str, str]:
    """Write the plain table, history and part table without one author's rows, and the new Live and Stage.

    All other rows stay as stored.
    """
    theirs = F.col("author_id").eqNullSafe(F.lit(author_id))
    revisions = read_table(spark, root, "revisions")
    kept = revisions.where(~theirs)
    parts = read_table(spark, root, "revision_extras").join(
        revisions.where(theirs).select(*VERSION_KEY), VERSION_KEY, "left_anti"
    )
    scored = null_nan(kept, "spam_score", "moderation_score")
    snap = vs.snapshots(vs.classify_versions(scored, read_table(spark, root, "thresholds")))
    plain = read_table(spark, root, "submissions").where(~theirs)
    return {
        "records": write_dataset(plain, f"{out}/records", ["item_type"]),
        "history": write_dataset(kept, f"{out}/history", ["item_type"]),
        "parts": write_dataset(parts, f"{out}/parts", ["item_type"]),
        "live": write_dataset(vs.live_rows(snap).select(*kept.columns), f"{out}/live", ["item_type"]),
        "stage": write_dataset(vs.stage_rows(snap).select(*kept.columns), f"{out}/stage", ["item_type"]),
    }
