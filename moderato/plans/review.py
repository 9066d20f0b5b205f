"""Help for reviewers: what waiting edits change, and how well spam thresholds match past decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.functions.texts import common_prefix_length
from moderato.operators import versions as vs
from moderato.operators.queues import totals_before
from moderato.plans.decisions import command_outcomes
from moderato.plans.versions import versioned_command_outcomes
from moderato.policy import with_policy
from moderato.sources.tables import KEY, VERSION_KEY, history, read_table, records

COMPARED = ["title", "body", "attachment", "categories"]


def review_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every queued newest version compared with the version now live.

    ``changed`` names the fields that differ. Putting ``new_part`` in place of
    ``old_part`` at ``start`` turns the live body into the new one.
    """
    versions = history(spark, root).select(*VERSION_KEY, "spam_score", "moderation_score", "title", "body")
    snap = vs.snapshots(vs.classify_versions(versions, read_table(spark, root, "thresholds")))
    parts = read_table(spark, root, "revision_extras").select(*VERSION_KEY, "attachment", "categories")
    pairs = snap.where(F.col("stage.state") != st.APPROVED)
    for side in ("live", "stage"):
        extra = parts.select(
            *KEY, F.col("version").alias(f"{side}_version"), *(F.col(c).alias(f"{side}_{c}") for c in COMPARED[2:])
        )
        pairs = pairs.withColumns({f"{side}_{c}": F.col(f"{side}.{c}") for c in ("version", "title", "body")})
        pairs = pairs.join(extra, [*KEY, f"{side}_version"], "left")
    differing = [F.when(~F.col(f"live_{c}").eqNullSafe(F.col(f"stage_{c}")), F.lit(c)) for c in COMPARED]
    texts = pairs.select(
        *KEY, "live_version", "stage_version", F.array_compact(F.array(*differing)).alias("changed"),
        F.coalesce("live_body", F.lit("")).alias("_old"), F.coalesce("stage_body", F.lit("")).alias("_new"),
    ).withColumn("start", common_prefix_length(F.col("_old"), F.col("_new")))
    rests = texts.withColumns({c: F.substring(F.col(c), F.col("start") + 1, F.length(c)) for c in ("_old", "_new")})
    rests = rests.withColumn("_end", common_prefix_length(F.reverse("_old"), F.reverse("_new")))
    return rests.select(
        *KEY, "live_version", "stage_version", "changed", F.col("start").cast("long").alias("start"),
        *(
            F.substring(F.col(c), F.lit(1), F.length(c) - F.col("_end")).alias(name)
            for c, name in (("_old", "old_part"), ("_new", "new_part"))
        ),
    )


def _judged(outcomes: DataFrame, items: DataFrame, key: list[str]) -> DataFrame:
    """Stored spam score and last verdict of every item that moderators marked."""
    verdicts = outcomes.where((F.col("outcome") == "applied") & F.col("command").isin("approve", "isham", "isspam"))
    last = verdicts.groupBy(*key).agg((F.max_by("command", "seq") == "isspam").alias("bad"))
    return last.join(items.select(*key, "spam_score"), key).select("item_type", "spam_score", "bad")


def tune_spam_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Errors that every possible spam threshold makes against moderators' last verdicts, by record type.

    ``missed`` counts spam that stays below the threshold, ``wrong`` good items
    that reach it. ``best`` marks the threshold with fewest errors, the highest of equals.
    """
    versioned = versioned_command_outcomes(spark, root).withColumnRenamed("target_version", "version")
    judged = _judged(command_outcomes(spark, root), records(spark, root), KEY).unionByName(
        _judged(versioned, history(spark, root), VERSION_KEY)
    )
    score, none = F.col("spam_score"), F.lit(0).cast("long")
    counts = judged.groupBy("item_type", "spam_score").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    reaches = F.coalesce(score > 0, F.lit(False))
    types = counts.groupBy("item_type").agg(
        F.sum(F.when(reaches, 0).otherwise(F.col("bad"))).alias("never"),
        F.sum(F.when(reaches, F.col("good")).otherwise(0)).alias("reaching"),
    )
    types = with_policy(types, read_table(spark, root, "thresholds"))
    finite = counts.where(reaches & (score < float("inf"))).withColumnRenamed("spam_score", "threshold")
    present = types.select("item_type", F.col("t_spam").alias("threshold"), none.alias("bad"), none.alias("good"))
    candidates = finite.unionByName(present).groupBy("item_type", "threshold").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    below = totals_before(candidates, ["item_type"], "threshold", ["bad", "good"]).join(types, "item_type")
    errors = below.select(
        "item_type", "threshold",
        (F.col("never") + F.col("bad")).alias("missed"),
        (F.col("reaching") - F.col("good")).alias("wrong"),
        (F.col("threshold") == F.col("t_spam")).alias("present"),
    ).withColumn("errors", F.col("missed") + F.col("wrong"))
    best = errors.groupBy("item_type").agg(F.max(F.struct(-F.col("errors"), "threshold")).alias("_best"))
    return errors.join(best, "item_type").select(
        "item_type", "threshold", "missed", "wrong", "errors", "present",
        (F.col("threshold") == F.col("_best.threshold")).alias("best"),
    )
