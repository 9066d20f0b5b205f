"""Replay moderator commands on versioned records.

A command on a versioned record acts on the version its queue showed: the
Live version for the ``approved`` view, Live only when it is also the Stage
version for ``approved_if_latest``, the pending Stage version for
``unapproved`` (not spam) and ``spam`` (spam), and Stage for ``any``. Live and
Stage move after every command, so demoting the Live version exposes an older
approved one to the next command. The log of a record is therefore folded in
``seq`` order over the record's version scores (numbers and two scores per
version; titles and bodies stay out of the fold).

Skew: one record may draw a large share of all commands, too many for one
fold. Its versions are then taken off from the top. The newest version meets
every command first, and it answers them exactly as a plain record would, so
its part of the log is replayed in parallel ranges. Only two kinds of command
reach the versions below: those for the approved view while the newest version
is not approved, and all that follow its deletion. What is passed on is again a
command log on a shorter history, until so little is left that one fold does it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moderato.functions import transitions as tr
from moderato.functions.states import plain_state
from moderato.operators.queues import busy_keys, first_in_groups
from moderato.operators.replay import COMMAND_COLUMNS, DEFAULT_CHUNK, replay_commands
from moderato.operators.versions import latest_matching
from moderato.sources.tables import KEY, VERSION_KEY, distinct_commands
from moderato.sources.writers import checkpoint

# Each round first folds this many commands of a busy record over all its
# versions: a log with many deletes uses up its versions there, not one a round.
FOLDED_FIRST = 512

_V = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("m", T.DoubleType()),
    ]
)
_SCORED = [*VERSION_KEY, "spam_score", "moderation_score", "t_spam", "t_mod"]
_OUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("target_version", T.LongType()),
        T.StructField("state_before", T.StringType()),
        T.StructField("state_after", T.StringType()),
    ]
)


@dataclass
class VersionedReplay:
    outcomes: DataFrame  # one row per distinct command
    scores: DataFrame  # item_type, id, version, spam_score, moderation_score of surviving versions


def changes_of(outcomes: DataFrame) -> DataFrame:
    """Applied commands that moved a version to another plain state."""
    return outcomes.where(
        (F.col("outcome") == tr.APPLIED)
        & (F.col("state_after") != "deleted")
        & (F.col("state_before") != F.col("state_after"))
    ).select(
        "item_type", "id", "seq", F.col("target_version").alias("version"),
        F.col("state_before").alias("old_state"), F.col("state_after").alias("new_state"),
    )


def _state(s, m, t_spam, t_mod):
    return plain_state(s, m, t_spam, t_mod)


def _let(value, body):
    """Evaluate ``value`` once and pass it to ``body`` (Spark has no let binding;
    a one-element ``transform`` is the idiom, so lambdas below do not recompute
    per array element what is computed once per step)."""
    return F.get(F.transform(F.array(value), body), 0)


def _step(t_spam, t_mod):
    def approved(v):
        return (v["s"].isNull() | (v["s"] < t_spam)) & (v["m"] >= t_mod)

    def step(acc, x):
        vers = acc["vers"]
        views = F.struct(
            F.array_max(F.transform(F.filter(vers, approved), lambda v: v["version"])).alias("live"),
            F.array_max(F.transform(vers, lambda v: v["version"])).alias("stage"),
        )

        def with_views(b):
            live, stage = b["live"], b["stage"]
            stage_spam = F.coalesce(
                F.get(F.filter(vers, lambda v: v["version"] == stage), 0)["s"] >= t_spam, F.lit(False)
            )
            pending = stage.isNotNull() & (live.isNull() | (stage > live))
            exp = x["_exp"]
            target = (
                F.when(exp == tr.EXPECTED["approved"], live)
                .when(exp == 3, stage)
                .when(exp == tr.EXPECTED["unapproved"], F.when(pending & ~stage_spam, stage))
                .when(exp == tr.EXPECTED["spam"], F.when(pending & stage_spam, stage))
            )
            # approved_if_latest reads Live only when Live is also Stage.
            target = F.when(x["_latest"], F.when(live == stage, live)).otherwise(target)
            invalid = x["_cmd"].isNull() | exp.isNull()
            found = ~invalid & target.isNotNull()
            picked = F.struct(
                target.alias("target"),
                found.alias("found"),
                invalid.alias("invalid"),
                F.get(F.filter(vers, lambda v: v["version"] == target), 0).alias("row"),
            )
            return _let(picked, with_target)

        def with_target(t):
            target, found, row = t["target"], t["found"], t["row"]
            cmd = x["_cmd"]
            new_s = F.when(cmd.isin(1, 4), F.lit(0.0)).when(cmd == 3, t_spam).otherwise(row["s"])
            new_m = F.when(cmd == 1, t_mod).when(cmd.isin(2, 3), F.lit(0.0)).otherwise(row["m"])
            scores = F.struct(new_s.alias("s"), new_m.alias("m"))
            return _let(scores, lambda n: finish(t, n))

        def finish(t, n):
            target, found, row = t["target"], t["found"], t["row"]
            cmd = x["_cmd"]
            rewritten = F.transform(
                vers,
                lambda v: F.when(
                    v["version"] == target,
                    F.struct(v["version"].alias("version"), n["s"].alias("s"), n["m"].alias("m")),
                ).otherwise(v),
            )
            removed = F.filter(vers, lambda v: v["version"] != target)
            new_vers = F.when(~found, vers).when(cmd == 5, removed).otherwise(rewritten)
            before = _state(row["s"], row["m"], t_spam, t_mod)
            after = F.when(cmd == 5, F.lit("deleted")).otherwise(_state(n["s"], n["m"], t_spam, t_mod))
            out = F.struct(
                x["seq"].alias("seq"),
                F.when(t["invalid"], F.lit(tr.INVALID))
                .when(~found, F.lit(tr.NOT_FOUND))
                .otherwise(F.lit(tr.APPLIED))
                .alias("outcome"),
                F.when(found, target).alias("target_version"),
                F.when(found, before).alias("state_before"),
                F.when(found, after).alias("state_after"),
            )
            return F.struct(new_vers.alias("vers"), F.concat(acc_outs(), F.array(out)).alias("outs"))

        def acc_outs():
            return acc["outs"]

        return _let(views, with_views)

    return step


def _fold(classified_history: DataFrame, commands: DataFrame) -> VersionedReplay:
    """Replay with one fold per record; ``scores`` also carries ``t_spam`` and ``t_mod``."""
    cmds = commands.select("seq", *KEY, "command", "expected_state").withColumns(
        {
            "_cmd": tr.command_code(),
            "_exp": tr.expected_code(),
            "_latest": F.coalesce(F.col("expected_state") == "approved_if_latest", F.lit(False)),
        }
    )
    log = cmds.groupBy(*KEY).agg(
        F.array_sort(F.collect_set(F.struct("seq", "_cmd", "_exp", "_latest"))).alias("_log")
    )
    touched = log.select(*KEY)
    h = classified_history.join(touched, KEY, "left_semi")
    vers = h.groupBy(*KEY, "t_spam", "t_mod").agg(
        F.array_sort(
            F.collect_list(F.struct("version", F.col("spam_score").alias("s"), F.col("moderation_score").alias("m")))
        ).alias("_vers")
    )
    j = log.join(vers, KEY, "left")
    # With k commands a record loses or changes at most k versions, so only
    # its top k+1 versions and top k+1 approved versions can ever be Stage or
    # Live; the fold runs over those alone and the rest pass through.
    k1 = F.size("_log") + 1
    desc = F.reverse(F.coalesce(F.col("_vers"), F.array().cast(T.ArrayType(_V))))
    approved = F.filter(desc, lambda v: (v["s"].isNull() | (v["s"] < F.col("t_spam"))) & (v["m"] >= F.col("t_mod")))
    tracked = F.array_sort(F.array_union(F.slice(desc, 1, k1), F.slice(approved, 1, k1)))
    j = j.withColumn("_vers", tracked)
    t_spam, t_mod = F.col("t_spam"), F.col("t_mod")
    zero = F.struct(
        F.col("_vers").alias("vers"),
        F.array().cast(T.ArrayType(_OUT)).alias("outs"),
    )
    folded = j.select(*KEY, "t_spam", "t_mod", "_vers", F.aggregate("_log", zero, _step(t_spam, t_mod)).alias("_r"))
    outs = folded.select(*KEY, F.explode("_r.outs").alias("_o")).select(*KEY, "_o.*")
    outcomes = outs.join(cmds.dropDuplicates(["seq"]).select("seq", "command", "expected_state"), "seq")
    replayed = folded.select(*KEY, "t_spam", "t_mod", F.explode("_r.vers").alias("_v")).select(
        *KEY,
        "t_spam",
        "t_mod",
        F.col("_v.version").alias("version"),
        F.col("_v.s").alias("spam_score"),
        F.col("_v.m").alias("moderation_score"),
    )
    tracked_keys = folded.select(*KEY, F.explode("_vers").alias("_v")).select(*KEY, F.col("_v.version").alias("version"))
    untouched = classified_history.join(tracked_keys, VERSION_KEY, "left_anti").select(*_SCORED)
    return VersionedReplay(outcomes=outcomes, scores=untouched.unionByName(replayed))


def _settled(outcomes: DataFrame, newest: DataFrame) -> DataFrame:
    """Outcomes on the newest versions in the form of the versioned replay."""
    applied = F.col("outcome") == tr.APPLIED
    versions = newest.select(*KEY, F.col("version").alias("_version"))
    return outcomes.join(versions, KEY, "left").select(
        "seq", *KEY, "outcome", "command", "expected_state",
        F.when(applied, F.col("_version")).alias("target_version"),
        F.when(applied, F.col("state_before")).alias("state_before"),
        F.when(applied, F.col("state_after")).alias("state_after"),
    )


def _replay_busy(versions: DataFrame, log: DataFrame, chunk_size: int) -> VersionedReplay:
    """Replay records with long logs, newest version by newest version."""
    outcomes, scores = [], []
    columns = log.columns
    while not busy_keys(log, KEY, chunk_size).isEmpty():
        first, rest = first_in_groups(log, KEY, "seq", min(chunk_size, FOLDED_FIRST))
        folded = _fold(versions, first)
        outcomes.append(checkpoint(folded.outcomes))
        versions = checkpoint(folded.scores)

        newest = checkpoint(latest_matching(versions, F.lit(True)))
        replay = replay_commands(newest, rest, chunk_size)
        answered = checkpoint(replay.outcomes)
        scores.append(checkpoint(replay.table.select(*_SCORED)))
        missed = F.col("outcome") == tr.NOT_FOUND
        passed = missed & (F.col("state_before").isNull() | (F.col("expected_state") == "approved"))

        versions = versions.join(newest, VERSION_KEY, "left_anti")
        remaining = versions.select(*KEY).distinct().withColumn("_older", F.lit(True))
        answered = answered.join(remaining, KEY, "left").withColumn("_passed", passed & F.col("_older").isNotNull())
        outcomes.append(_settled(answered.where(~F.col("_passed")), newest))
        log = checkpoint(answered.where("_passed").select(*columns))
    last = _fold(versions, log)
    outcomes.append(last.outcomes)
    scores.append(last.scores)
    return VersionedReplay(
        outcomes=reduce(DataFrame.unionByName, outcomes), scores=reduce(DataFrame.unionByName, scores)
    )


def replay_versioned(
    classified_history: DataFrame, commands: DataFrame, chunk_size: int = DEFAULT_CHUNK
) -> VersionedReplay:
    """Replay ``commands`` on a history carrying ``t_mod`` and ``t_spam``.

    Records with more than ``chunk_size`` commands are replayed in parallel
    ranges, all others in one fold each. Delivered copies of a command count once.
    """
    result = ["item_type", "id", "version", "spam_score", "moderation_score"]
    busy = busy_keys(commands, KEY, chunk_size)
    if busy.isEmpty():
        replay = _fold(classified_history, commands)
        return VersionedReplay(outcomes=replay.outcomes, scores=replay.scores.select(*result))
    busy = checkpoint(busy)
    versions = classified_history.select(*_SCORED)
    log = distinct_commands(commands.select(*COMMAND_COLUMNS).join(busy, KEY, "left_semi"))
    hot = _replay_busy(checkpoint(versions.join(busy, KEY, "left_semi")), checkpoint(log), chunk_size)
    others = _fold(versions.join(busy, KEY, "left_anti"), commands.join(busy, KEY, "left_anti"))
    return VersionedReplay(
        outcomes=others.outcomes.unionByName(hot.outcomes), scores=others.scores.unionByName(hot.scores).select(*result)
    )
