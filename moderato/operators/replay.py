"""Replay a moderator command log on plain records.

Commands act one at a time per record in ``seq`` order: whether a command
applies depends on the state the previous commands left, so the log cannot be
reduced to "last command wins". Each command becomes a packed transition
over the record's 10 possible states (see ``moderato.functions.transitions``)
and the log of a record is folded in ``seq`` order.

Skew: one record may draw a large share of all commands. Records with at most
``chunk_size`` commands are folded in one group. Busier ("hot") records are cut
into ``seq`` ranges holding a bounded number of commands; each range's
composed transition is computed in parallel, ranges are composed level by
level (at most ``chunk_size`` children per group) up to one root per record,
and the start state of every range is then pushed back down, so that every
range replays its own commands independently. No task ever holds more than a
bounded slice of a record's log, and the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.functions import transitions as tr
from moderato.functions.states import plain_state
from moderato.sources.tables import KEY

DEFAULT_CHUNK = 1024
# Keys of hot records are broadcast while there are at most this many.
HOT_BROADCAST_MAX = 1_000_000
# Up to this many hot records, their keys and key info are fetched once and
# used as a local relation.
LOCAL_HOT_MAX = 10_000
# Cap on the seq width of a chunk, in multiples of chunk_size; seq is unique
# per command, so a chunk never holds more than MAX_GAP * chunk_size commands.
MAX_GAP = 64

_INFO = ["_s0", "_m0", "t_spam", "t_mod", "_start"]

COMMAND_COLUMNS = ["seq", "item_type", "id", "command", "expected_state", "moderator_id", "issued_at"]


@dataclass
class Replay:
    """Result of a replay.

    ``outcomes``: one row per distinct command with ``outcome``,
    ``state_before``, ``state_after`` and ``state_index`` (the record's state
    index after the command). ``table``: the records with their
    final scores and states, payload columns kept, deleted records removed.
    """

    outcomes: DataFrame
    table: DataFrame
    final_states: DataFrame  # item_type, id, state_index: for every record a command named

    def changes(self) -> DataFrame:
        """Applied commands that moved a record to another plain state."""
        o = self.outcomes
        return o.where(
            (F.col("outcome") == tr.APPLIED)
            & (F.col("state_after") != "deleted")
            & (F.col("state_before") != F.col("state_after"))
        ).select("item_type", "id", "seq", F.col("state_before").alias("old_state"), F.col("state_after").alias("new_state"))


def _final_table(joined: DataFrame, final_hot: DataFrame | None, columns: list[str]) -> DataFrame:
    """Records with the scores of their final state; ``joined`` holds ``_run``."""
    out = joined.where(F.col("_rec"))
    final = F.col("_run.cur")
    if final_hot is not None:
        out = out.join(F.broadcast(final_hot.select(*KEY, F.col("_final").alias("_fh"))), KEY, "left")
        final = F.coalesce(F.col("_fh"), final)
    out = out.withColumn("_idx", F.coalesce(final, F.lit(tr.ORIGINAL))).where(F.col("_idx") != tr.GONE)
    out = out.withColumns(
        {
            "spam_score": tr.spam_score_at("_idx", "spam_score", "t_spam"),
            "moderation_score": tr.moderation_score_at("_idx", "moderation_score", "t_mod"),
        }
    )
    return out.withColumn("state", plain_state()).select(*columns)


def _key_info(recs: DataFrame) -> DataFrame:
    return recs.select(
        *KEY,
        F.col("spam_score").alias("_s0"),
        F.col("moderation_score").alias("_m0"),
        "t_spam",
        "t_mod",
        F.lit(tr.ORIGINAL).alias("_start"),
    )


def _with_transitions(cmds: DataFrame) -> DataFrame:
    return cmds.withColumns(
        {
            "_start": F.coalesce(F.col("_start"), F.lit(tr.GONE)),
            "_trans": tr.packed_transition("_cmd", "_exp", "_s0", "_m0", "t_spam", "t_mod"),
        }
    )


_ITEM_FIELDS = ["seq", "_trans", "_cmd", "_exp", "command", "expected_state", "moderator_id", "issued_at"]


def _items() -> F.Column:
    # Copies of a command are identical rows, so the set keeps one of each.
    item = F.struct(*_ITEM_FIELDS)
    return F.array_sort(F.collect_set(item)).alias("_items")


def _struct_fields(var: str, trans: str) -> str:
    """SQL field list rebuilding an item struct with its transition filled in."""
    return ", ".join(f"{trans} AS _trans" if f == "_trans" else f"{var}.{f} AS {f}" for f in _ITEM_FIELDS)


def _raw_items() -> F.Column:
    """Commands of a record before their transitions are known (added later)."""
    item = F.struct(*[c if c != "_trans" else F.lit(0).cast("long").alias("_trans") for c in _ITEM_FIELDS])
    return F.array_sort(F.collect_set(item)).alias("_items")


def _outcomes(chunks: DataFrame) -> DataFrame:
    """Explode replayed chunks (with ``_run``) into one row per command."""
    ex = chunks.select(*KEY, *_INFO, F.col("_run.trace").alias("_trace"), F.posexplode("_items").alias("_pos", "_it"))
    before = tr.state_at("_trace", "_pos")
    ex = ex.withColumn("_before", before).withColumn("_after", tr.apply("_it._trans", "_before"))
    name_before = F.expr(tr.state_name_at_sql("_before", "_s0", "_m0", "t_spam", "t_mod"))
    name_after = F.expr(tr.state_name_at_sql("_after", "_s0", "_m0", "t_spam", "t_mod"))
    exp = F.col("_it._exp")
    code_before = (
        F.when(name_before == "approved", 0).when(name_before == "unapproved", 1).when(name_before == "spam", 2)
    )
    invalid = F.col("_it._cmd").isNull() | exp.isNull()
    gone = F.col("_before") == tr.GONE
    guard = (exp == tr.ANY) | (exp == code_before)
    outcome = (
        F.when(invalid, F.lit(tr.INVALID)).when(gone | ~guard, F.lit(tr.NOT_FOUND)).otherwise(F.lit(tr.APPLIED))
    )
    state_before = F.when(invalid | gone, F.lit(None).cast("string")).otherwise(name_before)
    state_after = (
        F.when(invalid | gone, F.lit(None).cast("string"))
        .when(~guard, name_before)
        .when(F.col("_it._cmd") == tr.COMMANDS["delete"], F.lit("deleted"))
        .otherwise(name_after)
    )
    return ex.select(
        F.col("_it.seq").alias("seq"),
        "item_type",
        "id",
        F.col("_it.command").alias("command"),
        F.col("_it.expected_state").alias("expected_state"),
        F.col("_it.moderator_id").alias("moderator_id"),
        F.col("_it.issued_at").alias("issued_at"),
        outcome.alias("outcome"),
        state_before.alias("state_before"),
        state_after.alias("state_after"),
        F.col("_after").alias("state_index"),
    )


def _div(a, b) -> F.Column:
    """Exact integral division of 64-bit values."""
    return F.call_function("div", a, b if isinstance(b, F.Column) else F.lit(b))


def _levels_needed(chunk_size: int) -> F.Column:
    """Parent levels after which a hot record's ranges meet in one root.

    Level-0 range ids are ``seq div width``; each level divides ids by
    ``chunk_size``, so a record spanning ``[lo, hi]`` needs the smallest k
    with equal ids for ``lo`` and ``hi`` after k divisions.
    """
    lo, hi = _div(F.col("_lo"), F.col("_width")), _div(F.col("_hi"), F.col("_width"))
    needed = F.lit(0)
    k, reach = 0, 1
    while reach < 2**63:
        k += 1
        needed = F.when(lo != hi, F.lit(k)).otherwise(needed)
        lo, hi = _div(lo, chunk_size), _div(hi, chunk_size)
        reach *= chunk_size
    return needed


def _hot_path(hot_cmds: DataFrame, chunk_size: int, levels: int):
    """Parallel prefix scan over the seq ranges of hot records.

    ``levels`` parent levels are built above the level-0 ranges (each group
    holds at most ``chunk_size`` children), then start states flow back down.
    The plan is lazy; the level-0 aggregation is one exchange that Spark
    reuses for the way up and the way down.
    """
    lvl0 = hot_cmds.withColumn("_node", _div(F.col("seq"), F.col("_width"))).groupBy(*KEY, *_INFO, "_node").agg(_items())
    lvl0 = lvl0.withColumn("_comp", tr.compose_all("_items", "_trans"))
    parents = []
    cur = lvl0.select(*KEY, "_start", "_node", "_comp")
    for _ in range(levels):
        parent = (
            cur.withColumn("_parent", _div(F.col("_node"), chunk_size))
            .groupBy(*KEY, "_start", "_parent")
            .agg(F.array_sort(F.collect_list(F.struct("_node", "_comp"))).alias("_kids"))
            .withColumn("_comp", tr.compose_all("_kids", "_comp"))
        )
        parents.append(parent)
        cur = parent.select(*KEY, "_start", F.col("_parent").alias("_node"), "_comp")
    final = cur.select(*KEY, tr.apply("_comp", "_start").alias("_final"))
    # Push start states down from the roots to every range.
    starts = cur.select(*KEY, "_node", F.col("_start").alias("_from"))
    for parent in reversed(parents):
        p = parent.join(starts.withColumnRenamed("_node", "_parent"), [*KEY, "_parent"])
        p = p.withColumn("_run", tr.trace("_kids", "_comp", "_from"))
        starts = p.select(*KEY, F.col("_run.trace").alias("_trace"), F.posexplode("_kids").alias("_pos", "_kid")).select(
            *KEY, F.col("_kid._node").alias("_node"), tr.state_at("_trace", "_pos").alias("_from")
        )
    chunks = lvl0.join(starts, [*KEY, "_node"]).withColumn("_run", tr.trace("_items", "_trans", "_from"))
    return _outcomes(chunks), final


def replay_commands(
    recs: DataFrame,
    commands: DataFrame,
    chunk_size: int = DEFAULT_CHUNK,
    start_states: DataFrame | None = None,
) -> Replay:
    """Replay ``commands`` on ``recs``.

    ``recs``: one row per (item_type, id) with ``spam_score``,
    ``moderation_score`` (NaN already NULL), ``t_spam`` and ``t_mod``.
    ``commands``: command log rows (``COMMAND_COLUMNS``); delivered copies
    are dropped. ``start_states``: optional ``item_type, id, state_index``
    left by an earlier replay (for a log applied in parts); records without
    one start from their stored scores.
    """
    cmds = commands.select(*COMMAND_COLUMNS).withColumns(
        {"_cmd": tr.command_code(), "_exp": tr.expected_code()}
    )
    info = _key_info(recs)
    if start_states is not None:
        info = info.join(start_states.select(*KEY, "state_index"), KEY, "left").withColumn(
            "_start", F.coalesce(F.col("state_index"), F.col("_start"))
        ).drop("state_index")

    per_key = cmds.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi")
    )
    gap = F.least(F.greatest(F.floor((F.col("_hi") - F.col("_lo") + 1) / F.col("_n")), F.lit(1)), F.lit(MAX_GAP))
    hot = per_key.where(F.col("_n") > chunk_size).withColumn("_width", (gap * chunk_size).cast("long"))
    hot = hot.withColumn("_levels", _levels_needed(chunk_size)).select(*KEY, "_width", "_levels")
    # Hot records and their key info, fetched once: they are few (checked),
    # and a small local relation is not recomputed by every use in the plan.
    hot_info_all = hot.join(info, KEY, "left")
    rows = hot_info_all.limit(LOCAL_HOT_MAX + 1).collect()
    if len(rows) <= LOCAL_HOT_MAX:
        n_hot = len(rows)
        levels = max([r["_levels"] for r in rows], default=0)
        hot_info_all = hot_info_all.sparkSession.createDataFrame(rows, hot_info_all.schema)
        hot_side = F.broadcast(hot_info_all.select(*KEY, "_width", "_levels"))
        hot_info = F.broadcast(hot_info_all.select(*KEY, *_INFO))
    else:
        stats = hot.agg(F.count(F.lit(1)).alias("n"), F.max("_levels").alias("levels")).first()
        n_hot, levels = stats["n"], int(stats["levels"] or 0)
        hot_side = F.broadcast(hot) if n_hot <= HOT_BROADCAST_MAX else hot
        hot_info = info.join(hot.select(*KEY), KEY, "left_semi")
        hot_info = F.broadcast(hot_info) if n_hot <= HOT_BROADCAST_MAX else hot_info

    cold_cmds = cmds
    if n_hot:
        cold_cmds = cmds.join(hot_side.select(*KEY), KEY, "left_anti")

    # Cold records: commands grouped per record, then one full outer join with
    # the records (both sides are partitioned by the key, so no re-shuffle);
    # transitions are derived inside the arrays from the record's own scores.
    groups = cold_cmds.groupBy(*KEY).agg(_raw_items())
    joined = recs.withColumn("_rec", F.lit(True)).join(groups, KEY, "full")
    start = F.when(F.col("_rec"), F.lit(tr.ORIGINAL)).otherwise(F.lit(tr.GONE))
    if start_states is not None:
        joined = joined.join(start_states.select(*KEY, "state_index"), KEY, "left")
        start = F.when(F.col("_rec"), F.coalesce(F.col("state_index"), start)).otherwise(start)
    joined = joined.withColumns(
        {
            "_rec": F.coalesce(F.col("_rec"), F.lit(False)),
            "_s0": F.col("spam_score"),
            "_m0": F.col("moderation_score"),
            "_start": start,
        }
    )
    trans = tr.packed_transition_sql("x._cmd", "x._exp", "_s0", "_m0", "t_spam", "t_mod")
    joined = joined.withColumn(
        "_items", F.expr(f"transform(_items, x -> struct({_struct_fields('x', trans)}))")
    ).withColumn("_run", tr.trace("_items", "_trans", "_start"))
    outcomes = _outcomes(joined.where(F.col("_items").isNotNull()))

    final_hot = None
    if n_hot:
        hot_cmds = _with_transitions(cmds.join(hot_side, KEY).join(hot_info, KEY, "left"))
        hot_outcomes, final_hot = _hot_path(hot_cmds.drop("_levels"), chunk_size, levels)
        outcomes = outcomes.unionByName(hot_outcomes)
    table = _final_table(joined, final_hot, [c for c in recs.columns if c != "state"] + ["state"])
    finals = joined.where(F.col("_items").isNotNull()).select(*KEY, F.col("_run.cur").alias("state_index"))
    if final_hot is not None:
        finals = finals.unionByName(final_hot.select(*KEY, F.col("_final").alias("state_index")))
    return Replay(outcomes=outcomes, table=table, final_states=finals)
