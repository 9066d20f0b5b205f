"""Moderator commands as packed state transitions.

Commands only ever *assign* scores: ``approve`` sets (0, T_mod), ``isspam``
(T_spam, 0), ``unapprove`` sets M to 0, ``isham`` sets S to 0, ``delete``
removes the record. Starting from a record's stored scores (S0, M0), its
scores after any sequence of commands are therefore one of

    S in {S0, 0, T_spam}  x  M in {M0, 0, T_mod}     (index 3*si + mi, 0..8)

or the record is gone (index 9, also used for a record that never existed).

Whether a command applies depends on the record's current plain state, so
each command of a record is a function from these 10 states to themselves.
Such functions are packed into one ``long`` (4 bits per state) and compose
associatively, which lets a long command log be cut into chunks whose
effects are computed in parallel and then chained (a parallel prefix scan).

The expressions are written as Spark SQL text and parsed once with
``F.expr``; the ``*_sql`` builders take SQL expressions for their inputs
(column names, struct fields or lambda variables).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


N_STATES = 10
GONE = 9
ORIGINAL = 0  # (S0, M0)

# Exact command spellings and the queue names a command may be guarded by.
COMMANDS = {"approve": 1, "unapprove": 2, "isspam": 3, "isham": 4, "delete": 5}
EXPECTED = {"approved": 0, "approved_if_latest": 0, "unapproved": 1, "spam": 2, "any": 3}
ANY = 3

IDENTITY = sum(i << (4 * i) for i in range(N_STATES))

APPLIED = "applied"
NOT_FOUND = "not_found"
INVALID = "invalid_command"


def _code(col: str, table: dict[str, int]) -> Column:
    expr = F.lit(None).cast("int")
    for name, code in table.items():
        expr = F.when(F.col(col) == name, F.lit(code)).otherwise(expr)
    return expr


def command_code(col: str = "command") -> Column:
    """1..5 for an exactly spelled command, NULL otherwise."""
    return _code(col, COMMANDS)


def expected_code(col: str = "expected_state") -> Column:
    """0 approved, 1 unapproved, 2 spam, 3 any; NULL for anything else."""
    return _code(col, EXPECTED)


def _scores(s0: str, m0: str, t_spam: str, t_mod: str):
    return [f"({s0})", "CAST(0.0 AS DOUBLE)", f"({t_spam})"], [f"({m0})", "CAST(0.0 AS DOUBLE)", f"({t_mod})"]


def state_code_sql(s: str, m: str, t_spam: str, t_mod: str) -> str:
    """0 approved, 1 unapproved, 2 spam: the plain state of scores (s, m)."""
    return f"(CASE WHEN {s} >= {t_spam} THEN 2 WHEN {m} >= {t_mod} THEN 0 ELSE 1 END)"


def packed_transition_sql(cmd: str, exp: str, s0: str, m0: str, t_spam: str, t_mod: str) -> str:
    """The command as a packed map from the 10 states to their successors."""
    s_vals, m_vals = _scores(s0, m0, t_spam, t_mod)
    valid = f"({cmd} IS NOT NULL AND {exp} IS NOT NULL)"
    parts = []
    for i in range(N_STATES):
        if i == GONE:
            nxt = str(GONE)
        else:
            si, mi = divmod(i, 3)
            code = state_code_sql(s_vals[si], m_vals[mi], f"({t_spam})", f"({t_mod})")
            target = (
                f"CASE {cmd} WHEN 1 THEN {3 * 1 + 2} WHEN 2 THEN {3 * si + 1} WHEN 3 THEN {3 * 2 + 1} "
                f"WHEN 4 THEN {3 * 1 + mi} ELSE {GONE} END"
            )
            nxt = f"CASE WHEN {valid} AND ({exp} = {ANY} OR {exp} = {code}) THEN {target} ELSE {i} END"
        parts.append(f"shiftleft(CAST({nxt} AS BIGINT), {4 * i})")
    return "(" + " | ".join(parts) + ")"


def apply_sql(trans: str, state: str) -> str:
    """Successor of ``state`` under the packed transition ``trans``."""
    return f"CAST((shiftright({trans}, ({state}) * 4) & 15) AS INT)"


def compose_sql(first: str, then: str) -> str:
    """Packed transition of ``first`` followed by ``then``."""
    parts = []
    for i in range(N_STATES):
        mid = f"(shiftright({first}, {4 * i}) & 15)"
        parts.append(f"shiftleft(shiftright({then}, {mid} * 4) & 15, {4 * i})")
    return "(" + " | ".join(parts) + ")"


def compose_all_sql(items: str, field: str) -> str:
    """Compose the transitions of an ordered array of structs."""
    return f"aggregate({items}, CAST({IDENTITY} AS BIGINT), (acc, x) -> {compose_sql('acc', f'x.{field}')})"


def trace_sql(items: str, field: str, start: str) -> str:
    """Run an ordered array of transitions from ``start``.

    Gives ``struct(cur, trace)``: the final state and a string whose k-th
    character is the state before item k (states are single digits).
    """
    return (
        f"aggregate({items}, named_struct('cur', CAST({start} AS INT), 'trace', ''), "
        f"(acc, x) -> named_struct('cur', {apply_sql(f'x.{field}', 'acc.cur')}, "
        f"'trace', concat(acc.trace, CAST(acc.cur AS STRING))))"
    )


def packed_transition(cmd: str, exp: str, s0: str, m0: str, t_spam: str, t_mod: str) -> Column:
    return F.expr(packed_transition_sql(cmd, exp, s0, m0, t_spam, t_mod))


def apply(trans: str, state: str) -> Column:
    return F.expr(apply_sql(trans, state))


def compose_all(items: str, field: str) -> Column:
    return F.expr(compose_all_sql(items, field))


def trace(items: str, field: str, start: str) -> Column:
    return F.expr(trace_sql(items, field, start))


def state_at(trace_col: str, pos: str) -> Column:
    """State before item ``pos`` (0-based) of a trace."""
    return F.expr(f"CAST(substring({trace_col}, {pos} + 1, 1) AS INT)")


def spam_score_at_sql(idx: str, s0: str, t_spam: str) -> str:
    return f"(CASE WHEN {idx} = {GONE} THEN CAST(NULL AS DOUBLE) ELSE element_at(array({s0}, CAST(0.0 AS DOUBLE), {t_spam}), CAST({idx} div 3 AS INT) + 1) END)"


def moderation_score_at_sql(idx: str, m0: str, t_mod: str) -> str:
    return f"(CASE WHEN {idx} = {GONE} THEN CAST(NULL AS DOUBLE) ELSE element_at(array({m0}, CAST(0.0 AS DOUBLE), {t_mod}), CAST({idx} % 3 AS INT) + 1) END)"


def state_name_at_sql(idx: str, s0: str, m0: str, t_spam: str, t_mod: str) -> str:
    """Plain state name of state ``idx``; NULL when the record is gone."""
    s = spam_score_at_sql(idx, s0, t_spam)
    m = moderation_score_at_sql(idx, m0, t_mod)
    return (
        f"(CASE WHEN {idx} = {GONE} THEN CAST(NULL AS STRING) WHEN {s} >= {t_spam} THEN 'spam' "
        f"WHEN {m} >= {t_mod} THEN 'approved' ELSE 'unapproved' END)"
    )


def spam_score_at(idx: str, s0: str, t_spam: str) -> Column:
    return F.expr(spam_score_at_sql(idx, s0, t_spam))


def moderation_score_at(idx: str, m0: str, t_mod: str) -> Column:
    return F.expr(moderation_score_at_sql(idx, m0, t_mod))
