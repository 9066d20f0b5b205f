"""Column expressions for moderation states and views.

All predicates spell out their NULL handling: a NULL score never reaches its
threshold, so ``NOT (s >= t)`` would wrongly drop unscored rows. NaN counts
as NULL (Spark orders NaN above every number, so it is tested explicitly).
The view predicates test the raw score columns, so with literal thresholds
Spark can push their comparisons into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVED = "approved"
UNAPPROVED = "unapproved"
SPAM = "spam"
DELETED = "deleted"
STATES = (APPROVED, UNAPPROVED, SPAM)

# Views a reader may ask for. ``approved_if_latest`` only differs from
# ``approved`` for versioned types; ``any`` switches state filtering off.
VIEWS = ("approved", "approved_if_latest", "unapproved", "spam", "any")

# Commands offered per queue, in display order. The list is advisory: the
# command log may still hold any command for any queue.
OFFERED_ACTIONS = {
    APPROVED: ["unapprove", "isspam", "delete"],
    UNAPPROVED: ["approve", "isspam", "delete"],
    SPAM: ["approve", "isham", "delete"],
}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _nan(x) -> Column:
    return F.coalesce(F.isnan(_c(x)), F.lit(False))


def is_spam(s="spam_score", t_spam="t_spam") -> Column:
    return F.coalesce((_c(s) >= _c(t_spam)) & ~_nan(s), F.lit(False))


def not_spam(s="spam_score", t_spam="t_spam") -> Column:
    return _c(s).isNull() | _nan(s) | (_c(s) < _c(t_spam))


def is_approved(s="spam_score", m="moderation_score", t_spam="t_spam", t_mod="t_mod") -> Column:
    return not_spam(s, t_spam) & (_c(m) >= _c(t_mod)) & ~_nan(m)


def is_unapproved(s="spam_score", m="moderation_score", t_spam="t_spam", t_mod="t_mod") -> Column:
    return not_spam(s, t_spam) & (_c(m).isNull() | _nan(m) | (_c(m) < _c(t_mod)))


def plain_state(s="spam_score", m="moderation_score", t_spam="t_spam", t_mod="t_mod") -> Column:
    """``spam`` if S >= T_spam, else ``approved`` if M >= T_mod, else ``unapproved``."""
    return (
        F.when(_c(s) >= _c(t_spam), F.lit(SPAM))
        .when(_c(m) >= _c(t_mod), F.lit(APPROVED))
        .otherwise(F.lit(UNAPPROVED))
    )


def view_predicate(view: str, s="spam_score", m="moderation_score", t_spam="t_spam", t_mod="t_mod") -> Column | None:
    """Row filter for a plain view; ``None`` for ``any``.

    Plain records have no newer pending version, so ``approved_if_latest``
    reads as ``approved``.
    """
    if view in ("approved", "approved_if_latest"):
        return is_approved(s, m, t_spam, t_mod)
    if view == "unapproved":
        return is_unapproved(s, m, t_spam, t_mod)
    if view == "spam":
        return (_c(s) >= _c(t_spam)) & ~_nan(s)
    if view == "any":
        return None
    raise ValueError(f"unknown view {view!r}; expected one of {VIEWS}")


def offered_actions(state="state") -> Column:
    expr = None
    for st, actions in OFFERED_ACTIONS.items():
        arr = F.array(*[F.lit(a) for a in actions])
        expr = F.when(_c(state) == st, arr) if expr is None else expr.when(_c(state) == st, arr)
    return expr


_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int"))
