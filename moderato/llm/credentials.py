"""Find credentials in texts by fixed patterns and by learned formats.

Fixed patterns mark assignments, access keys and long hex strings. The values
they find in all documents are labelled examples, from a bounded number of which a
probabilistic automaton is inferred for each kind: a prefix tree over character
classes whose states are merged while their outgoing frequencies agree. Every
other token that mixes letters and digits is then scored by the automata, and
marked if it is as likely as the examples were.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Longest runs that may hold an access key or a hex string.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Longest runs that may be a credential of a learned format: as long as assigned values, with dots inside.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{6,}[A-Za-z0-9+/_=-]")
KINDS = ("assign", "access", "hex", "likely")
Span = tuple[int, int, int]  # start, place in KINDS, end


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and without overlaps within a kind."""
    found = []
    low = text.lower()
    if any(k in low for k in ("passw", "secret", "token", "api")):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    for token in TOKEN.finditer(text):
        at, run = token.start(), token.group()
        found += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run) if m.end() - m.start() >= 16]
        if len(run) >= 32:
            found += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run) if m.end() - m.start() >= 32]
    return sorted(found)


def symbols(token: str) -> str:
    """Character classes: digit, a-f, g-z, A-F, G-Z; other characters stand for themselves."""
    return "".join(
        "0" if "0" <= c <= "9" else "a" if "a" <= c <= "f" else "g" if "g" <= c <= "z"
        else "A" if "A" <= c <= "F" else "G" if "G" <= c <= "Z" else c
        for c in token
    )


@dataclass
class State:
    """How often strings passed, how many ended here, and where each symbol leads."""

    passed: int = 0
    ended: int = 0
    count: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)


class Automaton:
    """A probabilistic automaton inferred from example strings by state merging."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.states = [State()]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            at = 0
            for c in example:
                state = self.states[at]
                state.passed += 1
                state.count[c] = state.count.get(c, 0) + 1
                if c not in state.next:
                    state.next[c] = len(self.states)
                    self.states.append(State())
                at = state.next[c]
            self.states[at].passed += 1
            self.states[at].ended += 1
        self._merge()
        self.floor = min((self.score(e) for e in examples), default=math.inf)

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them agree within the Hoeffding bound."""
        todo = [(a, b)]
        while todo:
            x, y = (self.states[i] for i in todo.pop())
            if not x.passed or not y.passed:
                continue
            allowed = self.bound * (x.passed**-0.5 + y.passed**-0.5)
            if abs(x.ended / x.passed - y.ended / y.passed) > allowed:
                return False
            for c in x.count.keys() | y.count.keys():
                if abs(x.count.get(c, 0) / x.passed - y.count.get(c, 0) / y.passed) > allowed:
                    return False
                if c in x.next and c in y.next:
                    todo.append((x.next[c], y.next[c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the subtree at ``tree`` to the state ``into`` and those that follow it."""
        todo = [(into, tree)]
        while todo:
            i, j = todo.pop()
            x, y = self.states[i], self.states[j]
            x.passed += y.passed
            x.ended += y.ended
            for c, n in y.count.items():
                x.count[c] = x.count.get(c, 0) + n
                if c in x.next:
                    todo.append((x.next[c], y.next[c]))
                else:
                    x.next[c] = y.next[c]

    def _merge(self) -> None:
        """Visit states from the root; each joins the first kept state that it is like, or is kept."""
        kept = [0]
        waiting = [(0, c) for c in sorted(self.states[0].next)]
        while waiting:
            source, c = waiting.pop(0)
            target = self.states[source].next[c]
            if target in kept:
                continue
            for k in kept:
                if self._alike(k, target):
                    self.states[source].next[c] = k
                    self._fold(k, target)
                    break
            else:
                kept.append(target)
            waiting = [(k, s) for k in kept for s in sorted(self.states[k].next) if self.states[k].next[s] not in kept]

    def score(self, string: str) -> float:
        """Mean log-likelihood of a symbol, the end included; minus infinity where no example went."""
        at, total = self.states[0], 0.0
        for c in string:
            if c not in at.next:
                return -math.inf
            total += math.log(at.count[c] / at.passed)
            at = self.states[at.next[c]]
        return (total + math.log(at.ended / at.passed)) / (len(string) + 1) if at.ended else -math.inf


def fit(documents: DataFrame, examples_per_kind: int = 300) -> list[Automaton]:
    """Infer one automaton for each kind of credential that the fixed patterns find.

    Reads every text and learns from at most ``examples_per_kind`` distinct
    values of each kind, chosen by a hash.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = set()
            for text in frame["text"]:
                for start, kind, end in base_spans(text):
                    value = text[start:end]
                    rows.add((kind, ASSIGN.match(value).group(2).rstrip(".") if kind == 0 else value))
            yield pd.DataFrame(sorted(rows), columns=["kind", "value"])

    texts = documents.select("text").where(F.col("text").isNotNull())
    values = texts.mapInPandas(examples, "kind int, value string")
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    rows = values.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= examples_per_kind).collect()
    return [
        Automaton([symbols(r["value"]) for r in sorted(rows) if r["kind"] == kind and len(r["value"]) <= 200])
        for kind in sorted({r["kind"] for r in rows})
    ]


def likely(token: str, automata: list[Automaton]) -> bool:
    """Whether a token mixes letters and digits in a format as likely as a learned one."""
    if token.isalpha() or not any("0" <= c <= "9" for c in token) or not any(c.isalpha() for c in token):
        return False
    string = symbols(token)
    return any(a.score(string) >= a.floor for a in automata)


def all_spans(text: str, automata: list[Automaton]) -> list[Span]:
    """The base spans and, apart from them, tokens of a learned format: whole, or else their parts between dots."""
    found = base_spans(text)
    extra = []
    for m in CANDIDATE.finditer(text):
        token = m.group()
        if likely(token, automata):
            spans = [m.span()]
        elif "." in token:
            parts = re.finditer(r"[^.]{8,}", token)
            spans = [(m.start() + p.start(), m.start() + p.end()) for p in parts if likely(p.group(), automata)]
        else:
            continue
        extra += [(start, 3, end) for start, end in spans if not any(s < end and start < e for s, _, e in found)]
    return sorted(found + extra)


def scan(documents: DataFrame, automata: list[Automaton]) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive) of every whole text.

    Spans are ordered by start, then by kind. Every input row gives one output
    row; null and empty texts have no spans.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in all_spans(t or "", automata)] for t in frame["text"]
            ]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": pd.Series(found, index=frame.index, dtype=object)})

    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id {key}, spans array<struct<kind: string, start: int, end: int>>"
    )


def redact(documents: DataFrame, automata: list[Automaton], mark: str = "[credential]") -> DataFrame:
    """``documents`` with every span in ``text`` replaced by ``mark``; all other columns and rows stay."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for start, _, end in all_spans(text, automata):
            if end > at:
                if start >= at:
                    out += [text[at:start], mark]
                at = end
        return "".join([*out, text[at:]])

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return documents.withColumn("text", cleaned("text"))
