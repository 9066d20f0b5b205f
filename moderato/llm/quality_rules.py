"""Quality rules learned as a decision list.

Each rule is a conjunction of thresholds on text statistics and marks a
document as junk. Rules are learned one after another from labelled
documents: a rule grows while another threshold makes it purer, is pruned on
documents it was not grown on, and then covers its documents, so the next rule
looks at the rest. The learner works on counts per cell of binned statistics,
which Spark makes over all labelled documents; their number is bounded by the
bins, not by the data. The list is applied as one ordered CASE expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.llm.common import let, materialise, words_of

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
SYMBOLS = "#*$%&|<>"

#: Statistics that rules may test, from the counts that ``text_statistics`` gives.
FEATURES = ("chars_per_word", "symbols_per_word", "repeat_share", "dup_lines_per_word", "distinct_share", "upper_share")


def _repeated(words: Column, window: int) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    prints = F.transform(starts, lambda s: F.xxhash64(F.slice(words, s, window)))

    def covered(places: Column) -> Column:
        """Keep the places whose print equals a neighbour's, and add up what their windows cover."""
        twice = F.filter(
            places,
            lambda p, i: (p["h"] == F.get(places, i - 1)["h"]).eqNullSafe(True)
            | (p["h"] == F.get(places, i + 1)["h"]).eqNullSafe(True),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda p: p["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
            lambda acc, s: F.struct(
                (acc["n"] + s + window - F.greatest(acc["reach"], s)).alias("n"), (s + window).alias("reach")
            ),
            lambda acc: acc["n"],
        )

    def sort_if_repeated(prints: Column) -> Column:
        places = F.sort_array(F.transform(prints, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(prints)) == F.size(prints), 0).otherwise(let(places, covered))

    return F.when(F.size(words) <= window, 0).otherwise(let(prints, sort_if_repeated))


def text_statistics(documents: DataFrame, repeat_window: int = 8) -> DataFrame:
    """``doc_id`` and counts over the whole text of every row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in windows found twice or more), ``n_distinct``
    words and ``n_upper`` (A-Z). A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = documents.select("doc_id", text.alias("text"), words_of(F.col("text"), WORD).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))),
        "n_repeat_words": _repeated(F.col("words"), repeat_window),
        "n_distinct": F.size(F.array_distinct("words")),
        "n_upper": F.length(F.regexp_replace("text", "[^A-Z]+", "")),
    }
    return cut.select("doc_id", *[c.cast("long").alias(k) for k, c in counts.items()])


def features() -> dict[str, Column]:
    """The statistics that rules test, as expressions over ``text_statistics``."""

    def per(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))

    made = (
        per("word_chars", "n_words"),
        per("n_symbols", "n_words"),
        per("n_repeat_words", "n_words"),
        per("n_dup_lines", "n_words"),
        per("n_distinct", "n_words"),
        per("n_upper", "word_chars"),
    )
    return dict(zip(FEATURES, made, strict=True))


@dataclass(frozen=True)
class Threshold:
    """``feature`` above (or, if not ``above``, at most) ``value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        x = features()[self.feature]
        return x > self.value if self.above else x <= self.value


Rule = tuple[Threshold, ...]


@dataclass
class Cell:
    """Labelled documents that fall into the same bins."""

    bins: tuple[int, ...]
    grow: tuple[int, int]  # junk, good
    prune: tuple[int, int]


def _counts(cells: Iterable[Cell], part: str) -> tuple[int, int]:
    pairs = [getattr(c, part) for c in cells]
    return sum(p[0] for p in pairs), sum(p[1] for p in pairs)


def _purity(junk: int, good: int) -> float:
    return (junk + 1) / (junk + good + 2)


def _matches(cell: Cell, tests: list[tuple[int, bool, int]]) -> bool:
    return all((cell.bins[f] > b) == above for f, above, b in tests)


def learn_rules(
    cells: list[Cell], cuts: list[list[float]], min_purity: float, min_junk: int, max_rules: int, max_tests: int
) -> list[Rule]:
    """Sequential covering over binned counts; a test (f, above, b) compares a cell's bin of feature f with b."""
    rules: list[Rule] = []
    left = list(cells)
    while len(rules) < max_rules:
        tests: list[tuple[int, bool, int]] = []
        inside = left
        while len(tests) < max_tests:
            junk, good = _counts(inside, "grow")
            if not junk or not good:
                break
            best, gain = None, 0.0
            for f, edges in enumerate(cuts):
                by_bin = [[0, 0] for _ in range(len(edges) + 1)]
                for c in inside:
                    by_bin[c.bins[f]][0] += c.grow[0]
                    by_bin[c.bins[f]][1] += c.grow[1]
                low = [0, 0]
                for b in range(len(edges)):
                    low = [low[0] + by_bin[b][0], low[1] + by_bin[b][1]]
                    for above, (j, g) in ((False, low), (True, (junk - low[0], good - low[1]))):
                        # junk kept, weighted by how much purer the rule becomes
                        value = j * (_purity(j, g) - _purity(junk, good))
                        if value > gain:
                            best, gain = (f, above, b), value
            if best is None:
                break
            tests.append(best)
            inside = [c for c in inside if _matches(c, [best])]

        def score(tests: list[tuple[int, bool, int]]) -> float:
            return _purity(*_counts([c for c in left if _matches(c, tests)], "prune"))

        while len(tests) > 1:
            shorter = max((tests[:i] + tests[i + 1 :] for i in range(len(tests))), key=score)
            if score(shorter) < score(tests):
                break
            tests = shorter
        covered = [c for c in left if _matches(c, tests)]
        junk, good = (a + b for a, b in zip(_counts(covered, "grow"), _counts(covered, "prune"), strict=True))
        if not tests or junk < min_junk or junk < min_purity * (junk + good):
            break
        rules.append(tuple(Threshold(FEATURES[f], above, cuts[f][b]) for f, above, b in tests))
        left = [c for c in left if not _matches(c, tests)]
    return rules


def fit(
    labelled: DataFrame,
    bins: int = 6,
    min_purity: float = 0.95,
    min_junk: int = 5,
    max_rules: int = 12,
    max_tests: int = 4,
) -> list[Rule]:
    """Learn rules from statistics with a ``quality`` label (0 is junk, 1 is good).

    Rows without a label are ignored; without labelled rows there are no
    rules. At most ``bins`` to the power of the number of features cells
    reach the driver.
    """
    known = labelled.where(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality", *[c.alias(k) for k, c in features().items()]
    )
    # half of the cut points follow the junk, which is rare and lies at the ends
    junk = F.when(F.col("quality") == 0, 1)
    shares = [i / bins for i in range(1, bins)]
    found = known.agg(
        *[F.percentile_approx(F.col(k), shares).alias(k) for k in FEATURES],
        *[F.percentile_approx(F.col(k) * junk, shares).alias(f"junk_{k}") for k in FEATURES],
        *[F.percentile_approx(F.when(F.col("quality") == 1, F.col(k)), [0.005, 0.995]).alias(f"good_{k}") for k in FEATURES],
    ).first()
    cuts = []
    for k in FEATURES:
        good = found[f"good_{k}"] or []
        middle = found[f"junk_{k}"] or []
        every = sorted({*good, *middle})
        most = min(bins - 1, len(every))  # thinned evenly, both ends kept
        cuts.append([every[i * (len(every) - 1) // max(1, most - 1)] for i in range(most)])
    binned = [
        sum((F.when(F.col(k) > e, 1).otherwise(0) for e in edges), F.lit(0)).alias(f"bin_{k}")
        for k, edges in zip(FEATURES, cuts, strict=True)
    ]
    pruning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0

    def count(quality: int, held: Column) -> Column:
        return F.count(F.when((F.col("quality") == quality) & held, 1))

    rows = (
        known.select(*binned, "quality", pruning.alias("held"))
        .groupBy(*[f"bin_{k}" for k in FEATURES])
        .agg(
            count(0, ~F.col("held")).alias("a"),
            count(1, ~F.col("held")).alias("b"),
            count(0, F.col("held")).alias("c"),
            count(1, F.col("held")).alias("d"),
        )
        .collect()
    )
    cells = [Cell(tuple(r[f"bin_{k}"] for k in FEATURES), (r["a"], r["b"]), (r["c"], r["d"])) for r in rows]
    cells.sort(key=lambda c: c.bins)
    return learn_rules(cells, cuts, min_purity, min_junk, max_rules, max_tests)


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        met = rule[0].column()
        for test in rule[1:]:
            met = met & test.column()
        out = F.when(met, F.lit(i)).otherwise(out)
    return out


def filter_by_rules(
    documents: DataFrame, labels: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, **learning
) -> DataFrame:
    """Judge every document: ``doc_id``, its statistics, ``base_failed``, ``rule`` and ``kept``.

    Fixed limits come first (too few words, too much repeated text), then the
    rules learned from ``labels`` (``doc_id, quality``). Every input row gives
    one output row; a null or empty text has no words and fails the limits.
    Repeated rows are judged alike. Without labels only the limits apply.
    """
    stats = materialise(text_statistics(documents), "text-statistics")
    rules = fit(stats.join(labels.select("doc_id", "quality"), "doc_id"), **learning)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return stats.select("*", failed.alias("base_failed"), verdict(rules).alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
