"""Quality rules learnt as an ordered decision list.

Sequential covering: grow a conjunction of thresholds on document measures that catches poor
documents and few good ones, prune it on statistics it was not grown on, take out what it
catches, and start again with the rest. The result reads as a list of rules and runs as one
conditional expression. All counts come from aggregations over the labelled rows; what reaches
the driver is a count per measure and threshold.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Measures the rules may use, as shares so that they mean the same for short and long texts.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    return functools.reduce(operator.add, (F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in characters))


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, given the hash of the window at each position.

    Sorting puts equal windows side by side. What is sorted is a number for each window: its hash
    with the lowest bits replaced by its position, as many bits as the longest position has.
    """
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(windows)))) - 1

    def words(placed: Column, low: Column) -> Column:
        hash_at = lambda w: F.get(windows, w.bitwiseAND(low).cast("int"))

        def same(w: Column, other: Column) -> Column:
            return w.bitwiseXOR(other).between(0, low) & (hash_at(w) == hash_at(other))

        again = F.transform(F.filter(placed, lambda w, i: same(w, F.get(placed, i - 1)) | same(w, F.get(placed, i + 1))),
                            lambda w: w.bitwiseAND(low))
        begin = F.struct(F.lit(-WINDOW).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
        step = lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"))
        return F.aggregate(F.sort_array(again), begin, step, lambda seen: seen["n"])

    def place(low: Column) -> Column:
        placed = F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint")))
        return _bind(F.sort_array(placed), lambda placed: words(placed, low))

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bind(low, place))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text by counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines (with a word) and n_exclamations. A null text has no words and counts 0 throughout.

    Words are runs of anything but ASCII white space. A line is a duplicate if it has a word and
    equals an earlier line. Repeated words are those in five-word windows found twice or more.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    blank = functools.reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\v\f\r", source)
    spaced = F.replace(blank, F.lit("\n"), F.lit(" "))
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(0))),
                           lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, WINDOW))))

    lines = F.filter(F.split(source, "\n"), lambda line: F.trim(functools.reduce(
        lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\v\f\r", line)) != "")
    counts = _bind(hashes, lambda h: F.struct(F.size(h).alias("n"), _bind(windows(h), _covered).alias("repeat")))
    line_counts = _bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    counted = docs.select(
        *[c for c in docs.columns if c != text], counts.alias("_words"), line_counts.alias("_lines"),
        F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        _count_of(source, SYMBOLS).cast("long").alias("n_symbols"), _count_of(source, "!").cast("long").alias("n_exclamations"))
    return (counted.withColumns({"n_words": F.col("_words.n").cast("long"), "n_repeat_words": F.col("_words.repeat").cast("long"),
                                 "n_lines": F.col("_lines.n").cast("long"), "n_dup_lines": F.col("_lines.dup").cast("long")})
            .drop("_words", "_lines"))


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclasses.dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    return functools.reduce(operator.and_, (c.column() for c in rule), F.lit(True))


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """How much purer a rule gets by a condition, times the poor documents it still catches."""
    share = lambda bad, good: math.log2(bad / (bad + good))
    return after[0] * (share(*after) - share(*before)) if after[0] else 0.0


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition, tuple[int, int]] | None:
    """The condition of the highest gain on the rows a rule still catches, and what it leaves."""
    cells = F.explode(F.array(*(F.struct(F.lit(m).alias("m"), functools.reduce(
        operator.add, ((F.col(m) >= t).cast("int") for t in ts), F.lit(0)).alias("cell")) for m, ts in thresholds.items())))
    counted = rows.select("poor", cells.alias("c")).groupBy("c.m", "c.cell").agg(
        F.sum(F.col("poor").cast("int")).alias("bad"), F.sum((~F.col("poor")).cast("int")).alias("good"))
    counts = {(r.m, r.cell): (r.bad, r.good) for r in counted.collect()}
    best, total = None, (0, 0)
    for m, ts in thresholds.items():
        cell = [counts.get((m, i), (0, 0)) for i in range(len(ts) + 1)]
        total = tuple(map(sum, zip(*cell)))
        for i, t in enumerate(ts, 1):
            above = tuple(map(sum, zip(*cell[i:])))
            for at_least, left in ((True, above), (False, (total[0] - above[0], total[1] - above[1]))):
                if total[0] and left != total and (gain := _gain(total, left)) > (best[0] if best else 0):
                    best = (gain, Condition(m, at_least, t), left)
    return best and best[1:]


def learn_rules(labelled: DataFrame, poor: str = "poor", rules: int = 8, conditions: int = 3, precision: float = 0.98,
                least: int = 5) -> list[Rule]:
    """Rules that catch poor documents, most useful first.

    ``labelled`` holds the shares named in ``MEASURES`` and a boolean column ``poor``; rows with a
    null there are not used. Two thirds of the rows grow a rule, the others prune it. A rule is kept if
    at least ``least`` poor documents and a share of ``precision`` of all it catches are poor, in
    both parts together. Without such a rule the list is empty and keeps everything.
    """
    part = F.pmod(F.xxhash64(*MEASURES), F.lit(3)) > 0
    left = materialize(labelled.where(F.col(poor).isNotNull()).select(F.col(poor).alias("poor"), part.alias("grow"), *MEASURES))
    # Candidate thresholds are quantiles of the poor and of the good documents, so rare faults have some of their own.
    cuts = left.groupBy("poor").agg(*(F.percentile_approx(m, [i / 16 for i in range(1, 16)], 1000).alias(m) for m in MEASURES)).collect()
    thresholds = {}
    for m in MEASURES:
        own = sorted({t for row in cuts for t in row[m]})
        thresholds[m] = sorted({*own, *((a + b) / 2 for a, b in zip(own, own[1:]))})  # a gap is best cut in its middle
    found: list[Rule] = []
    while len(found) < rules:
        rule: Rule = ()
        while len(rule) < conditions and (best := _best_condition(left.where("grow").where(_all(rule)), thresholds)):
            rule += (best[0],)
            if not best[1][1]:
                break
        if not rule:
            break
        # Each shorter form of the rule, judged on the part that did not grow it and on both parts.
        forms = [rule[:i] for i in range(1, len(rule) + 1)]
        sums = left.agg(*(F.sum((_all(f) & k & w).cast("int")).alias(f"{n}{p}{i}") for i, f in enumerate(forms)
                          for n, k in (("bad", F.col("poor")), ("good", ~F.col("poor"))) for p, w in (("_prune", ~F.col("grow")), ("_all", F.lit(True))))).first()
        worth = lambda i: ((sums[f"bad_prune{i}"] or 0) - (sums[f"good_prune{i}"] or 0)) / max(1, (sums[f"bad_prune{i}"] or 0) + (sums[f"good_prune{i}"] or 0))
        pick = max(range(len(forms)), key=lambda i: (worth(i), -i))
        bad, good = sums[f"bad_all{pick}"] or 0, sums[f"good_all{pick}"] or 0
        if bad < least or bad < precision * (bad + good):
            break
        found.append(forms[pick])
        left = left.where(~_all(forms[pick]))
    return found


def verdict(rules: list[Rule]) -> Column:
    """False for documents that a rule catches, tried in order, else true."""
    return functools.reduce(lambda rest, rule: F.when(_all(rule), False).otherwise(rest), reversed(rules), F.lit(True))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of every document with ``base_failed`` and ``kept``.

    ``labels`` gives ``quality`` (1 good, 0 poor) for some keys; the rules are learnt from them.
    Documents that fail the base rule are not kept, the others if no rule catches them. Existing columns with
    the names of the counts and verdicts are replaced; all others stay, but for the text.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations", "base_failed", "kept"]
    others = F.struct(*(c for c in docs.columns if c not in (text, *added))).alias("_row")
    docs = docs.select(others, F.col(key).alias("_key"), F.col(text).alias("text"))
    shares = {m: F.expr(e).cast("double") for m, e in MEASURES.items()}
    counted = materialize(measure(docs).withColumns({"base_failed": base_failed(), **shares}))
    known = labels.where("quality is not null").select(F.col(key).alias("_key"), (F.col("quality") == 0).alias("poor"))
    rules = learn_rules(counted.where("not base_failed").join(known, "_key"))
    return counted.withColumn("kept", ~F.col("base_failed") & verdict(rules)).select("_row.*", *added)
