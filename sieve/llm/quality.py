"""Quality rules for texts: counted statistics, and a decision list over them
that is learnt from labels.  Everything runs as DataFrame expressions."""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sieve.session import checkpoint_root, scratch_path

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = "0123456789"

# What a rule may test: shares and means of the counted statistics.
MEASURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "exclamation_share": "n_exclamations / n_words",
    "words_a_line": "n_words / n_lines",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` and what is counted in each whole text.

    Words are runs of anything but the six ASCII white-space characters.
    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters
    of ``#*$%&|<>``); ``n_lines`` (lines with a word); ``n_dup_lines`` (those
    equal to an earlier one); ``n_repeat_words`` (words in runs of three that
    occur twice or more, the first time included); ``n_distinct_words``,
    ``n_capitals``, ``n_digits`` and ``n_exclamations``.  NULL counts as empty.

    Repeated runs are found by sorting a text's runs by hash, so a text of n
    words takes n log n steps, and no text leaves its row.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    without = lambda chars: F.length("__t") - F.length(F.translate("__t", chars, ""))
    trimmed = F.btrim(F.col("__t"), F.lit(_SPACE))
    found = docs.select(*others, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("__t"))
    kept = [c for c in found.columns if c != "__t"]
    counts = {
        "word_chars": F.length(F.translate("__t", _SPACE, "")), "n_symbols": without(_SYMBOLS),
        "n_capitals": without(_CAPITALS), "n_digits": without(_DIGITS),
        "n_exclamations": without("!")}
    found = found.select(
        *[F.col(f"`{c}`") for c in kept],
        *[c.cast("bigint").alias(name) for name, c in counts.items()],
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("__words"),
        F.filter(F.split("__t", "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "").alias("__lines"))
    kept += list(counts)
    after = lambda c, k: F.slice(c, F.lit(k + 1), F.greatest(F.size(c) - k, F.lit(0)))
    found = found.select(
        *[F.col(f"`{c}`") for c in kept], F.size("__words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct("__words")).cast("bigint").alias("n_distinct_words"),
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        F.slice(F.zip_with(
            F.zip_with("__words", after("__words", 1), lambda a, b: F.xxhash64(a, b)),
            after("__words", 2), lambda a, b: F.xxhash64(a, b)),
            F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0))).alias("__runs"))
    kept += ["n_words", "n_distinct_words", "n_lines", "n_dup_lines"]
    none = "CAST(array() AS array<struct<run:bigint,at:int>>)"
    found = found.select(*[F.col(f"`{c}`") for c in kept], F.expr(f"""
        CASE WHEN size(array_distinct(__runs)) = size(__runs) THEN {none}
        ELSE sort_array(CAST(arrays_zip(__runs, sequence(1, size(__runs)))
                             AS array<struct<run:bigint,at:int>>)) END""").alias("__sorted"))
    found = found.select(*[F.col(f"`{c}`") for c in kept], F.filter(F.zip_with(
        "__sorted", after("__sorted", 1), lambda a, b: F.when(
            a["run"] == b["run"], F.array(a["at"], b["at"]))), lambda x: x.isNotNull()).alias("__equal"))
    found = found.select(*[F.col(f"`{c}`") for c in kept], F.sort_array(
        F.array_distinct(F.flatten("__equal"))).alias("__at"))
    covered = F.aggregate(F.zip_with("__at", after("__at", 1), lambda a, b: F.least(
        F.lit(3), F.coalesce(b - a, F.lit(3)))), F.lit(0), lambda s, x: s + x)
    path = scratch_path(docs.sparkSession, "statistics")
    found.select(*[F.col(f"`{c}`") for c in kept],
                 covered.cast("bigint").alias("n_repeat_words")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class Rule:
    """A conjunction of tests; a text that passes all of them is rejected."""

    tests: tuple[tuple[str, str, float], ...]

    def condition(self) -> Column:
        return F.expr(" AND ".join(f"coalesce({MEASURES[m]}, 0) {op} {value!r}D"
                                   for m, op, value in self.tests) or "true")


def verdict(rules: list[Rule]) -> Column:
    """True to keep: the first rule that fits rejects, what none fits is kept."""
    found = F.lit(True)
    for rule in reversed(rules):
        found = F.when(rule.condition(), F.lit(False)).otherwise(found)
    return found


def learn_rules(statistics: DataFrame, label: str, most_rules: int = 8, most_tests: int = 3,
                cuts: int = 32, precision: float = 0.9, least: int = 10) -> list[Rule]:
    """An ordered list of rules that find the rows with ``label`` 0.

    Sequential covering: a rule grows test by test on two thirds of the
    labelled rows, each time by the threshold that best separates what is left,
    and is then pruned on the other third to the tests that hold there.  Rows
    it covers are set aside for the next one.  It ends when a rule is right on
    less than ``precision`` of the other third, or covers fewer than ``least``
    rows.  Thresholds are quantiles; every step is one aggregation, which
    returns a count for each measure and quantile.  Without labels of both
    kinds there are no rules.
    """
    names = list(MEASURES)
    rows = statistics.where(F.col(label).isin(0, 1)).select(
        (1 - F.col(label)).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("n_words", "word_chars", "n_symbols", "n_lines"), F.lit(3)) == 0).alias("test"),
        *[F.expr(f"coalesce({m}, 0)").cast("double").alias(n) for n, m in MEASURES.items()])
    # A value's slot is the number of thresholds below it.
    points = [i / cuts for i in range(1, cuts)]
    checkpoint_root(statistics.sparkSession)
    rows = rows.checkpoint()
    quantiles = rows.agg(*[F.percentile_approx(n, points, 1000).alias(n) for n in names]).first()
    steps = {n: sorted(set(quantiles[n] or [])) for n in names}
    slots = rows.select("bad", "test", *[F.expr(
        f"size(filter(array({', '.join(f'{v!r}D' for v in steps[n]) or '0D'}), x -> {n} > x))")
        .alias(n) for n in names]).groupBy("bad", "test", *names).count().checkpoint()

    def holds(tests: list[tuple[str, str, int]]) -> Column:
        found = F.lit(True)
        for name, op, slot in tests:
            found = found & ((F.col(name) > slot) if op == ">" else (F.col(name) <= slot))
        return found

    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < most_rules:
        tests: list[tuple[str, str, int]] = []
        for _ in range(most_tests):
            cells = slots.where(~F.col("test") & left & holds(tests)).select(
                "bad", "count", F.explode(F.array(*[F.struct(
                    F.lit(n).alias("name"), F.col(n).alias("slot")) for n in names])).alias("at")) \
                .groupBy("at.name", "at.slot").agg(
                F.sum(F.col("count") * F.col("bad")).alias("bad"),
                F.sum(F.col("count") * (1 - F.col("bad"))).alias("good")).collect()
            step = _best_test(cells, steps, least)
            if step is None:
                break
            tests.append(step)
        if not tests:
            break
        sums = slots.where(F.col("test") & left).agg(*[
            F.struct(*[F.coalesce(F.sum(F.when(holds(tests[:k]) & (F.col("bad") == b),
                                               F.col("count"))), F.lit(0)).alias(n)
                       for n, b in (("bad", 1), ("good", 0))]).alias(str(k))
            for k in range(1, len(tests) + 1)]).first()
        k = max(range(1, len(tests) + 1), key=lambda k: (
            _worth(sums[str(k)]["bad"], sums[str(k)]["good"]), -k))
        bad, good = sums[str(k)]["bad"], sums[str(k)]["good"]
        if bad + good < least or bad < precision * (bad + good):
            break
        tests = tests[:k]
        rules.append(_between_values(rows, [(n, op, steps[n][slot]) for n, op, slot in tests]))
        left = left & ~holds(tests)
    return rules


def _between_values(rows: DataFrame, tests: list[tuple[str, str, float]]) -> Rule:
    """The rule with each threshold moved to the middle between the nearest
    values on its two sides, among the rows that pass the other tests."""
    def side(at: int, op: str, best) -> Column:
        others = [f"{n} {o} {v!r}D" for i, (n, o, v) in enumerate(tests) if i != at]
        name, _, value = tests[at]
        return best(F.when(F.expr(" AND ".join([f"{name} {op} {value!r}D", *others])), F.col(name)))

    ends = rows.agg(*[F.struct(side(i, "<=", F.max).alias("low"), side(i, ">", F.min).alias("high"))
                      .alias(str(i)) for i in range(len(tests))]).first()
    return Rule(tuple((n, op, v if None in ends[i] else (ends[i]["low"] + ends[i]["high"]) / 2)
                      for i, (n, op, v) in enumerate(tests)))


def _worth(bad: int, good: int) -> float:
    """How right a rule is, with doubt while it covers little."""
    return (bad + 1) / (bad + good + 4)


def _best_test(cells: list[Row], steps: dict[str, list[float]],
               least: int) -> tuple[str, str, int] | None:
    """The test that gains most bits about what is bad, by FOIL's measure."""
    by_name: dict[str, dict[int, tuple[int, int]]] = {}
    for c in cells:
        by_name.setdefault(c["name"], {})[c["slot"]] = (c["bad"], c["good"])
    if not by_name:
        return None
    total_bad, total_good = (sum(x[i] for x in next(iter(by_name.values())).values()) for i in (0, 1))
    if total_bad < least or not total_good:
        return None
    before, best = log2(total_bad / (total_bad + total_good)), (1e-9, None)
    for name, held in sorted(by_name.items()):
        bad = good = 0
        for slot in range(len(steps[name])):
            bad, good = bad + held.get(slot, (0, 0))[0], good + held.get(slot, (0, 0))[1]
            for op, b, g in (("<=", bad, good), (">", total_bad - bad, total_good - good)):
                if b >= least:
                    gain = b * (log2(b / (b + g)) - before)
                    best = max(best, (gain, (name, op, slot)), key=lambda x: x[0])
    return best[1]
