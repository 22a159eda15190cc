"""Quality rules combined by weak supervision.

Hard filters drop a document when any rule fails. Here each rule votes good or
bad, or abstains between its two limits, and expectation-maximisation finds out
how often each rule is right from how the rules agree. A document stays when its
posterior probability of good quality is at least one half, so one wrong
rule no longer costs a good document, and two reliable ones outweigh many weak ones.

Everything is DataFrame functions. The documents are measured once. The
estimation works on the table of vote patterns, which has at most 3 to the
number of rules rows however many documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.storage import settled

WINDOW = 8
STEPS = 15
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

_WORDS = r"[\x20\x09-\x0D]+"

# Measure, and the shares up to which it looks good and from which it looks bad.
RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", 0.02, 0.08),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.2, 0.5),
    "marks": ("try_divide(n_marks, n_words)", 0.3, 0.8),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    "variety": ("1 - try_divide(n_distinct_words, n_words)", 0.7, 0.85),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6.5)", 3.0, 6.0),
}


def _repeated_words(text: Column) -> Column:
    """Words inside runs of WINDOW words that stand in the text twice or more."""

    def covered(hashes: Column) -> Column:
        # Sorted by hash, the places of equal runs are neighbours.
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda i, other: F.coalesce(F.get(s, other)["h"] == F.get(s, i)["h"], F.lit(False))
            return F.sort_array(F.filter(F.transform(s, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["i"])), lambda x: x.isNotNull()))

        # A run covers WINDOW words, or as many as there are before the next one begins.
        total = lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b)
        return _let(_let(order, places), total)

    # At each word, a look-ahead takes the run that begins there.
    run = r"(?=([^ ]++(?: [^ ]++){%d}+))[^ ]++" % (WINDOW - 1)
    runs = F.regexp_extract_all(F.regexp_replace(text, _WORDS, " "), F.lit(run), F.lit(1))
    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(F.transform(r, lambda x: F.xxhash64(x)))).otherwise(0))


def _let(value: Column, body) -> Column:
    """body(value), with the value computed once."""
    return F.transform(F.array(value), body)[0]


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use, over each whole text (a null text has none)."""

    def counts(text: Column) -> Column:
        words = F.filter(F.split(text, _WORDS), lambda w: w != "")
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        letters = text
        for space in " \n\t\r\x0b\x0c":
            letters = F.replace(letters, F.lit(space))
        count = lambda marks, others: F.length(F.regexp_replace(marks, others, ""))
        return F.struct(
            _let(words, lambda w: F.struct(
                F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct_words"))).alias("w"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
            _let(F.regexp_replace(text, "[^A-Z!?#*$%&|<>]+", ""), lambda m: F.struct(
                count(m, "[A-Z!?]+").alias("n_symbols"), count(m, "[^A-Z]+").alias("n_capitals"), count(m, "[^!?]+").alias("n_marks"))).alias("s"),
            F.length(letters).alias("word_chars"), _repeated_words(text).alias("n_repeat_words"))

    m = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _let(F.coalesce("text", F.lit("")), counts).alias("m"))
    columns = {c: f"m.{c}" for c in ("word_chars", "n_repeat_words")} | {c: f"m.s.{c}" for c in ("n_symbols", "n_capitals", "n_marks")}
    columns |= {c: f"m.w.{c}" for c in ("n_words", "n_distinct_words")} | {c: f"m.l.{c}" for c in ("n_lines", "n_dup_lines")}
    return m.select("doc_id", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(n) for n, c in columns.items()))


def _votes() -> dict[str, Column]:
    """1 for good, 0 for bad, null for an abstention (also where there is nothing to measure)."""
    enough = (F.col("n_words") > 0) & (F.col("n_lines") > 0)
    return {name: F.when(enough & (F.expr(share) <= good), 1).when(enough & (F.expr(share) >= bad), 0)
            for name, (share, good, bad) in RULES.items()}


def _log_odds(model: dict) -> Column:
    """Log-odds of good quality given the votes; model holds the shares of bad votes on (good, bad) documents."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for name in RULES:
        on_good, on_bad = model[name]
        vote = F.col(name)
        odds += F.when(vote == 1, math.log((1 - on_good) / (1 - on_bad))).when(vote == 0, math.log(on_good / on_bad)).otherwise(0.0)
    return odds


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def estimate(votes: DataFrame) -> dict:
    """Expectation-maximisation over the vote patterns of all documents.

    A rule is taken to be right more often than wrong, which also fixes which of the two classes is the good one.
    """
    patterns = settled(votes.groupBy(*RULES).count(), "vote-patterns")
    model = {"good": 0.9} | {name: (0.02, 0.5) for name in RULES}
    share = lambda some, all_, least, most: min(most, max(least, ((some or 0) + 0.5) / ((all_ or 0) + 1)))
    for _ in range(STEPS):
        good = F.col("count") * _probability(_log_odds(model))
        bad = F.col("count") - good
        sums = [F.sum(good), F.sum("count")]
        for name in RULES:
            sums += [F.sum(F.when(F.col(name) == 0, good)), F.sum(F.when(F.col(name).isNotNull(), good)),
                     F.sum(F.when(F.col(name) == 0, bad)), F.sum(F.when(F.col(name).isNotNull(), bad))]
        row = patterns.agg(*sums).first()
        before, model = model, {"good": share(row[0], row[1], 0.5, 0.99)} | {
            name: (share(row[4 * i + 2], row[4 * i + 3], 0.001, 0.2), share(row[4 * i + 4], row[4 * i + 5], 0.25, 0.99))
            for i, name in enumerate(RULES)}
        if all(abs(a - b) < 1e-3 for name in RULES for a, b in zip(before[name], model[name])):
            break
    return model


def judge(docs: DataFrame) -> DataFrame:
    """Counts, base_failed, posterior and kept for every document.

    Documents of under LEAST_WORDS words (so null and empty texts) or with too many repeated words fail
    the base rules and are not kept whatever the votes say. Repeated rows fare alike.
    """
    measured = settled(measure(docs), "measures")
    voted = measured.withColumns(_votes())
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    posterior = _probability(_log_odds(estimate(voted)))
    return (voted.withColumn("base_failed", base_failed).withColumn("posterior", posterior)
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= 0.5)).drop(*RULES))
