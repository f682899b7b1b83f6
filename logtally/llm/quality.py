"""Quality filtering by weak supervision.

Simple rules look at a document and vote good or bad, or abstain.  No rule is
trusted as it stands: expectation-maximisation over all documents estimates how
often each rule votes which way on good and on bad documents.  The posterior
probability of being good then decides, so a rule counts for as much as it has
proved to be worth.

Only vote patterns and their counts reach the driver: at most 3 to the power of
the number of rules.  Measuring and scoring are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import WHITE_SPACE, WORD, documents, stored

SYMBOLS = "#*$%&|<>"
#: Length of the windows in which repeated wording is looked for.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_POSTERIOR = 0.5
GOOD, BAD, ABSTAIN = 1, 0, -1


def measure(docs: DataFrame) -> DataFrame:
    """Counts for each document, from its whole text (null: empty).

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word, equal to an earlier line), n_repeat_words (words in windows of
    eight that occur twice or more in the text), n_capitals, n_shouts
    (exclamation marks) and n_stops (words that end a clause or sentence).
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def left_by(removed: str) -> Column:
        return F.length(F.translate(text, removed, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    # Each step uses an array more than once, so Spark computes it once per row rather than inside the next loop.
    rows = docs.select(
        "doc_id", F.length(text).alias("n_chars"), left_by(WHITE_SPACE).alias("word_chars"), left_by(SYMBOLS).alias("no_symbols"),
        left_by("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("no_capitals"), left_by("!").alias("no_shouts"), left_by(".,;:").alias("no_stops"),
        lines.alias("lines"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    )
    n_words = F.size("words")
    windows = F.transform(F.sequence(F.lit(1), n_words - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    rows = rows.select(
        "*", n_words.alias("n_words"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(n_words >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    ).drop("words", "lines")
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    in_order = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.select("*", F.when(repeats, in_order).alias("in_order")).drop("windows")
    twice = F.filter(
        "in_order",
        lambda x, k: x["w"].eqNullSafe(F.get("in_order", k - 1)["w"]) | x["w"].eqNullSafe(F.get("in_order", k + 1)["w"]),
    )
    starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
    none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(starts, none, lambda done, i: F.struct((done["words"] + F.least(F.lit(WINDOW), i - done["last"])).alias("words"), i.alias("last")))
    counts = {
        "n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_chars") - F.col("no_symbols"),
        "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": F.coalesce(covered["words"], F.lit(0)),
        "n_capitals": F.col("n_chars") - F.col("no_capitals"), "n_shouts": F.col("n_chars") - F.col("no_shouts"), "n_stops": F.col("n_chars") - F.col("no_stops"),
    }
    return rows.select("doc_id", *[value.cast("long").alias(name) for name, value in counts.items()])


def _vote(share: Column, good: float, bad: float) -> Column:
    """Good up to one bound, bad from another, no vote between; no vote without words."""
    return F.when(share.isNull(), ABSTAIN).when(share <= good, GOOD).when(share >= bad, BAD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """The votes, by rule, over the columns of :func:`measure`.

    The model takes rules as independent, so what two rules would see alike is
    one rule here, and what fails a document outright is none.
    """
    chars, words = F.nullif(F.col("word_chars"), F.lit(0)), F.nullif(F.col("n_words"), F.lit(0))
    shouting = F.greatest(2 * F.col("n_capitals") / chars, F.col("n_shouts") / words)
    return {
        "symbols": _vote(F.col("n_symbols") / chars, 0.01, 0.04),
        "shouting": _vote(shouting, 0.16, 0.5),
        "unpunctuated": _vote(-F.col("n_stops") / words, -0.05, -0.01),
        "long_words": _vote(F.col("word_chars") / words, 8.0, 14.0),
        "repeated_lines": _vote(F.col("n_dup_lines") / words, 0.01, 0.05),
    }


@dataclass
class VoteModel:
    """What the votes mean.

    A document is good or has one of several faults, each of which one rule is
    made to find.  ``share`` gives how frequent each of these groups is, the
    good ones first, and ``bad_vote[rule]`` how often the rule votes bad in
    each group, if it votes.  An abstention says nothing.
    """

    share: list[float]
    bad_vote: dict[str, list[float]]

    def groups(self, votes: dict[str, int]) -> list[float]:
        """The probability of each group, given the votes."""
        likely = list(self.share)
        for name, vote in votes.items():
            if vote != ABSTAIN:
                likely = [p * (bad if vote == BAD else 1 - bad) for p, bad in zip(likely, self.bad_vote[name])]
        return [p / sum(likely) for p in likely]

    def p_good(self) -> Column:
        """The probability of the good group, looked up by the vote columns of a DataFrame."""
        names, kinds = list(self.bad_vote), (ABSTAIN, BAD, GOOD)
        table = [self.groups(dict(zip(names, votes)))[0] for votes in product(kinds, repeat=len(names))]
        row = F.lit(0)
        for name in names:
            row = row * len(kinds) + (F.col(name) - ABSTAIN)
        return F.get(F.array(*[F.lit(p) for p in table]), row)


def estimate(patterns: list[tuple[tuple[int, ...], int]], names: list[str], rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many documents show each.

    It starts from rules that nearly always find their own fault and rarely
    blame a good document; the documents then say how far that is true.
    """
    groups = range(len(names) + 1)
    bad_vote = {name: [0.001] + [0.7 if k == j else 0.05 for k in range(len(names))] for j, name in enumerate(names)}
    model = start = VoteModel([0.9] + [0.1 / len(names)] * len(names), bad_vote)
    for _ in range(rounds):
        split = [[p * n for p in model.groups(dict(zip(names, votes)))] for votes, n in patterns]
        size = [sum(part[g] for part in split) for g in groups]
        bad_vote = {}
        for j, name in enumerate(names):
            cast = [sum(part[g] for part, (votes, _) in zip(split, patterns) if votes[j] != ABSTAIN) for g in groups]
            bad = [sum(part[g] for part, (votes, _) in zip(split, patterns) if votes[j] == BAD) for g in groups]
            # One imagined document per group keeps every rate above 0 and below 1.
            bad_vote[name] = [(bad[g] + start.bad_vote[name][g]) / (cast[g] + 1) for g in groups]
        model = VoteModel([(n + share) / (sum(size) + 1) for n, share in zip(size, start.share)], bad_vote)
    return model


def judge(measured: DataFrame, min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """Adds p_good, base_failed and kept to the counts.

    Texts under 20 words, or with more than 30% of their words repeated, always fail.
    """
    names = list(rules())
    voted = measured.select("*", *[vote.alias(name) for name, vote in rules().items()])
    seen = voted.groupBy(*names).count().collect()  # at most 3 ** len(names) rows
    patterns = sorted((tuple(r[name] for name in names), r["count"]) for r in seen)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = voted.select("*", estimate(patterns, names).p_good().alias("p_good"), failed.alias("base_failed")).drop(*names)
    return judged.select("*", (~F.col("base_failed") & (F.col("p_good") >= min_posterior)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of every document and whether it is good enough to train on."""
    judged = judge(stored(measure(documents(spark, data_dir)), "quality-counts"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
