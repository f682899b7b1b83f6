"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target number of words by its weight, at most
``MAX_REPEATS`` times what it holds.  Blocks of equal length go to the sources
one after the other, each to the source with the highest quotient
``target / (2 * blocks + 1)``.  Instead of dealing single blocks, a search finds
the divisor at which the rounded quotas add up.

A source's documents are dealt by a seeded hash to shards of bounded size, as
many as the source fills.  Its quota is shared among them by size, and what
rounding leaves over in one shard goes on to the next, so nothing is lost
however many shards there are.  In each shard the blocks are taken from the
documents laid end to end in seeded order: whole passes over all of them first,
then a run of blocks from a seeded place.

Everything is a DataFrame operation, and no step holds more than one shard, so
a source with most of the rows is no hot spot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored, word_count

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No document is used more often than this.
MAX_REPEATS = 3
#: Words in a block, the unit in which sources get their quotas.
BLOCK_WORDS = 16
#: Expected words in a shard of a source.
SHARD_WORDS = 500_000
#: Documents without words take part in no shard; they are only spread over this many places.
EMPTY_SHARDS = 1 << 20
#: Divisors tried at once in the search for the right one.
TRIALS = 64
#: Seats that are few enough to compare one by one.
CONTESTED = 10_000
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target and total, from rows (source, size).

    The targets share the total size by weight.  A source whose share is above
    ``max_repeats`` times its size stops there; the rest is shared again by
    weight among the others until none is above.  Sources count in code-point
    order, null last.  The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("cap", F.lit(max_repeats) * F.col("source_size")).withColumn("room", F.col("cap") / F.col("weight"))
    full = F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    total = F.sum("source_size").over(everywhere)
    sources = sources.select(
        "*", total.alias("total"), F.row_number().over(by_room).alias("place"), ((total - full) / open_weight).alias("level")
    )
    first_open = F.min(F.when(F.col("level") <= F.col("room"), F.struct("place", "level"))).over(everywhere)["level"]
    target = F.least(F.col("cap").cast("double"), F.coalesce(first_open, F.lit(0.0)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"), "total")


def block_quotas(sources: DataFrame, block_words: int = BLOCK_WORDS, contested: int = CONTESTED) -> DataFrame:
    """Rows (source, quota): blocks for each source by highest quotients, from rows (source, target).

    A quota is ``target / divisor``, rounded.  Each look at the sources tries
    many divisors and narrows their range, until at most ``contested`` seats lie
    between its ends or all of them are ties.  These are decided by comparing
    their quotients.  Of equal quotients the source that sorts first wins.
    """

    def rounded(divisor: float) -> Column:
        return F.floor(F.col("target") / divisor + 0.5)

    total = sources.agg(F.sum("target")).first()[0] or 0.0
    seats = math.floor(total / block_words + 0.5)
    low, high, between = block_words / 4, block_words * 4.0 + 2 * total, math.inf  # too many seats, and none
    given = {high: 0}
    while seats and between > contested and high > low * (1 + 1e-13):
        tried = [low * (high / low) ** (k / (TRIALS + 1)) for k in range(1, TRIALS + 1)]
        given |= zip(tried, sources.agg(*[F.sum(rounded(d)).alias(str(k)) for k, d in enumerate(tried)]).first())
        low = max([low, *(d for d, n in given.items() if n >= seats)])
        high = min(d for d, n in given.items() if n < seats)
        between = given.get(low, math.inf) - given[high]
    sure = rounded(high) if seats else F.lit(0).cast("long")
    quotas = sources.select("source", "target", sure.alias("sure"), (rounded(low) if seats else sure).alias("most"))
    open_seats = seats - (quotas.agg(F.sum("sure")).first()[0] or 0)
    open_to = quotas.where("most > sure").select("*", F.explode(F.sequence("sure", F.col("most") - 1)).alias("seat"))
    by_quotient = Window.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last(), "seat")
    won = open_to.withColumn("rank", F.row_number().over(by_quotient)).where(F.col("rank") <= open_seats)
    won = won.select("source", F.lit(1).cast("long").alias("quota"))
    return quotas.select("source", F.col("sure").alias("quota")).unionByName(won).groupBy("source").agg(F.sum("quota").alias("quota"))


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.lit(0).cast("long"), F.least(end, high) - F.greatest(start, low))


def mix(
    docs: DataFrame,
    size: Column,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Rows (doc, size, source_size, target, taken, copies), one for each of ``docs``.

    ``doc`` is a struct of the given columns, which must include doc_id and
    source; ``size`` gives a document's words.  ``taken`` counts the words that
    the mix takes from the document, repeats included.  ``copies`` is the same
    decision for whole documents: how often the mix takes the first word.
    Empty documents take nothing; a null source is a source.  Equal rows may
    swap what they get, and documents without a doc_id are told apart by text.
    """
    key = [F.col(f"doc.{c}") for c in ("doc_id", "text") if c in docs.columns]
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("source", F.col("doc.source")).withColumn("order", F.xxhash64(*key, F.lit(seed)))
    targets = stored(source_targets(rows, weights, max_repeats), "mix-targets")
    quotas = block_quotas(targets, block_words)
    same = F.col("s.source").eqNullSafe(F.col("q.source"))
    sources = stored(targets.alias("s").join(quotas.alias("q"), same).select("s.*", "quota"), "mix-sources")
    shards = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("source_size") / shard_words))

    def placed(df: DataFrame) -> DataFrame:
        joined = df.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        spread = F.shiftright("order", 20)
        shard = F.when(F.col("size") > 0, F.pmod(spread, shards)).otherwise(-1 - F.pmod(spread, F.lit(EMPTY_SHARDS)))
        return joined.select("r.*", "source_size", "target", "quota", shard.alias("shard"))

    cells = placed(rows.select("source", "size", "order").where("size > 0")).groupBy("shard", "source", "source_size", "quota")
    cells = cells.agg(F.sum("size").alias("cell_words"))
    so_far = F.sum("cell_words").over(Window.partitionBy("source").orderBy("shard"))
    share = F.col("quota") / F.col("source_size")
    carried = F.floor(so_far * share + 0.5) - F.floor((so_far - F.col("cell_words")) * share + 0.5)
    taken = F.least(carried * block_words, F.col("cell_words") * max_repeats)
    chosen = stored(cells.select("shard", "source", "cell_words", taken.alias("cell_taken")), "mix-quotas")

    same = F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.shard") == F.col("c.shard"))
    laid = placed(rows).alias("r").join(chosen.alias("c"), same, "left").select("r.*", "cell_words", "cell_taken")
    in_cell = Window.partitionBy("source", "shard").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("size").over(in_cell)
    laid = laid.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    laid = laid.withColumn("passes", F.floor(F.col("cell_taken") / F.col("cell_words"))).withColumn("rest", F.col("cell_taken") % F.col("cell_words"))
    blocks = F.ceil(F.col("cell_words") / block_words)
    laid = laid.withColumn("from", F.pmod(F.xxhash64("source", "shard", F.lit(seed)), blocks) * block_words)
    until = F.col("from") + F.col("rest")  # past the end of the cell, the run goes on at its start

    def covered(low: Column, high: Column) -> Column:
        return _overlap(low, high, F.col("from"), until) + _overlap(low, high, F.lit(0), until - F.col("cell_words"))

    words = F.col("passes") * F.col("size") + covered(F.col("start"), F.col("end"))
    copies = F.col("passes") + covered(F.col("start"), F.col("start") + 1)
    zero = F.lit(0).cast("long")  # for documents without words, which are in no shard's plan
    return laid.select("doc", "size", "source_size", "target", F.coalesce(words, zero).alias("taken"), F.coalesce(copies, zero).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sizes = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix(stored(sizes, "mix-sizes"), F.col("size"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them: none, one or up to ``MAX_REPEATS`` equal rows each."""
    mixed = mix(docs, word_count(F.col("text"))).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
