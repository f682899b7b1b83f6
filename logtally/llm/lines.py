"""Removal of boilerplate lines that spread over many sites.

A line's spread is the number of distinct sites it occurs on.  Sketches per
line hash, merged by the aggregation, estimate it in bounded memory however
often a line occurs.  Only lines whose estimate is near the threshold get an
exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored, without_positions

#: A line on at least this many distinct sites is boilerplate.
MIN_SITES = 10
#: Sketch size as a power of two; its relative error is about 1.04 / sqrt(2 ** LG_K).
LG_K = 10
#: Estimates within this share of the threshold are counted exactly: six times the sketch's error.
BAND = 0.2


def _lines(text: Column) -> Column:
    """The lines of a text with their line ends; null has none."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")


def _hash(line: Column) -> list[Column]:
    """Two hashes that tell lines apart, white space at either end aside."""
    trimmed = F.btrim(line, F.lit(" \t\r\n"))
    return [F.xxhash64(trimmed).alias("h1"), F.hash(trimmed).alias("h2")]


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (h1, h2) of the lines found on at least ``min_sites`` distinct sites, from rows (text, site).

    Blank lines and a null site don't count.
    """
    lines = docs.where("site is not null").select("site", F.explode(_lines(F.col("text"))).alias("line"))
    hashed = lines.where(F.btrim("line", F.lit(" \t\r\n")) != "").select("site", *_hash(F.col("line")))
    # A line on min_sites sites occurs at least as often, so rarer ones need no sketch.
    sketches = hashed.groupBy("h1", "h2").agg(F.hll_sketch_agg("site", LG_K).alias("sketch"), F.count("*").alias("n")).where(F.col("n") >= min_sites)
    spread = stored(sketches.select("h1", "h2", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= (1 - BAND) * min_sites), "line-spread")
    sure = spread.where(F.col("sites") > (1 + BAND) * min_sites).select("h1", "h2")
    near = spread.where(F.col("sites") <= (1 + BAND) * min_sites)
    pairs = hashed.join(near, ["h1", "h2"], "left_semi").distinct()
    exact = pairs.groupBy("h1", "h2").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return sure.unionByName(exact.select("h1", "h2"))


def drop_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Rows (doc_id, n_lines, n_removed, text): every document without its boilerplate lines.

    A null text counts as empty.  Rows that repeat a doc_id must repeat its text.
    """
    found = stored(boilerplate_lines(docs.select("text", F.col(site).alias("site")), min_sites), "boilerplate")
    lines = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("line_no", "line")).select("doc_id", "line_no", *_hash(F.col("line")))
    marks = lines.join(found, ["h1", "h2"]).groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))
    none = F.array().cast("array<int>")
    rows = docs.select("doc_id", _lines(F.col("text")).alias("lines")).join(marks, "doc_id", "left")
    rows = rows.select("doc_id", "lines", F.coalesce("removed", none).alias("removed"))
    return rows.select(
        "doc_id", F.size("lines").alias("n_lines"), F.size("removed").alias("n_removed"), without_positions(F.col("lines"), F.col("removed")).alias("text")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occur across many sources."""
    return drop_boilerplate(documents(spark, data_dir))
