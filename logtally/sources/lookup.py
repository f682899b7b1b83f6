"""The address-prefix lookup file: ``<a>.<b> <country>`` per line.

Lines are read in ``line_no`` order.  A line is valid when, after trailing
spaces are dropped, splitting it on single spaces gives exactly two non-empty
tokens.  The last valid line for a prefix wins.  Text is kept exactly, so
``010.7`` and ``10.7`` (or ``us`` and ``US``) are different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.address import UNKNOWN_COUNTRY
from logtally.functions.errors import check_mode, fail_if


def split_lookup_lines(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` (count, empty tokens included), ``prefix``, ``country`` and ``valid``."""
    parts = F.split(F.regexp_replace(F.col("line"), r" +\z", ""), " ", -1)
    return lines.select(
        "line_no",
        "line",
        F.size(parts).alias("tokens"),
        F.get(parts, 0).alias("prefix"),
        F.get(parts, 1).alias("country"),
    ).withColumn(
        "valid",
        (F.col("tokens") == 2) & (F.length("prefix") > 0) & (F.length("country") > 0),
    )


def valid_lookup_lines(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """(line_no, prefix, country) of every valid line.

    With ``on_error="fail"`` an invalid line fails the job instead of being skipped.
    """
    split = split_lookup_lines(lines)
    if check_mode(on_error) == "fail":
        message = F.concat(F.lit("invalid lookup line "), F.col("line_no").cast("string"))
        split = split.where(fail_if(~F.col("valid"), message))
    return split.where("valid").select("line_no", "prefix", "country")


def load_ip_lookup(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """One row per prefix: the country of its valid line with the largest line_no."""
    return (
        valid_lookup_lines(lines, on_error)
        .groupBy("prefix")
        .agg(F.max_by("country", "line_no").alias("country"))
    )


def lookup_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not a valid prefix-country pair: line_no, line, tokens."""
    return (
        split_lookup_lines(lines)
        .where(~F.col("valid"))
        .select("line_no", "line", F.col("tokens").cast("int").alias("tokens"))
    )


def lookup_duplicate_prefixes(lines: DataFrame) -> DataFrame:
    """Prefixes with two or more valid lines, how many countries they name and which wins."""
    return (
        valid_lookup_lines(lines)
        .groupBy("prefix")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("country").alias("countries"),
            F.max_by("country", "line_no").alias("winner"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("lines") >= 2)
    )


__all__ = [
    "UNKNOWN_COUNTRY",
    "load_ip_lookup",
    "lookup_duplicate_prefixes",
    "lookup_rejects",
    "split_lookup_lines",
    "valid_lookup_lines",
]
