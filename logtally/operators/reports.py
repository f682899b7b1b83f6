"""Reports over enriched events: cross-tab counts, top lists, reach and sizes.

Every report is a group-by with map-side partial aggregation.  Distinct
counts are planned by Spark as a group-by on (group, value) first, so a hot
group (one crawler client, status 200) is reduced before it is shuffled.
Approximate reports use mergeable sketches with bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Register width of the distinct-count sketches: 2**14 slots give about
#: 0.8% relative error, and groups below about 1,500 values are counted exactly.
HLL_LG_K = 14
#: Accuracy of the quantile sketches: rank error at most 1/accuracy of the group,
#: ten times finer than the 0.1% the lag report needs; the sketch stays small per group.
QUANTILE_ACCURACY = 10_000


def count_by(df: DataFrame, *keys) -> DataFrame:
    """Rows per combination of ``keys``, as ``count BIGINT``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def top_ranked(counts: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` largest counts, ties broken by ``key`` ascending, with ``rank`` 1..n.

    ``limit`` after ``orderBy`` is planned as a distributed top-n (each task
    keeps n rows); the rank is numbered over those n rows only.
    """
    order = [F.col("count").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "count"
    )


def approx_distinct(df: DataFrame, group: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` from a mergeable HLL sketch.

    The sketch ignores empty strings, so every value gets a one-character
    prefix first: distinct values stay distinct and '' is counted.
    """
    tagged = F.concat(F.lit("v"), F.col(value))
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("bigint").alias("clients")
    )


def approx_quantiles(df: DataFrame, group, value: str, qs: dict, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``group``.

    ``qs`` maps output names to probabilities.  Each result is a value of the
    group whose rank is within ``1/accuracy`` of the group size of the exact rank.
    """
    probs = list(qs.values())
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    group_cols = [group] if isinstance(group, str) else list(group)
    return agg.select(
        *group_cols,
        "events",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(qs)],
    )
