"""Counters over event-time windows.

Windows are aligned to whole multiples of their slide since 1970-01-01 UTC:
with a 30 s length and a 5 s slide every event lies in six windows, with a
30 s slide in exactly one.  Overlapping windows are sums of the slides they span, so
events are first counted once per slide, and only these counts are spread over
the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.counters import FOUR_METRICS, enrich_for_counters, metric_keys
from logtally.operators.enrich import with_event_time

WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "5 seconds"


def timed_metric_keys(events: DataFrame, lookup: DataFrame, metrics=FOUR_METRICS,
                      lookup_checked: bool = False) -> DataFrame:
    """(metric, key, event_time) for every event with a parsed event time."""
    enriched = enrich_for_counters(with_event_time(events), lookup, metrics, lookup_checked=lookup_checked)
    return metric_keys(enriched.where(F.col("event_time").isNotNull()), metrics, extra=("event_time",))


def count_in_windows(keys: DataFrame, length: str = WINDOW_LENGTH, slide: str | None = WINDOW_SLIDE,
                     time_col: str = "event_time", count: Column | None = None, parts: int | None = None) -> DataFrame:
    """(metric, key, window_start, window_end, count) over windows of ``length`` every ``slide``.

    ``count`` is the aggregate that counts a window's rows, by default their number.
    With ``parts``, rows are dealt out to that many tasks before any are counted:
    where few rows share a window, counting them earlier only fills memory.
    """
    windowed = keys.withColumn("w", F.window(time_col, length, slide) if slide else F.window(time_col, length))
    if parts:
        windowed = windowed.repartition(parts, "w", "metric", "key")
    return (
        windowed.groupBy("w", "metric", "key")
        .agg((F.count(F.lit(1)) if count is None else count).alias("count"))
        .select(
            "metric",
            "key",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "count",
        )
    )


def windowed_counts(events: DataFrame, lookup: DataFrame, length: str = WINDOW_LENGTH,
                    slide: str | None = WINDOW_SLIDE, lookup_checked: bool = False) -> DataFrame:
    """The four counters per event-time window; nothing is dropped as late.

    ``length`` must be a multiple of ``slide``.
    """
    keys = timed_metric_keys(events, lookup, lookup_checked=lookup_checked)
    if not slide:
        return count_in_windows(keys, length, slide)
    per_slide = count_in_windows(keys, slide, None).withColumnRenamed("count", "events")
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return count_in_windows(per_slide, length, slide, "window_start", F.sum("events"), parts)
