"""Windowed counters on the stream, with what is kept bounded by a watermark.

Each event counts in the four metrics per 30-second event-time window sliding
by 5 seconds.  The watermark trails the largest event time seen by
``watermark_delay``.  A window is written once, by the batch that moves the
watermark to its end or past it, and an event is dropped when the last of its
windows had ended by the watermark that earlier batches left.

Overlapping windows are sums of the slides they span.  So the stream keeps one
count per (metric, key, slide), and only for slides of windows still open; the
windows themselves are summed as they close.  Both are plain tables of the
batch, replaced when the batch is replayed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.enrich import with_event_time
from logtally.operators.counters import FOUR_METRICS, enrich_for_counters, fields_for, metric_keys
from logtally.operators.joins import bounded_broadcast
from logtally.operators.windows import WINDOW_LENGTH, WINDOW_SLIDE, count_in_windows
from logtally.sources.topic import decode_messages, decoded_events
from logtally.streaming.stores import BatchStore

DEFAULT_WATERMARK = "10 minutes"

#: Slide counts that one task spreads over their windows, so that its memory is the same for every size of batch.
SLIDES_PER_TASK = 250_000

#: Counts per slide; ``latest`` is the largest event time among them.
SLIDE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("slide_start", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("latest", T.TimestampType()),
])

WINDOW_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType()),
])


class WindowedStream(NamedTuple):
    """Streaming (metric, key, event_time) rows, and the windows to count them in."""

    keys: DataFrame
    watermark_delay: str
    length: str
    slide: str | None


def windowed_stream(messages: DataFrame, schema_json: str, lookup: DataFrame,
                    watermark_delay: str = DEFAULT_WATERMARK, length: str = WINDOW_LENGTH,
                    slide: str | None = WINDOW_SLIDE) -> WindowedStream:
    """The four counters' keys of a stream of messages, to be counted over event-time windows."""
    needed = fields_for(FOUR_METRICS, ("timestamp",))
    events = with_event_time(decoded_events(decode_messages(messages, schema_json, fields=needed)))
    enriched = enrich_for_counters(events, bounded_broadcast(lookup.cache()), FOUR_METRICS, lookup_checked=True)
    keys = metric_keys(enriched.where("event_time IS NOT NULL"), FOUR_METRICS, extra=("event_time",))
    return WindowedStream(keys, watermark_delay, length, slide)


class WindowedCountJob:
    """Count each micro-batch per slide into ``store`` and write the windows it closes below ``output_path``."""

    def __init__(self, store: BatchStore, windowed: WindowedStream, output_path: str):
        self.store = store
        self.windowed = windowed
        self.output_path = output_path
        epoch = F.timestamp_micros(F.lit(0))
        durations = (windowed.watermark_delay, windowed.length, windowed.slide or windowed.length)
        self.delay, self.length, slide = store.spark.range(1).select(
            *[F.unix_micros(epoch + F.lit(text).cast("interval")).alias(f"d{i}") for i, text in enumerate(durations)]
        ).first()
        self.grain = f"{math.gcd(self.length, slide)} microseconds"

    def _slides(self, batch_id: int) -> tuple[DataFrame, int | None]:
        """The counts that a batch left, and the watermark they give in microseconds.

        The slide of the largest event time is in an open window, so it is always among them.
        """
        slides = self.store.spark.read.schema(SLIDE_SCHEMA).parquet(f"{self.store.path('slides')}/batch_id={batch_id}")
        latest = slides.agg(F.unix_micros(F.max("latest"))).first()[0]
        return slides, None if latest is None else latest - self.delay

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        slides = batch.select(
            "metric", "key", F.window("event_time", self.grain)["start"].alias("slide_start"),
            F.lit(1).cast("bigint").alias("events"), F.col("event_time").alias("latest"),
        )
        passed, before = None, self.store.latest_batch("slides", batch_id)
        if before is not None:
            kept, passed = self._slides(before)
            slides = slides.unionByName(kept)
        if passed is not None:
            slides = slides.where(F.unix_micros("slide_start") + self.length > passed)
        counts = slides.groupBy("metric", "key", "slide_start").agg(
            F.sum("events").alias("events"), F.max("latest").alias("latest")
        )
        self.store.write_batch("slides", counts, batch_id)

        counted, reached = self._slides(batch_id)
        parts = max(int(self.store.spark.conf.get("spark.sql.shuffle.partitions")), counted.count() // SLIDES_PER_TASK)
        windows = count_in_windows(counted, self.windowed.length, self.windowed.slide, "slide_start", F.sum("events"), parts)
        end = F.unix_micros("window_end")
        closed = windows.where(end <= F.lit(reached).cast("bigint"))
        if passed is not None:
            closed = closed.where(end > passed)
        closed.write.mode("overwrite").parquet(f"{self.output_path}/batch_id={batch_id}")


def start_windowed_counts(windowed: WindowedStream, output_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Write closed windows as Parquet files to ``output_path``, a folder ``batch_id=<n>`` for each batch.

    One row per (metric, key, window), with :data:`WINDOW_SCHEMA`.  The stream's
    progress and its open slides are kept at ``checkpoint``.
    """
    job = WindowedCountJob(BatchStore(windowed.keys.sparkSession, checkpoint), windowed, output_path)
    return (
        windowed.keys.writeStream.foreachBatch(job.process_batch)
        .option("checkpointLocation", job.store.checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
