"""The four counters fed from web-server log files arriving as a file stream.

Each micro-batch keeps only file lines not counted before: copies inside the
batch collapse on (file, line_no), and an anti-join drops keys stored by
earlier batches.  Keys are stored per file day and the anti-join reads only
the days present in the batch, so it does not grow with the stream's history.  The batch's keys, rejects and increments are written per
batch in overwrite mode, and the anti-join looks only at batches before the
current one, so a replayed batch counts its lines again exactly once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.counters import count_keys, enrich_for_counters, metric_keys, FOUR_METRICS
from logtally.operators.joins import bounded_broadcast
from logtally.sources.access_lines import as_events, file_day, parse_lines, rejected_lines
from logtally.streaming.stores import BatchStore, days_of

KEY_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("day", T.StringType()),
])


class AccessLineCounterJob:
    """Count parsed log lines into a :class:`BatchStore`, each file line once."""

    def __init__(self, store: BatchStore, lookup: DataFrame):
        self.store = store
        self.lookup = bounded_broadcast(lookup.cache())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file", "line_no"]).select("file", "line_no", "line").withColumn(
            "day", file_day()
        ).persist(StorageLevel.MEMORY_AND_DISK)
        fresh = None
        try:
            seen = (
                self.store.read("keys", KEY_SCHEMA)
                .where((F.col("batch_id") < batch_id) & F.col("day").isin(days_of(lines)))
                .select("file", "line_no")
            )
            fresh = lines.join(seen, ["file", "line_no"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
            events = as_events(parse_lines(fresh))
            enriched = enrich_for_counters(events, self.lookup, FOUR_METRICS, lookup_checked=True)
            writes = [
                ("keys", fresh.select("file", "line_no", "day"), ("day",)),
                ("rejects", rejected_lines(fresh), ()),
                ("increments", count_keys(metric_keys(enriched, FOUR_METRICS)), ()),
            ]
            with ThreadPoolExecutor(max_workers=len(writes)) as pool:
                futures = [pool.submit(self.store.write_batch, kind, df, batch_id, parts) for kind, df, parts in writes]
                for future in futures:
                    future.result()
        finally:
            lines.unpersist()
            if fresh is not None:
                fresh.unpersist()

    def start(self, lines: DataFrame, trigger: dict | None = None):
        return (
            lines.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.store.checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def run_available(self, lines: DataFrame) -> None:
        self.start(lines, {"availableNow": True}).awaitTermination()

    def totals(self) -> DataFrame:
        return self.store.totals("increments")
