"""The counter stream: the topic in, exact running totals out.

Every micro-batch is decoded once, and kept in memory until four outputs are
written under the store root, each replacing an earlier attempt of the same
batch:

* ``increments``: (metric, key, count) of the batch, all metrics from one
  group-by;
* ``rejects``: undecodable messages, and events whose request line has no
  page or whose address has no prefix, each with a reason (such an event
  still counts in the other metrics);
* ``audit``: per partition, the offsets the batch read (from, until, records);
* ``batches``: one row per batch with its record count, also for empty batches.

The stream checkpoint lives beside them, so a restarted job resumes after the
last finished batch, and a replayed batch overwrites its own outputs: each
message counts exactly once however batches are split, retried or restarted.
The stream itself holds no state; totals are sums over the stored increments.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from logtally.operators.counters import (
    FOUR_METRICS,
    VISITS_BY_COUNTRY,
    count_keys,
    enrich_for_counters,
    event_rejects,
    fields_for,
    metric_keys,
)
from logtally.operators.joins import bounded_broadcast
from logtally.operators.topic_health import offset_ranks
from logtally.sources.topic import decode_messages, decoded_events
from logtally.streaming.stores import BatchStore

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


#: Audit rows as stored, whether or not a cap cuts batches into steps.
AUDIT_SCHEMA = T.StructType([
    T.StructField(name, T.LongType()) for name in ("step", "partition", "from_offset", "until_offset", "records")
])


def ingestion_audit(messages: DataFrame, *by: str) -> DataFrame:
    """Per partition (and ``by``) of one batch: smallest offset, largest plus one, records."""
    return messages.groupBy(*by, "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


class AuditJob:
    """Store what each micro-batch took from each partition.

    Payloads are neither read nor decoded.  With a ``cap``, a micro-batch is
    stored in steps of at most that many messages per partition, the batches in
    which a queue with this rate cap delivers the same backlog: files can only
    be taken whole, however many messages they hold.  Triggers for which nothing
    arrived are noted by :class:`ProgressLog`.
    """

    def __init__(self, store: BatchStore, cap: int | None = None):
        self.store = store
        self.cap = cap

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        step = F.lit(0).cast("bigint")
        if self.cap:
            batch = offset_ranks(batch)
            step = F.floor((F.col("rank") - 1) / self.cap)
        done = self.store.read("audit", AUDIT_SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("step")).first()[0]
        first = 0 if done is None else done + 1
        ranges = ingestion_audit(batch.withColumn("step", step + first), "step")
        self.store.write_batch("audit", ranges, batch_id)

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (
            messages.select("partition", "offset").writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.store.checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )

    def audit(self) -> DataFrame:
        """One row per batch (or step, with a cap) and partition that got messages."""
        return self.store.read("audit", AUDIT_SCHEMA).select(
            F.col("step").alias("batch_id"), "partition", "from_offset", "until_offset", "records"
        )


class ProgressLog(StreamingQueryListener):
    """Stores what Spark itself reports about streams, without another look at the data.

    ``ranges`` gets the offsets that each batch took from each partition, for
    sources that know them, as a message queue does.  ``idle`` gets a row (query
    id, time) for each batch without rows and each report that nothing arrived.
    Register it with ``spark.streams.addListener``.  Spark reports idle streams
    at most once per ``spark.sql.streaming.noDataProgressEventInterval``.
    """

    def __init__(self, store: BatchStore):
        self.store = store

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        ranges = [r for source in progress.sources for r in partition_ranges(source.startOffset, source.endOffset)]
        if ranges:
            rows = self.store.spark.createDataFrame(ranges, "topic string, partition bigint, from_offset bigint, until_offset bigint")
            self.store.write_batch("ranges", rows.coalesce(1), progress.batchId)
        if progress.numInputRows == 0:
            self._note_idle(progress.id, progress.timestamp)

    def onQueryIdle(self, event) -> None:
        self._note_idle(event.id, event.timestamp)

    def onQueryTerminated(self, event) -> None:
        pass

    def _note_idle(self, query_id, at: str) -> None:
        row = self.store.spark.createDataFrame([(str(query_id), at)], "query_id string, at string")
        row.select("query_id", F.col("at").cast("timestamp").alias("at")).write.mode("append").parquet(
            self.store.path("idle")
        )


def partition_ranges(start: str | None, end: str | None) -> list[tuple[str, int, int, int]]:
    """(topic, partition, from, until) of each partition that moved, from a queue source's start and end positions.

    Positions are JSON, ``{"topic": {"0": 17}}``.  A partition without a start is
    new and read from 0.  Sources that report anything else have no partitions.
    """
    start, end = (json.loads(text) if text else None for text in (start, end))
    if not isinstance(end, dict) or not all(isinstance(partitions, dict) for partitions in end.values()):
        return []
    moved = []
    for topic, partitions in end.items():
        before = (start or {}).get(topic, {})
        moved += [(topic, int(p), int(before.get(p, 0)), int(until)) for p, until in partitions.items() if until > before.get(p, 0)]
    return sorted(moved)


class LogCounterJob:
    """Decode, enrich and count each micro-batch of the topic into a :class:`BatchStore`.

    ``schema_json`` is fetched once before the stream starts; ``lookup`` (one
    country per prefix) is size-checked and cached once and joined to every
    batch.  ``positions`` optionally holds stored (partition, offset) read
    positions: messages before them are skipped, as a redeployed consumer does.
    ``on_error="fail"`` stops the stream at the first undecodable message or
    event without page or prefix, instead of quarantining it.  Every
    ``compact_every`` batches the increments so far are folded into a snapshot,
    so reading totals never has to sum more than that many batch folders.
    """

    def __init__(self, store: BatchStore, schema_json: str, lookup: DataFrame | None = None,
                 metrics=FOUR_METRICS, positions: DataFrame | None = None, on_error: str = "quarantine",
                 compact_every: int | None = 100):
        self.store = store
        self.compact_every = compact_every
        self.schema_json = schema_json
        self.metrics = tuple(metrics)
        self.on_error = on_error
        self.lookup = None
        if VISITS_BY_COUNTRY in self.metrics:
            if lookup is None:
                raise ValueError("visits_by_country needs the prefix lookup")
            self.lookup = bounded_broadcast(lookup.cache())
        self.positions = None
        if positions is not None:
            self.positions = bounded_broadcast(
                positions.select(F.col("partition").cast("bigint").alias("partition"),
                                 F.col("offset").cast("bigint").alias("start_offset"))
            )

    def select_unread(self, messages: DataFrame) -> DataFrame:
        """Messages at or after the stored position of their partition."""
        if self.positions is None:
            return messages
        joined = messages.join(self.positions, messages["partition"].cast("bigint") == self.positions["partition"], "left")
        keep = F.col("start_offset").isNull() | (messages["offset"] >= F.col("start_offset"))
        return joined.where(keep).select(messages["*"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write every output of one micro-batch, replacing an earlier attempt.

        Writing the counts reads, decodes and keeps every message once; the other
        outputs are then written from what was kept.  The batch is finished only
        when all succeeded.
        """
        needed = fields_for(self.metrics, ("requestUri", "ipv4", "timestamp"))
        decoded = decode_messages(batch, self.schema_json, self.on_error, fields=needed).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            events = decoded_events(decoded)
            enriched = enrich_for_counters(events, self.lookup, self.metrics, lookup_checked=True,
                                           on_error=self.on_error)
            rejects = decoded.where(F.col("reason").isNotNull()).select(
                "partition", "offset", "message_time", "reason", F.lit(None).cast("string").alias("detail"), "value"
            )
            missing = event_rejects(enriched, self.metrics)
            if missing is not None:
                rejects = rejects.unionByName(missing.withColumn("value", F.lit(None).cast("binary")))
            self.store.write_batch("increments", count_keys(metric_keys(enriched, self.metrics)), batch_id)
            outputs = {
                "batches": decoded.agg(F.count(F.lit(1)).alias("records")),
                "audit": ingestion_audit(decoded),
                "rejects": rejects,
            }
            with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
                futures = [pool.submit(self.store.write_batch, kind, df, batch_id) for kind, df in outputs.items()]
                for future in futures:
                    future.result()
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self.store.compact("increments", batch_id)
        finally:
            decoded.unpersist()

    def start(self, messages: DataFrame, trigger: dict | None = None,
              process: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
        """Start the stream over ``messages`` with its checkpoint under the store root.

        A store that holds counts but no checkpoint is refused: a new checkpoint
        would number batches from 0 again and replace the stored ones.
        """
        if self.store.has("increments") and not self.store.has("_checkpoint"):
            raise RuntimeError(f"{self.store.root} holds counts without a checkpoint; use a new store folder")
        return (
            self.select_unread(messages)
            .writeStream.foreachBatch(process or self.process_batch)
            .option("checkpointLocation", self.store.checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )

    def run_available(self, messages: DataFrame,
                      process: Callable[[DataFrame, int], None] | None = None) -> None:
        """Process everything available now, then stop."""
        query = self.start(messages, {"availableNow": True}, process)
        query.awaitTermination()

    def totals(self) -> DataFrame:
        return self.store.totals("increments")
