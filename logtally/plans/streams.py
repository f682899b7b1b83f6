"""Streaming jobs over the stored topic and log lines.

Each job reads its input with Spark's file stream source, processes all of it
with an ``availableNow`` trigger into a store, and returns the stored result.
The store is a new folder under the shared checkpoint folder, or ``store_root``:
there a job goes on after the last message that it read.
:func:`follow_log_counters` keeps the counters up to date until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.counters import FOUR_METRICS, LOG_VOLUME_BY_MINUTE, VISITS_BY_COUNTRY
from logtally.operators.topic_health import RATE_CAP_PER_SECOND, advance_positions
from logtally.plans import inputs
from logtally.plans.access_lines import ACCESS_LINE_COUNTERS_SQL
from logtally.plans.counters import FOUR_COUNTERS_SQL, LOG_VOLUME_BY_MINUTE_SQL
from logtally.plans.events import ENRICHED_EVENTS_SQL
from logtally.plans.topic import stored_positions
from logtally.session import new_work_dir
from logtally.sources.tables import ACCESS_LINES, LOG_MESSAGES, table_path
from logtally.streaming.access_lines import AccessLineCounterJob
from logtally.streaming.counters import AuditJob, LogCounterJob, ProgressLog
from logtally.streaming.sources import file_stream, file_topic_stream, kafka_topic_stream
from logtally.streaming.stores import BatchStore, RunStore
from logtally.streaming.top_pages import TopPagesJob
from logtally.streaming.windowed import WINDOW_SCHEMA, windowed_stream, start_windowed_counts

#: Messages per partition that a 5-second batch takes at the rate cap.
CAP_PER_BATCH = 5 * RATE_CAP_PER_SECOND

#: The jobs of this module, each taking (spark, data_dir).
JOBS = (
    "stream_log_counters",
    "stream_volume_by_minute",
    "stream_from_committed_offsets",
    "stream_ingestion_audit",
    "stream_windowed_counts",
    "approx_top_pages_stream",
    "stream_access_line_counters",
)


def counter_job(spark: SparkSession, data_dir: str, metrics=FOUR_METRICS, store_root: str | None = None,
                positions: DataFrame | None = None) -> LogCounterJob:
    """A counter job with the registry's latest schema and, for countries, the stored lookup."""
    store = BatchStore(spark, store_root or new_work_dir(spark, "log-counters"))
    lookup = inputs.ip_lookup(spark, data_dir) if VISITS_BY_COUNTRY in metrics else None
    return LogCounterJob(store, inputs.event_schema(spark, data_dir), lookup, metrics, positions)


def stream_log_counters(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The main job: the topic as a stream into four exact running counters."""
    job = counter_job(spark, data_dir, store_root=store_root)
    job.run_available(file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES)))
    return job.totals()


def follow_log_counters(spark: SparkSession, data_dir: str, store_root: str, brokers: str | None = None,
                        seconds: int = 5, cap: int | None = None) -> StreamingQuery:
    """Start the main job on ``store_root`` with a micro-batch every ``seconds`` until it is stopped.

    Messages come from the queue at ``brokers``, or else from files arriving in
    the stored topic's folder.  ``cap`` limits a micro-batch, so that the backlog
    after an outage comes in parts: messages over all partitions of a queue, or
    files.  The store also notes, as Spark reports them, when nothing arrived
    (``idle``) and which offsets of a queue each batch took (``ranges``).
    """
    if brokers:
        messages = kafka_topic_stream(spark, brokers, inputs.DEFAULT_TOPIC, max_offsets_per_trigger=cap)
    else:
        messages = file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES), max_files_per_trigger=cap)
    job = counter_job(spark, data_dir, store_root=store_root)
    spark.streams.addListener(ProgressLog(job.store))
    return job.start(messages, {"processingTime": f"{int(seconds)} seconds"})


def stream_volume_by_minute(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Running events per UTC event-time minute from the stream, late events included."""
    job = counter_job(spark, data_dir, metrics=(LOG_VOLUME_BY_MINUTE,), store_root=store_root)
    job.run_available(file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES)))
    return job.totals().where(F.col("metric") == LOG_VOLUME_BY_MINUTE).select(
        F.col("key").alias("minute"), "count"
    )


def stream_from_committed_offsets(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Count from the stored consumer positions, then store the new positions for the next run."""
    root = store_root or new_work_dir(spark, "counters-from-positions")
    committed = RunStore(spark, f"{root}/committed")
    stored = stored_positions(committed, data_dir)
    job = counter_job(spark, data_dir, store_root=root, positions=stored)
    job.run_available(file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES)))
    reached = job.store.read("audit").groupBy("partition").agg(F.max("until_offset").alias("offset"))
    committed.write("positions", advance_positions(stored, reached), committed.next_number())
    return job.totals()


def stream_ingestion_audit(spark: SparkSession, data_dir: str, store_root: str | None = None,
                           cap: int = CAP_PER_BATCH) -> DataFrame:
    """Per batch and partition, the offsets taken when the backlog is read at ``cap`` messages per partition and batch."""
    job = AuditJob(BatchStore(spark, store_root or new_work_dir(spark, "ingestion-audit")), cap)
    notes = ProgressLog(job.store)
    spark.streams.addListener(notes)
    try:
        job.start(file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES)), {"availableNow": True}).awaitTermination()
    finally:
        spark.streams.removeListener(notes)
    return job.audit()


def stream_windowed_counts(spark: SparkSession, data_dir: str, watermark_delay: str = "10 minutes") -> DataFrame:
    """The four counters per 30 s window sliding by 5 s, dropping events behind the watermark."""
    root = new_work_dir(spark, "windowed-counts")
    windowed = windowed_stream(
        file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES)),
        inputs.event_schema(spark, data_dir),
        inputs.ip_lookup(spark, data_dir),
        watermark_delay,
    )
    query = start_windowed_counts(windowed, f"{root}/windows", f"{root}/progress", {"availableNow": True})
    query.awaitTermination()
    return BatchStore(spark, root).read("windows", WINDOW_SCHEMA).drop("batch_id")


def approx_top_pages_stream(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The most viewed pages from a bounded summary kept across batches and restarts."""
    job = TopPagesJob(BatchStore(spark, store_root or new_work_dir(spark, "top-pages")),
                      inputs.event_schema(spark, data_dir))
    job.run_available(file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES)))
    return job.report()


def stream_access_line_counters(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The four counters from server log files arriving as a stream, each file line once."""
    job = AccessLineCounterJob(BatchStore(spark, store_root or new_work_dir(spark, "line-counters")),
                               inputs.ip_lookup(spark, data_dir))
    job.run_available(file_stream(spark, table_path(data_dir, ACCESS_LINES)))
    return job.totals()


# What each stream must end with, in DuckDB SQL over the raw tables, as an independent check.
STREAM_LOG_COUNTERS_SQL = FOUR_COUNTERS_SQL
STREAM_VOLUME_BY_MINUTE_SQL = LOG_VOLUME_BY_MINUTE_SQL
STREAM_ACCESS_LINE_COUNTERS_SQL = ACCESS_LINE_COUNTERS_SQL

_UNREAD = f"""(
SELECT e.* FROM {ENRICHED_EVENTS_SQL} e LEFT JOIN consumer_offsets c ON c."partition" = e."partition"
WHERE c."offset" IS NULL OR e."offset" >= c."offset")"""

STREAM_FROM_COMMITTED_OFFSETS_SQL = f"""
SELECT metric, key, count(*) AS count FROM (
  SELECT 'page_views' AS metric, page AS key FROM {_UNREAD} WHERE page IS NOT NULL
  UNION ALL SELECT 'status_counter', CAST(status AS VARCHAR) FROM {_UNREAD}
  UNION ALL SELECT 'referrer_counter', referrer FROM {_UNREAD}
  UNION ALL SELECT 'visits_by_country', country FROM {_UNREAD} WHERE country IS NOT NULL
) GROUP BY metric, key
"""

# Batch b takes, per partition, the messages ranked 2500*b+1 .. 2500*(b+1) by offset.
STREAM_INGESTION_AUDIT_SQL = """
SELECT ((r - 1) // 2500)::BIGINT AS batch_id, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(*) AS records
FROM (SELECT "partition", "offset", row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS r
      FROM log_messages)
GROUP BY 1, 2
"""
