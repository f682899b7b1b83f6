"""Jobs on the behaviour of visitors and producers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators import activity, enrich
from logtally.plans import inputs
from logtally.plans.events import ENRICHED_EVENTS_SQL as _EV
from logtally.session import new_work_dir
from logtally.sources.tables import LOG_MESSAGES, table_path
from logtally.streaming.sources import file_topic_stream
from logtally.streaming.stores import BatchStore

BUSY_SCHEMA = T.StructType([T.StructField("interval", T.LongType())])

#: The jobs of this module, each taking (spark, data_dir).
JOBS = ("client_retention", "client_sessions", "late_events_dropped", "idle_intervals")


def _timed(spark, data_dir, *fields):
    events = inputs.events(spark, data_dir, fields=("timestamp", *fields))
    return enrich.with_event_time(events).where(F.col("event_time").isNotNull())


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the clients first seen on a day come back on each later day."""
    day = F.date_from_unix_date(activity.interval_of(F.col("event_time"), activity.DAY_SECONDS).cast("int"))
    return activity.retention(_timed(spark, data_dir, "clientId").select("clientId", day.alias("day")))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's visits, with length, pages, source, entry and exit."""
    events = enrich.with_page(_timed(spark, data_dir, "clientId", "requestUri", "referrer"))
    return activity.sessions(events.select("clientId", "event_time", "partition", "offset", "referrer", "page"))


def late_events_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per partition and hour, and how many the windowed counts lose behind a 10-minute watermark."""
    return activity.dropped_by_watermark(_timed(spark, data_dir).select("partition", "message_time", "event_time"))


def idle_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the topic received nothing for whole batch intervals.

    The stream notes the busy intervals of each batch as it runs, so the
    report can be read from the store at any time.
    """
    store = BatchStore(spark, new_work_dir(spark, "busy-intervals"))

    def note(batch: DataFrame, batch_id: int) -> None:
        store.write_batch("busy", batch.select(activity.interval_of(F.col("timestamp")).alias("interval")).distinct(), batch_id)

    messages = file_topic_stream(spark, table_path(data_dir, LOG_MESSAGES))
    messages.writeStream.foreachBatch(note).option("checkpointLocation", store.checkpoint).trigger(availableNow=True).start().awaitTermination()
    return activity.idle_stretches(store.read("busy", BUSY_SCHEMA))


# The same results in DuckDB SQL over the raw tables, as an independent check.
_TIMED = f"(SELECT *, epoch_us(event_time) AS us FROM {_EV} WHERE event_time IS NOT NULL)"

CLIENT_RETENTION_SQL = f"""
WITH visits AS (SELECT DISTINCT clientId, CAST(timezone('UTC', event_time) AS DATE) AS day FROM {_TIMED}),
     firsts AS (SELECT clientId, min(day) AS first FROM visits GROUP BY clientId),
     cohorts AS (SELECT first, count(*) AS cohort FROM firsts GROUP BY first)
SELECT strftime(first, '%Y-%m-%d') AS first_day, (day - first)::BIGINT AS days_after, count(*) AS clients, cohort, count(*) / cohort AS share
FROM visits JOIN firsts USING (clientId) JOIN cohorts USING (first) GROUP BY first, day, cohort
"""
CLIENT_SESSIONS_SQL = f"""
WITH gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY clientId ORDER BY us, "partition", "offset") AS gap FROM {_TIMED}),
     numbered AS (SELECT *, count(*) FILTER (WHERE gap > 1800000000)
                    OVER (PARTITION BY clientId ORDER BY us, "partition", "offset") AS session FROM gaps)
SELECT clientId, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events, count(DISTINCT page) AS pages,
       first(referrer ORDER BY us, "partition", "offset") AS entry_referrer,
       first(page ORDER BY us, "partition", "offset") FILTER (WHERE page IS NOT NULL) AS entry_page,
       last(page ORDER BY us, "partition", "offset") FILTER (WHERE page IS NOT NULL) AS exit_page
FROM numbered GROUP BY clientId, session
"""
LATE_EVENTS_DROPPED_SQL = f"""
WITH timed AS (SELECT "partition", event_time, us, epoch_us(message_time) // 5000000 AS batch FROM {_TIMED}),
     marks AS (SELECT batch, max(max(us)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS watermark
               FROM timed GROUP BY batch)
SELECT "partition", date_trunc('hour', event_time) AS hour, count(*) AS events,
       count(*) FILTER (WHERE us // 5000000 * 5000000 + 30000000 <= watermark) AS dropped
FROM timed JOIN marks USING (batch) GROUP BY 1, 2
"""
IDLE_INTERVALS_SQL = """
SELECT to_timestamp((before + 1) * 5) AS idle_from, to_timestamp(i * 5) AS idle_until, i - before - 1 AS intervals
FROM (SELECT i, lag(i) OVER (ORDER BY i) AS before FROM (SELECT DISTINCT epoch_us("timestamp") // 5000000 AS i FROM log_messages))
WHERE i - before > 1
"""
