"""Jobs that count the topic: the counters, their windows and the counter upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.timefmt import utc_day_text
from logtally.operators import counters, topic_health, windows
from logtally.plans import inputs
from logtally.plans.events import ENRICHED_EVENTS_SQL as _EV
from logtally.session import new_work_dir, stored_copy
from logtally.sources.registry import registered_headers
from logtally.sources.tables import PRIOR_COUNTERS, SCHEMA_REGISTRY, read_table
from logtally.sources.topic import decode_messages, decoded_events
from logtally.streaming.stores import COUNT_SCHEMA, RunStore


#: The jobs of this module, each taking (spark, data_dir).
JOBS = (
    "page_views",
    "status_counts",
    "referrer_counts",
    "visits_by_country",
    "log_volume_by_minute",
    "batch_log_counters",
    "merge_counters_into_store",
    "daily_counter_runs",
    "correct_framed_counters",
    "windowed_counts",
    "tumbling_window_counts",
)


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per product page over the whole topic."""
    return counters.page_views(inputs.events(spark, data_dir, fields=counters.fields_for([counters.PAGE_VIEWS])))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per HTTP status code, keyed as decimal text."""
    return counters.status_counts(inputs.events(spark, data_dir, fields=("status",)))


def referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per verbatim referrer, '-' and '' included."""
    return counters.referrer_counts(inputs.events(spark, data_dir, fields=("referrer",)))


def visits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per country of the client address, 'unknown country' for misses."""
    return counters.visits_by_country(
        inputs.events(spark, data_dir, fields=("ipv4",)), inputs.ip_lookup(spark, data_dir), lookup_checked=True
    )


def log_volume_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC minute of event time; unparsed times are not counted."""
    return counters.log_volume_by_minute(inputs.events(spark, data_dir, fields=("timestamp",)))


def batch_log_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five counters in one pass over the topic as a static table."""
    events = inputs.events(spark, data_dir, fields=counters.fields_for(counters.FIVE_METRICS))
    return counters.log_counters(
        events, inputs.ip_lookup(spark, data_dir), counters.FIVE_METRICS, lookup_checked=True
    )


def count_run(store: RunStore, run: str, messages: DataFrame, until: DataFrame, prior: DataFrame,
              schema_json: str, ip_lookup: DataFrame, metrics) -> None:
    """Add what no earlier run of ``store`` has read, up to the positions ``until``, to its totals.

    The first run starts from the totals ``prior`` with nothing read.  The new
    totals and positions are stored as run ``run``.
    """
    previous = store.latest()
    start = None if previous is None else store.read("positions", previous)
    totals = prior if previous is None else store.read("totals", previous)
    unread = topic_health.unread_messages(messages, start, until)
    events = decoded_events(decode_messages(unread, schema_json, fields=counters.fields_for(metrics)))
    new = counters.log_counters(events, ip_lookup, metrics, lookup_checked=True)
    store.write("totals", counters.add_counts(totals, new), run)
    store.write("positions", until if start is None else topic_health.advance_positions(start, until), run)


def merge_counters_into_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Add the topic's five counters into the stored totals, creating new keys.

    The totals are kept in ``store_root`` with the positions read.  Another
    run on that folder adds only messages that arrived since.
    """
    store = RunStore(spark, store_root or new_work_dir(spark, "merged-counters"))
    messages = inputs.messages(spark, data_dir)
    run = store.next_number()
    count_run(store, run, messages, topic_health.partition_positions(messages),
              read_table(spark, data_dir, PRIOR_COUNTERS), inputs.event_schema(spark, data_dir),
              inputs.ip_lookup(spark, data_dir), counters.FIVE_METRICS)
    return store.read("totals", run).select("metric", "key", "count")


def daily_counter_runs(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Count the topic day by day on one store; per day and key, what was added and the total after it.

    A day's run reads everything unread up to the last message dated that day
    or earlier.  Days that ``store_root`` already holds are not counted again.
    """
    store = RunStore(spark, store_root or new_work_dir(spark, "daily-counters"))
    messages = inputs.messages(spark, data_dir)
    prior = read_table(spark, data_dir, PRIOR_COUNTERS)
    schema, ip_lookup = inputs.event_schema(spark, data_dir), inputs.ip_lookup(spark, data_dir)
    # One row per day and topic partition.
    ends = messages.groupBy(utc_day_text(F.col("timestamp")).alias("day"), "partition").agg(
        (F.max("offset") + 1).alias("offset")
    ).persist()
    latest = store.latest() or ""
    for day in sorted(r["day"] for r in ends.where(F.col("day") > latest).select("day").distinct().collect()):
        until = ends.where(F.col("day") <= day).groupBy("partition").agg(F.max("offset").alias("offset"))
        count_run(store, day, messages, until, prior, schema, ip_lookup, counters.FOUR_METRICS)
    ends.unpersist()
    runs = store.read_all("totals", "metric string, key string, count bigint, added bigint")
    return runs.where(F.col("added") > 0).select(
        F.col("run").alias("day"), "metric", "key", "added", F.col("count").alias("total")
    )


def framed_corrections(messages: DataFrame, headers: list[bytes], schema_json: str, ip_lookup: DataFrame, metrics) -> DataFrame:
    """What events sent behind one of the registry's ``headers`` do to the counters, and what they should do.

    Decoded with its header, such a message is lost or misread.  Per metric
    and key: how many were ``misread`` there, how many real events were
    ``recovered`` there, and the ``correction``.
    """
    framed = stored_copy(messages.where(F.substring("value", 1, len(headers[0])).isin(*headers)), "framed-messages")
    fields = counters.fields_for(metrics)
    bare = framed.withColumn("value", F.expr(f"substring(value, {len(headers[0]) + 1})"))
    real = decoded_events(decode_messages(bare, schema_json, fields=fields))
    misread = decoded_events(decode_messages(framed, schema_json, fields=fields))
    misread = misread.join(real.select("partition", "offset"), ["partition", "offset"], "left_semi")
    both = real.withColumn("recovered", F.lit(True)).unionByName(misread.withColumn("recovered", F.lit(False)))
    enriched = counters.enrich_for_counters(both, ip_lookup, metrics, lookup_checked=True)
    found = counters.metric_keys(enriched, metrics, extra=("recovered",)).groupBy("metric", "key").agg(
        F.count_if(~F.col("recovered")).alias("misread"), F.count_if("recovered").alias("recovered")
    )
    return found.withColumn("correction", F.col("recovered") - F.col("misread"))


def correct_framed_counters(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Recover events sent with the registry's header and correct the stored totals by them, once.

    ``store_root`` is a store of :func:`merge_counters_into_store`; without
    one, the topic is counted first.  A run looks at messages that are counted
    but not yet corrected, and stores its corrections with the new totals, so
    another run adds nothing.  Returns the corrections of all runs.
    """
    store = RunStore(spark, store_root or new_work_dir(spark, "corrected-counters"))
    messages, metrics = inputs.messages(spark, data_dir), counters.FIVE_METRICS
    schema, ip_lookup = inputs.event_schema(spark, data_dir), inputs.ip_lookup(spark, data_dir)
    if store.latest() is None:
        count_run(store, store.next_number(), messages, topic_health.partition_positions(messages),
                  spark.createDataFrame([], COUNT_SCHEMA), schema, ip_lookup, metrics)
    counted, corrected = store.latest(), store.latest("corrections")
    if counted != corrected:
        start = None if corrected is None else store.read("positions", corrected)
        until = store.read("positions", counted)
        headers = registered_headers(read_table(spark, data_dir, SCHEMA_REGISTRY))
        run = store.next_number()
        new = framed_corrections(topic_health.unread_messages(messages, start, until), headers, schema, ip_lookup, metrics)
        store.write("corrections", new, run)
        new = store.read("corrections", run).withColumnRenamed("correction", "count")
        totals = counters.add_counts(store.read("totals", counted), new)
        # A key that only misread events had brought up is gone.
        store.write("totals", totals.where((F.col("count") != 0) | (F.col("added") == 0)), run)
        store.write("positions", until, run)
    runs = store.read_all("corrections", "metric string, key string, misread bigint, recovered bigint, correction bigint")
    return runs.groupBy("metric", "key").agg(*[F.sum(c).alias(c) for c in ("misread", "recovered", "correction")])


def windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four counters over 30 s event-time windows sliding by 5 s."""
    events = inputs.events(spark, data_dir, fields=counters.fields_for(counters.FIVE_METRICS))
    return windows.windowed_counts(events, inputs.ip_lookup(spark, data_dir), lookup_checked=True)


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four counters over non-overlapping 30 s event-time windows."""
    events = inputs.events(spark, data_dir, fields=counters.fields_for(counters.FIVE_METRICS))
    return windows.windowed_counts(events, inputs.ip_lookup(spark, data_dir), slide=None, lookup_checked=True)


# The same jobs in DuckDB SQL over the raw tables (see logtally.plans.events), as an independent check.

_FOUR_KEYS_SQL = f"""
SELECT 'page_views' AS metric, page AS key FROM {_EV} WHERE page IS NOT NULL
UNION ALL SELECT 'status_counter', CAST(status AS VARCHAR) FROM {_EV}
UNION ALL SELECT 'referrer_counter', referrer FROM {_EV}
UNION ALL SELECT 'visits_by_country', country FROM {_EV} WHERE country IS NOT NULL
"""

PAGE_VIEWS_SQL = f"SELECT page, count(*) AS count FROM {_EV} WHERE page IS NOT NULL GROUP BY page"
STATUS_COUNTS_SQL = f"SELECT CAST(status AS VARCHAR) AS status_code, count(*) AS count FROM {_EV} GROUP BY 1"
REFERRER_COUNTS_SQL = f"SELECT referrer, count(*) AS count FROM {_EV} GROUP BY referrer"
VISITS_BY_COUNTRY_SQL = f"SELECT country, count(*) AS count FROM {_EV} WHERE country IS NOT NULL GROUP BY country"
LOG_VOLUME_BY_MINUTE_SQL = f"SELECT minute, count(*) AS count FROM {_EV} WHERE event_time IS NOT NULL GROUP BY minute"

FOUR_COUNTERS_SQL = f"SELECT metric, key, count(*) AS count FROM ({_FOUR_KEYS_SQL}) GROUP BY metric, key"

BATCH_LOG_COUNTERS_SQL = f"""
SELECT metric, key, count(*) AS count FROM (
  {_FOUR_KEYS_SQL}
  UNION ALL SELECT 'log_volume_by_minute', minute FROM {_EV} WHERE event_time IS NOT NULL
) GROUP BY metric, key
"""

MERGE_COUNTERS_INTO_STORE_SQL = f"""
SELECT metric, key, sum(count)::BIGINT AS count FROM (
  SELECT metric, key, count FROM prior_counters
  UNION ALL SELECT metric, key, count FROM ({BATCH_LOG_COUNTERS_SQL})
) GROUP BY metric, key
"""


# A message counts on the first day that dates it or a later message of its partition.
DAILY_COUNTER_RUNS_SQL = f"""
WITH read_on AS (
  SELECT DISTINCT "partition", "offset", min(CAST(CAST("timestamp" AS DATE) AS VARCHAR)) OVER (
    PARTITION BY "partition" ORDER BY "offset" RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS day
  FROM log_messages
), events AS (
  SELECT e.*, r.day FROM {_EV} e JOIN read_on r ON r."partition" = e."partition" AND r."offset" = e."offset"
), added AS (
  SELECT day, metric, key, count(*) AS added FROM (
    SELECT day, 'page_views' AS metric, page AS key FROM events WHERE page IS NOT NULL
    UNION ALL SELECT day, 'status_counter', CAST(status AS VARCHAR) FROM events
    UNION ALL SELECT day, 'referrer_counter', referrer FROM events
    UNION ALL SELECT day, 'visits_by_country', country FROM events WHERE country IS NOT NULL
  ) GROUP BY day, metric, key
), stored AS (SELECT metric, key, sum(count) AS count FROM prior_counters GROUP BY metric, key)
SELECT a.day, a.metric, a.key, a.added,
       (coalesce(s.count, 0) + sum(a.added) OVER (PARTITION BY a.metric, a.key ORDER BY a.day))::BIGINT AS total
FROM added a LEFT JOIN stored s ON s.metric = a.metric AND s.key = a.key
"""

# Framed messages without their header; joined to it below, they are the recovered and the misread events.
_FRAMED = """(
SELECT m.* REPLACE (unhex(substr(hex(value), 11)) AS value) FROM log_messages m
WHERE substr(hex(value), 1, 10) IN (SELECT printf('00%08X', schema_id) FROM schema_registry WHERE subject = 'access_logs-value'))"""
_RECOVERED = _EV.replace("FROM log_messages", f"FROM {_FRAMED}")

CORRECT_FRAMED_COUNTERS_SQL = f"""
WITH recovered AS MATERIALIZED (SELECT * FROM {_RECOVERED}),
events AS MATERIALIZED (
  SELECT *, 0 AS misread, 1 AS recovered FROM recovered
  UNION ALL SELECT e.*, 1, 0 FROM {_EV} e SEMI JOIN recovered r ON r."partition" = e."partition" AND r."offset" = e."offset"
)
SELECT metric, key, sum(misread)::BIGINT AS misread, sum(recovered)::BIGINT AS recovered, (sum(recovered) - sum(misread))::BIGINT AS correction
FROM (
  SELECT 'page_views' AS metric, page AS key, misread, recovered FROM events
  UNION ALL SELECT 'status_counter', CAST(status AS VARCHAR), misread, recovered FROM events
  UNION ALL SELECT 'referrer_counter', referrer, misread, recovered FROM events
  UNION ALL SELECT 'visits_by_country', country, misread, recovered FROM events
  UNION ALL SELECT 'log_volume_by_minute', minute, misread, recovered FROM events
) WHERE key IS NOT NULL GROUP BY metric, key
"""


def _windows_sql(slide_seconds: int) -> str:
    starts = "range(6)" if slide_seconds == 5 else "range(1)"
    return f"""
WITH keyed AS (
  SELECT 'page_views' AS metric, page AS key, event_time FROM {_EV} WHERE page IS NOT NULL AND event_time IS NOT NULL
  UNION ALL SELECT 'status_counter', CAST(status AS VARCHAR), event_time FROM {_EV} WHERE event_time IS NOT NULL
  UNION ALL SELECT 'referrer_counter', referrer, event_time FROM {_EV} WHERE event_time IS NOT NULL
  UNION ALL SELECT 'visits_by_country', country, event_time FROM {_EV}
    WHERE country IS NOT NULL AND event_time IS NOT NULL
), placed AS (
  SELECT metric, key,
         (floor(epoch_us(event_time) / {slide_seconds * 1_000_000}) * {slide_seconds}
          - {slide_seconds} * unnest({starts}))::BIGINT AS start_s
  FROM keyed
)
SELECT metric, key, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 30) AS window_end,
       count(*) AS count
FROM placed GROUP BY metric, key, start_s
"""


WINDOWED_COUNTS_SQL = _windows_sql(5)
TUMBLING_WINDOW_COUNTS_SQL = _windows_sql(30)
