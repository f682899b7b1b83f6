"""Jobs over raw topic positions: stored read positions, holes, retries, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import topic_health
from logtally.plans import inputs
from logtally.session import new_work_dir
from logtally.sources.tables import CONSUMER_OFFSETS, read_table
from logtally.streaming.stores import RunStore


#: The jobs of this module, each taking (spark, data_dir).
JOBS = (
    "partition_positions",
    "offset_gaps",
    "duplicate_payloads",
    "peak_partition_rates",
    "upsert_committed_offsets",
)


def partition_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset to read for each partition of the topic."""
    return topic_health.partition_positions(inputs.messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return topic_health.offset_gaps(inputs.messages(spark, data_dir))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent more than once within a partition."""
    return topic_health.duplicate_payloads(inputs.messages(spark, data_dir))


def peak_partition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's busiest second of arrivals against the rate cap."""
    return topic_health.peak_partition_rates(inputs.messages(spark, data_dir))


def upsert_committed_offsets(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stored read positions moved forward past the consumed messages.

    ``store_root`` keeps the positions; once it holds some, they take the
    place of the ``consumer_offsets`` table.
    """
    store = RunStore(spark, store_root or new_work_dir(spark, "positions"))
    stored = stored_positions(store, data_dir)
    run = store.next_number()
    store.write("positions", topic_health.upsert_positions(stored, inputs.messages(spark, data_dir)), run)
    return store.read("positions", run)


def stored_positions(store: RunStore, data_dir: str) -> DataFrame:
    """The positions ``store`` ended with, or those of ``consumer_offsets`` before its first run."""
    latest = store.latest()
    return read_table(store.spark, data_dir, CONSUMER_OFFSETS) if latest is None else store.read("positions", latest)


# The same results in SQL over the raw ``log_messages`` table, as an independent check.
PARTITION_POSITIONS_SQL = """
SELECT "partition", max("offset") + 1 AS "offset" FROM log_messages GROUP BY "partition"
"""

OFFSET_GAPS_SQL = """
WITH present AS (SELECT DISTINCT "partition", "offset" FROM log_messages),
ordered AS (
  SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
  FROM present
)
SELECT "partition", prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS missing
FROM ordered WHERE "offset" - prev > 1
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT "partition", min("offset") AS first_offset, count(*) AS copies, max("offset") AS last_offset,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000 AS span_ms
FROM log_messages WHERE value IS NOT NULL
GROUP BY "partition", value HAVING min("offset") < max("offset")
"""

PEAK_PARTITION_RATES_SQL = """
WITH per_second AS (
  SELECT "partition", to_timestamp(floor(epoch_us("timestamp") / 1000000)) AS second, count(*) AS records
  FROM log_messages GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY records DESC, second) AS r FROM per_second
)
SELECT "partition", second AS peak_second, records AS peak_records, records > 500 AS over_cap
FROM ranked WHERE r = 1
"""

UPSERT_COMMITTED_OFFSETS_SQL = """
SELECT "partition", max("offset") AS "offset" FROM (
  SELECT "partition", "offset" FROM consumer_offsets
  UNION ALL
  SELECT "partition", max("offset") + 1 FROM log_messages GROUP BY "partition"
) GROUP BY "partition"
"""
