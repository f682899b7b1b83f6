"""Report jobs over the decoded topic: cross-tabs, top lists, reach, sizes, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.timefmt import utc_day_text, utc_minute_text
from logtally.operators import enrich, reports, topic_health
from logtally.operators.counters import page_views as count_pages
from logtally.operators.counters import referrer_counts as count_referrers
from logtally.plans import inputs
from logtally.plans.events import ENRICHED_EVENTS_SQL as _EV


#: The jobs of this module, each taking (spark, data_dir).
JOBS = (
    "status_by_minute",
    "visits_by_country_by_minute",
    "page_views_by_minute",
    "page_views_by_country",
    "status_by_country",
    "referrer_page_pairs",
    "page_status_counts",
    "top_pages",
    "top_referrers",
    "unknown_country_prefixes",
    "client_request_counts",
    "daily_unique_clients",
    "bytes_served_by_page",
    "approx_unique_clients_by_country",
    "approx_unique_clients_by_page",
    "approx_content_size_quantiles",
    "approx_event_lag_quantiles",
    "late_event_counts",
)


def _status_code():
    return F.col("status").cast("string").alias("status_code")


def _paged(spark, data_dir, *more):
    """Events that have a page, with their request line and ``more`` event fields."""
    return enrich.with_page(inputs.events(spark, data_dir, fields=("requestUri", *more))).where(F.col("page").isNotNull())


def _located(spark, data_dir, *more, events=None):
    """Events that have a country, with their address and ``more`` event fields."""
    ev = events if events is not None else inputs.events(spark, data_dir, fields=("ipv4", *more))
    located = enrich.with_country(enrich.with_prefix(ev), inputs.ip_lookup(spark, data_dir), checked=True)
    return located.where(F.col("country").isNotNull())


def _timed(df):
    return enrich.with_event_time(df).where(F.col("event_time").isNotNull())


def status_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC event-time minute and status, for error-rate monitoring."""
    timed = _timed(inputs.events(spark, data_dir, fields=("timestamp", "status")))
    return reports.count_by(timed, utc_minute_text(F.col("event_time")).alias("minute"), _status_code())


def visits_by_country_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per UTC event-time minute and country."""
    timed = _timed(_located(spark, data_dir, "timestamp"))
    return reports.count_by(timed, utc_minute_text(F.col("event_time")).alias("minute"), "country")


def page_views_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC event-time minute and page."""
    timed = _timed(_paged(spark, data_dir, "timestamp"))
    return reports.count_by(timed, utc_minute_text(F.col("event_time")).alias("minute"), "page")


def page_views_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per country and page."""
    return reports.count_by(_located(spark, data_dir, events=_paged(spark, data_dir, "ipv4")), "country", "page")


def status_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per country and status."""
    return reports.count_by(_located(spark, data_dir, "status"), "country", _status_code())


def referrer_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per referrer and landing page."""
    return reports.count_by(_paged(spark, data_dir, "referrer"), "referrer", "page")


def page_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per page and status, to find failing product pages."""
    return reports.count_by(_paged(spark, data_dir, "status"), "page", _status_code())


def top_pages(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most viewed pages, ties by page."""
    return reports.top_ranked(count_pages(inputs.events(spark, data_dir, fields=("requestUri",))), "page", n)


def top_referrers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` referrers bringing most events, without '-' and ''."""
    counts = count_referrers(inputs.events(spark, data_dir, fields=("referrer",))).where(~F.col("referrer").isin("-", ""))
    return reports.top_ranked(counts, "referrer", n)


def unknown_country_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefixes seen in traffic that the lookup lacks, with events and distinct clients."""
    ev = enrich.with_prefix(inputs.events(spark, data_dir, fields=("ipv4", "clientId"))).where(F.col("prefix").isNotNull())
    missed = enrich.with_matched_country(ev, inputs.ip_lookup(spark, data_dir), checked=True).where(~F.col("matched"))
    return missed.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("clientId").alias("clients")
    )


def client_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: events, distinct non-empty addresses, first and last message time."""
    ev = inputs.events(spark, data_dir, fields=("clientId", "ipv4"))
    return ev.groupBy("clientId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.length("ipv4") > 0, F.col("ipv4"))).alias("addresses"),
        F.min("message_time").alias("first_seen"),
        F.max("message_time").alias("last_seen"),
    )


def daily_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct clients and events per UTC event-time day and country."""
    timed = _timed(_located(spark, data_dir, "timestamp", "clientId"))
    return timed.groupBy(utc_day_text(F.col("event_time")).alias("day"), "country").agg(
        F.count_distinct("clientId").alias("clients"), F.count(F.lit(1)).alias("events")
    )


def bytes_served_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average response bytes per page."""
    agg = _paged(spark, data_dir, "contentSize").groupBy("page").agg(
        F.count(F.lit(1)).alias("events"), F.sum("contentSize").alias("bytes")
    )
    return agg.withColumn("avg_bytes", F.col("bytes").cast("double") / F.col("events"))


def approx_unique_clients_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per country with bounded memory per country."""
    return reports.approx_distinct(_located(spark, data_dir, "clientId"), "country", "clientId")


def approx_unique_clients_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per page, for reach rather than views."""
    return reports.approx_distinct(_paged(spark, data_dir, "clientId"), "page", "clientId")


def approx_content_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile response size per status."""
    ev = inputs.events(spark, data_dir, fields=("status", "contentSize")).withColumn("status_code", F.col("status").cast("string"))
    return reports.approx_quantiles(ev, "status_code", "contentSize", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def approx_event_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lag percentiles per partition, to choose a watermark delay."""
    timed = enrich.with_event_time(inputs.events(spark, data_dir, fields=("timestamp",))).where(F.col("lag_seconds").isNotNull())
    return reports.approx_quantiles(timed, "partition", "lag_seconds", {"p50": 0.5, "p99": 0.99, "p999": 0.999})


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events arrive per partition, to choose a watermark delay."""
    return topic_health.late_event_counts(enrich.with_event_time(inputs.events(spark, data_dir, fields=("timestamp",))))


# The same reports in DuckDB SQL over the raw tables (see logtally.plans.events), as an independent check.
_TIMED = f"(SELECT * FROM {_EV} WHERE event_time IS NOT NULL)"
_PAGED = f"(SELECT * FROM {_EV} WHERE page IS NOT NULL)"
_LOCATED = f"(SELECT * FROM {_EV} WHERE country IS NOT NULL)"

STATUS_BY_MINUTE_SQL = f"""
SELECT minute, CAST(status AS VARCHAR) AS status_code, count(*) AS count FROM {_TIMED} GROUP BY 1, 2
"""
VISITS_BY_COUNTRY_BY_MINUTE_SQL = f"""
SELECT minute, country, count(*) AS count FROM {_TIMED} WHERE country IS NOT NULL GROUP BY 1, 2
"""
PAGE_VIEWS_BY_MINUTE_SQL = f"""
SELECT minute, page, count(*) AS count FROM {_TIMED} WHERE page IS NOT NULL GROUP BY 1, 2
"""
PAGE_VIEWS_BY_COUNTRY_SQL = f"""
SELECT country, page, count(*) AS count FROM {_PAGED} WHERE country IS NOT NULL GROUP BY 1, 2
"""
STATUS_BY_COUNTRY_SQL = f"""
SELECT country, CAST(status AS VARCHAR) AS status_code, count(*) AS count FROM {_LOCATED} GROUP BY 1, 2
"""
REFERRER_PAGE_PAIRS_SQL = f"SELECT referrer, page, count(*) AS count FROM {_PAGED} GROUP BY 1, 2"
PAGE_STATUS_COUNTS_SQL = f"""
SELECT page, CAST(status AS VARCHAR) AS status_code, count(*) AS count FROM {_PAGED} GROUP BY 1, 2
"""
TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, page) AS INTEGER) AS rank, page, count
FROM (SELECT page, count(*) AS count FROM {_PAGED} GROUP BY page)
ORDER BY rank LIMIT 20
"""
TOP_REFERRERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, referrer) AS INTEGER) AS rank, referrer, count
FROM (SELECT referrer, count(*) AS count FROM {_EV} WHERE referrer NOT IN ('-', '') GROUP BY referrer)
ORDER BY rank LIMIT 20
"""
UNKNOWN_COUNTRY_PREFIXES_SQL = f"""
SELECT prefix, count(*) AS events, count(DISTINCT clientId) AS clients
FROM {_EV} WHERE prefix IS NOT NULL AND NOT matched GROUP BY prefix
"""
CLIENT_REQUEST_COUNTS_SQL = f"""
SELECT clientId, count(*) AS events, count(DISTINCT CASE WHEN ipv4 <> '' THEN ipv4 END) AS addresses,
       min(message_time) AS first_seen, max(message_time) AS last_seen
FROM {_EV} GROUP BY clientId
"""
DAILY_UNIQUE_CLIENTS_SQL = f"""
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS day, country,
       count(DISTINCT clientId) AS clients, count(*) AS events
FROM {_TIMED} WHERE country IS NOT NULL GROUP BY 1, 2
"""
BYTES_SERVED_BY_PAGE_SQL = f"""
SELECT page, count(*) AS events, sum(contentSize)::BIGINT AS bytes, sum(contentSize) / count(*) AS avg_bytes
FROM {_PAGED} GROUP BY page
"""
LATE_EVENT_COUNTS_SQL = f"""
SELECT "partition", count(*) AS events, count(*) FILTER (WHERE event_time IS NULL) AS unparsed,
       count(*) FILTER (WHERE lag_seconds > 60) AS late_1m, count(*) FILTER (WHERE lag_seconds > 3600) AS late_1h,
       count(*) FILTER (WHERE lag_seconds > 86400) AS late_1d, max(lag_seconds) AS max_lag_seconds
FROM {_EV} GROUP BY "partition"
"""
