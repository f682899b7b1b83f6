"""Jobs on who visits the shop, what they look at and what brings buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import enrich, visitors
from logtally.plans import inputs
from logtally.plans.access_lines import PARSE_ACCESS_LINES_SQL
from logtally.plans.events import ENRICHED_EVENTS_SQL as _EV
from logtally.plans.events import LOAD_EVENT_TABLE_SQL, events_without_retries
from logtally.sources import access_lines
from logtally.sources.tables import ACCESS_LINES, read_table

#: The jobs of this module, each taking (spark, data_dir).
JOBS = ("checkout_sources", "related_pages", "visitor_identities", "crawler_clients")


def checkout_sources(spark: SparkSession, data_dir: str, own_site: str = visitors.OWN_SITE,
                     checkout_path: str = visitors.CHECKOUT_PATH) -> DataFrame:
    """Checkouts credited to the outside site that last brought the client to the shop; retries count once."""
    events = events_without_retries(spark, data_dir, ("clientId", "timestamp", "requestUri", "status", "referrer"))
    timed = enrich.with_event_time(events).where(F.col("event_time").isNotNull())
    return visitors.checkout_sources(timed, own_site, checkout_path)


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page the ten pages that share most of its clients."""
    views = enrich.with_page(inputs.events(spark, data_dir, fields=("clientId", "requestUri")))
    return visitors.related_pages(views.where(F.col("page").isNotNull()))


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids and user names joined into visitors by the log lines that show them together."""
    return visitors.visitor_identities(access_lines.parse_lines(read_table(spark, data_dir, ACCESS_LINES)))


def crawler_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client with its signs of automation, to report views and visits without crawlers."""
    return visitors.crawler_clients(enrich.with_event_time(inputs.events(spark, data_dir, fields=("clientId", "timestamp", "useragent"))))


# The same results in DuckDB SQL over the raw tables, as an independent check.
CHECKOUT_SOURCES_SQL = f"""
WITH events AS (
  SELECT *, translate(regexp_extract(referrer, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
         status BETWEEN 200 AND 399 AND coalesce(string_split(string_split(requestUri, ' ')[2], '?')[1] = '/checkout', false) AS checkout
  FROM ({LOAD_EVENT_TABLE_SQL}) WHERE event_time IS NOT NULL
), arrivals AS (SELECT *, CASE WHEN site NOT IN ('', 'shop.example') THEN site END AS arrival FROM events),
credited AS (
  SELECT clientId, checkout, arrival, coalesce(last_value(arrival IGNORE NULLS) OVER (
    PARTITION BY clientId ORDER BY event_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS source
  FROM arrivals
)
SELECT site, sum(arrivals)::BIGINT AS arrivals, sum(checkouts)::BIGINT AS checkouts, sum(clients)::BIGINT AS clients FROM (
  SELECT arrival AS site, count(*) AS arrivals, 0 AS checkouts, 0 AS clients FROM credited WHERE arrival IS NOT NULL GROUP BY 1
  UNION ALL SELECT source, 0, count(*), count(DISTINCT clientId) FROM credited WHERE checkout GROUP BY 1
) GROUP BY site
"""

RELATED_PAGES_SQL = f"""
WITH seen AS MATERIALIZED (SELECT DISTINCT clientId, page FROM {_EV} WHERE page IS NOT NULL),
sizes AS (SELECT page, count(*) AS n FROM seen GROUP BY page),
pairs AS (
  SELECT a.page, b.page AS related_page, count(*) AS together
  FROM seen a JOIN seen b ON a.clientId = b.clientId AND a.page <> b.page GROUP BY ALL HAVING count(*) >= 2
), shares AS (
  SELECT p.*, together / (a.n + b.n - together) AS share
  FROM pairs p JOIN sizes a ON a.page = p.page JOIN sizes b ON b.page = p.related_page
)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY share DESC, related_page) AS INTEGER) AS rank, related_page, together, share
FROM shares QUALIFY rank <= 10
"""

# Reaches every id from every other, so it is for small tables only.
VISITOR_IDENTITIES_SQL = f"""
WITH RECURSIVE lines AS MATERIALIZED (
  SELECT DISTINCT 'client:' || clientId AS a, 'user:' || userId AS b FROM ({PARSE_ACCESS_LINES_SQL})
), links AS MATERIALIZED (
  SELECT a, b FROM lines WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM lines WHERE a IS NOT NULL AND b IS NOT NULL
), reached AS (
  SELECT id, id AS other FROM (SELECT a AS id FROM lines UNION SELECT b FROM lines) WHERE id IS NOT NULL
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT id, min(other) AS visitor, count(*) AS ids FROM reached GROUP BY id
"""

CRAWLER_CLIENTS_SQL = f"""
WITH events AS (
  SELECT clientId, epoch_us(event_time) // 60000000 AS minute,
         regexp_matches(useragent, '(?i)bot\\b|crawler|spider|scraper|^curl/|^wget/|^python|\\+https?://') AS program FROM {_EV}
), clients AS (SELECT clientId, count(*) AS events, count(*) FILTER (WHERE program) AS program_events FROM events GROUP BY 1),
pace AS (SELECT clientId, max(n) AS n FROM (SELECT clientId, count(*) AS n FROM events WHERE minute IS NOT NULL GROUP BY clientId, minute) GROUP BY 1),
hours AS (SELECT clientId, max(n) AS n FROM (
  SELECT clientId, count(DISTINCT minute // 60) AS n FROM events WHERE minute IS NOT NULL GROUP BY clientId, minute // 1440) GROUP BY 1),
signs AS (
  SELECT clientId, events, program_events, coalesce(p.n, 0) AS busiest_minute, coalesce(h.n, 0) AS busiest_day_hours,
         concat_ws(', ', CASE WHEN program_events * 2 > events THEN 'agent' END, CASE WHEN p.n >= 60 THEN 'pace' END,
                   CASE WHEN h.n >= 23 THEN 'no rest' END) AS signs
  FROM clients LEFT JOIN pace p USING (clientId) LEFT JOIN hours h USING (clientId)
)
SELECT *, signs <> '' AS crawler FROM signs
"""
