"""Jobs over raw web-server log lines: load once, parse, quarantine, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import counters, views
from logtally.plans import inputs
from logtally.plans.outputs import write_outputs
from logtally.session import new_work_dir
from logtally.sources import access_lines as lines_source
from logtally.sources.tables import ACCESS_LINES, read_table
from logtally.streaming.stores import LineStore

LINE_KEYS = ("file", "line_no")


#: The jobs of this module, each taking (spark, data_dir).
JOBS = (
    "load_access_lines_once",
    "parse_access_lines",
    "access_line_rejects",
    "access_lines_common_log",
    "access_line_counters",
)


def _distinct_lines(spark, data_dir):
    return lines_source.distinct_lines(read_table(spark, data_dir, ACCESS_LINES))


def load_access_lines_once(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Add the delivered lines that ``store_root`` lacks, so that each file line is kept once; return the store."""
    store = LineStore(spark, store_root or new_work_dir(spark, "access-lines"))
    store.append_new(read_table(spark, data_dir, ACCESS_LINES))
    return store.read().select("file", "line_no", "line")


def parse_lines_to_tables(spark: SparkSession, lines: DataFrame) -> str:
    """Parse distinct log lines into a records table and a rejects table; return their folder."""
    target = new_work_dir(spark, "parsed-lines")
    write_outputs(lines, {
        f"{target}/records": lines_source.parse_lines(lines),
        f"{target}/rejects": lines_source.rejected_lines(lines),
    })
    return target


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid combined- or common-format lines as combined-log records; invalid ones go to rejects.

    Each distinct file line is parsed once: valid lines are written to a
    records table and the others, verbatim, to a rejects table beside it.
    """
    target = parse_lines_to_tables(spark, _distinct_lines(spark, data_dir))
    return spark.read.parquet(f"{target}/records")


def access_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not valid combined or common format, verbatim."""
    return lines_source.rejected_lines(_distinct_lines(spark, data_dir))


def access_lines_common_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines as access-log records with method, URI and protocol split out."""
    return views.access_log(lines_source.parse_lines(_distinct_lines(spark, data_dir)), keys=LINE_KEYS)


def access_line_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four counters backfilled from the server log lines in one batch."""
    events = lines_source.as_events(lines_source.parse_lines(_distinct_lines(spark, data_dir)))
    return counters.log_counters(events, inputs.ip_lookup(spark, data_dir), lookup_checked=True)


# The same results in SQL over the raw ``access_lines`` table, as an independent check.
# RE2 form of the line pattern: a backslash and the character after it are one sequence.
COMBINED_LINE_RE2 = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "((?:[^"\\]|\\(?s:.))*)" ([0-9]{3}) ([0-9]+|-)'
    r'(?: "((?:[^"\\]|\\(?s:.))*)" "((?:[^"\\]|\\(?s:.))*)")?$'
)

LOAD_ACCESS_LINES_ONCE_SQL = """
SELECT DISTINCT file, line_no, line FROM access_lines
"""

_DISTINCT_LINES_SQL = "(SELECT DISTINCT file, line_no, line FROM access_lines)"

PARSE_ACCESS_LINES_SQL = f"""
WITH lines AS (SELECT * FROM {_DISTINCT_LINES_SQL} WHERE regexp_full_match(line, '{COMBINED_LINE_RE2}')),
g AS (
  SELECT file, line_no, line,
    regexp_extract(line, '{COMBINED_LINE_RE2}', ['ip', 'ident', 'usr', 'dt', 'req', 'st', 'sz', 'ref', 'ag']) AS m
  FROM lines
)
SELECT file, line_no, m.ip AS ipAddress,
  CASE WHEN m.ident <> '-' THEN m.ident END AS clientId,
  CASE WHEN m.usr <> '-' THEN m.usr END AS userId,
  m.dt AS dateTime,
  replace(m.req, '\\"', '"') AS requestURI,
  CAST(m.st AS INTEGER) AS responseCode,
  CASE WHEN m.sz = '-' THEN 0 ELSE TRY_CAST(m.sz AS BIGINT) END AS contentSize,
  CASE WHEN suffix(line, '"') THEN replace(m.ref, '\\"', '"') END AS referrer,
  CASE WHEN suffix(line, '"') THEN replace(m.ag, '\\"', '"') END AS useragent
FROM g
"""

ACCESS_LINE_REJECTS_SQL = f"""
SELECT file, line_no, line FROM {_DISTINCT_LINES_SQL}
WHERE NOT regexp_full_match(line, '{COMBINED_LINE_RE2}')
"""

ACCESS_LINES_COMMON_LOG_SQL = f"""
SELECT file, line_no, ipAddress, clientId, userId, dateTime,
       string_split(requestURI, ' ')[1] AS method, string_split(requestURI, ' ')[2] AS requestURI,
       string_split(requestURI, ' ')[3] AS protocol, responseCode, contentSize
FROM ({PARSE_ACCESS_LINES_SQL})
"""


def _line_counters_sql() -> str:
    from logtally.plans.events import PAGE_SQL_EXPR, PREFIX_SQL_EXPR
    from logtally.plans.lookup import LOAD_IP_LOOKUP_SQL

    keyed = f"""(
SELECT k.*, CASE WHEN k.prefix IS NOT NULL THEN coalesce(l.country, 'unknown country') END AS country
FROM (SELECT e.*, {PAGE_SQL_EXPR} AS page, {PREFIX_SQL_EXPR} AS prefix
      FROM (SELECT CASE WHEN ipAddress = '-' THEN '' ELSE ipAddress END AS ipv4, requestURI AS requestUri,
                   responseCode AS status, referrer FROM ({PARSE_ACCESS_LINES_SQL})) e) k
LEFT JOIN ({LOAD_IP_LOOKUP_SQL}) l ON l.prefix = k.prefix)"""
    return f"""
SELECT metric, key, count(*) AS count FROM (
  SELECT 'page_views' AS metric, page AS key FROM {keyed} WHERE page IS NOT NULL
  UNION ALL SELECT 'status_counter', CAST(status AS VARCHAR) FROM {keyed}
  UNION ALL SELECT 'referrer_counter', referrer FROM {keyed} WHERE referrer IS NOT NULL
  UNION ALL SELECT 'visits_by_country', country FROM {keyed} WHERE country IS NOT NULL
) GROUP BY metric, key
"""


ACCESS_LINE_COUNTERS_SQL = _line_counters_sql()
