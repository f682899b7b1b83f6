"""Jobs over the address-prefix lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.sources import lookup
from logtally.sources.tables import IP_PREFIXES, read_table


#: The jobs of this module, each taking (spark, data_dir).
JOBS = (
    "load_ip_lookup",
    "ip_lookup_rejects",
    "lookup_duplicate_prefixes",
)


def load_ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One country per two-octet prefix; the last valid line for a prefix wins."""
    return lookup.load_ip_lookup(read_table(spark, data_dir, IP_PREFIXES))


def ip_lookup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup lines that are not a valid prefix-country pair, for repair."""
    return lookup.lookup_rejects(read_table(spark, data_dir, IP_PREFIXES))


def lookup_duplicate_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefixes defined by more than one valid line and the country that wins."""
    return lookup.lookup_duplicate_prefixes(read_table(spark, data_dir, IP_PREFIXES))


# The same results in SQL over the raw ``ip_prefixes`` table, as an independent check.
VALID_LOOKUP_LINES_SQL = """
WITH split_lines AS (
  SELECT line_no, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM ip_prefixes
)
SELECT line_no, parts[1] AS prefix, parts[2] AS country FROM split_lines
WHERE len(parts) = 2 AND length(parts[1]) > 0 AND length(parts[2]) > 0
"""

LOAD_IP_LOOKUP_SQL = f"""
SELECT prefix, arg_max(country, line_no) AS country
FROM ({VALID_LOOKUP_LINES_SQL}) GROUP BY prefix
"""

IP_LOOKUP_REJECTS_SQL = """
WITH split_lines AS (
  SELECT line_no, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM ip_prefixes
)
SELECT line_no, line, CAST(len(parts) AS INTEGER) AS tokens FROM split_lines
WHERE NOT (len(parts) = 2 AND length(parts[1]) > 0 AND length(parts[2]) > 0)
"""

LOOKUP_DUPLICATE_PREFIXES_SQL = f"""
SELECT prefix, count(*) AS lines, count(DISTINCT country) AS countries,
       arg_max(country, line_no) AS winner, min(line_no) AS first_line, max(line_no) AS last_line
FROM ({VALID_LOOKUP_LINES_SQL}) GROUP BY prefix HAVING count(*) >= 2
"""
