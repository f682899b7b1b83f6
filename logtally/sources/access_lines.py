"""Raw web-server log lines in combined (or common) log format.

A valid line is, in full::

    address ident user [time] "request" status size ["referrer" "agent"]

with single spaces between fields, ``address``, ``ident`` and ``user`` runs of
non-space characters, no ``]`` inside the brackets, a three-digit status and a
size of digits or ``-``.  Inside quotes a backslash and the character after
it form one sequence: ``\\"`` stands for a quote, other sequences stay as
written.  Parsing is one anchored Java regex per
field, evaluated inside Spark's generated code; lines that do not match are
rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One quoted field: runs of ordinary characters or a backslash with the
# character after it (so \" never closes the field).  Possessive quantifiers
# keep long fields cheap and free of backtracking.
_QUOTED = r'"((?:[^"\\]++|\\[\s\S])*+)"'
COMBINED_LINE_REGEX = (
    r"^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "
    + _QUOTED
    + r" ([0-9]{3}) ([0-9]+|-)(?: "
    + _QUOTED
    + " "
    + _QUOTED
    + r")?\z"
)
_GROUPS = {
    "ipAddress": 1, "ident": 2, "user": 3, "dateTime": 4, "request": 5,
    "status": 6, "size": 7, "referrer": 8, "agent": 9,
}


UNDATED = "undated"


def file_day(file_col: str = "file"):
    """The day a log file covers, from its ``...YYYY-MM-DD`` name; 'undated' when the name has none."""
    day = F.regexp_extract(F.col(file_col), r"([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1)
    return F.when(day != "", day).otherwise(F.lit(UNDATED))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file, line_no) once; redelivered copies of a line collapse."""
    return lines.dropDuplicates(["file", "line_no"]).select("file", "line_no", "line")


def is_valid_line(line_col: str = "line"):
    return F.col(line_col).rlike(COMBINED_LINE_REGEX)


def _group(name: str):
    return F.regexp_extract(F.col("line"), COMBINED_LINE_REGEX, _GROUPS[name])


def _unescape(col):
    return F.regexp_replace(col, r'\\"', '"')


def _dash_null(col):
    return F.when(col != F.lit("-"), col)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as combined-log records keyed by (file, line_no); invalid ones dropped."""
    valid = lines.where(is_valid_line())
    has_tail = F.col("line").endswith('"')
    size = _group("size")
    return valid.select(
        "file",
        "line_no",
        _group("ipAddress").alias("ipAddress"),
        _dash_null(_group("ident")).alias("clientId"),
        _dash_null(_group("user")).alias("userId"),
        _group("dateTime").alias("dateTime"),
        _unescape(_group("request")).alias("requestURI"),
        _group("status").cast("int").alias("responseCode"),
        F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")).alias("contentSize"),
        F.when(has_tail, _unescape(_group("referrer"))).alias("referrer"),
        F.when(has_tail, _unescape(_group("agent"))).alias("useragent"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither combined nor common format, verbatim."""
    return lines.where(~is_valid_line()).select("file", "line_no", "line")


def as_events(parsed: DataFrame) -> DataFrame:
    """Parsed lines under event field names, so they count like topic events.

    The address '-' is treated as empty; a line without referrer keeps a null
    referrer and is left out of the referrer counter only.
    """
    return parsed.select(
        "file",
        "line_no",
        F.when(F.col("ipAddress") == "-", F.lit("")).otherwise(F.col("ipAddress")).alias("ipv4"),
        F.col("requestURI").alias("requestUri"),
        F.col("responseCode").alias("status"),
        "referrer",
    )
