"""Per-event derived columns: product page, network prefix, country, event time.

Each function adds columns to a DataFrame of decoded events and keeps every
row, so the same event can count in one metric and be left out of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.address import UNKNOWN_COUNTRY, network_prefix
from logtally.functions.request import page_of_request
from logtally.functions.timefmt import lag_seconds, parse_common_log_time
from logtally.operators.joins import bounded_broadcast


def with_page(events: DataFrame, request_col: str = "requestUri") -> DataFrame:
    """Add ``page``; null for an empty request line or one without a product part."""
    req = F.col(request_col)
    return events.withColumn("page", F.when(F.length(req) > 0, page_of_request(req)))


def with_prefix(events: DataFrame, address_col: str = "ipv4") -> DataFrame:
    """Add ``prefix``, the two-octet lookup key; null for an empty or short address."""
    addr = F.col(address_col)
    return events.withColumn("prefix", F.when(F.length(addr) > 0, network_prefix(addr)))


def _join_lookup(events: DataFrame, lookup: DataFrame, checked: bool) -> DataFrame:
    """Left-join the lookup on the exact prefix text; adds ``_lookup_prefix`` and ``_lookup_country``."""
    dim = lookup.select(F.col("prefix").alias("_lookup_prefix"), F.col("country").alias("_lookup_country"))
    if not checked:
        dim = bounded_broadcast(dim)
    return events.join(dim, events["prefix"] == dim["_lookup_prefix"], "left")


def _country():
    return F.when(F.col("prefix").isNotNull(), F.coalesce(F.col("_lookup_country"), F.lit(UNKNOWN_COUNTRY)))


def with_country(events: DataFrame, lookup: DataFrame, checked: bool = False) -> DataFrame:
    """Add ``country`` by exact prefix match; a miss is 'unknown country'.

    ``events`` must have ``prefix``.  ``lookup`` holds one row per prefix.
    Rows with a null prefix keep a null country.  The lookup is broadcast when
    its size check passes; pass ``checked=True`` when the caller already checked it.
    """
    joined = _join_lookup(events, lookup, checked)
    return joined.withColumn("country", _country()).drop("_lookup_prefix", "_lookup_country")


def with_matched_country(events: DataFrame, lookup: DataFrame, checked: bool = False) -> DataFrame:
    """Like :func:`with_country`, plus ``matched``: whether the lookup had the prefix."""
    joined = _join_lookup(events, lookup, checked)
    return (
        joined.withColumn("matched", F.col("_lookup_prefix").isNotNull())
        .withColumn("country", _country())
        .drop("_lookup_prefix", "_lookup_country")
    )


def with_event_time(events: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` (null when the text is not a common-log time) and ``lag_seconds``."""
    out = events.withColumn("event_time", parse_common_log_time(F.col(text_col)))
    if "message_time" in events.columns:
        out = out.withColumn("lag_seconds", lag_seconds(F.col("message_time"), F.col("event_time")))
    return out


def status_code(status_col: str = "status"):
    """The HTTP status as decimal text, the key of the status counter."""
    return F.col(status_col).cast("string")
