"""The running counters: page views, statuses, referrers, countries and minutes.

All metrics of a set of events are counted in one job: every event is turned
into ``(metric, key)`` rows with ``stack`` and counted by one group-by, so the
events are read and shuffled once rather than once per metric.  Partial
aggregation before the shuffle absorbs hot keys such as status 200 or the
referrer '-'.  An event without a page or a prefix is left out of that metric
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.errors import check_mode, fail_if
from logtally.functions.timefmt import utc_minute_text
from logtally.operators.enrich import status_code, with_country, with_event_time, with_page, with_prefix

PAGE_VIEWS = "page_views"
STATUS_COUNTER = "status_counter"
REFERRER_COUNTER = "referrer_counter"
VISITS_BY_COUNTRY = "visits_by_country"
LOG_VOLUME_BY_MINUTE = "log_volume_by_minute"

#: The four counters fed from every event, in sink order.
FOUR_METRICS = (PAGE_VIEWS, STATUS_COUNTER, REFERRER_COUNTER, VISITS_BY_COUNTRY)
#: The four plus the per-minute volume.
FIVE_METRICS = FOUR_METRICS + (LOG_VOLUME_BY_MINUTE,)


#: Event fields each metric reads.
METRIC_FIELDS = {
    PAGE_VIEWS: ("requestUri",),
    STATUS_COUNTER: ("status",),
    REFERRER_COUNTER: ("referrer",),
    VISITS_BY_COUNTRY: ("ipv4",),
    LOG_VOLUME_BY_MINUTE: ("timestamp",),
}


def fields_for(metrics, extra=()) -> tuple:
    """The event fields the chosen metrics (and ``extra``) need."""
    return tuple(sorted({f for m in metrics for f in METRIC_FIELDS[m]} | set(extra)))


def enrich_for_counters(events: DataFrame, lookup: DataFrame | None, metrics=FOUR_METRICS,
                        lookup_checked: bool = False, on_error: str = "quarantine") -> DataFrame:
    """Add the key columns the chosen metrics need.

    ``lookup_checked`` says the lookup already went through its broadcast size
    check.  With ``on_error="fail"`` a non-empty request line without a page, a
    non-empty address without a prefix or (when minutes are counted) a time
    text that does not parse fails the job; by default such an event is only
    left out of that one metric.
    """
    fail = check_mode(on_error) == "fail"
    out = events
    if PAGE_VIEWS in metrics:
        out = with_page(out)
        if fail:
            out = out.where(fail_if(
                (F.length("requestUri") > 0) & F.col("page").isNull(),
                F.concat(F.lit("request line without a page: "), F.col("requestUri")),
            ))
    if VISITS_BY_COUNTRY in metrics:
        out = with_prefix(out)
        if fail:
            out = out.where(fail_if(
                (F.length("ipv4") > 0) & F.col("prefix").isNull(),
                F.concat(F.lit("address without a prefix: "), F.col("ipv4")),
            ))
        out = with_country(out, lookup, checked=lookup_checked)
    if LOG_VOLUME_BY_MINUTE in metrics:
        out = with_event_time(out)
        if fail:
            out = out.where(fail_if(
                F.col("event_time").isNull(),
                F.concat(F.lit("event time without the common-log form: "), F.col("timestamp")),
            ))
    return out


def _key_column(metric: str):
    if metric == PAGE_VIEWS:
        return F.col("page")
    if metric == STATUS_COUNTER:
        return status_code()
    if metric == REFERRER_COUNTER:
        return F.col("referrer")
    if metric == VISITS_BY_COUNTRY:
        return F.col("country")
    if metric == LOG_VOLUME_BY_MINUTE:
        return utc_minute_text(F.col("event_time"))
    raise ValueError(f"unknown metric {metric!r}")


def metric_keys(enriched: DataFrame, metrics=FOUR_METRICS, extra=()) -> DataFrame:
    """One ``(metric, key, *extra)`` row per event and metric that has a key."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), _key_column(m).alias("key")) for m in metrics])
    )
    return (
        enriched.select(*extra, pairs.alias("mk"))
        .select("mk.metric", "mk.key", *extra)
        .where(F.col("key").isNotNull())
    )


def count_keys(keys: DataFrame, by=("metric", "key")) -> DataFrame:
    """Count rows per ``by``; the result has ``count BIGINT``."""
    return keys.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def log_counters(events: DataFrame, lookup: DataFrame, metrics=FOUR_METRICS, on_error: str = "quarantine",
                 lookup_checked: bool = False) -> DataFrame:
    """(metric, key, count) of the chosen metrics over ``events`` in one pass."""
    enriched = enrich_for_counters(events, lookup, metrics, lookup_checked=lookup_checked, on_error=on_error)
    return count_keys(metric_keys(enriched, metrics))


def page_views(events: DataFrame) -> DataFrame:
    return with_page(events).where(F.col("page").isNotNull()).groupBy("page").agg(F.count(F.lit(1)).alias("count"))


def status_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(status_code().alias("status_code")).agg(F.count(F.lit(1)).alias("count"))


def referrer_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("referrer").agg(F.count(F.lit(1)).alias("count"))


def visits_by_country(events: DataFrame, lookup: DataFrame, lookup_checked: bool = False) -> DataFrame:
    located = with_country(with_prefix(events), lookup, checked=lookup_checked)
    return located.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def log_volume_by_minute(events: DataFrame) -> DataFrame:
    timed = with_event_time(events).where(F.col("event_time").isNotNull())
    return timed.groupBy(utc_minute_text(F.col("event_time")).alias("minute")).agg(F.count(F.lit(1)).alias("count"))


def add_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored totals plus new counts per (metric, key), and how much was ``added``.

    Keys from either side survive.
    """
    none, count = F.lit(0).cast("bigint"), F.col("count").cast("bigint")
    both = stored.select("metric", "key", count.alias("count"), none.alias("added")).unionByName(
        new.select("metric", "key", count.alias("count"), count.alias("added"))
    )
    return both.groupBy("metric", "key").agg(F.sum("count").alias("count"), F.sum("added").alias("added"))


def missing_keys(metrics) -> Column | None:
    """The keys an enriched event misses, as an array of (reason, detail).

    Reasons: ``no page`` (a non-empty request line without a product part),
    ``no prefix`` (a non-empty address without two parts) and ``no event time``
    (a time text that does not parse, when minutes are counted).
    """
    checks = []
    if PAGE_VIEWS in metrics:
        checks.append(F.when((F.length("requestUri") > 0) & F.col("page").isNull(),
                             F.struct(F.lit("no page").alias("reason"), F.col("requestUri").alias("detail"))))
    if VISITS_BY_COUNTRY in metrics:
        checks.append(F.when((F.length("ipv4") > 0) & F.col("prefix").isNull(),
                             F.struct(F.lit("no prefix").alias("reason"), F.col("ipv4").alias("detail"))))
    if LOG_VOLUME_BY_MINUTE in metrics:
        checks.append(F.when(F.col("event_time").isNull(),
                             F.struct(F.lit("no event time").alias("reason"), F.col("timestamp").alias("detail"))))
    return F.array_compact(F.array(*checks)) if checks else None


def event_rejects(enriched: DataFrame, metrics) -> DataFrame | None:
    """Events that miss a key, once per missing key (see :func:`missing_keys`), in one pass over the batch."""
    missing = missing_keys(metrics)
    if missing is None:
        return None
    return enriched.select("partition", "offset", "message_time", F.explode(missing).alias("r")).select(
        "partition", "offset", "message_time", "r.reason", "r.detail"
    )
