"""How visitors and producers behave over time: visits, returning clients, silent intervals, lost late events.

Anything that needs time order works in blocks of time first and then joins the
blocks' edges, so no task ever sorts all events of one client or of the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800
#: Length of a micro-batch interval, and of the slide of the windowed counts.
INTERVAL_SECONDS = 5
WINDOW_SECONDS = 30
WATERMARK_SECONDS = 600
DAY_SECONDS = 86_400


def interval_of(time: Column, seconds: int = INTERVAL_SECONDS) -> Column:
    """Number of the interval of ``seconds`` since 1970-01-01 UTC that ``time`` lies in."""
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000)).cast("long")


def _day(interval: str) -> Column:
    return F.floor(F.col(interval) * INTERVAL_SECONDS / DAY_SECONDS)


def idle_stretches(busy: DataFrame) -> DataFrame:
    """The longest stretches without messages, from the numbers of busy intervals (interval)."""
    busy = busy.select("interval").distinct().withColumn("day", _day("interval"))
    within = busy.select("interval", F.lag("interval").over(Window.partitionBy("day").orderBy("interval")).alias("before"))
    days = busy.groupBy("day").agg(F.min("interval").alias("interval"), F.max("interval").alias("last"))
    across = days.select("interval", F.lag("last").over(Window.orderBy("day")).alias("before"))  # one row per day
    idle = within.unionByName(across).where(F.col("interval") - F.col("before") > 1)
    return idle.select(
        F.timestamp_seconds((F.col("before") + 1) * INTERVAL_SECONDS).alias("idle_from"),
        F.timestamp_seconds(F.col("interval") * INTERVAL_SECONDS).alias("idle_until"),
        (F.col("interval") - F.col("before") - 1).alias("intervals"),
    )


def retention(events: DataFrame) -> DataFrame:
    """Clients back on each later day, by the day they were first seen, from rows (clientId, day as a date)."""
    # One set of days per client, however many events it has.
    clients = events.groupBy("clientId").agg(F.collect_set("day").alias("days"))
    visits = clients.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = visits.groupBy("first", F.datediff("day", "first").cast("long").alias("days_after")).agg(F.count("*").alias("clients"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("clients"))).over(Window.partitionBy("first"))
    counts = counts.withColumn("cohort", cohort)
    return counts.select(
        F.date_format("first", "yyyy-MM-dd").alias("first_day"), "days_after", "clients", "cohort", (F.col("clients") / F.col("cohort")).alias("share")
    )


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each client's visits, from rows (clientId, event_time, partition, offset, referrer, page).

    A new session starts more than ``gap_seconds`` after the client's previous
    event.  Sessions are found within each hour first; only their edges, a few
    per client and hour, are then put in order to join those that go on.
    """
    gap = gap_seconds * 1_000_000
    placed = events.select("*", F.unix_micros("event_time").alias("at"), interval_of(F.col("event_time"), 3600).alias("hour"))
    in_hour = Window.partitionBy("clientId", "hour").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(in_hour) > gap, F.lit(True))
    numbered = placed.withColumn("opens", opens.cast("int")).withColumn("piece", F.sum("opens").over(in_hour)).drop("opens")
    pieces = numbered.groupBy("clientId", "hour", "piece").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    in_order = Window.partitionBy("clientId").orderBy("low")
    first = F.coalesce(F.col("low") - F.lag("high").over(in_order) > gap, F.lit(True))
    pieces = pieces.withColumn("start", F.when(first, F.col("low")))
    pieces = pieces.select("clientId", "hour", "piece", F.last("start", ignorenulls=True).over(in_order).alias("start"))

    order = F.struct("at", "partition", "offset")
    paged = F.when(F.col("page").isNotNull(), order)
    found = numbered.join(pieces, ["clientId", "hour", "piece"]).groupBy("clientId", "start").agg(
        F.max("event_time").alias("session_end"), F.count("*").alias("events"), F.count_distinct("page").alias("pages"),
        F.min_by("referrer", order).alias("entry_referrer"), F.min_by("page", paged).alias("entry_page"), F.max_by("page", paged).alias("exit_page"),
    )
    return found.select(
        "clientId", F.timestamp_micros("start").alias("session_start"), "session_end", "events", "pages", "entry_referrer", "entry_page", "exit_page"
    )


def dropped_by_watermark(events: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Events per partition and hour, and how many arrive after all their windows closed, from rows (partition, message_time, event_time).

    Messages arrive in batches of one interval.  A batch's watermark is the
    latest event time of all earlier batches less the delay.
    """
    counted = events.groupBy("partition", interval_of(F.col("message_time")).alias("batch"), interval_of(F.col("event_time")).alias("slide")).agg(
        F.count("*").alias("events"), F.max(F.unix_micros("event_time")).alias("latest")
    )
    batches = counted.groupBy("batch").agg(F.max("latest").alias("latest")).withColumn("day", _day("batch"))
    earlier = (Window.unboundedPreceding, -1)
    days = batches.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*earlier)).alias("before"))  # one row per day
    same_day = F.max("latest").over(Window.partitionBy("day").orderBy("batch").rowsBetween(*earlier))
    marks = batches.withColumn("same_day", same_day).join(days, "day")
    marks = marks.select("batch", (F.greatest("same_day", "before") - delay_seconds * 1_000_000).alias("watermark"))
    closed = (F.col("slide") * INTERVAL_SECONDS + WINDOW_SECONDS) * 1_000_000 <= F.col("watermark")
    hour = F.timestamp_seconds(F.floor(F.col("slide") * INTERVAL_SECONDS / 3600) * 3600)
    return counted.join(marks, "batch").groupBy("partition", hour.alias("hour")).agg(
        F.sum("events").alias("events"), F.sum(F.when(closed, F.col("events")).otherwise(0)).alias("dropped")
    )
