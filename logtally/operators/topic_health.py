"""Health of the topic itself: positions, holes, retries and arrival rates.

These work on raw message positions, so every message counts whether or not
its payload decodes.  One topic partition may hold a large share of all
messages, so nothing here sorts or windows a whole partition in one task:
offset order is handled in bounded blocks of offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.timefmt import utc_second
from logtally.operators.joins import bounded_broadcast
from logtally.session import stored_copy

#: Offsets per block when offset order matters; a block is sorted by one task.
OFFSET_BLOCK = 1 << 20
#: Offsets that one of Spark's bitmaps holds.
BITMAP_OFFSETS = 1 << 15
#: The ingestion cap: messages per second per partition.
RATE_CAP_PER_SECOND = 500


def partition_positions(messages: DataFrame) -> DataFrame:
    """Next offset to read per partition: its largest offset plus one."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("offset"))


def advance_positions(stored: DataFrame, reached: DataFrame) -> DataFrame:
    """Per partition the larger of two (partition, offset) positions; never backwards.

    One row per partition present on either side.
    """
    both = stored.select("partition", "offset").unionByName(reached.select("partition", "offset"))
    return both.groupBy("partition").agg(F.max("offset").alias("offset"))


def upsert_positions(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored positions moved forward past every message of ``messages``."""
    return advance_positions(stored, partition_positions(messages))


def unread_messages(messages: DataFrame, start: DataFrame | None, until: DataFrame) -> DataFrame:
    """Messages from the ``start`` positions (the beginning where there is none) up to those of ``until``.

    A partition without an ``until`` position is not read.  The smallest and
    largest offset wanted reach the scan as plain filters, so files and row
    groups read before are skipped.
    """
    ranges = until.select("partition", F.col("offset").alias("_until"))
    if start is None:
        ranges = ranges.withColumn("_start", F.lit(0).cast("bigint"))
    else:
        ranges = ranges.join(start.select("partition", F.col("offset").alias("_start")), "partition", "left")
        ranges = ranges.withColumn("_start", F.coalesce("_start", F.lit(0)))
    ranges = ranges.where(F.col("_start") < F.col("_until"))
    first, last = ranges.agg(F.min("_start"), F.max("_until")).first()
    if first is None:
        return messages.limit(0)
    wanted = messages.where((F.col("offset") >= first) & (F.col("offset") < last))
    inside = (F.col("offset") >= F.col("_start")) & (F.col("offset") < F.col("_until"))
    return wanted.join(bounded_broadcast(ranges), "partition").where(inside).drop("_start", "_until")


def offset_gaps(messages: DataFrame, block: int = BITMAP_OFFSETS) -> DataFrame:
    """Holes in each partition's offsets: gap_from, gap_until (exclusive), missing.

    Each block of ``block`` offsets (at most ``BITMAP_OFFSETS``) becomes a bitmap
    of those present, merged before and after the shuffle, so no offset is
    shuffled itself.  Only bitmaps with a hole are looked into.  The gap between
    neighbouring blocks follows from their smallest and largest offsets.
    """
    number = F.floor(F.col("offset") / F.lit(block))
    at = F.col("offset") - number * block
    blocks = messages.groupBy("partition", number.alias("block")).agg(
        F.bitmap_construct_agg(at).alias("bits"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )

    def present(offset: Column) -> Column:
        place = (offset - F.col("block") * block).cast("int")
        byte = F.conv(F.hex(F.substr("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, place % 8) == 1

    holed = blocks.where(F.bitmap_count("bits") < F.col("hi") - F.col("lo") + 1)
    missing = holed.select("*", F.filter(F.sequence("lo", "hi"), lambda o: ~present(o)).alias("missing"))
    starts = F.filter("missing", lambda o: present(o - 1))
    ends = F.transform(F.filter("missing", lambda o: present(o + 1)), lambda o: o + 1)
    gaps = F.arrays_zip(starts.alias("gap_from"), ends.alias("gap_until"))
    within = missing.select("partition", F.explode(gaps).alias("gap")).select("partition", "gap.gap_from", "gap.gap_until")
    across = (
        blocks.select(
            "partition", "lo", F.lag("hi").over(Window.partitionBy("partition").orderBy("block")).alias("prev_hi")
        )
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select("partition", (F.col("prev_hi") + 1).alias("gap_from"), F.col("lo").alias("gap_until"))
    )
    return within.unionByName(across).withColumn("missing", F.col("gap_until") - F.col("gap_from"))


def _payloads(messages: DataFrame) -> DataFrame:
    """Non-null payloads by length and SHA-256 digest.

    Only 40 bytes per message are shuffled however large the payloads are;
    equal payloads always share a digest.
    """
    return messages.where(F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", F.length("value").alias("size"), F.unhex(F.sha2("value", 256)).alias("digest")
    )


def repeated_deliveries(messages: DataFrame) -> DataFrame:
    """The (partition, offset) of every message whose payload an earlier offset of its partition carried.

    Payloads sent more than once are few: they are stored, and once their
    number is checked, found again among all messages without a shuffle.
    """
    keyed, payload = _payloads(messages).drop("timestamp"), ["partition", "size", "digest"]
    groups = keyed.groupBy(*payload).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    repeated = stored_copy(groups.where(F.col("first") < F.col("last")).drop("last"), "repeated-payloads")
    later = keyed.join(bounded_broadcast(repeated), payload).where(F.col("offset") > F.col("first"))
    return later.select("partition", "offset")


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads sent at two or more offsets of one partition (producer retries)."""
    groups = _payloads(messages).groupBy("partition", "size", "digest").agg(
        F.min("offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    return groups.where(F.col("first_offset") < F.col("last_offset")).select(
        "partition",
        "first_offset",
        "copies",
        "last_offset",
        ((F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(1000)).cast("long").alias("span_ms"),
    )


def peak_partition_rates(messages: DataFrame, cap: int = RATE_CAP_PER_SECOND) -> DataFrame:
    """Each partition's busiest arrival second and whether it exceeds ``cap``."""
    per_second = messages.groupBy("partition", utc_second(F.col("timestamp")).alias("second")).agg(
        F.count(F.lit(1)).alias("records")
    )
    peak = per_second.groupBy("partition").agg(
        F.min_by(F.struct("second", "records"), F.struct((-F.col("records")).alias("r"), F.col("second"))).alias("p")
    )
    return peak.select(
        "partition",
        F.col("p.second").alias("peak_second"),
        F.col("p.records").alias("peak_records"),
        (F.col("p.records") > F.lit(cap)).alias("over_cap"),
    )


def late_event_counts(timed: DataFrame) -> DataFrame:
    """Per partition: events, unparsed times and how many arrive over 1 min, 1 h, 1 day late."""
    lag = F.col("lag_seconds")
    return timed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_time").isNull()).alias("unparsed"),
        F.count_if(lag > 60).alias("late_1m"),
        F.count_if(lag > 3600).alias("late_1h"),
        F.count_if(lag > 86400).alias("late_1d"),
        F.max(lag).alias("max_lag_seconds"),
    )


def offset_ranks(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``rank``: the 1-based position of each message's offset within its partition.

    Ranks are numbered inside blocks of ``block`` offsets and shifted by the
    number of offsets in earlier blocks of the same partition (a small table
    of per-block counts), so no task ever orders a whole partition.
    """
    keyed = messages.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    sizes = keyed.groupBy("partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "partition",
        "_block",
        (F.sum("_n").over(Window.partitionBy("partition").orderBy("_block")) - F.col("_n")).alias("_before"),
    )
    inside = Window.partitionBy("partition", "_block").orderBy("offset")
    ranked = keyed.withColumn("_within", F.row_number().over(inside))
    return (
        ranked.join(before, ["partition", "_block"])
        .withColumn("rank", F.col("_before") + F.col("_within"))
        .drop("_block", "_before", "_within")
    )
