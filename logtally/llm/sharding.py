"""Sharding over fixed virtual slots.

Records are hashed to a fixed number of slots, far more than there are shards.
A small stored map says which shard holds each slot.  Balancing looks only at
the bytes per slot.  Each balancing stores a new version of the map, an edit of
the one before: slots stay where they are unless their shard has grown beyond
its fair share.  So a corpus that is sharded again on the same map hardly moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored
from logtally.session import new_work_dir
from logtally.streaming.stores import BatchStore

SLOTS = 4096
SHARDS = 16
#: How far a shard may be above its fair share before some of its slots move.
TOLERANCE = 0.01


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, decided by its key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_map(slot_bytes: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """A new version of the map, rows (version, virtual_slot, shard), from rows (virtual_slot, bytes).

    With a ``previous`` map, slots keep their shard as long as it stays within
    its fair share of the bytes, and slots that are empty now stay in the map.
    All others go, largest first, to the shard with the fewest bytes.  Both
    tables have at most one row per slot, so the balancing works on one array of
    bounded length.
    """
    totals = slot_bytes.select("virtual_slot", F.col("bytes").cast("long").alias("bytes"))
    version = F.lit(1)
    if previous is None:
        slots = totals.select("*", F.lit(None).cast("int").alias("held"))
    else:
        version = F.coalesce(F.lit(previous.agg(F.max("version")).first()[0]), F.lit(0)) + 1
        slots = totals.join(previous.select("virtual_slot", F.col("shard").alias("held")), "virtual_slot", "full")
        slots = slots.withColumn("bytes", F.coalesce("bytes", F.lit(0).cast("long")))
        fair = F.sum("bytes").over(Window.partitionBy()) / shards * (1 + TOLERANCE)
        filled = F.sum("bytes").over(Window.partitionBy("held").orderBy("virtual_slot"))
        slots = slots.withColumn("held", F.when((filled <= fair) & (F.col("held") < shards), F.col("held")))

    one = slots.agg(F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "held"))).alias("slots"))
    kept = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda k: F.aggregate("slots", F.lit(0).cast("long"), lambda total, s: total + F.when(s["held"] == k, -s["less"]).otherwise(0)),
    )

    def place(done: Column, slot: Column) -> Column:
        shard = F.coalesce(slot["held"], (F.array_position(done["loads"], F.array_min(done["loads"])) - 1).cast("int"))
        added = F.when(slot["held"].isNull(), -slot["less"]).otherwise(0)
        loads = F.transform(done["loads"], lambda load, k: load + F.when(k == shard, added).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(done["shards"], F.array(shard)).alias("shards"))

    start = F.struct(F.col("kept").alias("loads"), F.array().cast("array<int>").alias("shards"))
    placed = one.withColumn("kept", kept).select("slots", F.aggregate("slots", start, place)["shards"].alias("shards"))
    pairs = placed.select(F.posexplode("slots").alias("at", "slot"), "shards")
    return pairs.select(version.cast("int").alias("version"), "slot.virtual_slot", F.get("shards", F.col("at")).alias("shard"))


def edited_map(slot_bytes: DataFrame, shards: int = SHARDS, map_root: str | None = None) -> DataFrame:
    """The map for these bytes per slot, stored as the next version in ``map_root``; a new folder starts at version 1."""
    spark = slot_bytes.sparkSession
    store = BatchStore(spark, map_root or new_work_dir(spark, "shard-map"))
    latest = store.latest_batch("versions")
    previous = None if latest is None else spark.read.parquet(f"{store.path('versions')}/batch_id={latest}")
    version = (latest or 0) + 1
    store.write_batch("versions", slot_map(slot_bytes, shards, previous).coalesce(1), version)
    return spark.read.parquet(f"{store.path('versions')}/batch_id={version}")


def _sized(docs: DataFrame) -> DataFrame:
    """Adds nothing but what sharding needs: doc_id, size in bytes plus one, checksum and slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    crc = F.crc32(text)
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), crc.alias("text_crc32"), virtual_slot(F.col("doc_id"), crc).alias("virtual_slot"))


def sharded_documents(spark: SparkSession, data_dir: str, map_root: str | None = None) -> DataFrame:
    """The shard of every document and its place there, with all shards nearly equal in bytes.

    ``slot`` numbers a shard's documents from 0 without gaps: slot by virtual
    slot, by doc_id within one.  With ``map_root`` the map kept there is edited.
    """
    rows = stored(_sized(documents(spark, data_dir)), "shard-sizes")
    totals = stored(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "slot-bytes")
    homes = edited_map(totals, map_root=map_root)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    homes = homes.join(totals, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    placed = rows.withColumn("within", within).join(F.broadcast(homes), "virtual_slot")  # at most SLOTS rows
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("first") + F.col("within")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, map_root: str | None = None) -> DataFrame:
    """The documents with the shard each belongs to; a column ``shard`` that they had is replaced.

    Repeated rows go to one shard.  With ``map_root`` the map kept there is edited.
    """
    totals = _sized(docs).groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    homes = edited_map(totals, shards, map_root).select(F.col("virtual_slot").alias("__slot"), F.col("shard").alias("__shard"))
    slot = virtual_slot(docs["doc_id"], F.crc32(F.coalesce(docs["text"], F.lit(""))))
    others = [docs[c] for c in docs.columns if c != "shard"]
    return docs.join(F.broadcast(homes), slot == F.col("__slot")).select(*others, F.col("__shard").alias("shard"))
