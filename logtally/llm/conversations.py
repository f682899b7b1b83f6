"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Chats are often forked from one another, so a store of them repeats the same
first turns over and over.  The trie has a node for each distinct sequence of
first turns.  It is found in two steps:

1. Conversations are cut into blocks of ``BLOCK_TURNS`` turns, and grouped by
   the digest of everything up to a block's end.  Copies, and long openings that
   many conversations share, collapse here, one row per block.
2. Only where several different blocks follow the same opening are single turns
   compared, to find the turn at which they part.

All figures of a subtree are sums over conversations, so no level of the trie
waits for the one below.  The smallest conversation of a node also has all
nodes below it that it reaches; each node is so counted once, for its smallest
conversation.  Digests have 128 bits; texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import stored

BLOCK_TURNS = 4
#: Conversations are forked from the first one of each hundred, after up to five turns.
FAMILY = 100
HEADS = 6
#: At most this many nodes have more than a 1000th of all nodes as children.
CROWDED = 1000


def forked(turns: DataFrame, family: int = FAMILY, heads: int = HEADS) -> DataFrame:
    """Conversations that continue the first of their family, from rows (conv_id, turn, one, two, chars).

    Conversation c starts with the first ``crc32(c) % heads`` turns of
    conversation ``c - c % family``, followed by its own turns after as many.
    Gives rows (conv_id, part, place, one, two, chars), in that order within a
    conversation.  Each conversation also has a row of part 0 that is no turn,
    so one without any turn stays.
    """
    head = F.crc32(F.col("conv_id").cast("string")) % heads
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "one", "two")
    turns = stored(turns.select("conv_id", F.row_number().over(in_order).alias("place"), "one", "two", "chars"), "conversation-turns")
    chats = turns.select("conv_id").distinct()
    first = turns.select(F.col("conv_id").alias("origin"), "place", "one", "two", "chars").where(F.col("place") < heads)
    opened = chats.select("conv_id", (F.col("conv_id") - F.col("conv_id") % family).alias("origin"), head.alias("head")).join(first, "origin")
    opened = opened.where("place <= head").select("conv_id", F.lit(1).alias("part"), "place", "one", "two", "chars")
    own = turns.where(F.col("place") > head).select("conv_id", F.lit(2).alias("part"), "place", "one", "two", "chars")
    zero = F.lit(0).cast("long")
    start = chats.select("conv_id", F.lit(0).alias("part"), F.lit(0).alias("place"), zero.alias("one"), zero.alias("two"), zero.alias("chars"))
    return start.unionByName(opened).unionByName(own)


def _steps(rows: DataFrame) -> DataFrame:
    """One row per conversation and depth: conv_id, total, longest and the struct ``step``.

    A step is the node reached (a digest of all turns so far), its parent, its
    depth, the characters of its last turn and those before it.  ``total`` and
    ``longest`` are the characters and turns of the whole conversation.  Only
    hashes and lengths are put in order here, one conversation at a time.
    """
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, 0)
    deep = rows.withColumn("depth", F.row_number().over(whole.orderBy("part", "place")).cast("long") - 1)
    digest = [F.bit_xor(F.xxhash64(part, "depth")).over(so_far).alias(part) for part in ("one", "two")]
    deep = deep.select(
        "conv_id", "part", "place", "depth", "chars", F.struct(*digest).alias("node"), (F.sum("chars").over(so_far) - F.col("chars")).alias("before"),
        F.sum("chars").over(whole).alias("total"), F.max("depth").over(whole).alias("longest"),
    )
    parent = F.lag("node").over(whole.orderBy("part", "place"))
    return deep.withColumn("parent", parent).select("conv_id", "total", "longest", F.struct("depth", "node", "parent", "chars", "before").alias("step"))


def _by_step(blocks: DataFrame, **totals: Column) -> DataFrame:
    """Totals for each step of the blocks; only steps of blocks with siblings need to be grouped."""
    rows = blocks.select("*", F.explode("steps").alias("step"))
    rows = rows.select("alone", "step", *[amount.alias(name) for name, amount in totals.items()])
    merge = {"conv_id": F.min, "longest": F.max}
    merged = [merge.get(name, F.sum)(name).alias(name) for name in totals]
    return rows.where("alone").drop("alone").unionByName(rows.where("not alone").groupBy("step").agg(*merged))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node that follow each other as one piece of text, from sorted rows (one, two, conv_id)."""
    for batch in batches:
        out = []
        for (one, two), rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[:2]):
            ids = [r[2] for r in rows]
            out.append((one, two, ids[0], ",".join(map(str, ids))))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["one", "two", "first", "ids"])


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's pieces, from sorted rows (one, two, first, ids), one piece in memory at a time."""

    def row(key: tuple, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], names=["one", "two", "ends"])

    key, digest = None, None
    for batch in batches:
        done = []
        for one, two, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (one, two) == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append(row(key, digest))
            key, digest = (one, two), hashlib.sha256(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if key:
        yield row(key, digest)


def id_digests(ends: DataFrame) -> DataFrame:
    """Rows (node, ends): the SHA-256 of the ascending, comma-joined ids of each node, from rows (node, conv_id).

    A hash needs its input in order.  So that a node with very many ids is no
    heavy task, many tasks sort and join the ids, and the last one only hashes
    the pieces.
    """
    rows = ends.select("node.one", "node.two", "conv_id").repartitionByRange("one", "two", "conv_id").sortWithinPartitions("one", "two", "conv_id")
    pieces = rows.mapInArrow(_joined_ids, "one long, two long, first long, ids string")
    pieces = pieces.repartition("one", "two").sortWithinPartitions("one", "two", "first")
    return pieces.mapInArrow(_hashed_ids, "one long, two long, ends string").select(F.struct("one", "two").alias("node"), "ends")


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id.  The few nodes with very many children are sent to the children instead of meeting them in one task."""
    known = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = nodes.count() // CROWDED
    crowded = known.where(F.col("n_children") > limit).drop("n_children").withColumnRenamed("parent_conv_id", "near")
    nodes = nodes.join(F.broadcast(crowded), "parent", "left")  # fewer than CROWDED rows
    rest = nodes.where("near is null").join(known.where(F.col("n_children") <= limit).drop("n_children"), "parent", "left")
    return rest.drop("near").unionByName(nodes.where("near is not null").withColumnRenamed("near", "parent_conv_id"))


def prefix_trie(rows: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie of conversations given as by :func:`forked`, one row per node.

    conv_id (its smallest conversation), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (characters that storing shared turns
    once would save in the subtree) and ends_sha256 (of the ids that end here).
    """
    steps = _steps(rows)
    block = F.ceil(F.col("step.depth") / block_turns)  # the root is a block of its own
    cut = steps.groupBy("conv_id", block.alias("block")).agg(
        F.max("total").alias("total"), F.max("longest").alias("longest"), F.array_sort(F.collect_list("step")).alias("steps")  # at most block_turns
    )
    cut = stored(cut.select("conv_id", "total", "longest", "steps", F.element_at("steps", -1)["node"].alias("end")), "conversation-blocks")

    blocks = cut.groupBy("end").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("longest").alias("longest"),
        F.sum("total").alias("total"), F.any_value("steps").alias("steps"),
    )
    blocks = stored(blocks, "distinct-blocks")
    alone = blocks.groupBy(F.get("steps", F.lit(0))["parent"].alias("start")).agg(F.count("*").alias("n"), F.min("end").alias("end"))
    blocks = blocks.join(alone.where("n = 1").select("end", F.lit(True).alias("alone")), "end", "left").withColumn("alone", F.coalesce("alone", F.lit(False)))
    blocks = stored(blocks, "blocks-with-siblings")
    found = _by_step(blocks, n_convs=F.col("n_convs"), conv_id=F.col("conv_id"), longest=F.col("longest"), total=F.col("total"))
    found = stored(found.select("step.*", "n_convs", "conv_id", "longest", "total"), "trie-nodes")

    # A conversation stands for the nodes where it is the smallest: those from some depth on, or none.
    stands = found.groupBy("conv_id").agg(F.min("before").alias("stands_after"), F.max((F.col("depth") == F.col("longest")).cast("long")).alias("leaf"))
    counted = cut.select("conv_id", "end", "total").join(stands, "conv_id").groupBy("end").agg(
        F.sum(F.col("total") - F.col("stands_after")).alias("once"), F.sum("leaf").alias("leaves"),
        F.min(F.struct("conv_id", "stands_after")).alias("smallest"),
    )
    counted = blocks.select("end", "alone", "steps", F.col("conv_id").alias("of")).join(counted, "end")
    its_own = F.when(F.col("smallest.conv_id") == F.col("of"), F.greatest(F.col("step.before") - F.col("smallest.stands_after"), F.lit(0))).otherwise(0)
    subtrees = _by_step(counted, once=F.col("once") - its_own, leaves=F.col("leaves")).select("step.node", "once", "leaves")

    children = found.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    last = cut.select("conv_id", "longest", F.element_at("steps", -1).alias("step")).where("step.depth = longest").select("step.node", "conv_id")
    nodes = found.join(subtrees, "node", "left").join(children, "node", "left").join(id_digests(last), "node", "left")
    zero = F.lit(0).cast("long")
    saved = F.col("total") - F.col("n_convs") * F.col("before") - F.coalesce("once", zero)
    nodes = nodes.select(
        "node", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", zero).alias("n_children"), F.coalesce("leaves", zero).alias("n_leaves"),
        saved.alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    return _with_parent(stored(nodes, "counted-nodes")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, one, two, chars): two hashes and the length of each turn.

    A null role or text counts as empty, and rows without a conv_id belong to no
    conversation.  Of equal turn numbers, the smaller role comes first, then the
    smaller hash; repeated rows are repeated turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashes = F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two")
    return conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), *hashes, F.length(text).cast("long").alias("chars"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of the stored conversations, each forked from the first of its family."""
    return prefix_trie(forked(hashed_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))))
