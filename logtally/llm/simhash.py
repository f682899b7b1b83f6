"""Near-duplicate documents by SimHash fingerprints.

Fingerprints link when at most ``MAX_BITS`` of their 64 bits differ.  Links are
found on a grid: a fingerprint maps to the bit counts of its 32 two-bit
segments, and the Manhattan distance between two such vectors is never above
the number of differing bits.  The segments form eight groups.  If the distance
is at most four, at least four groups have equal counts, so linked fingerprints
share one of the 70 cells that four groups' counts make.  Within a cell the
fingerprints themselves are compared.

A cell emits only enough links to connect what is connected, never all pairs,
and a crowded cell is compared in pairs of blocks, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored
from logtally.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Groups of segments whose counts must be equal for a shared cell.  More make finer and more numerous cells.
EQUAL_GROUPS = 4
#: Cells with more fingerprints than this are compared block by block.
BLOCK = 4096


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    Bit i is 1 if it is set in more than half of the hashes of the text's
    shingles.  A text with fewer words than a shingle is one shingle; without
    words its fingerprint is 0.
    """
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = ends - sizes, ends[min(shingle_words, len(words)) - 1 :]
    total, ones = len(ends), np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[i:j], 42) for i, j in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text; 0 for null."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return compute(text)


def _cells(print_: Column, max_bits: int) -> Column:
    """Every grid cell of a fingerprint, as the bit counts of all segments outside the chosen groups blanked out."""
    alternate, groups = 0x5555555555555555, max_bits + EQUAL_GROUPS
    shifted = F.shiftrightunsigned(print_, 1)
    one, two = (both.bitwiseAND(F.lit(alternate)) for both in (print_.bitwiseXOR(shifted), print_.bitwiseAND(shifted)))
    counts = F.shiftleft(two, 1).bitwiseOR(one)  # every two-bit field holds the number of its own bits
    members = [sum(3 << 2 * segment for segment in range(32) if segment % groups == g) for g in range(groups)]
    masks = [sum(members[g] for g in chosen) for chosen in combinations(range(groups), EQUAL_GROUPS)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in signed]), lambda mask: counts.bitwiseAND(mask))


def spanning_links(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints within equal, adjacent ``cell`` numbers: as few links as connect what is linked."""
    root, found = np.arange(len(cell)), []
    at, lag = np.arange(len(cell)), 0
    while True:
        lag += 1
        at = at[at + lag < len(cell)]
        at = at[cell[at] == cell[at + lag]]
        if not len(at):
            return found
        apart = at[root[at] != root[at + lag]]
        near = apart[np.bitwise_count(prints[apart] ^ prints[apart + lag]) <= max_bits]
        if not len(near):
            continue
        for i, j in zip(near.tolist(), (near + lag).tolist()):
            a, b = i, j
            while root[a] != a:
                a = int(root[a])
            while root[b] != b:
                b = int(root[b])
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((i, j))
        while (root[root] != root).any():
            root = root[root]


def _link_cells(max_bits: int):
    """Links (a, b) between representatives, from rows sorted by place, each place within one partition."""
    places = ["mask", "cell", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            place = np.column_stack([held[c].to_numpy() for c in places])
            last = int(np.flatnonzero((place != place[-1]).any(axis=1))[-1]) + 1 if (place != place[-1]).any() else 0
            yield from links(held.slice(0, last), place[:last])
            held = held.slice(last)
        if held is not None:
            yield from links(held, np.column_stack([held[c].to_numpy() for c in places]))

    def links(rows: pa.Table, place: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(place) > 1:
            number = np.cumsum(np.append(0, (place[1:] != place[:-1]).any(axis=1)))
            found = np.array(spanning_links(number, rows["print"].to_numpy().view(np.uint64), max_bits), np.int64).reshape(-1, 2)
            ids = rows["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

    return run


def shared_cells(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Rows (mask, cell, print, id, blocks) for the grid cells that hold more than one fingerprint."""
    cells = prints.select("print", "id", F.posexplode(_cells(F.col("print"), max_bits)).alias("mask", "cell"))
    crowded = cells.groupBy("mask", "cell").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Spark takes the cells to be as small as the stored fingerprints and would gather them all in the driver to broadcast them.
    return cells.join(crowded.hint("merge"), ["mask", "cell"])


def print_components(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Rows (print, component) from distinct rows (print, id): the smallest id reachable over links."""
    shared = shared_cells(prints, max_bits, block)
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    paired = shared.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = paired.select("mask", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print", "id")
    placed = placed.repartition("mask", "cell", "low", "high").sortWithinPartitions("mask", "cell", "low", "high")
    components = connected_components(placed.mapInArrow(_link_cells(max_bits), "a long, b long"))
    joined = prints.join(components.hint("merge"), "id", "left")
    return joined.select("print", F.coalesce("component", "id").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, print, component): the smallest doc_id of the group of near duplicates each document is in.

    Null and empty texts have fingerprint 0 and link like any other.  Equal
    texts meet in one fingerprint before anything is compared.
    """
    found = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = stored(found.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    return found.join(print_components(prints, max_bits).hint("merge"), "print").select("doc_id", "print", "component")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near duplicates."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Repeated rows are copies like any others, so one of them stays.  Documents
    without a doc_id come last in their group, and stay if they are alone.
    """
    content = F.xxhash64("text").alias("content")
    found = stored(docs.select("doc_id", content, fingerprint(F.col("text")).alias("print")), "fingerprints")
    rows = found.groupBy("print", "doc_id", "content").agg(F.count("*").alias("n"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "content", "n")).alias("best")
    prints = stored(rows.groupBy("print").agg(best).withColumn("id", F.col("print")), "distinct-fingerprints")
    kept = prints.join(print_components(prints.select("print", "id")).hint("merge"), "print").groupBy("component").agg(F.min("best").alias("best"))
    kept = stored(kept.select(F.col("best.doc_id").alias("kept_id"), F.col("best.content").alias("kept_content"), F.col("best.n").alias("rows")), "kept-documents")
    repeated = stored(kept.where("rows > 1"), "kept-repeated-rows")

    def same(keys: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(keys["kept_id"]) & (F.xxhash64(docs["text"]) == keys["kept_content"])

    single = kept.where("rows = 1")
    left = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("kept_content"))
    dropped = rows.join(single.hint("merge"), left, "left_anti").select(F.col("doc_id").alias("kept_id"), F.col("content").alias("kept_content"))
    dropped = stored(dropped, "dropped-documents")  # shorter than the list of those that stay
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    one_each = docs.join(repeated, same(repeated)).select(doc, repeated["kept_id"], repeated["kept_content"])
    one_each = one_each.groupBy("kept_id", "kept_content").agg(F.first("doc").alias("doc")).select("doc.*")
    return docs.join(dropped, same(dropped), "left_anti").select(*docs.columns).unionByName(one_each)
