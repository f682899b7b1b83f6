"""Exact removal of repeated byte strings by parsing documents into phrases.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier
in the corpus.  Nothing is compared pairwise and no text is cut at fixed places:

1. A rolling hash runs over each document.  Its lowest value within a string is
   the string's trigger.  Equal strings have equal triggers wherever they
   stand, and strings in a row mostly share theirs.  Such a row is a phrase.
2. The dictionary holds each distinct phrase with the document it first occurs
   in.  Every string of a later occurrence is a repeat.
3. Different phrases with one trigger may still share strings, where a repeated
   passage begins or ends.  Only the bytes of these phrases are brought together
   by trigger.  Their suffixes are sorted, and equal strings stand side by side.

Phrases whose trigger occurs once in the corpus, nearly all of fresh text, drop
out after one count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored, text_slices, utf8_bytes

LENGTH = 100
#: Bytes under the rolling hash; every string holds LENGTH - TRIGGER + 1 such windows.
TRIGGER = 32
#: Bytes of one trigger's distinct phrases whose suffixes a task sorts in memory, with about 60 bytes for each.
#: More are compared as single rows.
CROWD = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.random.default_rng(11).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """Hashes of any range of ``data`` in constant time, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_SPREAD[data] * _powers(_BASE, n)[:-1], out=self._sums[1:])
        self._back = _powers(pow(_BASE, -1, 1 << 64), n)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def of_all(self, size: int) -> np.ndarray:
        """The hash of each range of ``size`` bytes, in order."""
        return self._mixed((self._sums[size:] - self._sums[:-size]) * self._back[: len(self._sums) - size])

    @staticmethod
    def _mixed(value: np.ndarray) -> np.ndarray:
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
        return value


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def phrases(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The phrases of documents laid end to end.

    doc (position of the document), trigger, phrase (hash of all bytes that its
    strings cover), start (within the document), strings (how many start in the
    phrase), loops (equal strings may start within the phrase) and again (the
    document held the phrase before).
    """
    sizes = np.diff(bounds)
    room = np.repeat(bounds[1:], sizes) - np.arange(len(data))
    at = np.flatnonzero(room >= LENGTH)
    if not len(at):
        empty = np.zeros(0, np.int64)
        return dict.fromkeys(["doc", "trigger", "phrase", "start", "strings", "loops", "again"], empty)
    hashes = RollingHash(data)
    windows = hashes.of_all(TRIGGER)
    lowest = _lowest(windows, LENGTH - TRIGGER + 1)[at]
    new = np.append(True, (np.diff(at) > 1) | (lowest[1:] != lowest[:-1]))
    first = np.flatnonzero(new)
    strings = np.diff(np.append(first, len(at)))
    start = at[first]
    # The trigger opens a string and the next string has the same one: it must occur twice.
    loops = (windows[at] == lowest) & ~np.append(new[1:], True)
    doc = np.searchsorted(bounds, start, side="right") - 1
    phrase = hashes.of(start, start + strings + LENGTH - 1) ^ strings.astype(np.uint64)
    again = np.ones(len(start), bool)
    own = phrase * np.uint64(_BASE) ^ lowest[first] ^ doc.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    again[np.unique(own, return_index=True)[1]] = False
    return {
        "doc": doc, "trigger": lowest[first].view(np.int64), "phrase": phrase.view(np.int64), "start": start - bounds[doc],
        "strings": strings, "loops": np.logical_or.reduceat(loops, first), "again": again,
    }


PHRASES = "doc_id long, trigger long, phrase long, start int, strings int, loops boolean, again boolean"


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases from rows (doc_id, text)."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for a, b in text_slices(texts, max_rows=4096):
            found = phrases(*utf8_bytes(texts.slice(a, b - a)))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(a, b - a).take(pa.array(found["doc"])), pa.array(found["trigger"]), pa.array(found["phrase"]),
                    pa.array(found["start"].astype(np.int32)), pa.array(found["strings"].astype(np.int32)),
                    pa.array(found["loops"].astype(bool)), pa.array(found["again"].astype(bool)),
                ],
                names=["doc_id", "trigger", "phrase", "start", "strings", "loops", "again"],
            )


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``first`` and hold ``count`` numbers each."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


BODIES = "doc_id long, start int, strings int, trigger long, crowded boolean, body binary"


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of single phrases, from rows (doc_id, text, parts), by phrase part (start, strings, trigger, crowded)."""
    for batch in batches:
        ids, texts, parts = batch.columns
        for a, b in text_slices(texts, max_rows=4096):
            data, bounds = utf8_bytes(texts.slice(a, b - a))
            own = parts.slice(a, b - a)
            doc = np.repeat(np.arange(b - a), own.value_lengths())
            start, strings, trigger, crowded = own.flatten().flatten()
            first = bounds[doc] + np.asarray(start)
            ends, raw = first + np.asarray(strings) + LENGTH - 1, data.tobytes()
            body = pa.array([raw[i:j] for i, j in zip(first.tolist(), ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc + a)), start, strings, trigger, crowded, body], names=["doc_id", "start", "strings", "trigger", "crowded", "body"]
            )


def suffix_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """The place of each string of ``size`` bytes among all in ``data``, in byte order; equal strings share one.

    Ranks of short strings are joined into ranks of strings twice as long, as
    when a suffix array is built by doubling.
    """
    ranks, width = data.astype(np.int64), 1
    while width < size:
        step = min(width, size - width)
        pairs = ranks[: len(ranks) - step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        width += step
    return ranks


def _repeats_by_trigger(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated strings, from phrases (doc_id, start, strings, trigger, body) sorted by trigger, then place."""

    def in_parts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        trigger = rows["trigger"].to_numpy()
        begins = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1]))
        part = np.cumsum(rows["strings"].to_numpy().astype(np.int64) + LENGTH - 1)[np.append(begins[1:], len(trigger)) - 1] // CROWD
        cuts = [0, *begins[np.flatnonzero(np.diff(part)) + 1], len(trigger)]
        for a, b in zip(cuts, cuts[1:]):
            yield _repeated_ranges(rows.slice(a, b - a))

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        trigger = held["trigger"].to_numpy()
        done = int(np.searchsorted(trigger, trigger[-1])) if len(trigger) else 0
        if done:
            yield from in_parts(held.slice(0, done))
            held = held.slice(done)
    if held is not None and len(held):
        yield from in_parts(held)


def _repeated_ranges(rows: pa.Table) -> pa.RecordBatch:
    place = np.column_stack([rows[c].to_numpy() for c in ("trigger", "doc_id", "start")])
    rows = rows.filter(pa.array(np.append(True, (place[1:] != place[:-1]).any(axis=1))))  # equal rows count as one document
    data, bounds = utf8_bytes(rows["body"].combine_chunks())
    strings = rows["strings"].to_numpy().astype(np.int64)
    owner, at = np.repeat(np.arange(len(rows)), strings), _spread(bounds[:-1], strings)
    repeated = np.ones(len(at), bool)  # strings of different triggers are never equal
    repeated[np.unique(suffix_ranks(data, LENGTH)[at], return_index=True)[1]] = False
    border = np.append(True, owner[1:] != owner[:-1])
    first = np.flatnonzero(repeated & (border | ~np.append(False, repeated[:-1])))
    last = np.flatnonzero(repeated & (np.append(border[1:], True) | ~np.append(repeated[1:], False)))
    start = rows["start"].to_numpy()[owner[first]] + at[first] - bounds[owner[first]]
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"].combine_chunks().take(pa.array(owner[first])), pa.array(start.astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
        names=["doc_id", "start", "strings"],
    )


def _repeats_in_crowds(bodies: DataFrame) -> DataFrame:
    """The same for triggers with too many phrases for one task: every string is a row of its own."""
    rows = bodies.select("doc_id", "trigger", "start", "body", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("i"))
    place = F.struct("doc_id", (F.col("start") + F.col("i")).alias("at"))
    rows = rows.select("trigger", F.xxhash64(F.substr("body", F.col("i") + 1, F.lit(LENGTH))).alias("string"), place.alias("place"))
    first = rows.groupBy("trigger", "string").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = rows.join(first, ["trigger", "string"]).where("place > first")
    return repeats.select("place.doc_id", F.col("place.at").alias("start"), F.lit(1).alias("strings"))


def repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Rows (doc_id, start, strings): in each document, ranges of starts whose strings occur earlier in the corpus."""
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    parsed = texts.mapInArrow(_parse, PHRASES)
    common = parsed.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger", F.lit(True).alias("common"))
    parsed = stored(parsed.join(common, "trigger", "left").where("common or loops").drop("common"), "phrases")

    entries = parsed.where("not again").groupBy("trigger", "phrase").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n"), F.max("loops").alias("loops"), F.max("strings").alias("strings")
    )
    entries = stored(entries, "phrase-dictionary")
    several = entries.groupBy("trigger").agg(
        F.count("*").alias("phrases"), F.max("loops").alias("loops"), F.sum(F.col("strings").cast("long") + LENGTH - 1).alias("bytes")
    )
    several = several.where("phrases > 1 or loops").select("trigger", (F.col("bytes") > crowd).alias("crowded"))
    entries = entries.select("trigger", "phrase", "first", "n").join(several, "trigger", "left").where("n > 1 or crowded is not null")
    known = stored(
        parsed.where("not again").join(entries, ["trigger", "phrase"]).where("doc_id > first or crowded is not null")
        .select("doc_id", "start", "strings", "trigger", "crowded", (F.col("doc_id") > F.col("first")).alias("repeat")),
        "known-phrases",
    )
    whole = known.where("repeat").unionByName(parsed.where("again"), allowMissingColumns=True).select("doc_id", "start", "strings")

    parts = known.where("not repeat").groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "trigger", "crowded")).alias("parts"))
    bodies = stored(texts.join(parts, "doc_id").select("doc_id", "text", "parts").mapInArrow(_cut_out, BODIES), "open-phrases")
    by_trigger = bodies.where("not crowded").drop("crowded").repartition("trigger").sortWithinPartitions("trigger", "doc_id", "start")
    shared = by_trigger.mapInArrow(_repeats_by_trigger, "doc_id long, start int, strings int")
    return whole.unionByName(shared).unionByName(_repeats_in_crowds(bodies.where("crowded")))


def _cut(text: Column, repeats: Column) -> Column:
    """What is left of each text's bytes without the strings that start in the given ranges, and how many runs went."""

    @F.arrow_udf("kept binary, n_spans long")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, spans = [], []
        for text, own in zip(texts, ranges):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            if own.is_valid and len(own):
                start, strings = (np.asarray(column, np.int64) for column in own.values.flatten())
                edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + strings + LENGTH - 1, minlength=len(data) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                data = data[~gone]
            else:
                spans.append(0)
            kept.append(data.tobytes())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], names=["kept", "n_spans"])

    return cut(F.coalesce(text, F.lit("")), repeats)


def drop_repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Rows (doc_id, n_bytes, kept, n_spans): the bytes of each document that no earlier string covers.

    A null text counts as empty.  ``kept`` is binary, as a cut may fall within a
    character.  Equal rows count as one document.
    """
    ranges = stored(repeated_strings(docs, crowd), "repeated-strings").groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("ranges"))
    rows = docs.select("doc_id", "text").join(ranges, "doc_id", "left")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return rows.select("doc_id", size.alias("n_bytes"), _cut(F.col("text"), F.col("ranges")).alias("cut")).select("doc_id", "n_bytes", "cut.*")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of the rest."""
    left = drop_repeated_strings(documents(spark, data_dir))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
