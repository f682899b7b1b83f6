"""Benchmark decontamination: training documents that hold a test item, edited copies included.

Runs of three words of a test item are its seeds, except for those that many
items share: common phrases would lead to items that have nothing to do with
the text.  An item of nothing but common phrases keeps the rarer half of them.
Where a document holds seeds of an item in the item's order, it is aligned with
the item by the Smith-Waterman method, which allows changed, added and missing
words.  Places with too few of the item's words to reach the score are passed
over first.

The test items go to every task in blocks of bounded size, so documents are
never shuffled, and a benchmark of any size fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored, text_slices, utf8_bytes

SEED_WORDS = 3
#: A run of words that more items share is no seed, unless an item has too few others.
SHARED_BY = 16
#: Words from which an item takes two seeds to be looked for.
TWO_SEEDS_FROM = 12
#: Shorter test items are not searched for.
MIN_ITEM_WORDS = 4
#: Share of an item's best possible alignment score from which a document counts as contaminated.
MIN_SCORE = 0.5
#: Text of test items held in a task at a time.
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1

_SPREAD = np.random.default_rng(7).integers(1 << 62, size=256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in order, and the position of each text's first word with the end last.

    Words are runs of letters and digits; case doesn't count.
    """
    data, bounds = utf8_bytes(pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), " ", ""))
    is_word = np.zeros(256, bool)
    is_word[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
    inside = is_word[data]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    mixed = np.where(inside, _SPREAD[data] * (place.astype(np.uint64) * _STEP | np.uint64(1)), np.uint64(0))
    hashes = np.add.reduceat(mixed, starts)
    return hashes ^ hashes >> np.uint64(29), np.searchsorted(starts, bounds)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = (total ^ words[k : k + count]) * _STEP
        total ^= total >> np.uint64(32)
    return total


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``first`` and hold ``count`` numbers each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


@dataclass
class Seeds:
    """Test items and where their seeds lie, all in flat arrays.

    Item k has the words from first[k] to first[k + 1].  Seed s, by order of its
    hash, lies at the places from start[s] to start[s + 1], each an item and the
    number of the seed's first word in it.
    """

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` that hold a seed, and which one."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        buckets = np.zeros(1 << 20, bool)
        buckets[self.hashes >> np.uint64(44)] = True
        likely = np.flatnonzero(buckets[grams >> np.uint64(44)])
        seed = np.searchsorted(self.hashes, grams[likely]).clip(max=len(self.hashes) - 1)
        real = self.hashes[seed] == grams[likely]
        return likely[real], seed[real]


def rare_seeds(ids: list[int], texts: pa.Array, shared_by: int = SHARED_BY) -> Seeds:
    """The seeds of all items with at least ``MIN_ITEM_WORDS`` words."""
    words, first = word_hashes(texts)
    long = np.diff(first) >= MIN_ITEM_WORDS
    words = words[np.repeat(long, np.diff(first))]
    sizes = np.diff(first)[long]
    first = np.append(0, np.cumsum(sizes))
    runs = sizes - SEED_WORDS + 1
    item, at = np.repeat(np.arange(len(sizes)), runs), _ranges(first[:-1], runs)
    gram = ngram_hashes(words, SEED_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
    _, which, often = np.unique(gram, return_inverse=True, return_counts=True)
    often = often[which]
    by_rarity = np.lexsort((often, item))
    rank = np.empty(len(item), np.int64)
    rank[by_rarity] = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
    kept = (often <= shared_by) | (rank < (runs[item] + 1) // 2)
    order = np.flatnonzero(kept)[np.argsort(gram[kept], kind="stable")]
    hashes, start = np.unique(gram[order], return_index=True)
    offset = (at - first[item])[order]
    return Seeds(np.asarray(ids, np.int64)[long], words, first, hashes, np.append(start, len(order)), item[order].astype(np.int32), offset.astype(np.int32))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two word sequences, and where in the passage it ends."""
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    slope = -GAP * np.arange(len(passage) + 1)
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        above = np.maximum(row + GAP, np.append(0, row[:-1] + step))
        row = np.maximum(np.maximum.accumulate(above + slope) - slope, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _candidates(doc: np.ndarray, at: np.ndarray, seed: np.ndarray, seeds: Seeds) -> np.ndarray:
    """Rows (doc, item, first start, last start): places where a document may hold an item, from its seeds (doc, at, seed).

    A start is where the item would begin if the seed is a copy.  Starts within
    an item's length of each other make one place.  It takes two seeds, as a copy
    with only one has hardly half of a longer item's score.
    """
    count = seeds.start[seed + 1] - seeds.start[seed]
    place = _ranges(seeds.start[seed], count)
    item = seeds.item[place].astype(np.int64)
    doc, at = np.repeat(doc, count), np.repeat(at, count)
    start = at - seeds.offset[place]
    order = np.lexsort((start, item, doc))
    doc, item, start, at = doc[order], item[order], start[order], at[order]
    size = np.diff(seeds.first)[item]
    new = np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (np.diff(start) > size[1:])) if len(doc) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(doc)) - 1 if len(begin) else begin
    spread = np.maximum.reduceat(at, begin) > np.minimum.reduceat(at, begin) if len(begin) else np.zeros(0, bool)
    wanted = spread | (size[begin] < TWO_SEEDS_FROM)
    return np.column_stack([doc[begin], item[begin], start[begin], start[end]])[wanted]


def search_items(texts: pa.Array, seeds: Seeds, min_score: float = MIN_SCORE) -> list[list[dict]]:
    """For each text the test items it holds: item_id, score and end_word, the best place of each."""
    words, first = word_hashes(texts)
    at, seed = seeds.find(ngram_hashes(words, SEED_WORDS))
    doc = np.searchsorted(first, at, side="right") - 1
    whole = at + SEED_WORDS <= first[doc + 1]
    doc, at, seed = doc[whole], at[whole], seed[whole]
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for d, k, low, high in _candidates(doc, at - first[doc], seed, seeds).tolist():
        item = seeds.words[seeds.first[k] : seeds.first[k + 1]]
        low = max(0, low - len(item))
        passage = words[first[d] + low : min(first[d] + high + 2 * len(item), first[d + 1])]
        if np.isin(item, passage).sum() < min_score * len(item):
            continue
        score, end = align(item, passage)
        if score >= min_score * MATCH * len(item) and score > best.get((d, k), (0, 0))[0]:
            best[d, k] = score, low + end
    found = [[] for _ in range(len(texts))]
    for (d, k), (score, end) in sorted(best.items()):
        size = int(seeds.first[k + 1] - seeds.first[k])
        found[d].append({"item_id": int(seeds.ids[k]), "score": score / (MATCH * size), "end_word": end})
    return found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Seeds]:
    """The seeds of the test items, in blocks of about ``block_bytes`` of text."""
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        taken = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        if taken:
            yield rare_seeds([r["item_id"] for r in taken], pa.array([r["text"] for r in taken], pa.string()))


def contaminations(text: Column, seeds: Seeds, min_score: float = MIN_SCORE) -> Column:
    """The test items that each whole text holds: an array of (item_id, score, end_word), empty for a clean text."""

    @F.arrow_udf("array<struct<item_id: long, score: double, end_word: long>>")
    def search(texts: pa.Array) -> pa.Array:
        found = [hits for start, stop in text_slices(texts) for hits in search_items(texts.slice(start, stop - start), seeds, min_score)]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("end_word", pa.int64())])))

    return search(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (doc_id, item_id, score, end_word): which documents hold which test items, and up to which word.

    Items under four words are not searched for; null texts hold nothing.
    Repeated rows give repeated results.
    """
    result = None
    for seeds in _blocks(benchmark, block_bytes):
        found = docs.select("doc_id", F.explode(contaminations(F.col("text"), seeds, min_score)).alias("hit")).select("doc_id", "hit.*")
        found = stored(found, "contaminations")
        result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    return result


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, whole or edited."""
    return contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, unchanged, repeated rows included."""
    clean = None
    for seeds in _blocks(benchmark, BLOCK_BYTES):
        docs = docs if clean is None else stored(clean, "clean-documents")  # one block in memory at a time
        clean = docs.where(F.size(contaminations(F.col("text"), seeds)) == 0)
    return docs if clean is None else clean
