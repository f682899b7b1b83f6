"""Ranked search for test items among all documents, by an automaton over the items' terms.

There is no index of the documents.  The terms of all items form one Aho-Corasick
automaton, which goes to every task and reads each text once.  A space guards
both ends of each term, so only whole terms match.  What the automaton reports
is at once the count of each term in the document, and each term knows the items
that ask for it.  One pass counts how many documents hold each term, a second
one scores, and a task passes on only the best documents of each item.

A collection of items of any size is searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored

TOP = 20
#: Text of items in one automaton.
BLOCK_BYTES = 4 << 20
#: Amounts added up at a time, at most one per document and term of an item.
AMOUNTS = 1 << 21

#: Every ASCII byte but digits and letters becomes a space, and A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: The exact result in SQL, for small tables.
RANKED_SEARCH_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), tf AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
docs AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM docs),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, corpus GROUP BY term),
items AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * corpus.docs) // corpus.length))))::BIGINT AS score
    FROM items JOIN weights USING (term) JOIN tf USING (term) JOIN docs USING (doc_id), corpus GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def normalised(text: bytes | None) -> bytes:
    """The terms of a text with spaces between, and more around and where other characters were."""
    return b" " + (text or b"").translate(_TERM_BYTES) + b" "


@dataclass
class Queries:
    """The terms of some items, and for each term (from first[t] to first[t + 1]) the items that ask for it, repeats included."""

    ids: np.ndarray
    terms: list[str]
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Queries:
        asking: dict[str, list[int]] = {}
        ids = sorted({row["item_id"] for row in rows})
        for row in rows:
            k = bisect_left(ids, row["item_id"])
            for term in normalised(row["text"].encode()).decode().split(" "):
                if term:
                    asking.setdefault(term, []).append(k)
        terms = sorted(asking)
        first = np.cumsum([0, *(len(asking[t]) for t in terms)])
        return cls(np.array(ids, np.int64), terms, first, np.array([k for t in terms for k in asking[t]], np.int64))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for t, term in enumerate(self.terms):
            found.add_word(f" {term} ", t)
        found.make_automaton()
        return found


@dataclass
class Corpus:
    """Documents with a term, all their terms, and the weight of each term of the items."""

    docs: int
    length: int
    weights: np.ndarray


def _counted(automaton: ahocorasick.Automaton, texts: pa.Array) -> Iterator[tuple[int, Counter]]:
    """For each text the number of its terms, and how often it holds each term of the automaton."""
    for text in texts.cast(pa.binary()):
        plain = normalised(text.as_py())
        yield len(plain.split()), Counter(map(itemgetter(1), automaton.iter(plain.decode()))) if len(automaton) else Counter()


def corpus_of(docs: DataFrame, queries: Queries) -> Corpus:
    """What scoring needs to know about all documents, counted in one pass."""
    size = len(queries.terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, held = queries.automaton(), np.zeros(size + 2, np.int64)
        for batch in batches:
            for n, terms in _counted(automaton, batch.column(0)):
                held[list(terms)] += 1
                held[size:] += (n > 0, n)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = np.zeros(size + 2, np.int64)
    for row in sums.toLocalIterator():  # at most one row per term of the block
        held[row["term"]] = row["n"]
    total = int(held[size])
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in held[:size].tolist()]
    return Corpus(total, int(held[size + 1]), np.array(weights, np.int64))


def _best(item: np.ndarray, doc: np.ndarray, nameless: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest-scoring documents of each item; of equal scores the smaller ids."""
    order = np.lexsort((doc, nameless, -score, item))
    begins = np.flatnonzero(np.append(True, np.diff(item[order]) != 0)) if len(order) else order
    place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[place < top]


def _search(queries: Queries, corpus: Corpus, top: int):
    """The best documents of each item in one partition, from rows (doc_id, text)."""
    width = len(queries.ids)

    def scores(texts: pa.Array, automaton: ahocorasick.Automaton) -> np.ndarray:
        docs, terms, tfs, norms = [], [], [], []
        for d, (n, counts) in enumerate(_counted(automaton, texts)):
            docs.append(np.full(len(counts), d))
            terms.append(np.fromiter(counts.keys(), np.int64, len(counts)))
            tfs.append(np.fromiter(counts.values(), np.int64, len(counts)))
            norms.append(12 * (75 + 25 * n * corpus.docs // max(corpus.length, 1)))
        doc, term, tf = (np.concatenate(part) for part in (docs, terms, tfs))
        worth = corpus.weights[term] * (1_000_000_000 * tf // (1000 * tf + np.array(norms, np.int64)[doc]))
        wanted = queries.first[term + 1] - queries.first[term]
        at = np.repeat(queries.first[term] - np.cumsum(wanted) + wanted, wanted) + np.arange(wanted.sum())
        total = np.zeros(len(texts) * width, np.int64)
        np.add.at(total, np.repeat(doc * width, wanted) + queries.items[at], np.repeat(worth, wanted))
        return total.reshape(-1, width)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = queries.automaton()
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)]
        least = np.zeros(width, np.int64)  # what a document must reach to matter
        step = max(1, AMOUNTS // max(width, len(queries.items)))
        for batch in batches:
            ids, texts = batch.columns
            nameless = np.asarray(ids.is_null())
            ids = np.asarray(ids.fill_null(0))
            for start in range(0, len(texts), step):
                total = scores(texts.slice(start, step), automaton)
                doc, item = np.nonzero((total >= least) & (total > 0))
                new = [item, ids[start + doc], nameless[start + doc], total[doc, item]]
                held = [np.concatenate(pair) for pair in zip(held, new)]
                best = _best(*held, top)
                held = [column[best] for column in held]
                number = np.bincount(held[0], minlength=width)
                full = np.flatnonzero(number >= top)
                least[full] = held[3][np.cumsum(number)[full] - 1]
        item, doc, nameless, score = held
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids[item]), pa.array(doc, mask=nameless), pa.array(score)], names=["item_id", "doc_id", "score"]
        )

    return run


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[Queries]:
    rows = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for block in range(blocks):
        taken = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if taken:
            yield Queries.of(taken)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII; only A-Z match a-z.  Rare terms weigh more, and repeats in a document
    less and less, the more so in a long one.  Documents without a term in
    common with the item are no results, so a null or empty text never is, and
    nothing is found for a null or empty item.  Different texts with one item_id are
    one item.  Repeated documents are documents of their own; a null doc_id comes after all others of its score.
    """
    found = None
    for queries in _blocks(items, block_bytes):
        part = docs.select("doc_id", "text").mapInArrow(_search(queries, corpus_of(docs, queries), top), "item_id long, doc_id long, score long")
        part = stored(part, "search-results")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
