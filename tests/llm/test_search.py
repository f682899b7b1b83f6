import math
import re
from collections import Counter

import duckdb
import pytest

from logtally.llm.search import RANKED_SEARCH_SQL, ranked_documents, search
from odd_rows import ODD

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top=20):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(d, c) for d, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for d, c in counts:
            m = 75 + 25 * c.total() * n // length
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in c}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores.append((-score, d is None, d or 0, d))
        found += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(found)


def found_by(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


DOCS = [
    (1, "The cat sat. The CAT ran!"), (2, "a cat a cat a cat"), (3, "concatenate catalogue"), (4, "the-cat/the_dog 42"), (5, "Émile ÉMILE émile"),
    (6, "dog dog dog " * 50), (7, "a"), (8, "a cat a cat a cat"), (9, "x" * 2_000_000 + " cat"), (None, "a cat a cat a cat"),
]
ITEMS = [(1, "cat cat dog"), (2, "Émile 42"), (3, "unheard words"), (4, ""), (5, "A the"), (6, "cat")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_small_rows(spark, documents_of, block_bytes):
    docs = documents_of([(d, text, "en", "s") for d, text in DOCS] + ODD)
    items = spark.createDataFrame(ITEMS[1:] + [(1, "dog"), (1, "cat cat"), (6, "cat"), (7, None)], "item_id long, text string")
    rows = DOCS + [r[:2] for r in ODD]
    for top in (2, 20):
        assert found_by(search(docs, items, top, block_bytes)) == brute_force(rows, ITEMS, top)


def test_empty_tables(spark, documents_of):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(documents_of([]), items).count() == 0
    assert search(documents_of(ODD), items.limit(0)).count() == 0


def test_stored_tables_against_sql(spark, small_dir):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'")
    assert found_by(ranked_documents(spark, small_dir)) == sorted(con.execute(RANKED_SEARCH_SQL).fetchall())
