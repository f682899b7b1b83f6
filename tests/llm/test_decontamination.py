import random
import time

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from logtally.llm.decontamination import align, contaminated, drop_contaminated, rare_seeds, search_items
from odd_rows import ODD

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in "lan mer nit pos ruk sta tev".split()]


def prose(draw, n):
    return " ".join(draw.choices(WORDS, k=n))


def test_whole_and_edited_items_are_found(spark, documents_of):
    draw = random.Random(4)
    items = [(i, prose(draw, 40)) for i in range(6)] + [(10, "too short"), (11, None), (12, "")]
    edited = items[1][1].split()
    edited[5], edited[17] = "changed", "words"
    del edited[30]
    rows = [
        (1, prose(draw, 100) + "\n" + items[0][1].upper() + ". " + prose(draw, 50), None, None), (2, prose(draw, 30) + " " + " ".join(edited), None, None),
        (3, prose(draw, 3000), None, None), (4, items[2][1] + " " + items[3][1], None, None), *ODD,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents_of(rows)
    for block_bytes in (1 << 20, 500):  # in one piece and block by block
        found = {(r["doc_id"], r["item_id"]): r["score"] for r in contaminated(docs, benchmark, block_bytes=block_bytes).collect()}
        assert set(found) == {(1, 0), (2, 1), (4, 2), (4, 3)}
        assert found[1, 0] == 1.0 and 0.7 < found[2, 1] < 1.0
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, *(i for i, *_ in ODD)}


def test_a_seed_that_is_everywhere_still_finds_its_item(spark, documents_of):
    item = prose(random.Random(8), 30)
    docs = documents_of([(i, item, None, None) for i in range(50)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert contaminated(docs, benchmark).count() == 50
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_copies_with_many_changed_words_are_found(spark, documents_of):
    draw = random.Random(5)
    items = [(i, prose(draw, 48)) for i in range(12)]
    rows = []
    for i, text in items:  # one word in six, five or four is made up
        every = 6 - i % 3
        edited = [f"new{i}x{k}" if k % every == every - 1 else word for k, word in enumerate(text.split())]
        rows.append((i, prose(draw, 60) + " " + " ".join(edited) + " " + prose(draw, 60), None, None))
    found = contaminated(documents_of(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i, _ in items}


words = st.lists(st.integers(0, 4), min_size=1, max_size=12)


@given(words, words)
def test_alignment_equals_the_table_cell_by_cell(item, passage):
    score = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            score[i][j] = max(0, score[i - 1][j - 1] + (2 if a == b else -1), score[i - 1][j] - 1, score[i][j - 1] - 1)
    best, end = align(np.array(item, np.uint64), np.array(passage, np.uint64))
    assert best == max(map(max, score))
    assert not best or any(row[end] == best for row in score)


def natural(draw, n):
    """Made-up words as common as those of a language: the k-th one has a share of about 1/k."""
    return " ".join(f"w{int(30_000 ** draw.random())}" for _ in range(n))


def test_a_large_benchmark_costs_little_per_document():
    draw = random.Random(6)
    items = [natural(draw, 48) for _ in range(20_000)]
    seeds = rare_seeds(range(len(items)), pa.array(items))
    docs = [natural(draw, 1000) for _ in range(40)]
    for i in range(0, 40, 4):  # every fourth document holds an item with one word in four changed
        docs[i] += " " + " ".join(f"new{k}" if k % 4 == i // 4 % 4 else word for k, word in enumerate(items[i].split()))
    start = time.process_time()
    found = search_items(pa.array(docs), seeds)
    assert (time.process_time() - start) / len(docs) < 0.05
    assert [[h["item_id"] for h in hits] for hits in found] == [[i] if i % 4 == 0 else [] for i in range(40)]


def test_odd_items_and_texts():
    texts = pa.array(["a b c d", None, "", "x a b c d x " * 50_000, "a b c"])
    seeds = rare_seeds([7, 8, 9, 9], pa.array(["A b, c d", "too short", "", "a b c d"]))
    assert [sorted(h["item_id"] for h in hits) for hits in search_items(texts, seeds)] == [[7, 9], [], [], [7, 9], [7, 9]]
    assert search_items(texts, rare_seeds([], pa.array([], pa.string()))) == [[]] * 5
