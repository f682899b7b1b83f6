"""Substring, sentence and line removal against brute force on small rows."""

import hashlib
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from logtally.llm.lines import drop_boilerplate
from logtally.llm.sentences import drop_repeated_passages
from logtally.llm.substrings import LENGTH, documents_without_repeated_strings, drop_repeated_strings, suffix_ranks
from odd_rows import ODD


def without_repeats(rows):
    """What is left of each text when every string of LENGTH bytes seen before is cut out."""
    seen, left = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - LENGTH + 1):
            if data[s : s + LENGTH] in seen:
                gone[s : s + LENGTH] = [True] * LENGTH
            seen.add(data[s : s + LENGTH])
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        left[doc_id] = (len(data), bytes(b for b, g in zip(data, gone) if not g), runs)
    return left


def test_repeated_strings_go_exactly(documents_of):
    draw = random.Random(3)

    def fresh(n):
        return "".join(draw.choices("abcdefgh é", k=n))

    shared, period = fresh(400), "xy" * 200
    rows = [(i, fresh(draw.randint(0, 300)) + shared[draw.randint(0, 150) : draw.randint(200, 400)] + fresh(50), None, None) for i in range(30)]
    rows += [(40, shared, None, None), (41, shared, None, None), (42, "a" * 350, None, None), (43, period, None, None), (44, "q" + period, None, None), *ODD]
    for crowd in (1 << 15, 2):  # compared in memory, and as single rows
        found = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), r["n_spans"]) for r in drop_repeated_strings(documents_of(rows + rows[:3]), crowd).collect()}
        assert found == without_repeats(rows)


def test_stored_documents(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    found = {tuple(r) for r in documents_without_repeated_strings(spark, small_dir).collect()}
    want = without_repeats(rows)
    assert found == {(i, n, n - len(kept), spans, hashlib.sha256(kept).hexdigest()) for i, (n, kept, spans) in want.items()}


@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 20))
def test_suffixes_are_ranked_in_byte_order(text, size):
    size = min(size, len(text))
    strings = [text[i : i + size] for i in range(len(text) - size + 1)]
    ranks = suffix_ranks(np.frombuffer(text.encode(), np.uint8), size).tolist()
    assert all((a < b) == (s < t) and (a == b) == (s == t) for a, s in zip(ranks, strings) for b, t in zip(ranks, strings))


def test_no_documents(documents_of):
    for drop in (drop_repeated_strings, drop_repeated_passages, drop_boilerplate):
        assert drop(documents_of([])).count() == 0


def test_repeated_passages_go_but_the_first(documents_of):
    passage = "The harbour was quiet that morning. Two boats lay at the pier. Nobody had slept well. The bells rang late. "
    rows = [
        (1, "A first story starts here. " + passage + "Then it ends.", None, None), (2, "Another opening altogether. " + passage + "It goes on elsewhere.", None, None),
        (3, passage.upper(), None, None), (4, "Nobody had slept well. A single sentence may repeat.", None, None), *ODD,
    ]
    found = {r["doc_id"]: r for r in drop_repeated_passages(documents_of(rows)).collect()}
    assert len(found) == len(rows)
    assert found[1]["text"] == rows[0][1] and found[4]["text"] == rows[3][1]
    assert found[2]["text"] == "Another opening altogether. It goes on elsewhere."
    assert found[3]["text"] == "" and found[3]["n_removed"] == 4
    assert all(found[i]["text"] == (text or "") for i, text, *_ in ODD)


def test_copies_of_short_sentences_go(documents_of):
    shouted = " ".join(f"{word}!!" for word in "BUY NOW OR CRY LATER AS ALL OUR RED HATS GO FOR HALF".split())
    items = "- tea\n- milk\n- oats\n- figs\n- salt\n- rice\n- plums\n- bread\n- soap\n"
    rows = [(1, shouted, None, None), (2, shouted, None, None), (3, items, None, None), (4, "To buy:\n" + items, None, None), (5, "No. Yes. No.", None, None)]
    rows += [(6, "No. Yes. No.", None, None), (7, "spam " * 60, None, None)]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_passages(documents_of(rows)).collect()}
    assert [found[i] for i in (2, 4)] == ["", "To buy:\n"]
    assert all(found[i] == rows[i - 1][1] for i in (1, 3, 5, 6))
    assert found[7].count("spam") >= 8  # the first run of a text that repeats itself stays


def test_passages_go_wherever_in_a_sentence_they_start(documents_of):
    draw = random.Random(6)

    def words(n):
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    passages = [words(60) for _ in range(20)]
    rows = [(i, f"{words(5)} {text} {words(9)}.", None, None) for i, text in enumerate(passages)]
    rows += [(100 + i, f"{words(7 + i)} {text} {words(4)}.", None, None) for i, text in enumerate(passages)]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_passages(documents_of(rows)).collect()}
    for i, text in enumerate(passages):
        assert found[i] == rows[i][1]
        assert sum(word in found[100 + i] for word in text.split()) < 30


def test_copies_without_spaces_between_words_go(documents_of):
    # Made-up text: characters in no meaningful order.
    draw = random.Random(7)
    plain = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(120))
    stopped = "".join("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(11)) + "。" for _ in range(6))
    rows = [(1, plain, None, None), (2, plain, None, None), (3, stopped, None, None), (4, "\u4e00\u4e8c。" + stopped, None, None)]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_passages(documents_of(rows)).collect()}
    assert found == {1: plain, 2: "", 3: stopped, 4: "\u4e00\u4e8c。"}


def test_lines_on_many_sites_go_everywhere(documents_of):
    wide = "All rights reserved."
    rows = [(i, f"{wide}\nText {i}\nOnly on one site.", None, f"site{i % 12}" if i < 24 else "site0") for i in range(40)] + ODD
    rows = [(i, text if i % 12 == 0 or i >= 24 else text.replace("\nOnly on one site.", ""), *rest) if i < 40 else (i, text, *rest) for i, text, *rest in rows]
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate(documents_of(rows), min_sites=12).collect()}
    assert found == {i: (text or "").replace(f"{wide}\n", "") for i, text, *_ in rows}


def test_threshold_counts_distinct_sites_exactly(documents_of):
    rows = [(i, "nine sites\nten sites" if i % 10 < 9 else "ten sites", None, f"s{i % 10}") for i in range(60)]
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate(documents_of(rows), min_sites=10).collect()}
    assert found == {i: "nine sites\n" if i % 10 < 9 else "" for i in range(60)}
