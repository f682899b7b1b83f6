import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from logtally.llm.privacy import PATTERNS, document_privacy, entities, personal_spans, redacted
from logtally.llm.quality import SYMBOLS, WINDOW, document_quality, judge, measure
from odd_rows import ODD

GOOD = "The river ran low in summer, and the boats stayed at the quay. People walked along the bank number {}, talking of rain and of work to do."


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + WINDOW)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(text.count(s) for s in SYMBOLS), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(documents_of):
    loop = "one two three four five six seven eight nine "
    rows = [(1, loop * 3 + "ten", None, None), (2, "a\n b\na\n\n\na é# <x>", None, None), (3, loop + "then " + loop, None, None), (4, "same " * 40, None, None), *ODD]
    found = {r["doc_id"]: tuple(r)[1:6] for r in measure(documents_of(rows)).collect()}
    assert found == {i: counted(text) for i, text, *_ in rows}


def test_stored_documents(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = document_quality(spark, small_dir).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found} == {i: counted(text) for i, text in texts.items()}
    failed = {r["doc_id"] for r in found if r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]}
    assert {r["doc_id"] for r in found if r["base_failed"]} == failed and not any(r["kept"] for r in found if r["doc_id"] in failed)


def test_faulty_documents_go_and_good_ones_stay(documents_of):
    good = [(i, GOOD.format(i), None, None) for i in range(200)]
    shouted = [(300 + i, GOOD.format(i).upper().replace(" ", "!! "), None, None) for i in range(12)]
    symbols = [(400 + i, GOOD.format(i).replace(" ", "### "), None, None) for i in range(12)]
    found = {r["doc_id"]: r["kept"] for r in judge(measure(documents_of(good + shouted + symbols + ODD)).cache()).collect()}
    assert all(found[i] for i in range(200)) and not any(kept for i, kept in found.items() if i >= 300)
    assert judge(measure(documents_of([]))).count() == 0


# The addresses and numbers below are made up for the test.
PERSONAL = "a@b.c_d@e.f x@y@z.com é😀 bob@ex.co.uk, 1.2.3.4.5.6.7.8 256.1.1.1; 4111 1111 1111 1111; 4111-1111-1111-1112, +1 (555) 123-4567. +12 3"


def test_spans_match_the_plain_patterns(documents_of):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    found = documents_of([(1, PERSONAL, None, None)]).select(F.explode(entities(F.col("text"))).alias("s")).select("s.*").collect()
    assert Counter(r["kind"] for r in found) == {"email": 4, "ip": 2, "card": 1, "phone": 1}
    assert list(plain) == list(PATTERNS)
    for r in found:
        assert (r["start"], r["end"]) in {m.span() for m in re.finditer(plain[r["kind"]], PERSONAL)}


def test_very_long_runs_do_no_harm(documents_of):
    rows = [(1, "a" * 50_000, None, None), (2, "1 " * 30_000, None, None), (3, "1" * 50_000, None, None), (4, "+1" + "." * 50_000, None, None), *ODD]
    assert documents_of(rows).select(F.size(entities(F.coalesce("text", F.lit(""))))).distinct().collect() == [(0,)]


def test_a_name_that_always_comes_with_an_address_is_hidden(documents_of):
    around = ["north gate", "old mill", "tall ships", "warm bread"]
    rows = [(i, f"By the {place} Zebulon left zeb@corp.example for the {place}.", None, None) for i, place in enumerate(around)]
    rows += [(10, "Then Zebulon spoke.", None, None), *[(20 + i, "By the way, nothing was left for them.", None, None) for i in range(30)], *ODD]
    found = {r[0]: r[1] for r in personal_spans(documents_of(rows)).select("doc_id", redacted(F.col("text"), F.col("spans"))).collect()}
    assert found[0] == "By the north gate [TERM] left [EMAIL] for the north gate."
    assert found[10] == "Then [TERM] spoke." and found[20] == "By the way, nothing was left for them."
    assert personal_spans(documents_of([])).count() == 0


def test_any_form_of_name_is_hidden_however_often_its_page_is_copied(documents_of):
    """Made-up pages with a person beside or a few lines above one address."""
    places = ["north gate", "old mill", "tall ships", "warm bread", "grey stones", "low bridge"]
    filler = [(900 + i, f"By the {a} and the {b} they stood and read to us in the long evening.", None, None) for i, (a, b) in enumerate(zip(places, places[1:]))]
    page = "{name} wrote this.\nIt was by the {place}.\nThe long evening was there.\n\nread to {address}"
    names = {"Kim": "kk@corp.example", "Ann-Marie": "am@corp.example", "O'Neil": "on@corp.example", "Zebulon": "zeb@corp.example", "zed99": "+1 555 123 4567"}
    rows = [
        (100 * k + i, page.format(name=name, place=place, address=address), None, None)
        for k, (name, address) in enumerate(names.items()) for i, place in enumerate(places)
    ]
    copies = [(10_000 + i, *rows[18][1:]) for i in range(200)]
    found = {r[0]: r[1] for r in personal_spans(documents_of(rows + filler + copies)).select("doc_id", redacted(F.col("text"), F.col("spans"))).collect()}
    for doc_id, text, *_ in rows:
        assert found[doc_id].startswith("[TERM] wrote this.\nIt was by the"), (text, found[doc_id])
    assert all(found[10_000 + i] == found[300] for i in range(200))
    assert all(found[doc_id] == text for doc_id, text, *_ in filler)


def test_document_privacy_columns(spark, small_dir):
    found = document_privacy(spark, small_dir)
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows = {r["doc_id"]: r for r in found.collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        mails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans = [s for s in rows[doc_id]["spans"].split(",") if s]
        assert [s for s in spans if s.startswith("email")] == mails and rows[doc_id]["n_email"] == len(mails)
        base = ",".join(s for s in spans if not s.startswith("term"))
        assert rows[doc_id]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
