import random
import zlib

from pyspark.sql import functions as F

from logtally.llm.language import UNDETERMINED, document_languages, drop_unidentified, fit, fit_documents, held_out, identify
from odd_rows import ODD

WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
}


def texts(n, seed=1):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang], k=draw.randint(3, 60))), lang, "s") for i, lang in enumerate(["en", "de"] * (n // 2))]


def test_held_out_documents_get_their_language(documents_of):
    docs = documents_of(texts(400))
    found = docs.where(held_out(F.col("doc_id"))).select("lang", identify(F.col("text"), fit_documents(docs)).alias("l")).select("lang", "l.*").collect()
    assert len(found) > 50
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 and not r["rejected"] for r in found)


def test_odd_and_foreign_texts(spark, documents_of):
    model = fit_documents(documents_of(texts(200)))
    rows = [(None,), ("",), ("12 !?",), ("Привет, как твои дела сегодня, мой друг",), ("the",)]
    found = spark.createDataFrame(rows, "text string").select(identify(F.col("text"), model).alias("l")).select("l.*").collect()
    assert [r["lang_pred"] for r in found[:3]] == [UNDETERMINED] * 3
    assert [r["rejected"] for r in found] == [True, True, True, True, False]
    assert found[3]["lang_pred"] in WORDS and found[4]["lang_pred"] == "en"


def test_without_learning_rows_nothing_is_identified(documents_of):
    empty = documents_of([])
    assert fit(empty.select(F.col("doc_id").alias("key"), "text", "lang")).languages == []
    assert drop_unidentified(empty).count() == 0


def test_filter_keeps_clean_documents_and_their_columns(documents_of):
    docs = documents_of(texts(200) + ODD)
    kept = drop_unidentified(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= set(range(100))


def test_stored_documents(spark, small_dir):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in document_languages(spark, small_dir).collect()}
    assert found.keys() == docs.keys()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert {r["lang_pred"] for r in found.values()} <= {r["lang"] for r in docs.values() if r["lang"]} | {UNDETERMINED}
    judged = [found[i]["lang_pred"] == r["lang"] for i, r in docs.items() if found[i]["held_out"] and r["lang"] and found[i]["lang_pred"] != UNDETERMINED]
    assert sum(judged) >= 0.9 * len(judged)
