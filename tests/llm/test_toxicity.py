import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from logtally.llm.toxicity import document_toxicity, fit_toxicity, held_out, toxicity, train, word_parts
from odd_rows import ODD

WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
}
#: Made-up insults: two words, and a stem that takes any ending.
BAD = {"en": ["grubface", "slimehead"], "de": ["stinkmolch" + end for end in ("", "e", "en", "isch", "haft", "es", "ig")]}


def rows(n, seed=1):
    """Documents and labels; one in four is toxic, most by a single word."""
    draw = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        lang, toxic = ("en", "de")[i % 2], int(i % 8 < 2)
        words = draw.choices(WORDS[lang], k=draw.choice([5, 30, 300]))
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(BAD[lang])
        docs.append((i, " ".join(words), lang, "s"))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_documents_get_their_label(spark, documents_of):
    docs, labels = rows(800)
    docs, labels = documents_of(docs + ODD), spark.createDataFrame(labels + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))))
    assert set(model.thresholds) == {None, "en", "de"}
    scored = docs.select("doc_id", "text", toxicity(F.col("text"), model).alias("score")).where(held_out(F.col("doc_id"))).join(labels, "doc_id").collect()
    assert len(scored) > 200 and all(0 <= r["score"] <= 1 for r in scored)
    assert sum((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored) >= 0.98 * len(scored)
    long = spark.createDataFrame([("das ist " * 300_000 + " stinkmolchig",), ("das ist " * 300_000,), (None,), ("",)], "text string")
    assert [r["score"] >= 0.7 for r in long.select(toxicity(F.col("text"), model).alias("score")).collect()] == [True, False, False, False]


def test_every_share_of_the_documents_teaches(spark, documents_of):
    docs, labels = rows(800)
    docs += [(900 + i, "und so weiter " * 6000 + word, "de", "s") for i, word in enumerate(["moosnase", ""] * 40)]  # a made-up insult that only long texts hold
    labels += [(900 + i, 1 - i % 2) for i in range(80)]
    docs, labels = documents_of(docs), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, share_bytes=1 << 21)
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score")).join(labels, "doc_id").collect()
    assert sum((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored) >= 0.97 * len(scored)


def test_without_both_labels_nothing_is_toxic(spark, documents_of):
    docs = documents_of(rows(40)[0])
    for labels in ([], [(1, 0), (2, 0)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert docs.select(toxicity(F.col("text"), model).alias("score")).distinct().collect() == [(0.0,)]
    assert fit_toxicity(documents_of([]), spark.createDataFrame([], "doc_id long, toxic int")).network is None


def test_filters_stay_within_their_text():
    docs, labels = rows(200)
    network = train(pa.array([d[1] for d in docs]), np.array([t for _, t in labels], bool))
    texts = pa.array([docs[0][1], "", None, docs[5][1], "grubface"])
    alone = [network.logits(texts.slice(i, 1))[0] for i in range(len(texts))]
    assert np.allclose(network.logits(texts), alone, atol=1e-5)
    parts, first = word_parts(pa.array(["Ab, ab!", ""]))
    assert first.tolist() == [0, 4, 6] and (parts[0] == parts[1]).all() and not parts[2:].any()


def test_stored_documents(spark, small_dir):
    found = document_toxicity(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    assert found.where("(score >= 0.7) <> (predicted = 1) or score is null").count() == 0
    assert found.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
