"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its letter trigrams, hashed into
a fixed number of dimensions.  Each language owns several centroids, found by
clustering its vectors, so that different kinds of text in one language each
have a centre near them.  The nearest centroid by cosine names the language.
A text too far from every centroid is rejected: it is in no learned language.
Short texts share fewer trigrams with any centroid than long ones do, so the
limit depends on the text's length and is learned from pieces of each length.

Document frequencies cover every learning row.  Only the clustering works on a
bounded sample (``sample_per_language``), drawn by a hash, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import documents, text_slices, utf8_bytes

DIMENSIONS = 4096
#: Expected number of learning texts per language that the clustering sees.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS_PER_LANGUAGE = 4
#: A text is rejected below this share of the similarity that nearly all learning pieces of its length reach.
REJECTION_SLACK = 0.35
#: Lengths are told apart by powers of two, in trigrams.
LENGTH_CLASSES = 12
#: The model is sent to every task; more languages than this are a mistake in the labels.
MAX_LANGUAGES = 1000
UNDETERMINED = "und"

RESULT = "lang_pred string, score double, rejected boolean"


@dataclass
class LanguageModel:
    """Centroids (one row each), the language and the rejection limits by length of each, and the trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def _letters() -> np.ndarray:
    """Maps each byte to itself if it belongs to a letter, else to a space."""
    keep = np.full(256, 32, dtype=np.uint32)
    letters = [*range(ord("a"), ord("z") + 1), *range(128, 256)]
    keep[letters] = letters
    return keep


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed letter trigrams, one row per text.  Trigrams centred on a non-letter don't count."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    data, bounds = utf8_bytes(padded)
    code = _letters()[data]
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = (rows[2:] == rows[:-2]) & (code[1:-1] != 32)
    gram = (code[:-2] | code[1:-1] << 8 | code[2:] << 16)[whole]
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(rows[2:][whole] * DIMENSIONS + bucket, minlength=len(texts) * DIMENSIONS)
    return counts.reshape(len(texts), DIMENSIONS)


def vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length TF-IDF vectors, all zeros for a text without letters, and the length class of each text."""
    counts = trigram_counts(texts)
    weighted = np.log1p(counts).astype(np.float32) * idf
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    length = np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, LENGTH_CLASSES - 1)
    return weighted / np.maximum(norms, 1e-12), length


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts and, per trigram bucket, of texts that hold it, over all rows."""

    def count(batches):
        found, total = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            column = batch.column(0)
            for start, stop in text_slices(column):
                found += (trigram_counts(column.slice(start, stop - start)) > 0).sum(axis=0)
            total += len(column)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(DIMENSIONS + 1)), pa.array(np.append(found, total))], names=["bucket", "texts"]
        )

    sums = texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    frequency = np.zeros(DIMENSIONS + 1, np.int64)
    for row in sums.collect():  # DIMENSIONS + 1 rows
        frequency[row["bucket"]] = row["texts"]
    return int(frequency[-1]), frequency[:-1]


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: the unit-length centres.  Starts from points spread evenly by distance from the mean."""
    by_distance = np.argsort(points @ points.mean(axis=0), kind="stable")
    centres = points[by_distance[np.linspace(0, len(points) - 1, 2 * min(k, len(points)) + 1).astype(int)[1::2]]]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.vstack([points[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres.astype(np.float32)


def length_limits(texts: pa.Array, centres: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each length class, the similarity that 99 in 100 pieces of the texts reach."""
    reached = [[] for _ in range(LENGTH_CLASSES)]
    for size in [None, *(2**n for n in range(2, LENGTH_CLASSES))]:
        pieces = texts if size is None else pc.utf8_slice_codeunits(texts, 0, size)
        for start, stop in text_slices(pieces):
            points, length = vectors(pieces.slice(start, stop - start), idf)
            for c, similarity in zip(length, (points @ centres.T).max(axis=1)):
                if similarity > 0:
                    reached[c].append(similarity)
    limits = [np.quantile(r, 0.01) if r else np.nan for r in reached]
    known = np.flatnonzero(~np.isnan(limits))
    return np.interp(np.arange(LENGTH_CLASSES), known, np.array(limits)[known])


def fit(
    learning: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    rejection_slack: float = REJECTION_SLACK,
) -> LanguageModel:
    """Learn from rows (key, text, lang).

    ``key`` only spreads the sample.  Rows with a null text or lang teach
    nothing.  Without any learning row the model knows no language.
    """
    rows = learning.select("key", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in the learning rows")
    total, frequency = _document_frequencies(rows.select("text"))
    idf = (np.log((1 + total) / (1 + frequency)) + 0.1).astype(np.float32)
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros((0, LENGTH_CLASSES)), idf)

    share = F.lit(sample_per_language) / F.element_at(F.create_map(*[F.lit(x) for item in sizes.items() for x in item]), F.col("lang"))
    drawn = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) < share * (1 << 30)

    def centres(lang: tuple, group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(group.sort_values(["key", "text"])["text"], pa.string())
        points = np.vstack([vectors(texts.slice(a, b - a), idf)[0] for a, b in text_slices(texts)])
        points = points[np.linalg.norm(points, axis=1) > 0]
        if not len(points):
            return pd.DataFrame({"lang": [], "centre": [], "limits": []})
        found = cluster(points, centroids_per_language)
        limits = (rejection_slack * length_limits(texts, found, idf)).tobytes()
        return pd.DataFrame({"lang": lang[0], "centre": [c.tobytes() for c in found], "limits": limits})

    learned = rows.where(drawn).groupBy("lang").applyInPandas(centres, "lang string, centre binary, limits binary").collect()
    learned.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    return LanguageModel(
        [r["lang"] for r in learned],
        np.array([np.frombuffer(r["centre"], np.float32) for r in learned]).reshape(-1, DIMENSIONS),
        np.array([np.frombuffer(r["limits"]) for r in learned]).reshape(-1, LENGTH_CLASSES),
        idf,
    )


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score (cosine, 0 to 1) and rejected for each whole text.

    A text that is null or holds no letter is ``und`` with score 0, and
    rejected.  Ties go to the language that sorts first.
    """
    languages = np.array([*model.languages, UNDETERMINED], dtype=object)

    @F.arrow_udf(RESULT)
    def nearest(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for start, stop in text_slices(texts):
            part, length = vectors(texts.slice(start, stop - start), model.idf)
            if not len(model.centroids):
                best, score, far = np.full(len(part), -1), np.zeros(len(part)), np.ones(len(part), bool)
            else:
                similarity = part @ model.centroids.T
                best = similarity.argmax(axis=1)
                score = similarity.max(axis=1).clip(0, 1).astype(float)
                far = score <= model.limits[best, length]
            letters = np.asarray(lettered.slice(start, stop - start).to_numpy(zero_copy_only=False), dtype=bool)
            names.extend(languages[np.where(letters, best, -1)])
            scores.append(np.where(letters, score, 0.0))
            rejected.append(far | ~letters)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)])), pa.array(np.concatenate(rejected or [np.zeros(0, bool)]))],
            names=["lang_pred", "score", "rejected"],
        )

    return nearest(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that never teach the model; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_documents(docs: DataFrame) -> LanguageModel:
    """The model learned from the labelled documents that are not held out."""
    return fit(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its whole text alone, and whether the document was held out."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), fit_documents(docs)).alias("language"))
    return found.select("doc_id", "held_out", "language.*")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the learned languages, unchanged.

    Texts without letters and texts far from every learned language go.
    """
    model = fit_documents(docs)
    if not model.languages:
        return docs.limit(0)
    return docs.where(~identify(F.col("text"), model)["rejected"])
