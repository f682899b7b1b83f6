"""Toxic documents by a convolutional text classifier, trained here in numpy.

A word's embedding is the sum of the embeddings of its parts: the word itself and
its beginnings, hashed into a fixed table, so inflected and compound words share
what their stems taught.  Filters over one, two and three words in a row respond
to words and phrases.  Each filter's highest response anywhere in the text
counts, so a single insult in a long text is not averaged away.

Every labelled document counts.  The corpus is dealt out in shares of bounded
size, each trains a network from the same start, and these are averaged, where a
part's embedding counts by how many documents of the share hold it.  One
dimension of the embeddings is how much more often toxic documents hold a part
than others do, over all shares; training adds to it.  What a response is worth
differs between languages, so each language has a threshold of its own, set on a
part of the documents that the network did not learn from.  The language is
itself predicted from the text.  A score of ``DECISION`` is at the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.language import LanguageModel, fit, identify
from logtally.llm.tables import documents, text_slices, utf8_bytes

#: Bytes of text, about, from which one network learns in one task.
SHARE_BYTES = 1 << 25
#: Verdicts are counted in steps of one part in this many when thresholds are set.
STEPS = 64
#: Pieces in which networks are added up, each in a task of its own.
PIECES = 256
#: One labelled document in this many sets thresholds instead of teaching.
CALIBRATION_SHARE = 4
#: Languages with fewer documents of either label than this share the common threshold.
MIN_CALIBRATION = 10
#: How much worse it is to call a clean document toxic than to miss a toxic one, as shares of each.
ALARM_COST = 4
#: Documents from this score on are called toxic.
DECISION = 0.7

BUCKETS, DIMENSIONS = 1 << 18, 8
WIDTHS, FILTERS = (1, 2, 3), 8
#: Bytes of the beginnings of a word that are parts of their own.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
PADDING = max(WIDTHS) - 1

_SPREAD = np.random.default_rng(5).integers(1 << 62, size=256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each word's parts, one row per word, and the first row of each text with the end last.

    Each text ends with ``PADDING`` empty words, so no filter reaches into the
    next one.  Bucket 0 stands for nothing.
    """
    data, bounds = utf8_bytes(pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), " ", ""))
    is_word = np.zeros(256, bool)
    is_word[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
    edges = np.flatnonzero(np.diff(is_word[data], prepend=False))  # every text ends with a space
    starts, ends = edges[::2], edges[1::2]
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SPREAD[data] * (place.astype(np.uint64) * _STEP | np.uint64(1)), out=sums[1:])
    before = np.searchsorted(starts, bounds)
    rows = np.arange(len(starts)) + PADDING * np.repeat(np.arange(len(texts)), np.diff(before))
    first = before + PADDING * np.arange(len(before))
    parts = np.zeros((first[-1], len(BEGINNINGS) + 1), np.int32)
    for column, size in enumerate([*BEGINNINGS, None]):
        end = ends if size is None else np.minimum(starts + size, ends)
        value = (sums[end] - sums[starts]) * _STEP
        bucket = (value >> np.uint64(46)).astype(np.int32) | 1
        parts[rows, column] = bucket if size is None else np.where(starts + size < ends, bucket, 0)
    return parts, first


@dataclass
class Network:
    """Embeddings, one kernel (width, dimension, filter) per width, and the weight of each filter."""

    embeddings: np.ndarray
    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, parts: np.ndarray) -> np.ndarray:
        total = self.embeddings[parts[:, 0]]
        for column in range(1, parts.shape[1]):
            total += self.embeddings[parts[:, column]]
        return total

    def respond(self, words: np.ndarray, real: np.ndarray) -> np.ndarray:
        """What each filter answers at each word; 0 at padding."""
        padded = np.vstack([words, np.zeros((PADDING, DIMENSIONS), np.float32)])
        answers = [sum(padded[k : k + len(words)] @ kernel[k] for k in range(len(kernel))) for kernel in self.kernels]
        return np.hstack(answers) * real[:, None]

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The verdict on each text before any threshold; the higher, the more toxic."""
        out = [np.zeros(0)]
        for start, stop in text_slices(texts):
            parts, first = word_parts(texts.slice(start, stop - start))
            pooled = np.maximum.reduceat(self.respond(self.embed(parts), parts[:, -1] > 0), first[:-1])
            out.append(pooled @ self.weights + self.bias[0])
        return np.concatenate(out)


def _lessons(texts: pa.Array) -> list[np.ndarray]:
    """The word parts of each text."""
    lessons = []
    for start, stop in text_slices(texts):
        parts, first = word_parts(texts.slice(start, stop - start))
        lessons += np.split(parts, first[1:-1])
    return lessons


def _holders(lessons: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each label and bucket, the number of documents that hold it."""
    counts = np.zeros((2, BUCKETS))
    for own, label in zip(lessons, toxic):
        counts[int(label), np.unique(own)] += 1
    return counts


def _leaning(holders: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each bucket, how much likelier toxic documents hold it than others: log odds, less two standard errors."""
    counts = holders + 0.5
    share = np.log(counts / (sizes[:, None] + 1))
    odds, error = share[1] - share[0], np.sqrt((1 / counts).sum(axis=0))
    odds = np.sign(odds) * np.maximum(np.abs(odds) - 2 * error, 0)
    odds[0] = 0
    return odds.astype(np.float32)


def untrained(holders: np.ndarray, sizes: np.ndarray) -> Network:
    """The network from which training starts, the same everywhere but for what the counts say."""
    draw = np.random.default_rng(1)
    net = Network(
        draw.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32), [draw.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.full(FILTERS * len(WIDTHS), 0.1, np.float32), np.array([-2], np.float32),
    )
    net.embeddings[:, 0] = _leaning(holders, sizes)
    net.embeddings[0] = 0
    net.kernels[0][0, 0, 0] = net.weights[0] = 1
    return net


def train(texts: pa.Array, toxic: np.ndarray) -> Network:
    """A network for the labelled texts."""
    lessons = _lessons(texts)
    net = untrained(_holders(lessons, toxic), np.bincount(toxic.astype(int), minlength=2))
    descend(net, lessons, toxic)
    return net


def descend(net: Network, lessons: list[np.ndarray], toxic: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.05) -> None:
    """Train ``net`` by gradient descent with a step size per parameter."""
    draw = np.random.default_rng(2)
    tuned = [net.embeddings, *net.kernels, net.weights, net.bias]
    seen = [np.full_like(p, 0.1) for p in tuned]
    balance = len(toxic) / (2 * np.maximum(np.bincount(toxic.astype(int), minlength=2), 1))

    def step(which: int, rows, gradient: np.ndarray) -> None:
        seen[which][rows] += gradient**2
        tuned[which][rows] -= rate * gradient / np.sqrt(seen[which][rows])

    for _ in range(epochs):
        order = draw.permutation(len(lessons))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            parts = np.vstack([lessons[i] for i in chosen])
            first = np.cumsum([0, *(len(lessons[i]) for i in chosen)])
            words = net.embed(parts)
            answers = net.respond(words, parts[:, -1] > 0)
            peak = np.array([answers[a:b].argmax(axis=0) + a for a, b in zip(first, first[1:])])
            pooled = np.take_along_axis(answers, peak, axis=0)
            label = toxic[chosen].astype(int)
            error = (1 / (1 + np.exp(-(pooled @ net.weights + net.bias[0]))) - label) * balance[label] / len(chosen)
            back = error[:, None] * net.weights * (pooled > 0)
            step(-2, slice(None), pooled.T @ error)
            step(-1, slice(None), error.sum(keepdims=True))
            words = np.vstack([words, np.zeros((PADDING, DIMENSIONS), np.float32)])
            moved = np.zeros_like(words)
            for which, kernel in enumerate(net.kernels):
                own = slice(which * FILTERS, (which + 1) * FILTERS)
                gradient = np.zeros_like(kernel)
                for k in range(len(kernel)):
                    gradient[k] = np.einsum("dfe,df->ef", words[peak[:, own] + k], back[:, own])
                    np.add.at(moved, peak[:, own] + k, back[:, own, None] * kernel[k].T)
                step(1 + which, slice(None), gradient)
            touched = np.flatnonzero(moved[:-PADDING].any(axis=1))
            buckets, at_bucket = np.unique(parts[touched], return_inverse=True)
            gradient = np.zeros((len(buckets), DIMENSIONS), np.float32)
            np.add.at(gradient, at_bucket.reshape(len(touched), -1), moved[touched][:, None, :])
            gradient[buckets == 0] = 0
            step(0, buckets, gradient)


def threshold(verdicts: pd.DataFrame) -> float:
    """The verdict that tells toxic texts from others best, half-way between two verdicts; a false alarm counts ``ALARM_COST`` times.

    ``verdicts`` has the number of ``toxic`` and ``clean`` texts for each ``logit``.
    """
    counts = verdicts.groupby("logit")[["toxic", "clean"]].sum().sort_index()
    logits, toxic, clean = counts.index.to_numpy(), counts["toxic"].to_numpy(), counts["clean"].to_numpy()
    value = np.concatenate([logits[:1] - 1, logits, logits[-1:] + 1])
    passed = np.concatenate([[0], np.cumsum(clean) * ALARM_COST / max(clean.sum(), 1) - np.cumsum(toxic) / max(toxic.sum(), 1)])
    best = np.flatnonzero(passed >= passed.max() - 1e-9)
    cut = best[len(best) // 2]
    return float(value[cut] + value[cut + 1]) / 2


@dataclass
class ToxicityModel:
    """The network (none if there was nothing to learn from) with a threshold for each language, and for all others under None."""

    network: Network | None
    thresholds: dict[str | None, float]
    languages: LanguageModel


def _teach(texts: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    """What one share of the documents teaches, as numbers to be added up over all shares, in pieces."""
    rows = texts.merge(labels, on="doc_id").sort_values(["doc_id", "text"], ignore_index=True)
    if not len(rows):
        return pd.DataFrame({"piece": pd.Series(dtype="int32"), "numbers": pd.Series(dtype=object)})
    toxic = rows["toxic"].to_numpy().astype(bool)
    lessons = _lessons(pa.array(rows["text"], pa.string()))
    holders, sizes = _holders(lessons, toxic), np.bincount(toxic.astype(int), minlength=2)
    start, net = untrained(holders, sizes), untrained(holders, sizes)
    descend(net, lessons, toxic)
    rest = [(new - old).ravel() * len(rows) for new, old in zip([*net.kernels, net.weights, net.bias], [*start.kernels, start.weights, start.bias])]
    moved = (net.embeddings - start.embeddings) * holders.sum(axis=0)[:, None]
    numbers = np.concatenate([sizes, *rest, holders.ravel(), moved.ravel()]).astype(np.float32)
    return pd.DataFrame({"piece": np.arange(PIECES, dtype=np.int32), "numbers": [x.tobytes() for x in np.array_split(numbers, PIECES)]})


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.float32).astype(float) for x in sorted(rows["numbers"]))
    return pd.DataFrame({"piece": rows["piece"][:1], "numbers": [total.tobytes()]})


def _average(numbers: np.ndarray) -> Network | None:
    """The network that all shares make together; none without documents of both labels."""
    sizes, numbers = numbers[:2], numbers[2:]
    if not sizes.all():
        return None
    holders, moved = np.split(numbers[-BUCKETS * (2 + DIMENSIONS) :], [2 * BUCKETS])
    holders = holders.reshape(2, BUCKETS)
    net = untrained(holders, sizes)
    net.embeddings += (moved.reshape(BUCKETS, DIMENSIONS) / np.maximum(holders.sum(axis=0), 1)[:, None]).astype(np.float32)
    at = 0
    for own in [*net.kernels, net.weights, net.bias]:
        own += (numbers[at : at + own.size] / sizes.sum()).reshape(own.shape).astype(np.float32)
        at += own.size
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame, share_bytes: int = SHARE_BYTES) -> ToxicityModel:
    """Learn from documents (doc_id, text, lang) and their labels (doc_id, toxic).

    Null texts, ids and labels teach nothing; a document with several labels is
    toxic if one of them says so.  One labelled document in ``CALIBRATION_SHARE``
    sets thresholds, all others teach the network.
    """
    languages = fit(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    lessons = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    judges = F.pmod(F.xxhash64("doc_id", F.lit("judges")), F.lit(CALIBRATION_SHARE)) == 0
    shares = -(-(lessons.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1) // share_bytes)
    share = F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share")
    taught = lessons.where(~judges).groupBy(share).cogroup(known.where(~judges).groupBy(share)).applyInPandas(_teach, "piece int, numbers binary")
    pieces = taught.groupBy("piece").applyInPandas(_add_up, "piece int, numbers binary").collect()
    network = _average(np.concatenate([np.frombuffer(r["numbers"]) for r in sorted(pieces, key=lambda r: r["piece"])])) if pieces else None
    if network is None:
        return ToxicityModel(None, {None: 0.0}, languages)

    def counted(rows: DataFrame) -> pd.DataFrame:
        judged = rows.select("doc_id", F.round(_verdict(F.col("text"), network) * STEPS).alias("step"), identify(F.col("text"), languages)["lang_pred"].alias("lang"))
        counts = judged.join(known.hint("merge"), "doc_id").groupBy("lang", "step").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
        found = pd.DataFrame([r.asDict() for r in counts.collect()], columns=["lang", "step", "toxic", "clean"])
        return found.assign(logit=found["step"].astype(float) / STEPS)

    verdicts = counted(lessons.where(judges))
    if not verdicts[["toxic", "clean"]].sum().all():
        verdicts = counted(lessons)
    thresholds: dict[str | None, float] = {None: threshold(verdicts)}
    for language, own in verdicts.groupby("lang"):
        if own[["toxic", "clean"]].sum().min() >= MIN_CALIBRATION:
            thresholds[language] = threshold(own)
    return ToxicityModel(network, thresholds, languages)


def _verdict(text: Column, network: Network) -> Column:
    @F.arrow_udf("double")
    def verdict(texts: pa.Array) -> pa.Array:
        return pa.array(network.logits(texts).astype(float))

    return verdict(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, 0 to 1, with ``DECISION`` at the threshold of its language.

    A null text counts as empty.  Without anything to learn from, every score is 0.
    """
    if model.network is None:
        return F.lit(0.0)
    limit, thresholds = F.lit(model.thresholds[None]), {k: v for k, v in model.thresholds.items() if k is not None}
    if thresholds:
        language = identify(text, model.languages)["lang_pred"]
        limit = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]), language), limit)
    return 1 / (1 + F.exp(limit - _verdict(text, model.network)) * (1 / DECISION - 1))


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels never teach the model; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every stored document, and whether it was held out from learning."""
    docs = documents(spark, data_dir)
    own = held_out(F.col("doc_id"))
    model = fit_toxicity(docs.where(~own), spark.read.parquet(f"{data_dir}/labels.parquet").where(~own))
    scored = docs.select("doc_id", own.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
