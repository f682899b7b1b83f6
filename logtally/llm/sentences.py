"""Removal of repeated passages by sliding runs of sentences.

Every run of three consecutive sentences is hashed, and the hashes are joined
over the whole corpus.  A run with few letters goes on until it has enough, so
lists and dialogue count too.  A run that occurred before, in a smaller doc_id
or earlier in the same document, is a repeat, and all its sentences go.  The
first occurrence always stays.

Sentences over twelve words count as several.  They are cut where the hash of a word and the
next one is lowest among its neighbours, so equal passages are cut alike
wherever in a sentence they start.  In scripts without spaces between words,
every character counts as a word.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored, text_slices, utf8_bytes

RUN = 3
#: Letters and digits that a run has at least; with fewer it is too common to be a passage.
MIN_LETTERS = 30
#: Words on either side, within the sentence, that a cut is compared with.
NEIGHBOURS = 3
#: Sentences of up to so many words are never cut.
WHOLE_WORDS = 12

LETTER, ALONE, SPACE, LINE_END, STOP, WIDE_STOP = 1, 2, 4, 8, 16, 32
#: Ends of sentences if white space follows before the next word, and ends of sentences anywhere.
STOPS, WIDE_STOPS = ".!?…؟۔।॥։።", "。！？｡．"
#: Scripts without spaces between words, by the start of their characters' names.
UNSPACED = ("CJK", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The class and the lower-case form of every character."""
    kinds, lower = np.zeros(sys.maxunicode + 1, np.uint8), np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in [*range(0x33480), *range(0xE0000, 0xE0200)]:
        char = chr(code)
        if unicodedata.category(char)[0] in "LNM":
            kinds[code] = LETTER | ALONE * unicodedata.name(char, "").startswith(UNSPACED)
            small = char.lower()
            lower[code] = ord(small) if len(small) == 1 else code
        elif char.isspace():
            kinds[code] = SPACE | LINE_END * (char in "\n\r\x0b\x0c\x85\u2028\u2029")
    kinds[[ord(c) for c in STOPS]] = STOP
    kinds[[ord(c) for c in WIDE_STOPS]] = WIDE_STOP
    return kinds, lower


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * _STEP
    return hashes ^ hashes >> np.uint64(29)


def _last(flags: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The last flagged position before each of the given ones, or -1."""
    at = np.flatnonzero(flags)
    return np.append(-1, at)[np.searchsorted(at, before)]


class Pieces:
    """The sentences of some texts, long ones in several pieces.

    ``starts`` are their first characters in all texts laid end to end, ``first``
    each text's first piece with the end last, ``bounds`` likewise its first
    character.  ``hashes`` and ``letters`` say what each piece holds.  Case,
    punctuation and white space make no difference.
    """

    def __init__(self, texts: pa.Array):
        data, ends = utf8_bytes(texts)
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        self.bounds = np.append(0, np.cumsum((data & 0xC0) != 0x80))[ends]
        self.codes = codes
        table, lower = _characters()
        kinds = table[codes]
        inside = (kinds & LETTER) > 0
        new = inside.copy()
        new[1:] &= ~inside[:-1] | ((kinds[1:] | kinds[:-1]) & ALONE > 0)
        borders = self.bounds[self.bounds < len(codes)]
        new[borders] = inside[borders]
        words = np.flatnonzero(new)
        text_of = np.searchsorted(self.bounds, words, side="right") - 1
        if not len(words):
            filled = np.diff(self.bounds) > 0
            self.starts, self.first = self.bounds[:-1][filled], np.append(0, np.cumsum(filled))
            self.hashes, self.letters = np.zeros(len(self.starts), np.uint64), np.zeros(len(self.starts), np.int64)
            return
        letters = np.add.reduceat(inside.astype(np.int64), words)
        place = np.arange(len(codes)) - np.repeat(np.append(0, words), np.diff(np.concatenate([[0], words, [len(codes)]])))
        spread = _mixed(lower[codes].astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * _STEP | np.uint64(1))
        hashes = _mixed(np.add.reduceat(np.where(inside, spread, np.uint64(0)), words))

        # What lies between each word and the one before: white space, line ends, full stops.
        low = np.append(0, words[:-1] + letters[:-1])
        line, space = _last(kinds & LINE_END > 0, words), _last(kinds & SPACE > 0, words)
        stop = _last(kinds & STOP > 0, words)
        wide = _last(kinds & WIDE_STOP > 0, words)
        begin = np.where(line >= low, line + 1, np.where(space >= low, space + 1, np.where(wide >= low, wide + 1, words)))
        new_text = np.append(True, text_of[1:] != text_of[:-1])
        opens = new_text | (line >= low) | ((stop >= low) & (space > stop)) | (wide >= low)

        sentence = np.cumsum(opens)
        pair = _mixed(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)))
        cut = np.zeros(len(words), bool)  # after this word
        n, near = len(words), NEIGHBOURS
        if n > 2 * near + 1:
            middle = slice(near, n - near - 1)
            lowest = (sentence[: n - 2 * near - 1] == sentence[2 * near + 1 :]) & (np.bincount(sentence)[sentence[middle]] > WHOLE_WORDS)
            for k in range(2 * near + 1):
                lowest &= pair[middle] <= pair[k : n - 2 * near - 1 + k]
            cut[middle] = lowest
        piece = np.flatnonzero(opens | np.append(False, cut[:-1]))
        self.starts = np.where(new_text[piece], self.bounds[text_of[piece]], begin[piece])
        self.hashes = self._joined(hashes, piece)
        self.letters = np.add.reduceat(letters, piece)
        self._add_wordless(text_of[piece])

    @staticmethod
    def _joined(hashes: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """A hash for each piece, from the hashes of its words in order."""
        place = np.arange(len(hashes)) - np.repeat(piece, np.diff(np.append(piece, len(hashes))))
        return _mixed(np.add.reduceat(hashes * (place.astype(np.uint64) * _STEP | np.uint64(1)), piece))

    def _add_wordless(self, text_of: np.ndarray) -> None:
        """A text that has characters but no word is one piece."""
        count = len(self.bounds) - 1
        bare = np.setdiff1d(np.flatnonzero(np.diff(self.bounds) > 0), text_of)
        order = np.argsort(np.append(text_of, bare), kind="stable")
        self.starts = np.append(self.starts, self.bounds[bare])[order]
        self.hashes = np.append(self.hashes, np.zeros(len(bare), np.uint64))[order]
        self.letters = np.append(self.letters, np.zeros(len(bare), np.int64))[order]
        self.first = np.searchsorted(np.append(text_of, bare)[order], np.arange(count + 1))

    def runs(self, run: int, min_letters: int) -> tuple[np.ndarray, ...]:
        """(text, at, size, h1, h2) of the shortest run from each piece that has ``run`` pieces and enough letters."""
        total = np.append(0, np.cumsum(self.letters))
        at = np.arange(len(self.starts))
        end = np.maximum(at + run, np.searchsorted(total, total[:-1] + min_letters))
        text = np.searchsorted(self.first, at, side="right") - 1
        whole = end <= self.first[text + 1]
        at, end, text = at[whole], end[whole], text[whole]
        size = end - at
        h1, h2 = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
        for k in range(int(size.max(initial=0))):
            more = np.flatnonzero(size > k)
            piece = self.hashes[at[more] + k]
            h1[more] = _mixed(h1[more] * np.uint64(5) + piece)
            h2[more] = _mixed(h2[more] * np.uint64(7) ^ piece * _STEP)
        return text, at - self.first[text], size, h1.view(np.int64), (h2 >> np.uint64(33)).astype(np.int32)


def _runs(docs: DataFrame, run: int, min_letters: int) -> DataFrame:
    """Rows (h1, h2, doc_id, at, size): the hashes of each run of sentences, where it starts and how many it has."""

    def find(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, stop in text_slices(texts):
                text, at, size, h1, h2 = Pieces(texts.slice(start, stop - start)).runs(run, min_letters)
                columns = [pa.array(h1), pa.array(h2), ids.take(pa.array(text + start)), pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["h1", "h2", "doc_id", "at", "size"])

    return docs.select("doc_id", "text").mapInArrow(find, f"h1 long, h2 int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, size int")


def _without(text: Column, removed: Column) -> Column:
    """(n_sentences, text) of each text without the pieces at the 0-based positions in ``removed``."""

    @F.arrow_udf("struct<n_sentences: int, text: string>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        counts, left = [], []
        for start, stop in text_slices(texts):
            part = texts.slice(start, stop - start)
            pieces = Pieces(part)
            counts.append(np.diff(pieces.first))
            ends = np.append(pieces.starts[1:], len(pieces.codes))
            for k, gone in enumerate(removed.slice(start, stop - start)):
                if not gone.is_valid or not len(gone):
                    left.append(part[k].as_py() or "")
                    continue
                kept = np.ones(pieces.first[k + 1] - pieces.first[k], bool)
                kept[gone.values.to_numpy()] = False
                sizes = (ends - pieces.starts)[pieces.first[k] : pieces.first[k + 1]]
                codes = pieces.codes[pieces.bounds[k] : pieces.bounds[k + 1]]
                left.append(codes[np.repeat(kept, sizes)].tobytes().decode("utf-32-le"))
        n = np.concatenate(counts) if counts else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(n.astype(np.int32)), pa.array(left, pa.string())], names=["n_sentences", "text"])

    return cut(text, removed)


def drop_repeated_passages(docs: DataFrame, run: int = RUN, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Rows (doc_id, n_sentences, n_removed, text): every document without the sentences of repeated runs.

    Case, punctuation and white space don't tell sentences apart.  A null text
    counts as empty.  Rows that repeat a doc_id must repeat its text.
    """
    runs = _runs(docs, run, min_letters)
    first = runs.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").select("h1", "h2", "first"), "repeated-runs")
    repeats = runs.join(first, ["h1", "h2"]).where(F.struct("doc_id", "at") > F.col("first"))
    # A run may overlap its own first occurrence, which stays.
    after = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
    spans = repeats.select("doc_id", F.struct(after.alias("low"), (F.col("at") + F.col("size") - 1).alias("high")).alias("span"))
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set("span"), lambda s: F.sequence(s["low"], s["high"]))))
    marks = spans.groupBy("doc_id").agg(covered.alias("removed"))
    rows = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    left = rows.select("doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), _without(F.col("text"), F.col("removed")).alias("left"))
    return left.select("doc_id", "left.n_sentences", "n_removed", "left.text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_passages(documents(spark, data_dir))
