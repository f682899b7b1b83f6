"""Finding and hiding personal data, and the words that give it away.

Patterns find the protected entities themselves: mail and network addresses,
payment cards and phone numbers.  But a name or a nickname may reveal an entity
as surely as the entity itself.  So the corpus says how strongly each word near
an entity points to it: ``log2(P(entity | word) / P(entity))`` bits out of the
``-log2 P(entity)`` bits that single the entity out.  Words that give away
more than a set share are hidden wherever they stand.

Documents are counted, each word once.  Copies of a page with the entity count as
one, for the word beside the entity as for the word itself, so they change
nothing.  Evidence takes several different texts.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import documents, stored

#: A word is hidden if it gives away at least this share of an entity's information ...
MIN_DISCLOSURE = 0.9
#: ... in at least this many different texts.
MIN_TEXTS = 3
#: Characters looked at on either side of an entity, a few lines.
REACH = 400
#: A word: letters and digits, also several parts joined by hyphens, apostrophes or underscores.
WORD_FORM = r"[\p{L}\p{M}\p{N}]++(?:['’_-][\p{L}\p{M}\p{N}]++)*+"

#: Look-behinds only let a match start where a run starts, as one started later would end the same way.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SPANS = "array<struct<kind: string, start: int, end: int>>"
TERM = "term"


def _digits(match: Column) -> Column:
    return F.translate(match, "+ ().-", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).when(c.cast("int") > 4, 2 * c.cast("int") - 9).otherwise(2 * c.cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: match.isNotNull(),
    "ip": lambda match: F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
    "card": lambda match: F.when(F.length(_digits(match)).between(13, 19), _luhn(_digits(match))).otherwise(False),
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
    TERM: lambda match: match.isNotNull(),
}


def find(text: Column, kind: str, pattern: Column) -> Column:
    """The valid matches of a pattern, leftmost first and without overlap, as spans in characters, the end exclusive."""
    matches = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        spans = F.when(VALID[kind](x["match"]), F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(F.coalesce(end, done["at"]).alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.regexp(text, pattern), found).otherwise(none)


def entities(text: Column) -> Column:
    """The spans of all entities in a text, by kind, then by place."""
    return F.concat(*[find(text, kind, F.lit(pattern)) for kind, pattern in PATTERNS.items()])


def _words(text: Column) -> Column:
    """The different words of a text in lower case, without bare numbers."""
    return F.filter(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD_FORM), F.lit(0))), lambda w: w.rlike(r"\p{L}"))


def _surroundings(text: Column) -> Column:
    """Each entity of a text in lower case with the text before and after it, all different."""

    def cut(span: Column) -> Column:
        low = F.greatest(span["start"] - REACH, F.lit(0))
        before = F.substr(text, low + 1, span["start"] - low)
        before = F.when(low > 0, F.regexp_replace(before, r"^\S+\s", " ")).otherwise(before)
        after = F.regexp_replace(F.substr(text, span["end"] + 1, F.lit(REACH)), r"\s\S+$", " ")
        entity = F.lower(F.substr(text, span["start"] + 1, span["end"] - span["start"]))
        return F.struct(entity.alias("entity"), F.concat_ws(" | ", before, after).alias("around"))

    return F.array_distinct(F.transform(entities(text), cut))


def disclosing_terms(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """The words (term) that give an entity away, from rows (doc_id, text) of the whole corpus."""
    near = docs.select(F.xxhash64("text").alias("content"), F.explode(_surroundings(F.col("text"))).alias("s"))
    near = stored(near.groupBy("content", "s.entity", "s.around").agg(F.count("*").alias("copies")), "entity-surroundings")
    often = near.select("content", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= min_texts)
    pairs = near.join(often, "entity").select("content", "entity", "n_entity", "copies", F.explode(_words(F.col("around"))).alias("term")).distinct()
    pairs = pairs.groupBy("entity", "n_entity", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
    pairs = stored(pairs.where(F.col("texts") >= min_texts), "entity-terms")
    if pairs.isEmpty():
        return pairs.select("term")

    counts = stored(docs.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n")), "documents-per-word")
    needed = F.log2(F.lit(counts.agg(F.sum("n")).first()[0]) / F.col("n_entity"))
    given = needed + F.log2(F.col("texts") / (F.col("n") - F.col("together") + F.col("texts")))
    return pairs.join(counts, "term").where(given >= min_disclosure * needed).select("term").distinct()


def personal_spans(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, spans): what must be hidden in each document, entities by kind first, then disclosing words.

    A null text counts as empty.  Rows that repeat a doc_id must repeat its text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", "text", entities(F.col("text")).alias("spans"))
    terms = stored(disclosing_terms(docs), "disclosing-terms")
    if terms.isEmpty():
        return found
    held = docs.select("doc_id", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term").groupBy("doc_id")
    held = stored(held.agg(F.array_join(F.reverse(F.sort_array(F.collect_set("term"))), "|").alias("terms")), "terms-held")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}])(?iu:"), F.col("terms"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    also = F.when(F.col("terms").isNotNull(), find(F.col("text"), TERM, pattern)).otherwise(F.array().cast(SPANS))
    return found.join(held, "doc_id", "left").select("doc_id", "text", F.concat("spans", also).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        mark = F.concat(F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        free = s["start"] >= done["at"]
        return F.struct(
            F.when(free, -s["end"]).otherwise(done["at"]).alias("at"), F.when(free, F.concat(done["out"], mark)).otherwise(done["out"]).alias("out")
        )

    hidden = F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.concat(hidden["out"], F.substr(text, hidden["at"] + 1))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, and all spans to hide."""
    found = personal_spans(documents(spark, data_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, TERM)) - F.size(F.array_remove(F.array_remove(kinds, TERM), kind)) for kind in PATTERNS]
    counts = [count.cast("long").alias(f"n_{kind}") for kind, count in zip(PATTERNS, counts)]
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
