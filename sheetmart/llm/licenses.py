"""Licence statements in texts, by the Dice coefficient of word bigrams.

Texts are normalised to lower-case words and compared with licence templates
in three ways: by whole lines, by whole paragraphs, and by runs of words of a
template's length, which find statements inside a longer passage, on one long
line or behind comment signs.  A template can only reach the threshold for
passages of similar length, so each passage is compared just with the
templates whose size allows it.  And since such a passage must share many of a
template's bigrams, it holds at least one word of a short list that covers the
rest of them: texts without any of these words are passed over after one
pattern scan, and runs of words are laid so that such a word stands where the
template has it.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.llm.license_texts import TEMPLATES

THRESHOLD = 0.8


def plain_words(text: Column) -> Column:
    """Words of a text, lower-cased, with version numbers kept whole."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+", " "), r"\.(?![0-9])", " ")
    return F.filter(F.split(plain, " +"), lambda w: w != "")


def word_bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(bigrams: list[list[str]], threshold: float) -> list[set[str]]:
    """For each template, words of which every passage that reaches the threshold for it holds one.

    A passage with Dice coefficient t shares at least t / (2 - t) of the
    template's m bigrams, so it cannot miss all of any set that is larger than
    the rest.  The longest words are taken until they touch that many.
    """
    chosen: set[str] = set()
    telling = []
    for pairs in bigrams:
        may_miss = len(pairs) - math.ceil(threshold / (2 - threshold) * len(pairs) - 1e-9)
        words = sorted({w for p in pairs for w in p.split()}, key=lambda w: (w not in chosen, -len(w), w))
        touched: set[str] = set()
        own: set[str] = set()
        for word in words:
            if len(touched) > may_miss:
                break
            touched |= {p for p in pairs if word in p.split()}
            own.add(word)
        chosen |= own
        telling.append(own)
    return telling


def any_word(words: set[str]) -> str:
    """Pattern for the start of any of these words, tried at word starts and by first letter."""
    by_letter = groupby(sorted(words), key=lambda w: w[0])
    options = (f"{re.escape(a)}(?:{'|'.join(re.escape(w[1:]) for w in group)})" for a, group in by_letter)
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(options)})"


def template_table(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """(license, template, words, bigrams) for every template text; template counts from 0 over all licences."""
    texts = [(name, text) for name, texts in templates.items() for text in texts]
    rows = spark.createDataFrame([(name, i, text) for i, (name, text) in enumerate(texts)], "license string, template int, text string")
    return rows.select("license", "template", plain_words(F.col("text")).alias("words")).withColumn("bigrams", word_bigrams(F.col("words")))


def _passages(telling: Column) -> Column:
    """Lines, and paragraphs of several lines, that hold a telling word."""
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    blank = lambda i: F.coalesce(F.trim(F.get("lines", i), F.lit(" \t\r\f\v")) == "", F.lit(True))
    firsts = F.filter(every, lambda i: ~blank(i) & blank(i - 1))
    lasts = F.filter(every, lambda i: ~blank(i) & blank(i + 1))

    def passage(unit: str, number: Column, first: Column, last: Column) -> Column:
        held = lambda name: F.slice(name, first + 1, last - first + 1)
        return F.struct(
            F.lit(unit).alias("unit"), number.alias("number"), first.alias("first_line"), last.alias("last_line"),
            F.array_join(held("lines"), "\n").alias("passage"), F.flatten(held("line_words")).alias("words"), F.lit(None).cast("int").alias("template"),
        )

    lines = F.transform(F.filter(every, lambda i: F.arrays_overlap(F.get("line_words", i), telling)), lambda i: passage("line", i, i, i))
    ends = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
    blocks = F.transform(ends, lambda e, i: F.struct(i.alias("number"), e["first"].alias("first"), e["last"].alias("last")))
    several = F.transform(F.filter(blocks, lambda b: b["first"] < b["last"]), lambda b: passage("paragraph", b["number"], b["first"], b["last"]))
    return F.concat(lines, F.filter(several, lambda p: F.arrays_overlap(p["words"], telling)))


def _runs(telling: list[set[str]], template_words: list[list[str]]) -> Column:
    """Runs of words as long as a template, with one of its telling words in the template's place."""
    n = len(template_words)
    # A run is one number: its first word's place x n + its template.
    shifts: dict[str, list[int]] = {}
    for template, (own, words) in enumerate(zip(telling, template_words)):
        for at, word in enumerate(words):
            if word in own:
                shifts.setdefault(word, []).append(template - at * n)
    by_word = F.create_map(*[x for word, own in shifts.items() for x in (F.lit(word), F.array(*[F.lit(s).cast("bigint") for s in own]))])
    lengths = F.array(*[F.lit(len(words)) for words in template_words])
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(list(shifts)), i)), lambda i: i.isNotNull())
    runs = F.array_distinct(F.flatten(F.transform(places, lambda i: F.transform(F.element_at(by_word, F.get("words", i)), lambda s: s + i * n))))

    def run(code: Column) -> Column:
        template = F.pmod(code, F.lit(n)).cast("int")
        start = F.floor(code / n).cast("int")
        first = F.greatest(start, F.lit(0))
        last = F.least(start + F.get(lengths, template), F.size("words")) - 1
        words = F.slice("words", first + 1, last - first + 1)
        return F.struct(
            F.lit("words").alias("unit"), first.alias("number"), F.get("line_of", first).alias("first_line"), F.get("line_of", last).alias("last_line"),
            F.array_join(words, " ").alias("passage"), words.alias("words"), template.alias("template"),
        )

    return F.transform(runs, run)


def _overlap(a: Column, b: Column) -> Column:
    """Do two finds share words?  Lines and paragraphs fill their lines; runs are compared by their words' places."""
    both_runs = (a["unit"] == "words") & (b["unit"] == "words")
    by_words = (a["number"] < b["number"] + b["length"]) & (b["number"] < a["number"] + a["length"])
    return F.when(both_runs, by_words).otherwise((a["first_line"] <= b["last_line"]) & (b["first_line"] <= a["last_line"]))


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, list[str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per licence statement: id, license, dice, unit (line, paragraph or words), number (from 0), passage.

    Of finds that overlap, the one that shares most bigrams with its template
    is reported, then the closest, then the first of line, paragraph and words,
    then the first name.  Paragraphs are runs of lines without an empty one
    between them; those of one line are reported as lines.  For ``words``,
    number is the place of the first word in the text and passage holds the
    normalised words.  A template needs at least two words.
    """
    known = template_table(docs.sparkSession, templates)
    read = known.orderBy("template").collect()
    telling = telling_words([r["bigrams"] for r in read], threshold)
    words = set().union(*telling)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.lower("text").rlike(any_word(words)))
    texts = texts.select("id", F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines"))
    texts = texts.withColumn("line_words", F.transform("lines", plain_words))
    line_of = F.flatten(F.transform("line_words", lambda w, i: F.array_repeat(i, F.size(w))))
    texts = texts.withColumn("words", F.flatten("line_words")).withColumn("line_of", line_of)
    found = F.concat(_passages(F.array(*map(F.lit, sorted(words)))), _runs(telling, [r["words"] for r in read]))
    found = texts.select("id", "text_key", F.explode(found).alias("p")).select("id", "text_key", "p.*")
    found = found.withColumn("found", word_bigrams(F.col("words"))).withColumn("n", F.size("found"))

    # Dice >= t needs sizes within a factor (2 - t) / t of each other.  Runs know their template: its key is below 0.
    factor = (2 - threshold) / threshold
    m = F.size("bigrams")
    sizes = F.sequence(F.ceil(m / factor - 1e-9).cast("int"), F.floor(m * factor + 1e-9).cast("int"))
    keys = F.concat(sizes, F.array(-1 - F.col("template")))
    by_key = known.where(m > 0).select("license", "bigrams", F.explode(keys).alias("key"))
    found = found.withColumn("key", F.coalesce(-1 - F.col("template"), "n"))
    near = found.join(F.broadcast(by_key), "key").withColumn("shared", F.size(F.array_intersect("found", "bigrams")))
    near = near.withColumn("dice", 2.0 * F.col("shared") / (F.col("n") + m)).where(F.col("dice") >= threshold)

    find = F.struct(
        (-F.col("shared")).alias("order"), (-F.col("dice")).alias("far"), "unit", "license", "number",
        F.size("words").alias("length"), "first_line", "last_line", "passage",
    )
    best_first = near.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(find)).alias("finds"))
    apart = F.aggregate(
        "finds", F.slice("finds", 1, 0),
        lambda kept, f: F.when(F.exists(kept, lambda k: _overlap(k, f)), kept).otherwise(F.concat(kept, F.array(f))),
    )
    best = best_first.select("id", F.explode(apart).alias("f"))
    return best.select(F.col("id").alias(id_col), "f.license", (-F.col("f.far")).alias("dice"), "f.unit", "f.number", "f.passage")
