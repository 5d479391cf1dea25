"""Secrets in texts: known forms by pattern, unknown ones by character statistics.

Passwords and tokens in assignments, cloud access keys and long hexadecimal
strings are found by their form.  Any other string of 12 characters or more is scored by two
character Markov models, one of random strings and one of ordinary
identifiers: the log-likelihood ratio says which of the two would rather have
written it.  Both models are transition counts of labelled samples, so the
whole scan runs as built-in SQL functions with one constant table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each kind of known form: what starts it, the value, and the least length of what is measured.
ASSIGN_START = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = ASSIGN_START + r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_VALUE = 12
#: Matches whose places are summed up together.
BLOCK = 256

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_CODES = len(ALPHABET) + 1
#: Every string as long as the values of known forms is scored, ordinary words included.
STRING = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_VALUE},}}"
#: Documents whose words make up the sample of ordinary identifiers.
SAMPLE_DOCUMENTS = 200
#: Random strings drawn in each of four alphabets.
SAMPLE_STRINGS = 4_000
#: Log-likelihood ratio per character from which a string counts as random.
THRESHOLD = 1.0

#: Random strings come after the known forms among spans with equal starts.
RANDOM_ORDER = 3
_FAR = 1 << 60

SPAN = "struct<start:bigint,kind_order:int,kind:string,end:bigint,value:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(values: Column, join: Callable[[Column, Column], Column], start: int) -> Column:
    """For each value, all values before it joined together, beginning with ``start``.

    Blocks of values are joined first and the values of each block then, so that
    the time grows with their number and not with its square.
    """

    def walk(items: Column, first: Column) -> Column:
        state = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("done"))
        return F.aggregate(
            items, state, lambda s, v: F.struct(join(s["at"], v).alias("at"), F.concat(s["done"], F.array(s["at"])).alias("done")), lambda s: s["done"]
        )

    def in_blocks(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(items, first, F.lit(BLOCK)))

    begin = F.lit(start).cast("bigint")
    return _bound(_bound(values, in_blocks), lambda blocks: F.flatten(
        F.zip_with(blocks, walk(F.transform(blocks, lambda b: F.aggregate(b, begin, join)), begin), walk)))


def find_spans(text: Column, pattern: str, kind: str, kind_order: int) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as spans in code points, end exclusive.

    Matches are read together with the gap before each, so their places are
    running sums of lengths.
    """
    walk = F.lit(rf"\G((?s:.*?))({pattern})")
    gaps, hits = F.regexp_extract_all(text, walk, F.lit(1)), F.regexp_extract_all(text, walk, F.lit(2))

    def span(pair: Column, before: Column) -> Column:
        start = before + F.length(pair["gaps"])
        return F.struct(start.alias("start"), F.lit(kind_order).alias("kind_order"), F.lit(kind).alias("kind"),
                        (start + F.length(pair["hits"])).alias("end"), pair["hits"].alias("value"))

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: (F.length(p["gaps"]) + F.length(p["hits"])).cast("bigint"))
        return F.zip_with(pairs, _before(lengths, lambda a, b: a + b, 0), span)

    pairs = F.arrays_zip(gaps.alias("gaps"), hits.alias("hits"))
    return F.when(text.rlike(pattern), _bound(pairs, placed)).otherwise(F.array()).cast(f"array<{SPAN}>")


def apart_from(spans: Column, known: Column) -> Column:
    """The spans that overlap none of the ``known`` ones."""

    def is_known(span: Column) -> Column:
        return span["kind_order"] < RANDOM_ORDER

    def free(merged: Column) -> Column:
        ends = F.transform(merged, lambda s: F.when(is_known(s), s["end"]).otherwise(0))
        starts = F.transform(F.reverse(merged), lambda s: F.when(is_known(s), s["start"]).otherwise(_FAR))
        last_end, next_start = _before(ends, lambda a, b: F.greatest(a, b), 0), F.reverse(_before(starts, lambda a, b: F.least(a, b), _FAR))
        around = F.zip_with(last_end, next_start, lambda a, b: F.struct(a.alias("end"), b.alias("start")))
        marked = F.zip_with(merged, around, lambda s, k: F.when(~is_known(s) & (k["end"] <= s["start"]) & (s["end"] <= k["start"]), s))
        return F.filter(marked, lambda s: s.isNotNull())

    return F.when(F.size(spans) > 0, _bound(F.array_sort(F.concat(known, spans)), free)).otherwise(spans)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, kinds ``assign``, ``access`` and ``hex``, by start and then kind."""
    assigned = F.filter(
        find_spans(text, ASSIGN, "assign", 0),
        lambda s: F.length(F.regexp_replace(s["value"], "^" + ASSIGN_START, "")) >= MIN_VALUE,
    )
    return F.array_sort(F.concat(assigned, find_spans(text, ACCESS, "access", 1), find_spans(text, HEX, "hex", 2)))


def transitions(text: Column) -> Column:
    """Each pair of neighbouring characters as one number; characters outside ``ALPHABET`` share a code."""
    codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    n = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), lambda a, b: a * _CODES + b)


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(text, random): random strings in four alphabets, and identifiers joined from words of the corpus.

    Words come from about ``documents`` documents, the same ones on every run.
    """
    spark = docs.sparkSession
    share = min(1.0, documents / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    words = chosen.select(F.regexp_extract_all(text_col, F.lit("([A-Za-z]{2,})")).alias("w")).where("size(w) > 3")
    groups = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - 2, F.lit(3)), lambda i: F.slice("w", i, 3))).alias("w"))
    camel = F.array_join(F.transform("w", F.initcap), "")
    numbered = F.concat_ws("_", F.array_join("w", "_"), F.pmod(F.hash("w"), F.lit(100)).cast("string"))
    capitals = [F.upper(F.array_join("w", between)) for between in ("_", "")]
    forms = F.array(*capitals, F.lower(F.array_join("w", "_")), camel, F.array_join("w", "-"), F.array_join("w", "/"), F.array_join("w", ""), numbered)
    ordinary = groups.select(F.explode(forms).alias("text"), F.lit(False).alias("random"))

    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "[=\r\n]", "")
    url_safe = F.translate(base64, "+/", "-_")
    alphabets = F.array(digest, base64, url_safe, F.upper(F.translate(base64, "+/", "")))
    drawn = spark.range(SAMPLE_STRINGS).select(F.explode(alphabets).alias("text"), F.lit(True).alias("random"))
    return ordinary.union(drawn)


def train(samples: DataFrame) -> list[float]:
    """Log ratio of the two models' transition probabilities, by number of ``transitions``.

    ``samples`` holds (text, random); only counts of character pairs, at most
    twice the table's 4,489 entries, reach the driver.  Rows with a null label
    are left out, and pairs never seen count one half.
    """
    pairs = samples.where("random IS NOT NULL").select("random", F.explode(transitions(F.col("text"))).alias("pair"))
    counts = {True: [0.5] * _CODES**2, False: [0.5] * _CODES**2}
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    totals = {k: [sum(c[a * _CODES : (a + 1) * _CODES]) for a in range(_CODES)] for k, c in counts.items()}
    chance = {k: [n / totals[k][i // _CODES] for i, n in enumerate(c)] for k, c in counts.items()}
    return [round(math.log(r / o), 3) for r, o in zip(chance[True], chance[False])]


def log_ratio(text: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string: positive when it rather looks random."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    return F.aggregate(transitions(text), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def secret_spans(docs: DataFrame, model: list[float], text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``known_secrets`` and ``random_strings``, arrays of spans (start, kind, end, value).

    A random string is listed only where no known form was found.  Null and
    empty texts have empty arrays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("known_secrets", known_spans(text)).withColumn("random_strings", find_spans(text, STRING, "random", RANDOM_ORDER))
    random = F.filter(apart_from(F.col("random_strings"), F.col("known_secrets")), lambda s: log_ratio(s["value"], model) >= threshold * F.length(s["value"]))
    return found.withColumn("random_strings", random)
