"""Places of known secrets against a plain-Python version, and texts with very many of them.

All passwords and keys are made up for these tests.
"""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from sheetmart.llm import secrets

PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}


def known(text: str) -> list[tuple]:
    found = [(m.start(), i, kind, m.end()) for i, (kind, (p, group, least)) in enumerate(PATTERNS.items())
             for m in p.finditer(text) if len(m[group]) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def made_up_text(rng: random.Random, parts: int) -> str:
    pieces = ["token", "Password", "api_key", "secret", "=", ": ", '"', " ", "\n", "é", "\U0001f600", "AKIA", "ABCDEFGHIJKLMN", "0123456789abcdef", "deadbeef", "xyz_12.", "-"]
    return "".join(rng.choices(pieces, k=parts))


def test_known_spans_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [made_up_text(rng, rng.choice([3, 40, 400])) for _ in range(300)] + ["", " ".join(["token=abcdefghijkl"] * 700)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", secrets.known_spans(F.col("text")).alias("spans")).collect()
    assert all([(s["start"], s["kind"], s["end"]) for s in r["spans"]] == known(r["text"]) for r in rows)


def test_spans_apart_from_known_ones(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        def spans(kind: int) -> list[tuple]:
            cuts = sorted(rng.sample(range(4000), 2 * rng.choice([0, 1, 5, 300])))
            return [(a, kind, "k", b, "") for a, b in zip(cuts[::2], cuts[1::2])]
        rows.append((i, spans(1), spans(secrets.RANDOM_ORDER)))
    frame = spark.createDataFrame(rows, f"id int, known array<{secrets.SPAN}>, spans array<{secrets.SPAN}>")
    for r in frame.withColumn("free", secrets.apart_from(F.col("spans"), F.col("known"))).collect():
        assert r["free"] == [s for s in r["spans"] if not any(k["start"] < s["end"] and s["start"] < k["end"] for k in r["known"])]


def test_time_grows_with_the_number_of_matches(spark):
    """Eight times the matches took about sixty times as long when each match copied all earlier ones."""
    rng, model = random.Random(4), [0.0] * 4489
    took = {}
    for n in (100, 5_000, 40_000):  # the first one warms up
        frame = spark.createDataFrame([(" ".join(f"{rng.getrandbits(128):032x}" for _ in range(n)),)], "text string")
        began = time.monotonic()
        assert secrets.secret_spans(frame, model).select(F.size("known_secrets")).first()[0] == n
        took[n] = time.monotonic() - began
    assert took[40_000] < 24 * max(took[5_000], 0.5)
