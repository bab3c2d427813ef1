"""Fingerprints: exact below k, close to the true likeness above it, and mergeable."""

import random

from pyspark.sql import functions as F

from claimlens.llm import fingerprints as fp
from tests.llm.rows import odd


def shingles(text, n=5):
    words = text.split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def pairs():
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    for n in (3, 5, 40, 100, 900, 3000):
        for changed in (0, 1, n // 30, n // 5, n):
            a = rnd.choices(words, k=n)
            b = a[:]
            for i in rnd.sample(range(n), changed):
                b[i] = rnd.choice(words)
            yield " ".join(a), " ".join(b)


def test_estimates(spark):
    rows = spark.createDataFrame([(a, b) for a, b in pairs()], "a string, b string")
    a, b = fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    got = rows.select("a", "b", a.alias("fa"), b.alias("fb")).select(
        "a", "b", fp.resemblance(F.col("fa"), F.col("fb")).alias("likeness"), fp.containment(F.col("fa"), F.col("fb")).alias("within"),
        fp.distinct_shingles(F.col("fa")).alias("distinct")).collect()
    for r in got:
        x, y = shingles(r.a), shingles(r.b)
        small = len(x | y) < fp.K
        assert abs(r.likeness - len(x & y) / len(x | y)) <= (1e-9 if small else 0.16)
        assert abs(r.within - len(x & y) / len(x)) <= (1e-9 if small else 0.3)
        assert abs(r.distinct / len(x) - 1) <= (1e-9 if len(x) < fp.K else 0.35)


def test_parts_merge_into_the_whole(spark):
    words = [f"v{i}" for i in range(900)]
    # The parts overlap by four words, so that together they have all shingles of the whole.
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:504]), " ".join(words[500:]))], "whole string, a string, b string")
    whole, a, b = (fp.fingerprint(F.col(c)) for c in ("whole", "a", "b"))
    assert row.select((fp.merged(a, b) == whole).alias("same")).first().same


def test_odd_rows(spark):
    got = odd(spark, "words", "w").select("doc_id", "text", fp.fingerprint(F.col("text")).alias("f")).withColumn("t", fp.as_text(F.col("f"))).collect()
    by_text = {r.text: r.f for r in got}
    assert by_text[None] == by_text[""] == by_text[" \n"] == []
    assert by_text["Ab cd ef"] == by_text["aB  cd\tef"] == by_text["AB CD EF"] and len(by_text["Ab cd ef"]) == 1
    assert len(by_text["long " * 60_000]) == 1 and by_text["É é"] != by_text["é é"]
    assert all(len(r.t) == 16 * len(r.f) for r in got)
    none = spark.range(1).select(fp.resemblance(F.array().cast("array<long>"), F.array().cast("array<long>")).alias("r")).first().r
    assert none == 1.0
