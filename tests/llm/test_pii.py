"""Personal data: known formats against plain regular expressions, and discovery by context.

All identifiers here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from claimlens.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def brute(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text) if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_known_formats_equal_plain_patterns(spark):
    rnd = random.Random(3)
    parts = ["a@b.co", "x.y%z@m-1.example.com", "_d@e.f", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111111",
             "+1 (988) 555-2485", "+", "@", ".", " ", "-", "9", "12", "0", "é", "🙂", "\n", "word", "(", ")", "5500-0000-0000-0004"]
    texts = [None, "", "1" * 30_000, "a" * 50_000 + "@", "9 " * 20_000, "1." * 5_000, *("".join(rnd.choices(parts, k=rnd.randint(1, 14))) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = docs.select("doc_id", pii.as_text(pii.known_formats(F.coalesce("text", F.lit("")))).alias("spans")).collect()
    for row in got:
        assert row.spans == brute(texts[row.doc_id] or ""), ascii((texts[row.doc_id] or "")[:200])


def test_context_reveals_unusual_identifiers(spark):
    told = [(i, f"Zed amet. Telephone: +1 (300) 555-{1000 + i} or not.") for i in range(30)]
    rows = [*told, (100, "So odd. Telephone: 300-555-7777, he said."), (101, "Parcel number 300-555-7777 came."), (102, "Version 2.0 of 2024."),
            (103, None), (None, "Telephone: 300-555-8888"), (100, "So odd. Telephone: 300-555-7777, he said.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    got = pii.find(docs).select("doc_id", "text", pii.as_text(F.col("spans")).alias("s"), pii.redacted(F.col("text"), F.col("spans")).alias("r")).collect()
    assert len(got) == len(rows)
    spans = {(r.doc_id, r.text): r.s for r in got}
    assert spans[100, rows[30][1]] == "phone:19:31"
    assert spans[None, rows[34][1]] == "phone:11:23"
    assert spans[101, rows[31][1]] == spans[102, rows[32][1]] == spans[103, ""] == ""
    assert {r.r for r in got if r.doc_id == 100} == {"So odd. Telephone: <phone>, he said."}
    assert {r.r for r in got if r.doc_id == 5} == {"Zed amet. Telephone: <phone> or not."}


def test_empty_table(spark):
    assert pii.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0
