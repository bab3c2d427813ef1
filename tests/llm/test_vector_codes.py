"""Codes and codebooks against plain k-means that compares every part with every entry."""

import math
import random

import numpy as np

from claimlens.llm import vector_codes as vc


def plain(rows, parts, entries, rounds):
    rows = [(i, label, [math.floor(x * 4096) for x in v]) for i, label, v in rows]
    size = len(rows[0][2]) // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    first = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:entries]
    books = [[cut(v, p) for _, _, v in first] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((distance(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        members = [[[] for _ in b] for b in books]
        for _, _, v in rows:
            for p in range(parts):
                members[p][nearest(v, p)[1]].append(cut(v, p))
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(ms, b)] for ms, b in zip(members, books)]
    out = [(str(i), bytes(nearest(v, p)[1] for p in range(parts)), sum(nearest(v, p)[0] for p in range(parts))) for i, _, v in rows]
    return sorted(out), books


def check(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").selectExpr("*", "'clash' AS code", "1 AS vector", "2 AS error")
    codes, books = vc.compress(df.repartition(5), **options)
    usable = [r for r in rows if r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    want, want_books = plain(usable, options["parts"], options["entries"], options["rounds"])
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in codes.collect()) == want
    assert books.tolist() == want_books


def test_equals_plain_k_means(spark):
    rnd = random.Random(3)
    centres = [[rnd.uniform(-1, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, i % 3, [float(np.float32(c + rnd.gauss(0, 0.2))) for c in rnd.choice(centres)]) for i in range(700)]
    check(spark, rows, parts=3, entries=7, rounds=4)


def test_ties_and_odd_rows(spark):
    rnd = random.Random(5)
    rows = [(i, None, [rnd.choice([-0.5, 0.0, 0.5]) for _ in range(4)]) for i in range(120)]
    rows += [(3, 1, None), (4, 1, []), (5, 1, [0.0, None, 0.0, 0.0]), (6, 1, [math.nan, 0.0, 0.0, 0.0]), (0, 2, [math.inf] * 4)]
    rows += rows[:3] + [(None, 7, [0.5, 0.5, 0.25, 0.0])] * 2
    check(spark, rows, parts=2, entries=5, rounds=3)
    check(spark, rows[:3], parts=2, entries=5, rounds=2)
    assert vc.compress(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))[0].count() == 0


def test_parts_in_the_core_are_not_compared(monkeypatch):
    entries = np.array([[0, 0], [100, 0], [0, 100]])
    parts, own = np.array([[49, 0], [3, 4], [99, 1]]), np.array([0, 0, 1])
    compared = []
    squared = vc.squared
    monkeypatch.setattr(vc, "squared", lambda a, b: compared.append(len(a)) or squared(a, b))
    code, distance = vc.nearest(parts, own, entries)
    assert code.tolist() == [0, 0, 1] and distance.tolist() == [49 ** 2, 25, 2]
    assert sum(compared[2:]) <= len(parts)  # each only with its own entry


def test_label_errors(spark, tmp_path):
    rows = [(i, [None, 1, 2][i % 3], [float(i % 7 + p) for p in range(8)]) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vc.compressed_embeddings(spark, str(tmp_path)).collect()
    sums = {}
    for r in got:
        sums[r.vec_id % 3] = sums.get(r.vec_id % 3, 0) + r.error
    assert len(got) == 60 and all(r.label_error == sums[r.vec_id % 3] and len(r.code) == 16 for r in got)
