"""Context-tree weighting against its definition, and whole scores against plain counting."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from claimlens.llm import language_model as lm
from tests.llm.rows import ODD, lower, odd


def coded(contexts, depth=0):
    """Weighted probability of the bits seen behind ``contexts``, straight from the definition."""
    n0, n1 = (sum(bit == b for _, bit in contexts) for b in (0, 1))
    own, a, b = 1.0, 0, 0
    for bit in [0] * n0 + [1] * n1:
        own *= ((b if bit else a) + 0.5) / (a + b + 1)
        a, b = a + (bit == 0), b + (bit == 1)
    if depth == lm.DEPTH or not contexts:
        return own
    parts = {}
    for context, bit in contexts:
        parts.setdefault(context[:depth + 1], []).append((context, bit))
    return 0.5 * own + 0.5 * math.prod(coded(p, depth + 1) for p in parts.values())


def test_next_bits_follow_the_definition():
    events, _ = lm.byte_events([b"abab ba", b"ba abb", b""])
    unique, counts = np.unique(events, return_counts=True)
    got = dict(zip(unique.tolist(), lm.event_scores(unique, counts)))
    as_context = lambda event: tuple(event >> 8 * d & 255 for d in range(1, lm.DEPTH + 1))
    for event, score in got.items():
        want = 0.0
        for level in range(8):
            bits = lambda e: (e & 255) >> 7 - level
            same = [(as_context(e), bits(e) & 1) for e, n in zip(unique.tolist(), counts) for _ in range(n)
                    if bits(e) >> 1 == bits(event) >> 1]
            new = (as_context(event), bits(event) & 1)
            want += math.log(coded([*same, new]) / coded(same))
        assert abs(score - want) < 1e-9


def test_contexts_run_across_words():
    texts = [b"Ab  c", b"", b"xyz uvw"]
    events, begins = lm.byte_events(texts)
    want = []
    for text in (b" ab c  ", b"  ", b" xyz uvw  "):
        for i in range(1, len(text)):
            want.append(int.from_bytes(text[max(0, i - lm.DEPTH):i + 1], "big"))
    assert events.tolist() == want and begins.tolist() == [0, 6, 7]


def test_words_are_told_by_the_words_before_them(spark):
    rnd = random.Random(2)
    pairs = {"red": "fox", "old": "cat", "big": "dog", "shy": "owl"}
    rows = [(i, " ".join(f"{a} {pairs[a]}" for a in rnd.choices([*pairs], k=50))) for i in range(200)]
    rows += [(1000, "red fox old cat"), (1001, "red cat old fox")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id < 1000 AS learn", "'x' AS label")
    whole, few = ({r.doc_id: r.score for r in lm.score_texts(docs, frequent_events=n).collect()} for n in (1000, 20))
    assert whole[1000] > whole[1001] + 3
    assert all(abs(whole[i] - few[i]) < 1e-4 for i in whole)


def test_all_next_bytes_add_up_to_one():
    context = int.from_bytes(b"\0" + b" ab"[::-1], "little")
    events = np.array([context >> 8 << 8 | b for b in range(256)])
    assert abs(np.exp(lm.event_scores(events, np.arange(256) % 3)).sum() - 1) < 1e-9


def test_scores_of_odd_rows(spark):
    texts = odd(spark, "kind", "row", "word").selectExpr("*", "doc_id IS NOT NULL AND doc_id <> 9 AS learn", "IF(doc_id > 4, 'x', null) AS label")
    got = lm.score_texts(texts, frequent=4).collect()
    tokens = lambda text: [*lower(text).encode().split(), b""]
    train = Counter(t for i, text in ODD if i not in (None, 9) for t in tokens(text))
    total, distinct = sum(train.values()), len(train)
    want = [(str(i), len(tokens(t)), sum(w in train for w in tokens(t)), total,
             round(sum(math.log10((train[w] + 1) / (total + distinct + 1)) for w in tokens(t)), 4)) for i, t in ODD]
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)
    assert lm.score_texts(texts.limit(0)).count() == 0


def test_held_out_texts_cost_little_more_than_their_entropy(spark):
    rnd = random.Random(9)
    syllables = {k: [f"{k}{a}{b}" for a in "aeiou" for b in "nrst"] for k in "kmpw"}
    rows = [(i, " ".join("".join(rnd.choices(syllables[k], k=2)) for _ in range(150)), i % 5 > 0, k) for i in range(600) for k in ["kmpw"[i % 4]]]
    scores = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, label string"))
    held = [r.score / r.n_tokens for r in scores.collect() if r.doc_id % 5 == 0]
    # Each word is one of 400 of its kind.
    assert sum(held) / len(held) > -1.1 * math.log10(400)


def test_words_of_sliced_columns_are_all_found():
    column = pa.array(["ONE Two", "Three four", None, "FIVE"]).slice(1)
    words, row = lm.split_words(column)
    assert words.to_pylist() == [b"three", b"four", b"five"] and row.tolist() == [0, 0, 2]


def test_counts_of_texts_in_several_slices(spark):
    rnd = random.Random(8)
    rows = [(i, " ".join(rnd.choices(["Ab", "cD", "EF", "gh"], k=300_000))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).selectExpr("*", "true AS learn")
    got = lm.score_texts(docs).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in got} == {(300_001, 300_001, 12 * 300_001)}
