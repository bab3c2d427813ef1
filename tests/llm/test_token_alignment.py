"""Groups and links against a walk over every byte of the text."""

import hashlib
import os
import random
from collections import Counter, defaultdict, deque

import numpy as np
import sentencepiece

from claimlens.llm import token_alignment as ta
from claimlens.llm.byte_bpe import ByteBpe, read_definition
from tests.llm.rows import ODD, odd


def plain(rows):
    """Token groups by cutting at each offset where both sides end, and all links counted one by one."""
    bpe = ByteBpe(read_definition(), special=False)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], ta.PIECES))
    found, counts = [], Counter()
    for i, text in rows:
        a = [(t, bpe.tokens[t]) for t in bpe.library.encode(" " + (text or ""), add_special_tokens=False).ids] if text else []
        b = [(t, bytes([int(pieces.id_to_piece(t)[3:-1], 16)]) if pieces.is_byte(t) else pieces.id_to_piece(t).replace("▁", " ").encode())
             for t in pieces.encode(text or "")]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text if text else "").encode():
            a = b = []
        ends = []
        for side in (a, b):
            at, out = 0, {}
            for t, data in side:
                at += len(data)
                out[at] = t
            ends.append(out)
        shared = sorted(ends[0].keys() & ends[1].keys())
        groups, sides = [], [deque(side.items()) for side in ends]
        for end in shared:
            parts = []
            for side in sides:
                part = []
                while side and side[0][0] <= end:
                    part.append(str(side.popleft()[1]))
                parts.append(",".join(part))
            groups.append("|".join(parts))
        links = [(ends[0][e], ends[1][e]) for e in shared]
        counts.update(links)
        found.append((i, len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return sorted((str(i), a, b, len(groups), len(links), sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, a, b, groups, links in found)


def scores(docs, **options):
    return sorted((str(r[0]), *r[1:]) for r in ta.link_scores(ta.stored(ta.align(docs, then=ta.summaries, schema=ta.SUMMARY)), **options).collect())


def test_pointers_lead_to_the_last_token_of_a_group():
    a, b = ta.groups(np.array([2, 4, 6, 8, 9]), np.array([1, 3, 5, 8, 9]))
    assert a.tolist() == [0, 0, 0, 0, 1] and b.tolist() == [0, 0, 0, 0, 1]
    a, b = ta.groups(np.array([3, 5]), np.array([1, 3, 4, 5]))
    assert a.tolist() == [0, 1] and b.tolist() == [0, 0, 1, 1]


def test_equals_a_walk_over_the_bytes(spark):
    rnd = random.Random(7)
    words = ["alpha", "Übung", "naïve", "<|endoftext|>", "<s>", "42", "12.5%", "\n\n", "  ", "日本", "😀", "supercalifragilistic", "the"]
    rows = [(i, rnd.choice(["", " "]).join(rnd.choices(words, k=rnd.randint(0, 30)))) for i in range(300)] + [(1000, "a ▁ b")]
    want = plain(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert scores(docs) == want
    assert scores(docs, frequent=10) == want  # most links are looked up in the join


def test_odd_rows(spark):
    assert scores(odd(spark, "row", "links", "a_ids")) == plain(ODD)
    assert scores(odd(spark).limit(0)) == []


def test_ids_and_group_sizes(spark):
    r = ta.align(spark.createDataFrame([(1, "a naïve test")], "doc_id long, text string")).first()
    a, b, size_a, size_b = (np.frombuffer(v, "<u4") for v in r[1:])
    bpe = ByteBpe(read_definition(), special=False)
    assert b"".join(bpe.tokens[t] for t in a.tolist()).decode() == " a naïve test"
    assert len(size_a) == len(size_b) and size_a.sum() == len(a) and size_b.sum() == len(b)
