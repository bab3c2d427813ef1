"""Packing: every id in one piece, no gaps, no padding, similar documents side by side."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tokenizers

from claimlens.llm import packing
from claimlens.llm.bpe import VOCABULARY


def check(pieces, lengths, window):
    covered, sequences = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pieces:
        assert length > 0
        covered[document].append((start, length))
        sequences[sequence].append((offset, length))
    for document, length in enumerate(lengths):
        at = 0
        for start, size in sorted(covered[document]):
            assert start == at
            at += size
        assert at == length
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= window and at & (at - 1) == 0


def test_pieces_cover_all_ids_without_padding():
    rnd = random.Random(5)
    for _ in range(60):
        documents = [np.array(rnd.choices(range(300), k=rnd.choice([1, 1, 7, 30, 64, 200, 1000])), np.uint32) for _ in range(rnd.randint(1, 40))]
        check(packing.pack(documents, 64), list(map(len, documents)), 64)


def test_windows_hold_similar_documents():
    rnd = random.Random(6)
    topics = [i % 8 for i in range(400)]
    documents = [np.array([1000 * t + rnd.randrange(300) for _ in range(50)], np.uint32) for t in topics]
    windows = defaultdict(set)
    for document, _, _, sequence, _ in packing.pack(documents, 512):
        windows[sequence].add(topics[document])
    assert sum(len(t) == 1 for t in windows.values()) > 0.7 * len(windows)


def test_neighbours_come_from_all_partitions(spark):
    """Documents of one topic lie far apart, with more than a shard between them."""
    rnd = random.Random(8)
    words = [["".join(rnd.choices("bcdfgklmnprstv", k=2)) + w for w in ("ona", "iru", "eta", "alo")] for _ in range(40)]
    rows = [(i, " ".join(["the", "of"] * 8 + rnd.choices(words[i % 40], k=40))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(16, "doc_id")
    topics = defaultdict(set)
    for r in packing.pack_documents(docs, window=1024, shard=1 << 14).collect():
        topics[r.sequence_id].add(r.doc_id % 40)
    assert sum(len(t) <= 2 for t in topics.values()) > 0.7 * len(topics)


def test_neighbours_equal_a_full_search():
    rnd = random.Random(9)
    documents = [np.array(rnd.choices(range(3, 90), k=rnd.randint(1, 60)) + [packing.END], np.uint32) for _ in range(30)]
    terms = packing.Terms.of(documents)
    index = packing.Index(documents, terms)
    index.unused[[3, 4]] = False
    for seed in range(30):
        def score(d):
            return sum(terms.scores(np.array([t]), np.array([np.sum(documents[d] == t)]), len(documents[d]))[0]
                       for t in set(documents[seed].tolist()) - {packing.END} if t in documents[d])
        want = sorted(((-round(score(d), 9), d) for d in range(30) if d not in (3, 4) and score(d) > 0))
        assert [round(score(d), 9) for d in index.neighbours(seed)] == [-s for s, _ in want]


def test_packing_on_spark(spark):
    text = "It's <|endoftext|> Ünder a b Σας 漢字 123 " * 60
    rows = [(1, text), (2, None), (3, ""), (None, "x y"), (1, text), (5, "z " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS start").coalesce(1)
    got = packing.pack_documents(docs, window=1024).collect()
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    want = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids + [packing.END]) for i, t in rows)
    assert sum(r.length for r in got) == sum(len(ids) for _, ids in want)
    by_id = {name: ids for name, ids in want}
    for r in got:
        ids = by_id[str(r.doc_id)]
        assert r.doc_tokens == len(ids)
        part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
        assert bytes(r.ids) == part and r.ids_crc32 == zlib.crc32(part)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_latin_words_get_the_ids_of_the_library():
    definition = packing.read_vocabulary()
    bpe, library = packing.ColumnBpe(definition), tokenizers.Tokenizer.from_str(definition)
    assert bpe.pieces.fast
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
    words = [w for c in letters for w in (c, f"a{c}", f"{c}b.")] + [t.removesuffix("</w>") for t in bpe.words.bpe.ids if t.isascii()]
    expected = [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    assert [ids.tolist() for ids in bpe.encode(pa.array(words))] == expected
    # A vocabulary that is not numbered by merge rank takes the other way.
    bpe.pieces.fast, bpe.pieces.model = None, library.model
    assert [ids.tolist() for ids in bpe.encode(pa.array(words[:3000]))] == expected[:3000]
