"""Token files give back what was written, and ids equal the tokenizers library's."""

import os
import random
import struct
import uuid

import numpy as np
import tokenizers

from claimlens.llm import token_files as tf
from claimlens.llm.byte_bpe import VOCABULARY, ByteBpe, read_definition
from tests.llm.rows import ODD, odd


def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_words_hold_ids_of_any_size():
    rnd = random.Random(4)
    for n in [0, 1, 2, 59, 60, 61, 500, 5000]:
        for most in (0, 1, 4, 15, 16, 30, 60, 64):
            ids = np.array([rnd.getrandbits(rnd.randint(0, most)) for _ in range(n)], np.uint64)
            words, escapes = tf.encode_words(ids)
            assert tf.decode_words(words, escapes, n).tolist() == ids.tolist()
            assert escapes.tolist() == [i for i in ids.tolist() if i >> 60]
    assert len(tf.encode_words(np.full(400, 30_000, np.uint64))[0]) == 100


def test_encoder_gives_the_librarys_ids():
    texts = ["", " ", "It's  ok\n\n ", "a<|endoftext|>b", "é \x85ß 12.5€", "x" * 3000, " " * 60_000 + "a", "日本　語", "\0\x1c﻿"]
    for special in (True, False):
        own, theirs = ByteBpe(read_definition(), special), library()
        theirs.encode_special_tokens = not special
        for text in texts:
            ids = own.encode(text)
            assert ids == theirs.encode(text, add_special_tokens=False).ids
            assert b"".join(own.tokens[i] for i in ids).decode() == text


def written(docs, scratch_dir, **options):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    tf.write_token_ids(docs, path, **options)
    return tf.read_token_ids(docs.sparkSession, path).collect()


def test_files_hold_every_document_in_order(spark, scratch_dir):
    own = library()
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choices(["alpha", "Beta", "42", "\n", "<|endoftext|>"], k=rnd.randint(0, 40)))) for i in rnd.sample(range(10_000), 600)]
    got = sorted(written(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), scratch_dir, block_size=50), key=lambda r: r.start)
    start = 0
    for r, (i, text) in zip(got, sorted(rows), strict=True):
        want = [*own.encode(text, add_special_tokens=False).ids, tf.END]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i, start, len(want), struct.pack(f"<{len(want)}I", *want))
        start += len(want)


def test_odd_rows(spark, scratch_dir):
    own = library()
    got = sorted(written(odd(spark, "shard", "words", "first"), scratch_dir), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i))
    sizes = lambda rows: sorted((str(i), n) for i, n in rows)
    assert sizes((r.doc_id, r.n_tokens) for r in got) == sizes((i, len(own.encode(t or "").ids) + 1) for i, t in ODD)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert written(odd(spark).limit(0), scratch_dir) == []
