"""BPE against the tokenizers library, on random strings and odd rows."""

import hashlib
import os
import random

import numpy as np
import tokenizers

from claimlens.llm import bpe
from tests.llm.rows import ODD, odd

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_random_strings():
    library, own = tokenizers.Tokenizer.from_file(PATH), bpe.WordBpe(bpe.read_vocabulary(PATH))
    rnd = random.Random(1)
    letters = [*"abAΣσςİ<|>' \n\t\x1c\x85  éñ1٣²½ⅷ漢字🙂ß$.,​﻿\x00", "<|endoftext|>", "'ll", "'S", "é", "́"]
    for _ in range(20_000):
        text = "".join(rnd.choices(letters, k=rnd.randint(0, 12)))
        want = library.encode(text, add_special_tokens=False).ids
        assert [i for word in text.encode().split() for i in own.encode(word.decode())] == want, ascii(text)
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)


def test_odd_rows(spark):
    library = tokenizers.Tokenizer.from_file(PATH)
    got = bpe.encode_and_decode(odd(spark, "ids", "decoded"), PATH).collect()
    want = []
    for doc_id, text in ODD:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        packed = np.array(ids, "<u4").tobytes()
        want.append((doc_id, len(ids), packed, decoded, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(((r[0], r[1], bytes(r[2]), *r[3:]) for r in got), key=str) == sorted(want, key=str)
    assert bpe.encode_and_decode(odd(spark).limit(0), PATH).count() == 0


def test_cache_forgets_without_changing_results():
    cache = bpe.WordIds(bpe.WordBpe(bpe.read_vocabulary(PATH)), limit=3)
    words = [b"one", b"two", b"three", b"four", b"one", b"two"]
    assert [cache[w] for w in words][:2] == [cache[w] for w in words][4:] and len(cache) <= 3
