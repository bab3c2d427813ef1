"""Ids of texts in a published byte-level vocabulary, as the tokenizers library gives them."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import regex
import tiktoken
import tokenizers

from claimlens.llm.bpe import byte_symbols

VOCABULARY = "byte_bpe_50k.json"
#: How the byte-level pre-tokenizer cuts a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space on which the fast encoder would run out of stack.
LONG_SPACE = regex.compile(r"\s{50000}")


class ByteBpe:
    """Encoder for one vocabulary, from the text of its JSON file.

    ``special`` tells whether special tokens written out in a text get their own
    ids or are plain text. Tiktoken encodes about five times as fast as the
    tokenizers library and gives the same ids, where the vocabulary numbers its
    tokens by merge rank. The library does the rest.
    """

    def __init__(self, definition: str, special: bool = True):
        parts = json.loads(definition)
        values = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        #: The bytes of each token.
        self.tokens = {i: bytes([values[c] for c in token]) for token, i in parts["model"]["vocab"].items() if token not in added}
        self.tokens |= {i: token.encode() for token, i in added.items()}
        self.special = list(added) if special else []
        self.definition = definition
        vocabulary = parts["model"]["vocab"]
        merges = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
        self.fast = None
        if merges == sorted(merges):
            ranks = {token: i for i, token in self.tokens.items() if i not in added.values()}
            self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        """The same vocabulary in the tokenizers library, which takes much more memory."""
        library = tokenizers.Tokenizer.from_str(self.definition)
        library.encode_special_tokens = not self.special
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, text: str) -> list[int]:
        if self.fast is None or (len(text) >= 50_000 and LONG_SPACE.search(text)):
            return self.library.encode(text, add_special_tokens=False).ids
        if any(token in text for token in self.special):
            return self.fast.encode(text, allowed_special="all")
        return self.fast.encode_ordinary(text)


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where each text's ids begin and end in it."""
    bounds = np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64)).astype(np.int64)
    out = np.empty(bounds[-1], np.uint32)
    for a, b, values in zip(bounds[:-1].tolist(), bounds[1:].tolist(), ids):
        out[a:b] = values
    return out, bounds


def read_definition(path: str | None = None) -> str:
    """The vocabulary file's text, read by the driver; ``path`` defaults to the file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()
