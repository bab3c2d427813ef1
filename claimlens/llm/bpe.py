"""Byte-pair encoding and decoding with a published vocabulary.

White space never lies inside a token, so a text's ids are those of its words
in a row. Each task encodes a word once and looks it up afterwards. A word is
split into pieces by the vocabulary's pattern; the byte symbols of a piece form
a doubly linked list, and a priority queue holds the possible merges by rank.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import read

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary, from the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_starts = {s[0] for s in self.special}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = byte_symbols()
        library = tokenizers.Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer

    def pieces(self, text: str) -> list[str]:
        """Normalised ``text`` cut by the vocabulary's pattern, each byte as its symbol.

        The library does this for control characters and scripts beyond Latin,
        since what is a letter or a space there depends on the edition of Unicode.
        """
        if text.isascii() and text.isprintable():
            return PIECES.findall(text.lower())
        if not text.isprintable() or max(text) >= "\u0250":
            return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        found = PIECES.findall(unicodedata.normalize("NFC", text).lower())
        return ["".join([self.symbols[b] for b in piece.encode()]) for piece in found]

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece: the adjacent pair of lowest rank is merged first, the leftmost of equals."""
        parts: list[str | None] = list(piece)
        parts[-1] += WORD_END
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        queue = [(ranks[p], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue  # one of the two symbols has been merged since
            parts[i], parts[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := (parts[i], parts[k])) in ranks:
                    heapq.heappush(queue, (ranks[p], i, p))
            if (h := before[i]) >= 0 and (p := (parts[h], parts[i])) in ranks:
                heapq.heappush(queue, (ranks[p], h, p))
        return [self.ids[p] for p in parts if p in self.ids]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``. Special tokens written out in it get their own ids."""
        out: list[int] = []
        for part in [text] if self.special_starts.isdisjoint(text) else self.special_pattern.split(text):
            if part in self.special:
                out.append(self.special[part])
                continue
            for piece in self.pieces(part):
                out += self.merge(piece)
        return out

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, with one space between two tokens."""
        return " ".join(self.strings[i] for i in ids)


class WordIds(dict):
    """Ids of words by their UTF-8 bytes, as little-endian 32-bit integers. Forgets all at ``limit`` words."""

    def __init__(self, bpe: WordBpe, limit: int = 400_000):
        super().__init__()
        self.bpe, self.limit = bpe, limit

    def __missing__(self, word: bytes) -> bytes:
        ids = self.bpe.encode(word.decode())
        return self.keep(word, struct.pack(f"<{len(ids)}I", *ids))

    def keep(self, word: bytes, value: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        return value


class WordStrings(WordIds):
    """What words decode to, each token behind a space."""

    def __init__(self, ids: WordIds):
        super().__init__(ids.bpe, ids.limit)
        self.ids = ids

    def __missing__(self, word: bytes) -> bytes:
        strings = self.bpe.strings
        return self.keep(word, "".join([" " + strings[i] for i in np.frombuffer(self.ids[word], "<u4").tolist()]).encode())


#: The encoder of the vocabulary in use, kept by a Python worker for its later tasks.
_LOADED: dict[str, tuple[WordIds, WordStrings]] = {}


def word_caches(definition: str) -> tuple[WordIds, WordStrings]:
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        ids = WordIds(WordBpe(definition))
        _LOADED[key] = ids, WordStrings(ids)
    return _LOADED[key]


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, read by the driver; ``path`` defaults to the file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids, decoded, ids_sha256, decoded_sha256``.

    ``ids`` holds the token ids as little-endian 32-bit integers and
    ``decoded`` the text they decode to; ``with_ids=False`` leaves these two
    out. A null text counts as empty and has no tokens. Repeated rows stay, an
    empty table gives an empty result, and other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = "doc_id bigint, n_tokens bigint" + ", ids binary, decoded string" * with_ids + ", ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, decoded_of = word_caches(definition.value)
        for batch in batches:
            counts, ids, decoded, ids_sha, decoded_sha = [], [], [], [], []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().split()
                i = b"".join([ids_of[w] for w in words])
                d = b"".join([decoded_of[w] for w in words])[1:]
                counts.append(len(i) // 4)
                ids_sha.append(hashlib.sha256(i).hexdigest())
                decoded_sha.append(hashlib.sha256(d).hexdigest())
                if with_ids:
                    ids.append(i)
                    decoded.append(d)
            columns = {"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64())}
            if with_ids:
                columns |= {"ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary()).cast(pa.string())}
            columns |= {"ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(decoded_sha, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts these decode to."""
    return encode_and_decode(read(spark, base, "documents"), with_ids=False)
