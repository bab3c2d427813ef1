"""Packing documents into training sequences beside lexically similar ones.

How many documents use a term is counted over all of them. Documents whose most
telling terms agree are sorted next to each other, wherever they were stored,
and cut into shards of bounded size, each with its own BM25 inverted index. The
document that opens a window is its seed; the index returns the seed's nearest
unused neighbours, which fill the window. The one that doesn't fit is cut and
opens the next window.
"""

from __future__ import annotations

import struct
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.bpe import PIECES, WORD_END, WordBpe, WordIds, read_vocabulary
from claimlens.llm.common import parts, read, stored

WINDOW = 4096
#: Tokens of a shard, at which it is packed.
SHARD = 1 << 20
#: Id that ends each document.
END = 2
#: Neighbours fetched at once.
NEIGHBOURS = 32
#: Telling terms that documents are sorted by.
KEYS = 3
K1, B = 1.2, 0.75
#: Bytes of text that are encoded at once.
SLICE = 1 << 24
PIECES_AND_ENDS = regex.compile(PIECES.pattern + "|\n")


def lines(words: pa.Array) -> str:
    """All words in one text, each with a line end."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("\n", words.type))[0].as_py() + "\n" * (len(words) > 0)


class PieceBpe:
    """Encodes many pieces at once.

    Tiktoken gives the same ids as the tokenizers library where the vocabulary
    numbers its tokens by merge rank; the library does the rest. No piece holds
    a line end, so one stands for the end of the piece.
    """

    def __init__(self, bpe: WordBpe, definition: str):
        self.symbols = bpe.symbols
        self.last = np.zeros(max(bpe.strings) + 1, bool)
        self.last[[i for token, i in bpe.ids.items() if token.endswith(WORD_END)]] = True
        values = {symbol: byte for byte, symbol in enumerate(bpe.symbols)}
        ranks = {bytes([values[c] for c in token.removesuffix(WORD_END)]) + b"\n" * token.endswith(WORD_END): i
                 for token, i in bpe.ids.items() if token not in bpe.special}
        merges = [bpe.ids[a + b] for a, b in bpe.ranks]
        single = [bpe.ids.get(symbol + end, len(self.last)) for symbol in bpe.symbols for end in ("", WORD_END)]
        self.fast = self.model = None
        if [max(single), *merges] == sorted({max(single), *merges}) and len(ranks) == len(single) + len(merges):
            self.fast = tiktoken.Encoding("pieces", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        else:
            self.model = tokenizers.Tokenizer.from_str(definition).model

    def encode(self, text: str) -> pa.Array:
        """The ids of the piece in each line, as little-endian 32-bit integers."""
        if self.fast is None:
            pieces = ["".join([self.symbols[b] for b in piece.encode()]) for piece in text.split("\n") if piece]
            ids = [[token.id for token in self.model.tokenize(piece)] for piece in pieces]
            return pa.array([struct.pack(f"<{len(i)}I", *i) for i in ids], pa.large_binary())
        ids = self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        ends = np.append(0, np.flatnonzero(self.last[ids]) + 1) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])


class ColumnBpe:
    """Encodes whole columns: distinct words are cut in one go, and each distinct piece is encoded once."""

    def __init__(self, definition: str):
        bpe = WordBpe(definition)
        self.words, self.pieces = WordIds(bpe), PieceBpe(bpe, definition)
        plain = [chr(c) for c in range(0x250) if chr(c).isprintable() and chr(c) not in bpe.special_starts | {" "}]
        self.plain = "^[" + "".join([f"\\x{{{ord(c):x}}}" for c in plain]) + "]*$"

    def forget(self) -> None:
        """Frees what was remembered, so that a waiting Python worker holds little memory."""
        self.words.clear()

    def letter_words(self, words: pa.Array) -> pa.Array:
        """The ids of words of Latin letters only: each is one piece."""
        return self.pieces.encode(lines(words).lower())

    def plain_words(self, words: pa.Array) -> pa.Array:
        """The ids of words of Latin letters and printable signs without special tokens."""
        found = PIECES_AND_ENDS.findall(unicodedata.normalize("NFC", lines(words)).lower())
        pieces = pa.array(["\n", *found], pa.string()).dictionary_encode()  # the line end comes first and has no ids
        ids = self.pieces.encode("\n".join(pieces.dictionary[1:].to_pylist()) + "\n")
        ids = pa.concat_arrays([pa.array([b""], pa.large_binary()), ids]).take(pieces.indices)
        at = pieces.indices.to_numpy() == 0
        ends = np.cumsum(pc.binary_length(ids).to_numpy())[at]
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends.astype(np.int64)), ids.buffers()[2]])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        plain = pc.match_substring_regex(coded.dictionary, self.plain)
        # A small dotted I is two characters, of which one is no letter.
        letters = pc.and_(plain, pc.and_not(pc.utf8_is_alpha(coded.dictionary), pc.match_substring(coded.dictionary, "\u0130")))
        others = coded.dictionary.filter(pc.invert(plain)).cast(pa.binary()).to_pylist()
        ids = pa.concat_arrays([self.letter_words(coded.dictionary.filter(letters)),
                                self.plain_words(coded.dictionary.filter(pc.and_not(plain, letters))),
                                pa.array([self.words[w] for w in others], pa.large_binary())])
        kind = 2 - plain.to_numpy(zero_copy_only=False).astype(np.int8) - letters.to_numpy(zero_copy_only=False)
        order = np.argsort(kind, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ids = ids.take(pa.array(place[coded.indices.to_numpy()]))
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()) // 4)
        bounds = ends[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))].tolist()
        tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4", count=bounds[-1])
        return [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def count_in_each(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``document, term, count`` of each term in each document, by place of the document and then term."""
    keys = np.repeat(np.arange(len(documents), dtype=np.int64) << 32, list(map(len, documents))) + np.concatenate(documents)
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


class Terms(NamedTuple):
    """What all documents together say about terms. Its size is bounded by the vocabulary."""

    documents: int
    length: float
    spread: np.ndarray

    @classmethod
    def of(cls, documents: list[np.ndarray]) -> Terms:
        spread = np.bincount(count_in_each(documents)[1])
        return cls(len(documents), sum(map(len, documents)) / len(documents), spread)

    def scores(self, term: np.ndarray, count: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """BM25 scores of terms that occur ``count`` times in documents of ``length`` ids."""
        spread = self.spread[term]
        weight = np.log(1 + (self.documents - spread + 0.5) / (spread + 0.5))
        return weight * count * (K1 + 1) / (count + K1 * (1 - B + B * length / self.length))


class Index:
    """A BM25 inverted index over the token ids of one shard's documents."""

    def __init__(self, documents: list[np.ndarray], terms: Terms):
        lengths = np.array(list(map(len, documents)))
        document, term, counts = count_in_each(documents)
        score = terms.scores(term, counts, lengths[document])
        self.terms_at = np.searchsorted(document, np.arange(len(documents) + 1))
        self.terms = term
        order = np.argsort(term, kind="stable")
        self.document, self.score = document[order], score[order]
        self.postings_at = np.concatenate([[0], np.cumsum(np.bincount(term))])
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, seed: int) -> list[int]:
        """The unused documents most like ``seed`` by all its terms, the best first; none if no other shares a term."""
        terms = self.terms[self.terms_at[seed]:self.terms_at[seed + 1]]
        terms = terms[terms != END]  # every document has it
        begins, sizes = self.postings_at[terms], self.postings_at[terms + 1] - self.postings_at[terms]
        postings = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.document[postings], self.score[postings], len(self.unused)) * self.unused
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[np.lexsort((best, -scores[best]))]
        return best[scores[best] > 0].tolist()


def pack(documents: list[np.ndarray], window: int = WINDOW, terms: Terms | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill windows without a gap.

    ``terms`` weighs the terms; if not given, these documents do.

    What remains in the last window makes sequences whose lengths are powers of two, which need no padding.
    """
    index = Index(documents, terms or Terms.of(documents))
    total = sum(map(len, documents))
    full = total // window * window
    # Where sequences begin: at every window, then at the binary parts of the rest.
    parts = [1 << bit for bit in reversed(range(window.bit_length())) if (total - full) >> bit & 1]
    begins = np.concatenate([np.arange(0, full, window), full + np.cumsum([0, *parts])]).astype(np.int64)
    out, at, sequence, first = [], 0, 0, 0
    seed, ranked = None, []
    for _ in documents:
        ranked = [d for d in ranked if index.unused[d]] or (index.neighbours(seed) if seed is not None else [])
        if ranked:
            document = ranked.pop(0)
        else:
            while not index.unused[first]:
                first += 1
            document = first
        index.unused[document] = False
        start, length = 0, len(documents[document])
        while start < length:
            size = min(length - start, int(begins[sequence + 1]) - at)
            out.append((document, start, size, sequence, at - int(begins[sequence])))
            start, at = start + size, at + size
            if at == begins[sequence + 1]:
                sequence += 1
        if seed is None or out[-1][4] == 0 or out[-1][1] > 0:
            seed, ranked = document, []  # it opened this window
    return out


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, ids``: token ids of each ``text`` and the end id, as little-endian unsigned 32-bit integers."""
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = np.array([END], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = column_bpe(definition.value)
        for batch in parts(batches, 1, SLICE):
            ids = [i.tobytes() + end for i in bpe.encode(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())})
        bpe.forget()

    return docs.mapInArrow(encoded, "doc_id bigint, ids binary")


def ids_in(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(i, "<u4") for i in column.to_pylist()]


def count_terms(tokens: DataFrame) -> Terms:
    """In how many documents each term occurs, counted over all of them."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = total = np.zeros(0, np.int64)
        for batch in parts(batches, 0, SLICE):
            _, term, n = count_in_each(ids_in(batch.column(0)))
            size = max(len(spread), int(term.max()) + 1)
            spread = np.pad(spread, (0, size - len(spread))) + np.bincount(term, minlength=size)
            total = np.pad(total, (0, size - len(total))) + np.bincount(term, n, size).astype(np.int64)
        term = np.flatnonzero(spread)
        yield pa.RecordBatch.from_pydict({"term": term, "documents": spread[term], "n": total[term]})

    # One row per term of the vocabulary at most.
    rows = (tokens.select("ids").mapInArrow(counts, "term bigint, documents bigint, n bigint").groupBy("term")
            .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")).toPandas())
    spread = np.zeros(max(rows["term"], default=0) + 1, np.int64)
    spread[rows["term"]] = rows["documents"]
    documents = int(spread[END]) if len(spread) > END else 0  # each has an end id
    return Terms(documents, float(rows["n"].sum()) / max(documents, 1), spread)


def telling_terms(documents: list[np.ndarray], terms: Terms, group: float) -> np.ndarray:
    """The ``KEYS`` terms to sort each document by; -1 where it has no more.

    The first is the one of the highest score among terms common enough to fill
    a ``group`` of documents, so that similar documents agree on it. The others
    may be rarer, and part groups that are too large for one shard.
    """
    document, term, count = count_in_each(documents)
    score = terms.scores(term, count, np.array(list(map(len, documents)))[document])
    spread, free = terms.spread[term], term != END
    begins = np.searchsorted(document, np.arange(len(documents)))
    keys = np.full((len(documents), KEYS), -1, np.int32)
    for i in range(KEYS):
        fits = np.where(free & (spread >= max(2.0, group / 8 ** i)), score, 0)
        at = np.flatnonzero((fits > 0) & (fits == np.maximum.reduceat(fits, begins)[document]))
        found, first = np.unique(document[at], return_index=True)  # the lowest term of equal ones
        keys[found, i] = term[at[first]]
        free[at[first]] = False
    return keys


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, shard: int = SHARD) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``.

    A document is its token ids and an end id, so an empty or null text has one
    id. Pieces of one ``sequence_id`` follow each other by ``offset``. A
    sequence has ``window`` ids or a smaller power of two. Repeated rows are
    packed as often as they occur and null ids kept. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    tokens = stored(encode_documents(rows, vocabulary))
    terms = count_terms(tokens)
    known = docs.sparkSession.sparkContext.broadcast(terms)
    # A group fills a shard, or a small part of a table that has few of them.
    group = min(shard / max(terms.length, 1), terms.documents / 64)

    names = [f"key_{i}" for i in range(KEYS)]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1, SLICE):
            keys = telling_terms(ids_in(batch.column(1)), known.value, group)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, keys.T)], ["doc_id", "ids", *names])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, documents, held = [], [], 0
        sequence = TaskContext.get().partitionId() << 33

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            pieces = pack(documents, window, known.value)
            ids = [documents[d][start:start + length].tobytes() for d, start, length, _, _ in pieces]
            column = lambda values: pa.array(values, pa.int64())
            batch = pa.RecordBatch.from_pydict({
                "doc_id": column([owners[p[0]] for p in pieces]), "start": column([p[1] for p in pieces]),
                "length": column([p[2] for p in pieces]), "ids_crc32": column([zlib.crc32(i) for i in ids]),
                "doc_tokens": column([len(documents[p[0]]) for p in pieces]),
                "sequence_id": column([sequence + p[3] for p in pieces]), "offset": column([p[4] for p in pieces]),
                "ids": pa.array(ids, pa.binary())})
            sequence += pieces[-1][3] + 1
            owners.clear()
            documents.clear()
            return batch

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), ids_in(batch.column(1))):
                owners.append(name)
                documents.append(ids)
                held += len(ids)
                if held >= shard:
                    yield flush()
                    held = 0
        if documents:
            yield flush()

    # Very common terms part by the next ones, and equal keys by a hash, so no group goes to one task.
    order = [*names, F.xxhash64("doc_id", "ids")]
    near = tokens.mapInArrow(keyed, "doc_id bigint, ids binary, " + ", ".join([f"{n} int" for n in names])).repartitionByRange(*order).sortWithinPartitions(*order)
    return near.select("doc_id", "ids").mapInArrow(packed, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                                           "sequence_id bigint, offset bigint, ids binary")


#: The encoder in use, kept by a Python worker for its later tasks.
_LOADED: dict[int, ColumnBpe] = {}


def column_bpe(definition: str) -> ColumnBpe:
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ColumnBpe(definition)
    return _LOADED[key]


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read(spark, base, "documents")).drop("ids")
