"""Aligning the tokens of two tokenizers over the same texts.

Tokens of one text that overlap belong together. Each token points to the token
farthest to the right that it overlaps; of two that end together, the second
tokenizer's counts as farther. Following two pointers at once again and again
leads every token to the last one of its group, which names the group.

Where two tokens end together, their ids are linked. Over a whole corpus, the
counts of linked ids tell which tokens of the two vocabularies correspond.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.byte_bpe import ByteBpe, flat, read_definition
from claimlens.llm.common import parts, read, stored
from claimlens.llm.integers import Places, Tally, packed, unpacked

PIECES = "piece_bpe_32k.model"
#: Bytes of text that are aligned at once.
SLICE = 1 << 21
#: Linked ids whose counts every task gets; all others are looked up in a join.
FREQUENT = 1 << 20


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from where the tokens of both sides end; groups are numbered from the left.

    Both sides must cover the same text.
    """
    n = len(ends_a)
    # The token that holds a token's last byte is the farthest that it overlaps.
    onto_b, onto_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last = np.arange(len(ends_b)) + n
    to = np.append(onto_b + n, np.where(ends_a[onto_a] > ends_b, onto_a, last))
    while (further := to[to]).tobytes() != to.tobytes():
        to = further
    names = np.unique(to, return_inverse=True)[1]
    return names[:n], names[n:]


class Aligner:
    """Tokenizes texts with both vocabularies and aligns the tokens."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteBpe(definition, special=False), sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = pa.array([self.a.tokens.get(i, b"") for i in range(max(self.a.tokens) + 1)], pa.large_binary())
        self.bytes_b = pa.array([bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)], pa.large_binary())

    def align(self, texts: list[str]) -> list[np.ndarray]:
        """Both sides' ids and group sizes, and where each text's begin: ``a, b, size_a, size_b, bounds_a, bounds_b, bounds``."""
        spaced = [" " + t if t else "" for t in texts]
        a, bounds_a = flat([self.a.encode(t) for t in spaced])
        b, bounds_b = flat(self.b.encode(texts, num_threads=1))
        data = [t.encode() for t in spaced]
        tokens = self.bytes_a.take(pa.array(a)), self.bytes_b.take(pa.array(b))
        ends = [np.frombuffer(t.buffers()[1], np.int64)[1:len(t) + 1] for t in tokens]
        joined = [(t.buffers()[2] or b"")[:e[-1] if len(e) else 0] for t, e in zip(tokens, ends)]
        whole = b"".join(data)
        if any(j != whole for j in map(bytes, joined)):
            # Some text has signs that a vocabulary changes. It gets no tokens.
            kept = []
            for i, text in enumerate(data):
                sides = ((self.bytes_a, a, bounds_a), (self.bytes_b, b, bounds_b))
                same = all(b"".join(t.take(pa.array(ids[at[i]:at[i + 1]])).to_pylist()) == text for t, ids, at in sides)
                kept.append(texts[i] if same else "")
            return self.align(kept)
        group_a, group_b = groups(*ends)
        total = int(group_a[-1]) + 1 if len(a) else 0
        first = np.append(group_a, total)[bounds_a]
        return [a, b, np.bincount(group_a, minlength=total), np.bincount(group_b, minlength=total), bounds_a, bounds_b, first]


#: The tokenizers in use, kept by a Python worker for its later tasks.
_LOADED: dict[int, Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    key = hash((definition, model))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(definition, model)
    return _LOADED[key]


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of ``values`` as little-endian unsigned 32-bit integers."""
    offsets = pa.py_buffer((4 * bounds).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.astype("<u4"))])


#: Turns batches of one kind into batches of another inside a task.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
ALIGNED = "doc_id bigint, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"


def align(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
          text_col: str = "text", then: Step | None = None, schema: str = ALIGNED) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_sizes, b_sizes``: both sides' token ids and how many of them each group has.

    Side a is a byte-level vocabulary applied to the text behind one space, side b
    a SentencePiece model that adds this space itself. All columns but the id hold
    little-endian unsigned 32-bit integers. Strings of special tokens are plain
    text. A text that is null or empty, or that a vocabulary can't give back byte
    by byte, has no tokens. Repeated rows and null ids stay; an empty table gives
    an empty result; other columns are ignored.

    ``then`` goes on with the result's batches in the same task, so that ids need
    not leave it; ``schema`` is that of its own batches.
    """
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        files = docs.sparkSession.sparkContext.broadcast((read_definition(vocabulary), f.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*files.value)
        for batch in parts(batches, "text", SLICE):
            a, b, size_a, size_b, bounds_a, bounds_b, bounds = both.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "a_ids": binary_column(a, bounds_a), "b_ids": binary_column(b, bounds_b),
                "a_sizes": binary_column(size_a, bounds), "b_sizes": binary_column(size_b, bounds)})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow((lambda batches: then(aligned(batches))) if then else aligned, schema)


def column_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The integers of a ``binary_column`` in a row, and where each row's begin."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return np.frombuffer(values.tobytes(), "<u4"), (offsets - offsets[0]) // 4


def group_texts(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, names: pa.Array,
                bounds: np.ndarray) -> list[memoryview]:
    """Each text's groups written out as ``a1,a2|b1;a3|b2,b3``; ``names`` are all ids with a comma, then with a bar, then with a semicolon."""
    token = np.empty(len(a) + len(b), np.int64)
    sizes = np.stack([size_a, size_b], 1).astype(np.int64).ravel()
    ends = np.cumsum(sizes)
    side = np.repeat(np.arange(len(sizes)) & 1, sizes) == 1
    token[~side], token[side] = a, b
    sign = np.zeros(len(token), np.int64)
    sign[ends[::2] - 1], sign[ends[1::2] - 1] = 1, 2
    text = names.take(pa.array(token + len(names) // 3 * sign))
    offsets = np.frombuffer(text.buffers()[1], np.int64)
    data, at = memoryview(text.buffers()[2] or b""), offsets[np.append(0, ends[1::2])[bounds]].tolist()
    return [data[low:max(low, high - 1)] for low, high in zip(at[:-1], at[1:])]


SUMMARY = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
           "links binary, times binary")


def summaries(aligned: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's groups and its distinct links, from batches of ``align``.

    A link is the second side's id above the first's, in 64 bits. ``links`` and ``times`` are packed.
    """
    key, names = TaskContext.get().partitionId() << 33, None
    for batch in aligned:
        (a, at_a), (b, at_b), (size_a, at), (size_b, _) = (column_values(batch.column(c)) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
        most = 1 + int(max(a.max(initial=0), b.max(initial=0)))
        if names is None or len(names) < 3 * most:
            names = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(most)], pa.large_string())
        texts = group_texts(a, b, size_a, size_b, names, at)
        # The last tokens of a group end together.
        link = b[np.cumsum(size_b, dtype=np.int64) - 1].astype(np.int64) << 32 | a[np.cumsum(size_a, dtype=np.int64) - 1]
        links, times = [], []
        for low, high in zip(at[:-1].tolist(), at[1:].tolist()):
            distinct, n = np.unique(link[low:high], return_counts=True)
            links.append(packed(distinct))
            times.append(packed(n))
        yield pa.RecordBatch.from_pydict({
            "row": key + np.arange(len(batch)), "doc_id": batch.column("doc_id"), "n_a": np.diff(at_a), "n_b": np.diff(at_b),
            "n_groups": np.diff(at), "groups_sha256": [hashlib.sha256(t).hexdigest() if len(t) else "" for t in texts],
            "links": pa.array(links, pa.binary()), "times": pa.array(times, pa.binary())})
        key += len(batch)


def link_counts(texts: DataFrame) -> DataFrame:
    """``link, n, best``: how often each pair of ids is linked, and whether no other link of its second id is more frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for links, times in zip(batch.column("links").to_pylist(), batch.column("times").to_pylist()):
                tally.add(unpacked(links), unpacked(times))
        if tally.parts:
            links, n = tally.result()
            yield pa.RecordBatch.from_pydict({"link": links, "n": n})

    counts = stored(texts.select("links", "times").mapInArrow(run, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n")))
    second = F.shiftright("link", 32).alias("b")
    highest = counts.groupBy(second).agg(F.max("n").alias("highest"))
    return counts.select("link", "n", second).join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_scores(texts: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for the rows of ``summaries``.

    ``n_best`` counts the links that are their second id's most frequent in the
    corpus, ties included, and ``count_sum`` adds up how often each link occurs there.
    """
    counts = stored(link_counts(texts))
    top = counts.orderBy(F.desc("n"), "link").limit(frequent).toArrow()
    known = texts.sparkSession.sparkContext.broadcast([top.column(c).to_numpy() for c in ("link", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with what its frequent links add up to, and one for each other link in it."""
        link, n, best = known.value
        places, n, best = Places(link), np.append(n, 0), np.append(best, False)
        for batch in batches:
            links, times = ([unpacked(v) for v in batch.column(c).to_pylist()] for c in ("links", "times"))
            text = np.repeat(np.arange(len(batch)), list(map(len, links)))
            links, times = np.concatenate(links), np.concatenate(times)
            at = places.find(links)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            for out, values in zip(sums, (times * best[at], times * n[at])):
                np.add.at(out, text, values)
            rows = batch.column("row")
            yield pa.RecordBatch.from_pydict({"row": rows, "n_best": sums[0], "count_sum": sums[1],
                                              "link": pa.nulls(len(batch), pa.int64()), "times": pa.nulls(len(batch), pa.int64())})
            rare = at == len(link)
            size = int(rare.sum())
            yield pa.RecordBatch.from_pydict({"row": rows.take(pa.array(text[rare])), "n_best": np.zeros(size, np.int64),
                                              "count_sum": np.zeros(size, np.int64), "link": links[rare], "times": times[rare]})

    found = stored(texts.select("row", "links", "times").mapInArrow(run, "row bigint, n_best bigint, count_sum bigint, link bigint, times bigint"))
    rare = found.where("link IS NOT NULL").join(counts, "link").select(
        "row", (F.col("times") * F.col("best").cast("bigint")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = found.where("link IS NULL").select("row", "n_best", "count_sum").unionAll(rare)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("links", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how usual its links are in the corpus."""
    return link_scores(stored(align(read(spark, base, "documents"), then=summaries, schema=SUMMARY)))
