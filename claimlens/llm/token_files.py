"""Token ids of a corpus in compact files, coded by Simple-8b.

Ids are packed into 64-bit words. A word's lowest four bits, its selector, tell
how many ids share the other 60 bits. An id too large for 60 bits goes to the
block's list of escapes, and its word only says so.

The files are Parquet, so any storage that Spark reaches can hold them and a
lost task leaves nothing behind. A row is a block of whole documents with the
number of ids before it, so blocks decode on their own. All words with one
selector decode together.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.byte_bpe import ByteBpe, flat, read_definition
from claimlens.llm.common import parts, read
from claimlens.session import require_checkpoint_dir

#: Ids in a word and bits of each, by selector. Selector 0 stands for an escaped id.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Id that ends each document.
END = 2
#: Ids at which a block is closed.
BLOCK = 1 << 16
#: Bytes of text that are encoded at once.
SLICE = 1 << 22
SCHEMA = ("shard bigint, block bigint, first bigint, size bigint, doc_id array<bigint>, n_tokens array<bigint>, "
          "words binary, escapes binary")


def all_in_window(fits: np.ndarray, count: int) -> np.ndarray:
    """Whether ``count`` values from each place on fit."""
    have = 1
    while have < count:
        step = min(have, count - have)
        fits, have = fits[:-step] & fits[step:], have + step
    return fits


def encode_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids`` (unsigned, at most 64 bits each), and the escaped ids. Every word takes as many as fit."""
    n, most = len(ids), int(COUNTS.max())
    padded = np.append(ids.astype(np.uint64), np.zeros(most, np.uint64))
    selector = np.zeros(n, np.int8)
    for s in range(len(COUNTS) - 1, 0, -1):
        fits = all_in_window(padded < np.uint64(1 << int(BITS[s])), int(COUNTS[s]))
        selector[fits[:n]] = s
    steps, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64)
    for s in np.unique(chosen[chosen > 0]).tolist():
        here = chosen == s
        values = padded[starts[here][:, None] + np.arange(COUNTS[s])]
        shifts = (4 + BITS[s] * np.arange(COUNTS[s])).astype(np.uint64)
        words[here] |= np.bitwise_or.reduce(values << shifts, axis=1)
    return words, padded[starts[chosen == 0]]


def decode_words(words: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that ``encode_words`` packed."""
    selector = (words & np.uint64(15)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    begins = ends - COUNTS[selector]
    out = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for s in np.unique(selector).tolist():
        here = selector == s
        if s == 0:
            out[begins[here]] = escapes
            continue
        shifts = (4 + BITS[s] * np.arange(COUNTS[s])).astype(np.uint64)
        out[begins[here][:, None] + np.arange(COUNTS[s])] = words[here][:, None] >> shifts & np.uint64((1 << int(BITS[s])) - 1)
    return out[:size]


def write_token_ids(docs: DataFrame, path: str, vocabulary: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text", end: int = END, block_size: int = BLOCK) -> None:
    """Writes the token ids of all texts to a new folder ``path``, in ascending order of ids.

    Each document is followed by the id ``end``, so an empty or null text has one
    id. Repeated rows are written as often as they occur; rows that share an id
    are next to each other, and those without one come first. An empty table
    makes a folder without blocks. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        held: list[list[int]] = []
        waiting = 0

        def row() -> pa.RecordBatch:
            ids, bounds = flat(held)
            words, escapes = encode_words(ids)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "block": pa.array([block], pa.int64()),
                "first": pa.array([first], pa.int64()), "size": pa.array([len(ids)], pa.int64()),
                "doc_id": pa.array([names], pa.list_(pa.int64())), "n_tokens": pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                "words": pa.array([words.tobytes()], pa.binary()), "escapes": pa.array([escapes.tobytes()], pa.binary())})

        for batch in parts(batches, "text", SLICE):
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = bpe.encode(text.as_py())
                ids.append(end)
                names.append(name)
                held.append(ids)
                waiting += len(ids)
                if waiting >= block_size:
                    yield row()
                    block, first, waiting = block + 1, first + waiting, 0
                    names, held = [], []
        if held:
            yield row()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # The hash parts the rows of one id, should a table hold very many of them.
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in files that ``write_token_ids`` wrote.

    ``start`` counts the ids of all documents before it and ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = decode_words(np.frombuffer(b["words"], "<u8"), np.frombuffer(b["escapes"], "<u8"), b["size"]).astype("<u4")
                sizes = np.array(b["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(b["doc_id"], pa.int64()), "start": b["before"] + b["first"] + ends - sizes, "n_tokens": sizes,
                    "ids": pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)])})

    blocks = spark.read.schema(SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("size").alias("size"))
    # One row per partition that was written.
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(sizes.select("shard", before.alias("before")), "shard")
    return (placed.select("before", "first", "size", "doc_id", "n_tokens", "words", "escapes")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def written_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents' token ids written to files and read back: where each begins, its count and a checksum."""
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    write_token_ids(read(spark, base, "documents"), path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
