"""A byte-level language model by context-tree weighting, trained and applied over whole tables.

A text is its words, each ended by a space, and one more space at the end. The
eight bits of a byte are predicted one after another. For every bit, each
context of none to ``DEPTH`` bytes before it, across words, has a
Krichevsky-Trofimov estimate; weights that follow from how well each context
would have coded the training texts mix them.

Training and scoring work on distinct events, which are a context and the byte
that follows it. The model grows with the texts: it lives in tables and is never
sent whole to a task. Only a bounded list of the most frequent events and words
is, to save most lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import parts, read, stored
from claimlens.llm.integers import Places, Tally, packed, unpacked

#: Longest context in bytes; with the byte that follows it fits into 64 bits.
DEPTH = 6
#: Words whose scores every task gets; all others are looked up in a join.
FREQUENT = 131_072
#: Events whose scores every task gets, about.
FREQUENT_EVENTS = 1 << 21
#: Bytes of text whose events are made at once.
STEP = 1 << 21
#: Different events that a task counts before it passes them on.
HELD = 1 << 20


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series from 8 on."""
    shift = np.zeros_like(x)
    x = x.copy()
    while (low := x < 8).any():
        shift[low] += np.log(x[low])
        x[low] += 1
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - 1 / (1680 * x ** 7) - shift


def kt_log(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of ``n0`` zeros and ``n1`` ones."""
    return log_gamma(n0 + 0.5) + log_gamma(n1 + 0.5) - log_gamma(n0 + n1 + 1) - np.log(np.pi)


def byte_events(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What the texts are made of: (context, next byte) as 64-bit integers, and where each text's begin.

    A context has its latest byte lowest. A text begins behind a space, with zeros beyond it.
    """
    texts = [b" ".join([b"", *text.lower().split(), b"", b""]) for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.append(0, np.cumsum(list(map(len, texts)), dtype=np.int64))[:-1]
    events = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        events[back:] |= data[:-back].astype(np.int64) << (8 * back)
    for place in range(1, DEPTH):
        at = begins + place
        at = at[at < np.append(begins[1:], len(data))]
        events[at] &= (1 << 8 * (place + 1)) - 1
    return np.delete(events, begins), begins - np.arange(len(begins))


def shallow_shares(zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How contexts of no and one byte take part in each prediction: their own part, and the share left to longer ones.

    Everything is indexed by byte and the bits before the next one.
    """
    own_part, left = np.zeros(zeros.shape), np.ones(zeros.shape)
    for depth in (1, 0):
        if depth == 0:
            zeros, ones, weighted = (v.sum(0, keepdims=True) for v in (zeros, ones, weighted))
        own = kt_log(zeros, ones) + np.log(0.5)
        weighted = np.logaddexp(own, weighted + np.log(0.5))
        stays = np.exp(own - weighted)
        own_part, left = stays * (ones + 0.5) / (zeros + ones + 1) + (1 - stays) * own_part, (1 - stays) * left
    return own_part, left


class Trees:
    """Context trees from two bytes on.

    Contexts that share their latest two bytes must come together; others don't matter.
    """

    def __init__(self, events: np.ndarray, counts: np.ndarray):
        following, context = events & 255, events >> 8
        levels = np.arange(8)
        prefix = (1 << levels) | (following[:, None] >> (8 - levels))
        self.bit = ((following[:, None] >> (7 - levels)) & 1).ravel()
        node, self.leaf = np.unique((context[:, None] << 8 | prefix).ravel(), return_inverse=True)
        weight = np.repeat(counts.astype(np.float64), 8)
        ones = np.bincount(self.leaf, weight * self.bit, len(node))
        zeros = np.bincount(self.leaf, weight, len(node)) - ones
        weighted = kt_log(zeros, ones)
        one = (ones + 0.5) / (zeros + ones + 1)
        at = np.arange(len(node))
        for depth in reversed(range(2, DEPTH)):
            node, parent = np.unique((node >> 8 & ((1 << 8 * depth) - 1)) << 8 | node & 255, return_inverse=True)
            ones, zeros = (np.bincount(parent, n, len(node)) for n in (ones, zeros))
            own = kt_log(zeros, ones) + np.log(0.5)
            weighted = np.logaddexp(own, np.bincount(parent, weighted, len(node)) + np.log(0.5))
            at, stays = parent[at], np.exp(own - weighted)
            one = stays[at] * ((ones + 0.5) / (zeros + ones + 1))[at] + (1 - stays[at]) * one
        #: Zeros, ones and logarithms of weighted probabilities that each one-byte context gets, by byte and bits.
        self.top, at_top = np.unique(node & 0xFFFF, return_inverse=True)
        self.sums = np.stack([np.bincount(at_top, v, len(self.top)) for v in (zeros, ones, weighted)])
        self.one, self.place = one, at_top[at]

    def scores(self, own_part: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Natural log-probabilities of every event."""
        own_part, left = (v.ravel()[self.top][self.place] for v in (own_part, left))
        one = own_part + left * self.one
        return np.log(np.where(self.bit == 1, one[self.leaf], 1 - one[self.leaf])).reshape(-1, 8).sum(1)


def event_scores(events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of every event from all events and their counts."""
    trees = Trees(events, counts)
    sums = np.zeros((3, 256 * 256))
    sums[:, trees.top] = trees.sums
    return trees.scores(*shallow_shares(*sums.reshape(3, 256, 256)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in a row, A-Z in lower case, and the number of each one's text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")).cast(pa.large_string()))
    flat, row = pc.list_flatten(words), pc.list_parent_indices(words)
    some = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(some).cast(pa.large_binary()), row.filter(some).to_numpy()


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: counts in the rows with ``learn``; words of other rows only have 0.

    The end of a text is the empty word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", 4 * STEP):
            words, row = split_words(batch.column("text"))
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            found = words.dictionary_encode()
            n = np.bincount(found.indices.to_numpy(), learn[row], len(found.dictionary))
            yield pa.RecordBatch.from_pydict({"word": pa.concat_arrays([found.dictionary.cast(pa.binary()), pa.array([b""], pa.binary())]),
                                              "n": np.append(n, learn.sum()).astype(np.int64)})

    return texts.select("text", "learn").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_events(texts: DataFrame) -> DataFrame:
    """``context, events, counts``: one row per latest two bytes of a context, with all events behind them.

    ``events`` are packed 64-bit integers; those only of rows without ``learn`` have the count 0.
    """
    def row(context: int, events: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"context": pa.array([context], pa.int32()), "events": pa.array([packed(events)], pa.binary()),
                                           "counts": pa.array([packed(counts)], pa.binary())})

    def by_context(tally: Tally) -> Iterator[pa.RecordBatch]:
        events, counts = tally.result()
        context = (events >> 8 & 0xFFFF).astype(np.uint16)
        order = np.argsort(context, kind="stable")
        events, counts, context = events[order], counts[order], context[order]
        bounds = np.append(np.flatnonzero(np.append(True, context[1:] != context[:-1])), len(events)).tolist()
        for low in range(0, len(bounds) - 1, 256):
            pairs = list(zip(bounds[low:low + 256], bounds[low + 1:low + 257]))
            yield pa.RecordBatch.from_pydict({
                "context": pa.array([int(context[a]) for a, _ in pairs], pa.int32()),
                "events": pa.array([packed(events[a:b]) for a, b in pairs], pa.binary()),
                "counts": pa.array([packed(counts[a:b]) for a, b in pairs], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in parts(batches, "text", STEP):
            events, begins = byte_events(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist())
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for part, n in ((learn, 1), (~learn, 0)):
                found, counts = np.unique(events[np.repeat(part, np.diff(np.append(begins, len(events))))], return_counts=True)
                tally.add(found, n * counts)
            if tally.distinct > HELD:
                yield from by_context(tally)
                tally = Tally()
        if tally.parts:
            yield from by_context(tally)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, tally = None, Tally()
        for batch in batches:
            for i, at in enumerate(batch.column("context").to_pylist()):
                if at != context and tally.parts:
                    yield row(context, *tally.result())
                    tally = Tally()
                context = at
                tally.add(*(unpacked(batch.column(c)[i].as_py()) for c in ("events", "counts")))
        if tally.parts:
            yield row(context, *tally.result())

    schema = "context int, events binary, counts binary"
    counted = texts.select("text", "learn").mapInArrow(count, schema)
    return counted.repartition("context").sortWithinPartitions("context").mapInArrow(merge, schema)


def score_events(counted: DataFrame) -> DataFrame:
    """``event, n, log``: each event's count and its natural log-probability."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Trees]]:
        for batch in batches:
            for events, counts in zip(batch.column("events"), batch.column("counts")):
                events, n = (unpacked(v.as_py()) for v in (events, counts))
                yield events, n, Trees(events, n)

    def shallow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 256 * 256))
        for _, _, found in trees(batches):
            sums[:, found.top] += found.sums
        at = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_pydict({"node": at, "zeros": sums[0, at], "ones": sums[1, at], "weighted": sums[2, at]})

    sums = np.zeros((3, 256 * 256))
    names = ("zeros", "ones", "weighted")
    # At most one row per byte and bits before the next one.
    found = (counted.mapInArrow(shallow, "node bigint, zeros double, ones double, weighted double")
             .groupBy("node").agg(*[F.sum(c).alias(c) for c in names]).toArrow())
    for k, name in enumerate(names):
        sums[k, found.column("node").to_numpy()] = found.column(name).to_numpy()
    shares = counted.sparkSession.sparkContext.broadcast(shallow_shares(*sums.reshape(3, 256, 256)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for events, n, found in trees(batches):
            yield pa.RecordBatch.from_pydict({"event": events, "n": n, "log": found.scores(*shares.value).astype(np.float32)})

    return counted.mapInArrow(score, "event bigint, n bigint, log float")


def most_frequent(events: DataFrame, size: int) -> pa.Table:
    """About the ``size`` events with the highest counts: all from some count on."""
    step = F.floor(F.log2(F.col("n") + 1) * 8)
    sizes = events.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    lowest, total = float("inf"), 0
    for r in sizes:
        total += r["count"]
        if total > size:
            break
        lowest = r.step
    return events.where(step >= F.lit(lowest)).drop("n").toArrow()


def score_texts(texts: DataFrame, frequent: int = FREQUENT, frequent_events: int = FREQUENT_EVENTS) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for ``doc_id, text, learn``.

    The model learns from the rows with ``learn`` (null: no) and scores all.
    Tokens are the words and the end of the text. ``score`` is the model's
    log10-probability of the text, ``base_score`` that of single tokens with one
    added to each count. An empty or null text has one token, its end. Repeated
    rows and null ids stay; an empty table gives an empty result.
    """
    texts = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    ends = texts.where("learn").count()
    words, events = stored(count_words(texts)), stored(score_events(stored(count_events(texts))))
    total, distinct = words.where("n > 0").agg(F.sum("n"), F.count("n")).first()
    total = total or 0
    top = words.where("word <> X''").orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    top_events = most_frequent(events, frequent_events)
    known = texts.sparkSession.sparkContext.broadcast((
        pa.array(top.column("word").to_pylist(), pa.large_binary()), top.column("n").to_numpy(),
        top_events.column("event").to_numpy(), np.append(top_events.column("log").to_numpy(), np.float32(0))))
    schema = "row bigint, doc_id bigint, tokens bigint, word binary, event bigint, known bigint, counts double, bytes bigint, log double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with what its frequent words and events add up to, and one for each other word or event in it."""
        word, n, event, logs = known.value
        places = Places(event)
        key = TaskContext.get().partitionId() << 33
        for batch in parts(batches, "text", STEP):
            found, row = split_words(batch.column("text"))
            at = pc.index_in(found, value_set=word)
            rare = at.is_null().to_numpy(zero_copy_only=False)
            at, text = at.fill_null(0).to_numpy()[~rare], row[~rare]
            size = len(batch)
            keys = key + np.arange(size)
            events, begins = byte_events(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist())
            place = places.find(events)
            yield pa.RecordBatch.from_pydict({
                "row": keys, "doc_id": batch.column("doc_id"), "tokens": np.bincount(row, minlength=size) + 1,
                "word": pa.nulls(size, pa.binary()), "event": pa.nulls(size, pa.int64()),
                "known": np.bincount(text, n[at] > 0, size).astype(np.int64) + (ends > 0),
                "counts": np.bincount(text, np.log10(n[at] + 1.0), size) + np.log10(ends + 1.0),
                "bytes": pc.binary_length(batch.column("text").fill_null("")).cast(pa.int64()),
                "log": np.add.reduceat(logs[place], begins, dtype=np.float64)})
            others = np.flatnonzero(place == len(event))
            for rows, column, values in ((row[rare], "word", found.filter(pa.array(rare)).cast(pa.binary())),
                                         (np.searchsorted(begins, others, "right") - 1, "event", pa.array(events[others]))):
                yield pa.RecordBatch.from_pydict({f.name: pa.nulls(len(rows), f.type) for f in fields} | {"row": keys[rows], column: values})
            key += size

    types = {"binary": pa.binary(), "bigint": pa.int64(), "double": pa.float64()}
    fields = [pa.field(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))]
    # Every text is read once here, so that its rows agree on their number.
    found = stored(texts.select("doc_id", "text").mapInArrow(score, schema))
    sums = found.where("word IS NULL AND event IS NULL").unionByName(
        found.where("word IS NOT NULL").select("row", "word").join(words, "word").select(
            "row", (F.col("n") > 0).cast("bigint").alias("known"), F.log10(F.col("n") + 1.0).alias("counts")), True).unionByName(
        found.where("event IS NOT NULL").select("row", "event").join(events, "event").select("row", F.col("log").cast("double").alias("log")), True)
    sums = sums.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.sum("counts").alias("counts"), F.max("bytes").alias("bytes"), F.sum("log").alias("log"))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                       (F.col("counts") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
                       (F.col("log") / float(np.log(10))).alias("score"),
                       (-F.col("log") / float(np.log(2)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; the rest, picked by a checksum, is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = read(spark, base, "documents")
    scores = score_texts(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])
