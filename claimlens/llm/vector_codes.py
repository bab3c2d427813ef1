"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are found by k-means. Between two rounds most parts stay with
their entry, and the ball method proves it cheaply. The parts of one entry lie in
a ball around it. Only entries closer to it than twice the ball's radius can
take any of them. A part in the ball's core, closer to its entry than half the way
to the next one, stays unseen. The others lie in rings around the core, and a
part's ring tells which of the nearest entries to compare it with.

Components are whole numbers, so every comparison, sum and tie is exact and no
result depends on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import look_up, read, stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Vector components become whole numbers of this fraction.
SCALE = 4096
#: Largest component, scaled, with which no squared distance leaves 64 bits.
LARGEST = 1 << 26


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest(parts: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equals, and its squared distance; ``own`` are the entries of the round before."""
    distance = squared(parts, entries[own])
    between = squared(entries[:, None], entries[None])
    order = np.argsort(between, axis=1, kind="stable")  # from each entry, the entries by distance
    reach = np.take_along_axis(between, order, 1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, own, distance)
    # An entry further away than twice a part's distance is no nearer to it. All numbers here are squares.
    neighbours = (reach <= 4 * radius[:, None]).sum(1)
    best, code = distance.copy(), own.copy()
    rest = np.arange(len(parts))
    for ring in range(int(neighbours.max(initial=0))):
        rest = rest[ring < neighbours[own[rest]]]
        rest = rest[reach[own[rest], ring] <= 4 * distance[rest]]
        other = order[own[rest], ring]
        d = squared(parts[rest], entries[other])
        nearer = (d < best[rest]) | ((d == best[rest]) & (other < code[rest]))
        best[rest[nearer]], code[rest[nearer]] = d[nearer], other[nearer]
    return code, best


def codebook_digest(entries: np.ndarray) -> str:
    """SHA-256 of all components in decimal by part, entry and position, separated by commas."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id, label, vector`` with scaled whole components; unusable vectors are left out."""
    v = F.col(vector_col)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    scaled = F.transform(v, lambda x: F.floor(x.cast("double") * F.lit(float(SCALE))).cast("int"))
    return vectors.where(usable).select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"), scaled.alias("vector"))


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks by part, entry and position.

    ``code`` has one byte per part and ``error`` sums the squared distances. Vectors
    that are null or empty or hold a null or non-finite component are left out.
    The vectors with the smallest ids (null last, then by content) are the first
    entries; with fewer vectors than ``entries`` there are as many entries as
    vectors. Repeated rows stay and count as often as they occur. An empty table
    gives an empty result. All usable vectors must have one length that ``parts``
    divides, and components below 16,384; the job stops with an error otherwise.
    """
    rows = whole_vectors(vectors, id_col, vector_col, label_col)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if len({len(r.vector) for r in first}) > 1 or len(first[0].vector) % parts:
        raise ValueError(f"vectors must have one length that can be cut into {parts} parts")
    length, label_type = len(first[0].vector), rows.schema["label"].dataType.simpleString()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    def assign(df: DataFrame, books: np.ndarray, last: bool) -> DataFrame:
        """Rows with new codes. Each task adds a row with the count and sum of each entry's parts, or with ``last`` has distances."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((parts, books.shape[1]), np.int64)
            sums = np.zeros(books.shape, np.int64)
            kind = None
            for batch in batches:
                kind, n = batch.schema.field("label").type, len(batch)
                if not n:
                    continue
                vector = batch.column("vector")
                if pc.any(pc.not_equal(pc.list_value_length(vector), length)).as_py():
                    raise ValueError("vectors differ in length")
                values = vector.flatten().to_numpy().astype(np.int64).reshape(n, parts, -1)
                if np.abs(values).max() > LARGEST:
                    raise ValueError("a component is too large")
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(n, parts).astype(np.int64)
                error = np.zeros(n, np.int64)
                for p in range(parts):
                    codes[:, p], distance = nearest(values[:, p], codes[:, p], books[p])
                    error += distance
                    counts[p] += np.bincount(codes[:, p], minlength=len(counts[p]))
                    np.add.at(sums[p], codes[:, p], values[:, p])
                code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
                columns = {"vec_id": batch.column("vec_id"), "label": batch.column("label")}
                yield pa.RecordBatch.from_pydict(columns | ({"code": code, "error": error} if last else {
                    "vector": vector, "code": code, "totals": pa.nulls(n, pa.list_(pa.int64()))}))
            if kind is not None and not last:
                totals = np.concatenate([counts[:, :, None], sums], 2).ravel()
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.nulls(1, pa.int64()), "label": pa.nulls(1, kind), "vector": pa.nulls(1, pa.list_(pa.int32())),
                    "code": pa.nulls(1, pa.binary()), "totals": pa.array([totals], pa.list_(pa.int64()))})

        schema = f"vec_id bigint, label {label_type}, "
        return df.mapInArrow(run, schema + ("code binary, error bigint" if last else "vector array<int>, code binary, totals array<bigint>"))

    rows = rows.withColumn("code", F.lit(bytes(parts)))
    for _ in range(rounds):
        table = stored(assign(rows, books, last=False))
        rows = table.where("totals IS NULL").drop("totals")
        # One row per part, entry and component.
        found = table.where("totals IS NOT NULL").select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
        totals = np.zeros((parts, books.shape[1], 1 + books.shape[2]), np.int64)
        totals.ravel()[[r["at"] for r in found]] = [r["n"] for r in found]
        counts, sums = totals[:, :, :1], totals[:, :, 1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return assign(rows, books, last=True), books


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings with their errors, also summed by label, and a digest of the codebooks."""
    codes, books = compress(read(spark, base, "embeddings"))
    codes = stored(codes.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))))
    by_label = codes.groupBy("key").agg(F.sum("error").alias("label_error"))
    found = look_up(codes, by_label, "key", "vec_id")
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
