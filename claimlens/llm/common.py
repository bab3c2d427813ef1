"""Reading text tables, shared text rules and written intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import require_checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The six ASCII white-space characters; only these part words.
SPACES = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged; null becomes the empty string."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def parts(batches: Iterator[pa.RecordBatch], text: str | int, size: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of text, where work on a text takes many times its memory."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + size)))
            yield batch.slice(low, high - low)
            low = high
    pa.default_memory_pool().release_unused()  # a Python worker may wait long for its next task


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps then read files that outlive a lost executor instead of
    repeating the work. Spark removes the folder when the application ends.
    """
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, on: str, spread_by: str, how: str = "inner", replicas: int = 16,
            common: str | None = None) -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``on``.

    The table is repeated ``replicas`` times and each row asks one replica,
    picked by ``spread_by``. So the rows of a very common key spread over tasks.
    If both have a boolean column ``common`` that tells such keys, only these are repeated.
    """
    spread = F.col(common) if common else F.lit(True)
    replica = F.when(spread, F.pmod(F.xxhash64(spread_by), F.lit(replicas)).cast("int")).otherwise(0)
    last = F.when(spread, replicas - 1).otherwise(0)
    copies = table.withColumn("_replica", F.explode(F.sequence(F.lit(0), last)))
    if common:
        copies = copies.drop(common)
    return rows.withColumn("_replica", replica).join(copies, [on, "_replica"], how).drop("_replica")


def sifted(rows: DataFrame, wanted: DataFrame, on: str, bits: int = 1 << 25) -> DataFrame:
    """``rows`` with every ``on`` that ``wanted`` has, and by chance a few others.

    Before a join that needs few of the rows, this spares the others a shuffle.
    What is broadcast is a map with one bit per hashed key, of ``bits`` at most.
    """
    key = F.pmod(F.xxhash64(on), F.lit(bits))
    marks = (wanted.select(key.alias("_key")).groupBy(F.bitmap_bucket_number("_key").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_key")).alias("_marks")))
    met = (rows.withColumns({"_bucket": F.bitmap_bucket_number(key), "_at": F.bitmap_bit_position(key)})
           .join(F.broadcast(marks), "_bucket"))
    marked = F.expr("getbit(cast(conv(hex(substring(_marks, cast(_at div 8 + 1 AS int), 1)), 16, 10) AS int), cast(_at % 8 AS int)) = 1")
    return met.where(marked).select(rows.columns)
