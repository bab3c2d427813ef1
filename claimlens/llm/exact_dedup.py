"""Exact duplicate detection that no popular text can slow down.

Copies are combined in three steps: inside each input partition, then among
the partitions that share a salt, then over all salts. A text that makes up a
third of the table so sends one row per partition to the first shuffle and one
row per salt to the second. Every step groups on the text itself beside its
digest, so different texts never merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import look_up, lower_ascii, read


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty. The largest id of a group stays. Rows that repeat an
    id count as copies and all carry ``kept`` if that id stays. A null id
    stays only if no copy has an id. An empty table gives an empty result;
    other columns are ignored.

    Documents meet their group's result on the digest alone, which keeps that
    shuffle narrow. Two different texts with one digest would make it
    ambiguous and stop the job with an error.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(F.col(text_col)).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    salt = F.pmod(F.spark_partition_id(), F.lit(salts))
    merged = (rows.groupBy(salt.alias("salt"), "digest", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = merged.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"),
                                                   F.sum("group_size").alias("group_size"))
    by_digest = winners.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                                              F.count(F.lit(1)).alias("texts"))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest"))).cast("bigint")
    repeated = (by_digest.where(F.col("group_size") > 1)
                .select("digest", "keep_id", F.when(F.col("texts") > 1, clash).otherwise(F.col("group_size")).alias("group_size")))
    found = look_up(rows.select("doc_id", "digest"), repeated, "digest", "doc_id", "left", salts)
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents, and which one of each group stays."""
    return exact_duplicates(read(spark, base, "documents"))


#: The same result in SQL.
DUPLICATE_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
  doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM d
"""
