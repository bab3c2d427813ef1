"""From raw documents to packed training sequences.

Every stage takes all documents that the one before it kept. It is written as
Parquet below ``spark.checkpoint.dir`` and read again by the next, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import exact_dedup, jaccard, language_id, packing, pii
from claimlens.llm.common import lower_ascii, read, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in none of the labelled languages and corrects wrong labels.

    Texts too short to judge (null, empty or under three bytes) stay as they are, and so do repeated rows.
    """
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    rows = docs.select(F.col("key").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
                       F.lit(None).cast("string").alias("suffix"))
    found = language_id.identify(rows, language_id.fit(docs)).select(F.col("id").alias("key"), F.col("lang").alias("found"))
    labels = docs.select("key", "lang").join(found.distinct(), "key")
    judged = F.octet_length(F.coalesce("text", F.lit(""))) > 2
    changed = labels.where("found IS NULL OR NOT found <=> lower(lang)").select("key", "found", F.lit(True).alias("changed")).distinct()
    docs = docs.join(changed, "key", "left").where(F.expr("changed IS NULL OR found IS NOT NULL") | ~judged)
    return docs.withColumn("lang", F.coalesce("found", "lang")).select(COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts; all null and empty texts are equal."""
    groups = exact_dedup.exact_duplicates(docs).where("group_size > 1")
    # Rows that repeat a document, id included, all count as the one that stays.
    found = groups.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    found = stored(found.where("NOT kept OR n > 1").select(F.xxhash64("doc_id", "text_sha256").alias("key"), "kept"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", exact_dedup.sha256(lower_ascii(F.col("text")))))
    single = docs.join(found, "key", "left_anti")
    repeated = found.where("kept")
    if not repeated.isEmpty():
        single = single.unionByName(docs.join(repeated.select("key"), "key", "left_semi").dropDuplicates(["key"]))
    return single.select(COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies. Texts without words have no copies."""
    dropped = jaccard.near_copies(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind; a null text becomes empty."""
    found = pii.find(docs, carry=("lang", "source"))
    text = pii.redacted(F.col("text"), F.col("spans"))
    return found.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("bigint").alias("n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("PII", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents in a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
