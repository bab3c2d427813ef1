"""Exact duplicates against plain grouping."""

import hashlib

import pytest
from pyspark.sql import functions as F

from claimlens.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, duplicate_documents, exact_duplicates
from tests.conftest import data_dir
from tests.llm.rows import ODD, lower, odd
from tests.oracle import assert_same


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_odd_rows(spark):
    got = exact_duplicates(odd(spark, "digest", "keep_id", "salt").repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == brute(ODD)


def test_a_large_group(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "Same").otherwise(F.col("id").cast("string")).alias("text"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, exact_duplicates(docs.repartition(16)).collect()), key=str) == brute(rows)


def test_texts_are_compared_beside_their_digests(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    with pytest.raises(Exception, match="different texts share the digest"):
        exact_duplicates(docs, digest=lambda text: F.lit("0")).collect()


def test_empty_table(spark):
    assert exact_duplicates(odd(spark).limit(0)).count() == 0


def test_same_as_sql(spark):
    base = data_dir("sf0.01")
    assert_same(duplicate_documents(spark, base), DUPLICATE_DOCUMENTS_SQL, base)
