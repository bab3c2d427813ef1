"""Current state of claims: the latest version of every claim id.

Retailers re-send a claim when its dispute settles, and extracts overlap, so
the same claim arrives several times. The current state keeps, per
``deduction_id``, the version with the greatest ``extracted_at`` and counts
the distinct versions seen. Both are set functions of the rows merged, so
merging is order-independent and re-merging an extract changes nothing.

The reduction is a single hash aggregation keyed by ``deduction_id`` (a
near-unique key, so no hot group); ``max`` over a struct led by
``extracted_at`` picks the newest row and breaks ties on the remaining
columns, so the result never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.staging import STAGED_CTES_SQL, STAGED_DEDUCTION_COLUMNS, stage_deductions
from claimlens.schemas import DEDUCTIONS

CURRENT_COLUMNS = STAGED_DEDUCTION_COLUMNS + ["versions"]
# Columns that break ties between versions extracted at the same instant, in order.
VALUE_COLUMNS = [c for c in STAGED_DEDUCTION_COLUMNS if c not in ("deduction_id", "extracted_at")]


def latest_versions(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per claim id: its newest staged row and ``versions`` (distinct
    ``extracted_at`` values seen for it).

    With ``columns``, only the id and these are read, compared and returned,
    so analyses don't carry long notes through the aggregation.
    """
    if columns is not None:
        values = [c for c in VALUE_COLUMNS if c in columns]
        newest = staged.groupBy("deduction_id").agg(F.max(F.struct("extracted_at", *values)).alias("_b"))
        return newest.select("deduction_id", *[F.col(f"_b.{c}").alias(c) for c in values])
    best = F.max(F.struct("extracted_at", *VALUE_COLUMNS)).alias("_b")
    g = staged.groupBy("deduction_id").agg(best, F.count_distinct("extracted_at").alias("versions"))
    return g.select("deduction_id", *[F.col(f"_b.{c}").alias(c) for c in STAGED_DEDUCTION_COLUMNS
                                      if c != "deduction_id"], "versions").select(*CURRENT_COLUMNS)


def version_ledger(staged: DataFrame) -> DataFrame:
    """Distinct (deduction_id, extracted_at) pairs: what ``versions`` counts."""
    return staged.select("deduction_id", "extracted_at").where(F.col("extracted_at").isNotNull()).distinct()


def merge_claims(current: DataFrame, ledger: DataFrame, staged_extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge one staged extract into a current-state table and its version ledger.

    Returns the new (current, ledger). A row replaces the stored one only if
    it is newer (ties broken the same way as a full rebuild), so an older
    version merged late never wins, and merging the same extract twice is a
    no-op.
    """
    new_ledger = ledger.unionByName(version_ledger(staged_extract)).distinct()
    incoming = staged_extract.select(*STAGED_DEDUCTION_COLUMNS)
    stored = current.select(*STAGED_DEDUCTION_COLUMNS)
    best = F.max(F.struct("extracted_at", *VALUE_COLUMNS)).alias("_b")
    newest = stored.unionByName(incoming).groupBy("deduction_id").agg(best)
    counts = new_ledger.groupBy("deduction_id").agg(F.count(F.lit(1)).alias("versions"))
    merged = (newest.join(counts, "deduction_id", "left")
              .select("deduction_id", *[F.col(f"_b.{c}").alias(c) for c in STAGED_DEDUCTION_COLUMNS
                                        if c != "deduction_id"],
                      F.coalesce(F.col("versions"), F.lit(0)).alias("versions"))
              .select(*CURRENT_COLUMNS))
    return merged, new_ledger


def empty_state(spark) -> tuple[DataFrame, DataFrame]:
    """An empty current-state table and ledger with the right schemas."""
    staged = stage_deductions(spark.createDataFrame([], DEDUCTIONS), with_load_time=False)
    return latest_versions(staged), version_ledger(staged)


# Plain-SQL statement of the current state: a WITH prefix naming ``cur``.
CURRENT_CLAIMS_SQL = STAGED_CTES_SQL + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT sd.*, CAST(COUNT(DISTINCT extracted_at) OVER (PARTITION BY deduction_id) AS BIGINT) AS versions,
           row_number() OVER (PARTITION BY deduction_id ORDER BY """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in ["extracted_at"] + VALUE_COLUMNS) + """) AS rn
    FROM sd) WHERE rn = 1)
"""

CURRENT_CLAIMS_UPSERT_SQL = CURRENT_CLAIMS_SQL + "SELECT " + ", ".join(CURRENT_COLUMNS) + " FROM cur"
