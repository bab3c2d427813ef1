"""Current state of every claim, maintained from the claim feed read as a stream.

Spark's streaming aggregation keeps, per ``deduction_id``, the newest version
(max over a struct led by ``extracted_at``) and the set of extract times seen.
That state lives in the state store under the query's checkpoint, so a
restarted query resumes where it stopped, and the aggregates do not depend
on the order or batching in which extracts arrive.

Each micro-batch emits the claims it changed (update mode). The sink appends
them to a change log partitioned by batch id; a replayed batch overwrites its
own partition, so the log never holds a batch twice. The current state is
the newest logged row of every claim.

``compact_claim_state`` writes a snapshot of that state up to the newest
logged batch. Reads then start from the newest snapshot and add only the log
partitions after it (partition pruning skips the rest), so reading the state
costs the snapshot plus recent batches, not the whole history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.operators.current_state import VALUE_COLUMNS
from claimlens.operators.staging import STAGED_DEDUCTION_COLUMNS, stage_deductions
from claimlens.sources.tables import stream_table

STREAM_STATE_COLUMNS = ["deduction_id", "reason_code", "deduction_amount", "is_valid", "is_disputed",
                        "recovered_amount", "net_loss", "resolution_days", "fiscal_quarter", "extracted_at",
                        "versions"]


def claim_state_updates(staged_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: newest version and distinct extract times per claim."""
    best = F.max(F.struct("extracted_at", *VALUE_COLUMNS)).alias("_b")
    g = staged_stream.groupBy("deduction_id").agg(best, F.collect_set("extracted_at").alias("_seen"))
    return g.select("deduction_id", *[F.col(f"_b.{c}").alias(c) for c in STAGED_DEDUCTION_COLUMNS
                                      if c != "deduction_id"], F.size("_seen").cast("long").alias("versions"))


def start_claim_state(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from the claim files at ``source``; state and change log go below ``state_dir``."""
    staged = stage_deductions(stream_table(spark, source, "deductions", max_files_per_trigger), with_load_time=False)
    log = state_dir.rstrip("/") + "/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(log))

    w = (claim_state_updates(staged).writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", state_dir.rstrip("/") + "/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    return w.start()


def _newest_of(rows: DataFrame) -> DataFrame:
    """The row with the greatest ``_batch`` of every claim, keeping ``_batch``."""
    cols = [c for c in STREAM_STATE_COLUMNS if c != "deduction_id"]
    g = rows.groupBy("deduction_id").agg(F.max(F.struct("_batch", *cols)).alias("_b"))
    return g.select("deduction_id", *[F.col(f"_b.{c}").alias(c) for c in ["_batch", *cols]])


def _state_rows(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """Newest snapshot plus the log batches after it (up to ``upto`` if given), with ``_batch``."""
    root = state_dir.rstrip("/")
    log = spark.read.parquet(root + "/changes").select("deduction_id", *[
        c for c in STREAM_STATE_COLUMNS if c != "deduction_id"], "_batch")
    try:
        snaps = spark.read.parquet(root + "/snapshots")
        last = snaps.agg(F.max("_upto")).first()[0]
    except AnalysisException:
        last = None
    if last is not None:
        base = snaps.where(F.col("_upto") == F.lit(last)).drop("_upto")
        log = base.unionByName(log.where(F.col("_batch") > F.lit(last)))
    if upto is not None:
        log = log.where(F.col("_batch") <= F.lit(upto))
    return log


def current_claim_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest logged row of every claim: the state after the batches run so far."""
    return _newest_of(_state_rows(spark, state_dir)).drop("_batch")


def compact_claim_state(spark: SparkSession, state_dir: str) -> int | None:
    """Snapshot the state up to the newest logged batch; returns that batch id.

    Safe while the stream runs (later batches stay in the log) and when
    repeated (a snapshot for the same batch is rewritten with the same rows).
    Nothing is deleted: older log partitions are simply no longer read.
    """
    root = state_dir.rstrip("/")
    upto = spark.read.parquet(root + "/changes").agg(F.max("_batch")).first()[0]
    if upto is None:
        return None
    snap = _newest_of(_state_rows(spark, state_dir, upto))
    snap.write.mode("overwrite").parquet(f"{root}/snapshots/_upto={upto}")
    return upto


def run_claim_state(spark: SparkSession, source: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available at ``source`` (resuming from ``state_dir``) and return the state."""
    start_claim_state(spark, source, state_dir, max_files_per_trigger).awaitTermination()
    return current_claim_state(spark, state_dir)
