"""Trailing-history anomaly alerts raised as claims stream in.

A fiscal quarter closes ``close_after_days`` after its last day. Claims extracted
later than that are ignored, whichever micro-batch carries them. Extracts arrive
in the order they were made, so once the feed has carried a claim extracted
after the closing, every (retailer name, reason code)
cell of the quarter is scored once against the earlier quarters of its own
series; spikes and drops become alerts.

The job keeps a small state per micro-batch: the per-cell counts and cent
sums of claims that arrived in time, the feed clock (latest extract seen) and
the quarters already alerted. State and alerts are written to partitions
named by batch id, so a batch replayed after a restart rewrites exactly its
own partitions and every alert appears once. State size is bounded by
retailer names x reason codes x quarters, whatever the claim volume.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimlens.functions.numeric import cents
from claimlens.operators.marts import score_trailing
from claimlens.operators.staging import stage_deductions
from claimlens.sources.tables import stream_table

ALERT_COLUMNS = ["retailer_name", "reason_code", "fiscal_quarter", "deduction_count", "history_quarters",
                 "count_zscore", "amount_zscore", "direction"]

CELLS = StructType([StructField("retailer_name", StringType()), StructField("reason_code", StringType()),
                    StructField("fiscal_quarter", StringType()), StructField("deduction_count", LongType()),
                    StructField("cents", LongType())])
META = StructType([StructField("clock", TimestampNTZType()), StructField("alerted", ArrayType(StringType()))])


def quarter_closes_at(fiscal_quarter: F.Column, close_after_days: int) -> F.Column:
    """The instant a quarter labelled FYyyyyQn closes: its last day plus ``close_after_days``."""
    year = F.substring(fiscal_quarter, 3, 4).cast("int")
    qtr = F.substring(fiscal_quarter, 8, 1).cast("int")
    last = F.last_day(F.make_date(year, qtr * 3, F.lit(1)))
    return F.date_add(last, close_after_days).cast("timestamp_ntz")


def _partition(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """What a micro-batch wrote; there is nothing only before the first. State that can't be read is an error."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/_batch={batch_id}")


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")


def advance(spark: SparkSession, batch: DataFrame, batch_id: int, retailers: DataFrame, state_dir: str,
            threshold: float = 2.0, min_history: int = 4, close_after_days: int = 120) -> None:
    """Fold one micro-batch of raw claim rows into the alert state."""
    root = state_dir.rstrip("/")
    prev_cells = _partition(spark, f"{root}/cells", batch_id - 1, CELLS)
    meta_rows = _partition(spark, f"{root}/meta", batch_id - 1, META).collect()
    clock_before = meta_rows[0]["clock"] if meta_rows else None
    alerted = list(meta_rows[0]["alerted"] or []) if meta_rows else []

    staged = stage_deductions(batch, with_load_time=False).join(
        retailers.select("retailer_id", "retailer_name"), "retailer_id", "left")
    closes = quarter_closes_at(F.col("fiscal_quarter"), close_after_days)
    in_time = staged.where(F.col("extracted_at") < closes)
    new_cells = in_time.groupBy("retailer_name", "reason_code", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("deduction_count"), F.sum(cents("deduction_amount")).alias("cents"))
    cells = prev_cells.unionByName(new_cells).groupBy("retailer_name", "reason_code", "fiscal_quarter").agg(
        F.sum("deduction_count").cast("long").alias("deduction_count"), F.sum("cents").cast("long").alias("cents"))
    seen = staged.agg(F.max("extracted_at")).first()[0]
    clock = max([c for c in (clock_before, seen) if c is not None], default=None)

    _write(cells, f"{root}/cells", batch_id)
    cells = _partition(spark, f"{root}/cells", batch_id, CELLS)
    newly = []
    if clock is not None:
        newly = [r[0] for r in cells.select("fiscal_quarter").distinct()
                 .where(quarter_closes_at(F.col("fiscal_quarter"), close_after_days) <= F.lit(clock))
                 .collect() if r[0] not in alerted]
    scored = score_trailing(cells.withColumnRenamed("cents", "amount_cents"), threshold, min_history)
    alerts = scored.where(F.col("fiscal_quarter").isin(newly) & F.col("direction").isin("spike", "drop"))
    _write(alerts.select(*ALERT_COLUMNS), f"{root}/alerts", batch_id)
    _write(spark.createDataFrame([(clock, sorted(set(alerted) | set(newly)))], META), f"{root}/meta", batch_id)


def start_alert_stream(spark: SparkSession, source: str, retailers: DataFrame, state_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       **params) -> StreamingQuery:
    raw = stream_table(spark, source, "deductions", max_files_per_trigger)
    w = (raw.writeStream.foreachBatch(lambda b, i: advance(spark, b, i, retailers, state_dir, **params))
         .option("checkpointLocation", state_dir.rstrip("/") + "/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert raised so far, once each."""
    try:
        return spark.read.parquet(state_dir.rstrip("/") + "/alerts").select(*ALERT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], StructType([
            StructField("retailer_name", StringType()), StructField("reason_code", StringType()),
            StructField("fiscal_quarter", StringType()), StructField("deduction_count", LongType()),
            StructField("history_quarters", LongType()), StructField("count_zscore", DoubleType()),
            StructField("amount_zscore", DoubleType()), StructField("direction", StringType())]))


def run_alert_stream(spark: SparkSession, source: str, retailers: DataFrame, state_dir: str,
                     max_files_per_trigger: int | None = None, **params) -> DataFrame:
    start_alert_stream(spark, source, retailers, state_dir, max_files_per_trigger, **params).awaitTermination()
    return raised_alerts(spark, state_dir)
