"""Quarterly KPI mart kept up to date from shipment and claim streams.

Both streams are staged like the batch tables and aggregated per fiscal
quarter with the same additive expressions as the batch mart. Spark keeps
those aggregates in the state store under each query's checkpoint; every
micro-batch rewrites the (small, one row per quarter) complete result. A
late claim lands in its shipment's fiscal quarter, so that quarter is
restated and the next quarter's changes follow from it when the mart is
read. Restarting from the checkpoints resumes the aggregates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimlens.operators.marts import kpis_from_totals, quarter_claim_totals, quarter_revenue
from claimlens.operators.staging import stage_deductions, stage_shipments
from claimlens.sources.tables import stream_table


def _start(agg: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = agg.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def start_kpi_streams(spark: SparkSession, shipments_source: str, claims_source: str, state_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True
                      ) -> tuple[StreamingQuery, StreamingQuery]:
    root = state_dir.rstrip("/")
    s = stage_shipments(stream_table(spark, shipments_source, "shipments", max_files_per_trigger),
                        with_load_time=False)
    d = stage_deductions(stream_table(spark, claims_source, "deductions", max_files_per_trigger),
                         with_load_time=False)
    return (_start(quarter_revenue(s), f"{root}/revenue", f"{root}/checkpoint-shipments", available_now),
            _start(quarter_claim_totals(d), f"{root}/claims", f"{root}/checkpoint-claims", available_now))


def streaming_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """The KPI mart from the latest per-quarter totals written by the streams."""
    root = state_dir.rstrip("/")
    return kpis_from_totals(spark.read.parquet(f"{root}/claims"), spark.read.parquet(f"{root}/revenue"))


def run_kpi_streams(spark: SparkSession, shipments_source: str, claims_source: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available on both streams (resuming from ``state_dir``) and return the mart."""
    for q in start_kpi_streams(spark, shipments_source, claims_source, state_dir, max_files_per_trigger):
        q.awaitTermination()
    return streaming_kpis(spark, state_dir)
