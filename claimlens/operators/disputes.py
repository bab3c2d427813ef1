"""Cases for the dispute tool: wrongly claimed money that can still be disputed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.numeric import money_sum
from claimlens.operators.current_state import latest_versions

EVIDENCE = ["appointment_dt", "arrival_dt", "dock_delay_hours", "cases_ordered", "cases_received", "asn_submitted", "label_compliant"]


def last_day_of_quarter(label: str) -> dt.date:
    """The last day of a quarter labelled FYyyyyQn."""
    year, month = int(label[2:6]), 3 * int(label[7])
    return dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)


def dispute_case_files(staged: DataFrame, shipments: DataFrame, disputes: DataFrame, terms: DataFrame,
                       as_of: dt.date | None = None) -> DataFrame:
    """One case per retailer and shipment: its open claims, the delivery evidence and the deadline.

    Takes staged claims and shipments. Only what was known on ``as_of`` counts;
    the default is the last day of the claims' latest fiscal quarter. A claim is
    open if it is invalid, undisputed, not filed by then and within the
    retailer's dispute window. Retailers without terms or window set no deadline.
    """
    if as_of is None:
        latest = staged.agg(F.max("fiscal_quarter")).first()[0]  # one value
        as_of = last_day_of_quarter(latest) if latest else dt.date.min
    day = F.lit(as_of)
    claims = latest_versions(staged.where(F.to_date("extracted_at") <= day), [
        "shipment_id", "retailer_id", "deduction_date", "reason_code", "deduction_amount", "is_valid", "is_disputed"])
    filed = disputes.where(F.col("filed_date") <= day).select("deduction_id")
    deadline = F.date_add("deduction_date", F.col("dispute_window_days"))
    unfiled = (claims.where("NOT is_valid AND NOT is_disputed").join(filed, "deduction_id", "left_anti")
               .join(terms.select("retailer_id", "dispute_window_days"), "retailer_id", "left").withColumn("deadline", deadline)
               .where(F.col("deadline").isNull() | (F.col("deadline") >= day)))
    claim = F.struct("deduction_id", "reason_code", "deduction_amount", "deadline")
    cases = unfiled.groupBy("retailer_id", "shipment_id").agg(
        money_sum("deduction_amount").alias("total_amount"), F.min("deadline").alias("file_by"), F.sort_array(F.collect_list(claim)).alias("claims"))
    # Repeated entries are dropped before they are gathered.
    evidence = (shipments.select("shipment_id", *EVIDENCE).distinct().groupBy("shipment_id")
                .agg(F.sort_array(F.collect_list(F.struct(*EVIDENCE))).alias("evidence")))
    rows = cases.join(evidence, "shipment_id", "left")
    none = F.array().cast(evidence.schema["evidence"].dataType)
    return rows.select("retailer_id", "shipment_id", "total_amount", "file_by", "claims", F.coalesce("evidence", none).alias("evidence"))
