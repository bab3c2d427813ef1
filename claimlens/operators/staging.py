"""Staging: clean raw claim and shipment rows into typed, rounded tables.

Staging is a pure projection plus a row guard, so it pipelines into the scan
(no shuffle) and Catalyst pushes the guard and column pruning down to the
Parquet reader. Rows the guard rejects are not lost: the quarantine
functions return exactly those rows with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import sqltext as q
from claimlens.functions.numeric import minutes_crossed, round_half_away, round_sql, trim_spaces

STAGED_DEDUCTION_COLUMNS = [
    "deduction_id", "shipment_id", "retailer_id", "warehouse_id", "sku_id", "carrier_id",
    "deduction_date", "reason_code", "reason_description", "deduction_amount",
    "invoice_amount", "deduction_pct", "recovered_amount", "net_loss", "is_valid",
    "is_invalid", "is_disputed", "resolution_days", "promo_id", "fiscal_quarter",
    "fiscal_month", "month_start", "quarter_start", "extracted_at",
]


def deduction_guard():
    """Rows staging keeps: an id, and an amount above zero before rounding."""
    return (F.col("deduction_id").isNotNull() & F.col("deduction_amount").isNotNull()
            & (F.col("deduction_amount") > 0))


def stage_deductions(raw: DataFrame, with_load_time: bool = True) -> DataFrame:
    """Clean raw claim rows.

    Keeps rows with an id and a positive amount (no de-duplication), trims
    outer Unicode spaces from codes and descriptions and upper-cases codes,
    rounds money to cents and shares to 4 places, turns missing recoveries and
    net losses into 0, derives ``is_invalid`` (NULL stays NULL), rounds
    resolution days to whole days and adds month and quarter starts of the
    claim date. Fiscal labels are the shipment's and are kept as given.
    """
    cols = [
        "deduction_id", "shipment_id", "retailer_id", "warehouse_id", "sku_id", "carrier_id",
        "deduction_date",
        F.upper(trim_spaces("reason_code")).alias("reason_code"),
        trim_spaces("reason_description").alias("reason_description"),
        round_half_away("deduction_amount", 2).alias("deduction_amount"),
        round_half_away("invoice_amount", 2).alias("invoice_amount"),
        round_half_away("deduction_pct", 4).alias("deduction_pct"),
        round_sql("coalesce(recovered_amount, 0.0D)", 2).alias("recovered_amount"),
        round_sql("coalesce(net_loss, 0.0D)", 2).alias("net_loss"),
        "is_valid",
        (~F.col("is_valid")).alias("is_invalid"),
        "is_disputed",
        round_half_away("resolution_days", 0).cast("int").alias("resolution_days"),
        "promo_id", "fiscal_quarter", "fiscal_month",
        F.trunc("deduction_date", "month").alias("month_start"),
        F.trunc("deduction_date", "quarter").alias("quarter_start"),
        "extracted_at",
    ]
    if with_load_time:
        cols.append(F.current_timestamp().alias("_loaded_at"))
    return raw.where(deduction_guard()).select(*cols)


def stage_shipments(raw: DataFrame, with_load_time: bool = True) -> DataFrame:
    """Clean raw shipment rows.

    Keeps rows with a shipment id (no de-duplication), derives minutes late as
    minute boundaries crossed from appointment to arrival, shortage cases
    (negative on over-delivery) and the fill percentage, rounds money and
    rates, and adds month and quarter starts of the appointment. The carrier's
    ``on_time`` flag is kept as sent.
    """
    appt_day = F.to_date("appointment_dt")
    cols = [
        "shipment_id", "retailer_id", "warehouse_id", "carrier_id", "sku_id",
        "appointment_dt", "arrival_dt",
        minutes_crossed("appointment_dt", "arrival_dt").alias("minutes_late"),
        "on_time", "cases_ordered", "cases_shipped", "cases_received",
        (F.col("cases_ordered") - F.col("cases_received")).alias("shortage_cases"),
        round_half_away("invoice_amount", 2).alias("invoice_amount"),
        round_half_away("fill_rate", 4).alias("fill_rate"),
        round_sql("fill_rate * 100.0D", 2).alias("fill_rate_pct"),
        "delivered_in_full", "asn_submitted", "label_compliant", "asn_hours_before_arrival",
        round_half_away("dock_delay_hours", 2).alias("dock_delay_hours"),
        "fiscal_quarter", "fiscal_month",
        F.trunc(appt_day, "month").alias("ship_month_start"),
        F.trunc(appt_day, "quarter").alias("ship_quarter_start"),
    ]
    if with_load_time:
        cols.append(F.current_timestamp().alias("_loaded_at"))
    return raw.where(F.col("shipment_id").isNotNull()).select(*cols)


def quarantine_bad_deductions(raw: DataFrame) -> DataFrame:
    """Raw claim rows staging rejects, unchanged, with the first failing reason.

    Together with ``stage_deductions`` this partitions the raw rows: every row
    is either staged or quarantined, never both.
    """
    reason = (F.when(F.col("deduction_id").isNull(), "missing_id")
              .when(F.col("deduction_amount").isNull(), "missing_amount")
              .otherwise("non_positive_amount"))
    return raw.where(~F.coalesce(deduction_guard(), F.lit(False))).select(
        *raw.columns, reason.alias("reject_reason"))


def quarantine_bad_shipments(raw: DataFrame) -> DataFrame:
    """Raw shipment rows without a shipment id, unchanged, with ``reject_reason``."""
    return raw.where(F.col("shipment_id").isNull()).select(
        *raw.columns, F.lit("missing_id").alias("reject_reason"))


def deduplicate_shipments(raw: DataFrame) -> DataFrame:
    """Collapse exactly repeated raw shipment rows (NULL equal to NULL).

    ``copies`` is how many raw rows each distinct row stands for. The group-by
    pre-aggregates on the map side, so re-sent batches shrink before the
    shuffle.
    """
    cols = raw.columns
    return (raw.where(F.col("shipment_id").isNotNull())
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))


# Plain-SQL statements of the staging rules, over the raw tables.
STAGED_DEDUCTIONS_SQL = f"""
SELECT deduction_id, shipment_id, retailer_id, warehouse_id, sku_id, carrier_id,
       deduction_date,
       upper({q.trim_spaces('reason_code')}) AS reason_code,
       {q.trim_spaces('reason_description')} AS reason_description,
       {q.rnd('deduction_amount', 2)} AS deduction_amount,
       {q.rnd('invoice_amount', 2)} AS invoice_amount,
       {q.rnd('deduction_pct', 4)} AS deduction_pct,
       {q.rnd('COALESCE(recovered_amount, 0.0)', 2)} AS recovered_amount,
       {q.rnd('COALESCE(net_loss, 0.0)', 2)} AS net_loss,
       is_valid, NOT is_valid AS is_invalid, is_disputed,
       CAST({q.rnd('resolution_days', 0)} AS INTEGER) AS resolution_days,
       promo_id, fiscal_quarter, fiscal_month,
       CAST(date_trunc('month', deduction_date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', deduction_date) AS DATE) AS quarter_start,
       extracted_at
FROM deductions
WHERE deduction_id IS NOT NULL AND deduction_amount IS NOT NULL AND deduction_amount > 0
"""

STAGED_SHIPMENTS_SQL = f"""
SELECT shipment_id, retailer_id, warehouse_id, carrier_id, sku_id, appointment_dt, arrival_dt,
       CAST(date_diff('minute', appointment_dt, arrival_dt) AS BIGINT) AS minutes_late,
       on_time, cases_ordered, cases_shipped, cases_received,
       cases_ordered - cases_received AS shortage_cases,
       {q.rnd('invoice_amount', 2)} AS invoice_amount,
       {q.rnd('fill_rate', 4)} AS fill_rate,
       {q.rnd('fill_rate * 100.0', 2)} AS fill_rate_pct,
       delivered_in_full, asn_submitted, label_compliant, asn_hours_before_arrival,
       {q.rnd('dock_delay_hours', 2)} AS dock_delay_hours,
       fiscal_quarter, fiscal_month,
       CAST(date_trunc('month', appointment_dt) AS DATE) AS ship_month_start,
       CAST(date_trunc('quarter', appointment_dt) AS DATE) AS ship_quarter_start
FROM shipments
WHERE shipment_id IS NOT NULL
"""

# A WITH prefix that names the two staged tables for the other statements.
STAGED_CTES_SQL = f"""
WITH sd AS ({STAGED_DEDUCTIONS_SQL}),
     ss AS ({STAGED_SHIPMENTS_SQL})
"""

QUARANTINE_BAD_DEDUCTIONS_SQL = """
SELECT *, CASE WHEN deduction_id IS NULL THEN 'missing_id'
               WHEN deduction_amount IS NULL THEN 'missing_amount'
               ELSE 'non_positive_amount' END AS reject_reason
FROM deductions
WHERE deduction_id IS NULL OR deduction_amount IS NULL OR deduction_amount <= 0
"""

QUARANTINE_BAD_SHIPMENTS_SQL = """
SELECT *, 'missing_id' AS reject_reason FROM shipments WHERE shipment_id IS NULL
"""

DEDUPLICATE_SHIPMENTS_SQL = """
SELECT shipment_id, retailer_id, warehouse_id, carrier_id, sku_id, appointment_dt, arrival_dt,
       cases_ordered, cases_shipped, cases_received, invoice_amount, dock_delay_hours,
       asn_submitted, asn_hours_before_arrival, label_compliant, fill_rate, delivered_in_full,
       on_time, fiscal_quarter, fiscal_month, CAST(COUNT(*) AS BIGINT) AS copies
FROM shipments WHERE shipment_id IS NOT NULL
GROUP BY ALL
"""
