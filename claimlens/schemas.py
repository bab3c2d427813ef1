"""Declared schemas of the raw input tables.

Every raw table is read with one of these schemas and checked against it,
so a delivery with renamed, missing or retyped columns fails at the start of
a job instead of producing NULL-filled results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, D, I, B = StringType(), DoubleType(), IntegerType(), BooleanType()
DT, TS = DateType(), TimestampNTZType()

SHIPMENTS = _schema(
    ("shipment_id", S), ("retailer_id", S), ("warehouse_id", S), ("carrier_id", S), ("sku_id", S),
    ("appointment_dt", TS), ("arrival_dt", TS),
    ("cases_ordered", I), ("cases_shipped", I), ("cases_received", I),
    ("invoice_amount", D), ("dock_delay_hours", D), ("asn_submitted", B),
    ("asn_hours_before_arrival", D), ("label_compliant", B), ("fill_rate", D),
    ("delivered_in_full", B), ("on_time", B), ("fiscal_quarter", S), ("fiscal_month", S),
)

DEDUCTIONS = _schema(
    ("deduction_id", S), ("shipment_id", S), ("retailer_id", S), ("warehouse_id", S),
    ("sku_id", S), ("carrier_id", S), ("deduction_date", DT), ("reason_code", S),
    ("reason_description", S), ("deduction_amount", D), ("invoice_amount", D),
    ("deduction_pct", D), ("is_valid", B), ("is_disputed", B), ("recovered_amount", D),
    ("net_loss", D), ("resolution_days", D), ("promo_id", S), ("fiscal_quarter", S),
    ("fiscal_month", S), ("extracted_at", TS),
)

PROMOTIONS = _schema(
    ("promo_id", S), ("retailer_id", S), ("sku_id", S), ("promo_type", S),
    ("promo_start_date", DT), ("promo_end_date", DT), ("agreed_allowance_pct", D),
)

RETAILERS = _schema(
    ("retailer_id", S), ("retailer_name", S), ("channel", S), ("otif_threshold", D),
    ("deduction_aggressiveness", S),
)

WAREHOUSES = _schema(
    ("warehouse_id", S), ("warehouse_name", S), ("region", S), ("capacity_tier", S),
)

PRODUCTS = _schema(
    ("sku_id", S), ("sku_name", S), ("category", S), ("brand", S), ("unit_cost", D), ("case_pack", I),
)

CARRIERS = _schema(
    ("carrier_id", S), ("carrier_name", S), ("on_time_rate", D), ("tier", S),
)

REASON_CODES = _schema(
    ("code", S), ("description", S), ("typically_valid", D),
)

DISPUTES = _schema(
    ("dispute_id", LongType()), ("deduction_id", S), ("filed_date", DT), ("submitted_via", S), ("documents", ArrayType(S)),
)

DISPUTE_TERMS = _schema(
    ("retailer_id", S), ("dispute_window_days", I),
)

RAW_TABLES: dict[str, StructType] = {
    "shipments": SHIPMENTS,
    "deductions": DEDUCTIONS,
    "promotions": PROMOTIONS,
    "retailers": RETAILERS,
    "warehouses": WAREHOUSES,
    "products": PRODUCTS,
    "carriers": CARRIERS,
    "reason_codes": REASON_CODES,
    "disputes": DISPUTES,
    "dispute_terms": DISPUTE_TERMS,
}

FACT_TABLES = ("shipments", "deductions", "promotions")
