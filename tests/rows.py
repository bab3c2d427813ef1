"""Small hand-made raw tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from claimlens.schemas import DEDUCTIONS, RETAILERS, SHIPMENTS

T0 = dt.datetime(2024, 1, 10, 10, 0, 0)

SHIPMENT_DEFAULTS = dict(
    shipment_id="SHP-1", retailer_id="R1", warehouse_id="WH1", carrier_id="C1", sku_id="SKU1",
    appointment_dt=T0, arrival_dt=T0, cases_ordered=100, cases_shipped=100, cases_received=100,
    invoice_amount=1000.0, dock_delay_hours=0.5, asn_submitted=True, asn_hours_before_arrival=5.0,
    label_compliant=True, fill_rate=1.0, delivered_in_full=True, on_time=True, fiscal_quarter="FY2024Q1",
    fiscal_month="2024-01")

CLAIM_DEFAULTS = dict(
    deduction_id="DED-1", shipment_id="SHP-1", retailer_id="R1", warehouse_id="WH1", sku_id="SKU1",
    carrier_id="C1", deduction_date=dt.date(2024, 2, 1), reason_code="OTIF-LATE",
    reason_description="Late", deduction_amount=100.0, invoice_amount=1000.0, deduction_pct=0.1,
    is_valid=False, is_disputed=False, recovered_amount=0.0, net_loss=100.0, resolution_days=None,
    promo_id=None, fiscal_quarter="FY2024Q1", fiscal_month="2024-01",
    extracted_at=dt.datetime(2024, 2, 2, 8, 0, 0))

RETAILER_DEFAULTS = dict(retailer_id="R1", retailer_name="Alpha", channel="Mass", otif_threshold=0.95,
                         deduction_aggressiveness="medium")


def frame(spark, schema, defaults, rows):
    names = [f.name for f in schema.fields]
    data = [tuple({**defaults, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def shipments(spark, *rows):
    return frame(spark, SHIPMENTS, SHIPMENT_DEFAULTS, rows)


def claims(spark, *rows):
    return frame(spark, DEDUCTIONS, CLAIM_DEFAULTS, rows)


def retailers(spark, *rows):
    return frame(spark, RETAILERS, RETAILER_DEFAULTS, rows)
