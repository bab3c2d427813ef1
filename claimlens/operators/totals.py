"""Counts and exact sums of claims and shipments, by any keys.

All of them add up: totals of finer groups give those of coarser ones. So one
scan of the facts, summed finely and stored, can feed every mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.numeric import cents, count_if

#: Keys by which stored totals are kept; the marts group by these or fewer.
CLAIM_KEYS = ["retailer_id", "warehouse_id", "reason_code", "reason_description", "fiscal_quarter"]
SHIPMENT_KEYS = ["warehouse_id", "fiscal_quarter"]


def _units(c: str, digits: int) -> Column:
    """A value with ``digits`` decimals as a whole number, for exact sums."""
    return F.round(F.col(c) * F.lit(float(10**digits))).cast("long")


def claim_measures() -> dict[str, Column]:
    """Aggregates of staged claims. A NULL validity counts as neither valid nor invalid."""
    invalid, disputed = ~F.col("is_valid"), F.col("is_disputed")
    days = F.when(disputed, F.col("resolution_days"))
    return {
        "claims": F.count(F.lit(1)), "invalid_claims": count_if(invalid), "disputed_claims": count_if(disputed),
        "amount_cents": F.sum(cents("deduction_amount")), "amounts": F.count("deduction_amount"),
        "invalid_cents": F.sum(F.when(invalid, cents("deduction_amount"))), "recovered_cents": F.sum(cents("recovered_amount")),
        "loss_cents": F.sum(cents("net_loss")), "invoice_cents": F.sum(cents("invoice_amount")),
        "dispute_days": F.sum(days), "dispute_ends": F.count(days),
    }


def shipment_measures() -> dict[str, Column]:
    """Aggregates of staged shipments."""
    return {
        "shipments": F.count(F.lit(1)), "late": count_if(~F.col("on_time")), "short": count_if(~F.col("delivered_in_full")),
        "without_asn": count_if(~F.col("asn_submitted")), "mislabelled": count_if(~F.col("label_compliant")),
        "fill_units": F.sum(_units("fill_rate", 4)), "fills": F.count("fill_rate"),
        "dock_units": F.sum(_units("dock_delay_hours", 2)), "docks": F.count("dock_delay_hours"),
        "invoice_cents": F.sum(cents("invoice_amount")),
    }


def _totals(rows: DataFrame, measures: dict[str, Column], keys: tuple[str, ...]) -> DataFrame:
    summed = next(iter(measures)) in rows.columns
    return rows.groupBy(*keys).agg(*[(F.sum(name) if summed else m).alias(name) for name, m in measures.items()])


def claim_totals(claims: DataFrame, *keys: str) -> DataFrame:
    """Totals by ``keys`` of staged claims, or of claim totals by more keys."""
    return _totals(claims, claim_measures(), keys)


def shipment_totals(shipments: DataFrame, *keys: str) -> DataFrame:
    """Totals by ``keys`` of staged shipments, or of shipment totals by more keys."""
    return _totals(shipments, shipment_measures(), keys)


def money(c: str) -> Column:
    return F.col(c) / F.lit(100.0)


def mean(total: str, count: str, scale: float = 1.0) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double")) / F.lit(scale)
