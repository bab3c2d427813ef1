"""Runnable jobs: each reads the tables of one folder and returns a result.

Every function takes ``(spark, base)``, where ``base`` is a folder holding
one Parquet file (or folder) per raw table, and returns a lazy DataFrame.
Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import (accounts, accrual, analytics, claims, current_state, disputes, drivers, enrichment, marts, models, promotions, quality,
                                 reports, staging)
from claimlens.plans import build
from claimlens.plans.inputs import Inputs
from claimlens.sources.tables import table_path
from claimlens.streaming import alerts, claim_state, kpis


def stage_deductions(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_deductions(Inputs(spark, base).raw("deductions"))


def stage_shipments(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_shipments(Inputs(spark, base).raw("shipments"))


def quarantine_bad_deductions(spark: SparkSession, base: str) -> DataFrame:
    return staging.quarantine_bad_deductions(Inputs(spark, base).raw("deductions"))


def quarantine_bad_shipments(spark: SparkSession, base: str) -> DataFrame:
    return staging.quarantine_bad_shipments(Inputs(spark, base).raw("shipments"))


def deduplicate_shipments(spark: SparkSession, base: str) -> DataFrame:
    return staging.deduplicate_shipments(Inputs(spark, base).raw("shipments"))


def executive_kpis(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return marts.executive_kpis(i.deductions, i.shipments)


def retailer_performance(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return marts.retailer_performance(i.deductions, i.retailers)


def warehouse_otif(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return marts.warehouse_otif(i.shipments, i.deductions, i.warehouses)


def reason_code_trends(spark: SparkSession, base: str) -> DataFrame:
    return marts.reason_code_trends(Inputs(spark, base).deductions)


def deduction_anomalies(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return marts.deduction_anomalies(i.deductions, i.retailers)


def trailing_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return marts.trailing_anomaly_scores(i.deductions, i.retailers)


# --- enrichment and reports over the marts ---------------------------------

def enrich_deductions(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return enrichment.enrich_deductions(i.deductions, i.shipments, i.retailers, i.warehouses, i.products,
                                        i.carriers)


def kpi_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.kpi_totals(executive_kpis(spark, base))


def quarterly_overview(spark: SparkSession, base: str) -> DataFrame:
    return reports.quarterly_overview(executive_kpis(spark, base))


def kpi_series(spark: SparkSession, base: str, metric: str = "gross_deductions") -> DataFrame:
    return reports.kpi_series(executive_kpis(spark, base), metric)


def retailer_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.retailer_summary(retailer_performance(spark, base))


def warehouse_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.warehouse_summary(warehouse_otif(spark, base))


def top_retailers(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return reports.top_retailers(retailer_performance(spark, base), n)


def top_warehouses(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return reports.top_warehouses(warehouse_otif(spark, base), n)


def fastest_growing_reasons(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return reports.fastest_growing_reasons(reason_code_trends(spark, base), n)


def reason_code_list(spark: SparkSession, base: str) -> DataFrame:
    return reports.reason_code_list(reason_code_trends(spark, base))


def reason_history(spark: SparkSession, base: str, code: str = "SHORT-SHIP") -> DataFrame:
    return reports.reason_history(reason_code_trends(spark, base), code)


def anomaly_view(spark: SparkSession, base: str, only_anomalies: bool = True) -> DataFrame:
    return reports.anomaly_view(deduction_anomalies(spark, base), only_anomalies)


def top_anomalies(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return reports.top_anomalies(deduction_anomalies(spark, base), n)


def top_spikes(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_spikes(deduction_anomalies(spark, base), n)


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return reports.dataset_summary(i.raw("shipments"), i.raw("deductions"), i.raw("promotions"))


# --- claim rules -------------------------------------------------------------

def derive_shipment_status(spark: SparkSession, base: str) -> DataFrame:
    return claims.derive_shipment_status(Inputs(spark, base).raw("shipments"))


def adjudicate_claims(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return claims.adjudicate_claims(i.deductions, i.shipments, i.retailers, i.reason_codes)


def link_promotions(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return claims.link_promotions(i.deductions, i.promotions)


def audit_claim_amounts(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return claims.audit_claim_amounts(i.deductions, i.retailers)


# --- current state and analyses ---------------------------------------------

def current_claims_upsert(spark: SparkSession, base: str) -> DataFrame:
    return current_state.latest_versions(Inputs(spark, base).deductions)


def current_claims(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The newest version of every claim, reduced to ``columns``."""
    return current_state.latest_versions(Inputs(spark, base).deductions, list(columns))


def top_claimed_skus(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.top_claimed_skus(i.deductions, i.products, n)


def claim_lag_profile(spark: SparkSession, base: str, late_days: int = 45) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.claim_lag_profile(i.deductions, i.shipments, late_days)


def approx_resolution_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_resolution_quantiles(Inputs(spark, base).deductions)


def approx_claimed_shipments(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_claimed_shipments(Inputs(spark, base).deductions)


def audit_sample_claims(spark: SparkSession, base: str, k: int = 50, seed: int = 7) -> DataFrame:
    return analytics.audit_sample_claims(
        current_claims(spark, base, "is_valid", "reason_code", "retailer_id", "fiscal_quarter", "deduction_amount"), k, seed)


def dispute_worklist(spark: SparkSession, base: str) -> DataFrame:
    current = current_claims(spark, base, "is_valid", "is_disputed", "reason_code", "retailer_id", "fiscal_quarter",
                             "deduction_amount")
    return analytics.dispute_worklist(current, Inputs(spark, base).retailers)


def dispute_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.dispute_outcome_summary(current_claims_upsert(spark, base))


def root_cause_summary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.root_cause_summary(enrich_deductions(spark, base))


def carrier_performance(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.carrier_performance(i.shipments, i.deductions, i.carriers)


def product_deduction_summary(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.product_deduction_summary(i.deductions, i.shipments, i.products)


def lane_claim_rates(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.lane_claim_rates(i.shipments, i.deductions)


def retailer_otif_rate(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.retailer_otif_rate(i.shipments, i.retailers)


def channel_quarter_rollup(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.channel_quarter_rollup(i.deductions, i.retailers)


def retailer_bucket_pivot(spark: SparkSession, base: str) -> DataFrame:
    return analytics.retailer_bucket_pivot(enrich_deductions(spark, base))


def late_claim_restatements(spark: SparkSession, base: str, grace_days: int = 45) -> DataFrame:
    return analytics.late_claim_restatements(Inputs(spark, base).deductions, grace_days)


def promotion_claim_summary(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return analytics.promotion_claim_summary(i.deductions, i.promotions)


# --- data quality ------------------------------------------------------------

def raw_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return quality.raw_quality_profile({t: i.raw(t) for t in ("shipments", "deductions", "promotions")})


def orphan_key_report(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return quality.orphan_key_report(i.deductions, {
        "shipment": i.shipments, "retailer": i.retailers, "warehouse": i.warehouses,
        "sku": i.products, "carrier": i.carriers})


def duplicate_claim_versions(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_claim_versions(Inputs(spark, base).raw("deductions"))


def retailer_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return quality.retailer_name_collisions(Inputs(spark, base).retailers)


def shipment_status_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return quality.shipment_status_mismatches(Inputs(spark, base).raw("shipments"))


def validity_evidence_mismatch(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return quality.validity_evidence_mismatch(i.deductions, i.shipments)


def overlapping_promotions(spark: SparkSession, base: str) -> DataFrame:
    return quality.overlapping_promotions(Inputs(spark, base).promotions)


def promotion_lift(spark: SparkSession, base: str) -> DataFrame:
    """What each promotion delivered against the usual rate of its retailer and SKU."""
    i = Inputs(spark, base)
    return promotions.promotion_lift(i.raw("shipments"), i.promotions)


def unmatched_promo_claims(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return quality.unmatched_promo_claims(i.deductions, i.promotions)


def double_dip_claims(spark: SparkSession, base: str) -> DataFrame:
    return quality.double_dip_claims(
        current_claims(spark, base, "shipment_id", "reason_code", "deduction_amount", "invoice_amount"))


# --- stored marts ------------------------------------------------------------

def build_marts(spark: SparkSession, base: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build the five marts from the tables below ``base`` into ``out`` (a new
    folder below the shared checkpoint folder when not given)."""
    return build.build_marts(spark, base, out or build.fresh_output(spark, "marts"), fmt)


# --- streams -------------------------------------------------------------------

def claim_stream_current_state(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Consume the claim feed below ``base`` as a stream into the current claim state."""
    state = state_dir or build.fresh_output(spark, "claim-state")
    return claim_state.run_claim_state(spark, table_path(base, "deductions"), state)


def streaming_executive_kpis(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Consume shipment and claim feeds below ``base`` as streams into the KPI mart."""
    state = state_dir or build.fresh_output(spark, "kpi-streams")
    return kpis.run_kpi_streams(spark, table_path(base, "shipments"), table_path(base, "deductions"), state)


def anomaly_alert_stream(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Consume the claim feed below ``base`` as a stream and raise trailing-history alerts."""
    state = state_dir or build.fresh_output(spark, "alerts")
    return alerts.run_alert_stream(spark, table_path(base, "deductions"), Inputs(spark, base).retailers, state)


# --- learned jobs --------------------------------------------------------------

def claim_validity_model(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return models.claim_validity_model(current_state.latest_versions(i.deductions, models.CLAIM_COLUMNS), i.shipments, i.retailers)


def dispute_recovery_model(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return models.dispute_recovery_model(current_state.latest_versions(i.deductions, models.CLAIM_COLUMNS), i.shipments, i.retailers)


def gross_deduction_forecast(spark: SparkSession, base: str) -> DataFrame:
    current = current_claims(spark, base, "retailer_id", "fiscal_quarter", "deduction_amount")
    return models.gross_deduction_forecast(current, Inputs(spark, base).retailers)


def retailer_claim_clusters(spark: SparkSession, base: str) -> DataFrame:
    current = current_claims(spark, base, "retailer_id", "reason_code", "is_valid")
    return models.retailer_claim_clusters(current, Inputs(spark, base).retailers)


# --- collection focus -------------------------------------------------------------

def claim_aging(spark: SparkSession, base: str) -> DataFrame:
    """Open invalid claims by retailer and age band, as of the newest extract.

    The newest extract over all staged rows equals the newest over the current
    state (each claim keeps its newest version), and needs only a one-column scan.
    """
    staged = Inputs(spark, base).deductions
    return analytics.claim_aging(current_state.latest_versions(
        staged, ["retailer_id", "is_valid", "is_disputed", "deduction_amount", "deduction_date"]), analytics.latest_extract_date(staged))


def deduction_accrual(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Claimed money per quarter so far, and what is expected to arrive later."""
    return accrual.deduction_accrual(Inputs(spark, base).deductions, as_of)


def reason_code_pareto(spark: SparkSession, base: str) -> DataFrame:
    return analytics.reason_code_pareto(current_claims(spark, base, "reason_code", "deduction_amount", "is_valid"))


def recovery_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per retailer: claimed, invalid, disputed and won money, recovery and the invalid money left undisputed."""
    current = current_claims(spark, base, "retailer_id", "is_valid", "is_disputed", "deduction_amount", "recovered_amount")
    return analytics.recovery_funnel(current, Inputs(spark, base).retailers)


# --- accounts and disputes ----------------------------------------------------------

def account_margin(spark: SparkSession, base: str) -> DataFrame:
    """What product cost and claims leave of revenue, per retailer, product category and quarter."""
    current = current_claims(spark, base, "retailer_id", "sku_id", "fiscal_quarter", "deduction_amount", "recovered_amount")
    i = Inputs(spark, base)
    return accounts.account_margin(i.raw("shipments"), current, i.products)


def claim_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Claim versions as ledger postings, from which balances of any date can be summed."""
    return accounts.claim_ledger(Inputs(spark, base).deductions)


def dispute_case_files(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Cases of wrongly claimed money that can still be disputed, with claims, evidence and deadline."""
    i = Inputs(spark, base)
    return disputes.dispute_case_files(i.deductions, i.shipments, i.raw("disputes"), i.raw("dispute_terms"), as_of)


def otif_claim_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How far each warehouse, carrier and retailer drives OTIF claims, apart from the others."""
    return drivers.otif_claim_drivers(Inputs(spark, base).raw("shipments"), current_claims(spark, base, "shipment_id", "reason_code"))
