"""Hand-computed cases for the staging rules, classifications and marts.

These catch a misreading that a model and its SQL statement could share.
"""

import datetime as dt

import pytest
from claimlens.operators import marts, reports
from claimlens.operators.staging import stage_deductions, stage_shipments
from tests import rows as R


def one(df):
    out = df.collect()
    assert len(out) == 1
    return out[0]


def test_stage_deductions_guard_and_cleaning(spark):
    raw = R.claims(
        spark,
        dict(deduction_id=None),
        dict(deduction_id="D-null-amount", deduction_amount=None),
        dict(deduction_id="D-zero", deduction_amount=0.0),
        dict(deduction_id="D-neg", deduction_amount=-5.0),
        dict(deduction_id="D-tiny", deduction_amount=0.004),
        dict(deduction_id="D-tie", deduction_amount=1.005, reason_code=" otif-late ", recovered_amount=None,
             net_loss=None, resolution_days=52.0),
        dict(deduction_id="D-nbsp", reason_code=" short-ship", reason_description="  Short  "),
        dict(deduction_id="D-tab", reason_code="DAMAGE\t", is_valid=None),
    )
    got = {r.deduction_id: r for r in stage_deductions(raw).collect()}
    assert set(got) == {"D-tiny", "D-tie", "D-nbsp", "D-tab"}
    assert got["D-tiny"].deduction_amount == 0.0
    # 1.005 is stored as 1.00499999..., so it rounds down.
    assert got["D-tie"].deduction_amount == 1.0
    assert got["D-tie"].reason_code == "OTIF-LATE"
    assert got["D-tie"].recovered_amount == 0.0 and got["D-tie"].net_loss == 0.0
    assert got["D-tie"].resolution_days == 52
    assert got["D-nbsp"].reason_code == "SHORT-SHIP"
    assert got["D-nbsp"].reason_description == "Short"
    assert got["D-tab"].reason_code == "DAMAGE\t"
    assert got["D-tab"].is_invalid is None
    assert got["D-tie"].month_start == dt.date(2024, 2, 1) and got["D-tie"].quarter_start == dt.date(2024, 1, 1)


def test_stage_shipments_minutes_and_shortage(spark):
    a, b = dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 1)
    raw = R.shipments(
        spark,
        dict(shipment_id="S-late", appointment_dt=a, arrival_dt=b, cases_ordered=100, cases_received=103),
        dict(shipment_id="S-early", appointment_dt=b, arrival_dt=a),
        dict(shipment_id="S-noarrival", arrival_dt=None),
        dict(shipment_id=None),
    )
    got = {r.shipment_id: r for r in stage_shipments(raw).collect()}
    assert set(got) == {"S-late", "S-early", "S-noarrival"}
    assert got["S-late"].minutes_late == 1 and got["S-early"].minutes_late == -1
    assert got["S-noarrival"].minutes_late is None
    assert got["S-late"].shortage_cases == -3


def _kpis(spark, claim_rows, shipment_rows):
    d = stage_deductions(R.claims(spark, *claim_rows), with_load_time=False)
    s = stage_shipments(R.shipments(spark, *shipment_rows), with_load_time=False)
    return {r.fiscal_quarter: r for r in marts.executive_kpis(d, s).collect()}


def test_kpis_first_quarter_ties_and_missing_revenue(spark):
    got = _kpis(spark, [
        dict(deduction_id="a", fiscal_quarter="FY2024Q1", deduction_amount=100.0),
        dict(deduction_id="b", fiscal_quarter="FY2024Q2", deduction_amount=100.0),
        dict(deduction_id="c", fiscal_quarter="FY2024Q3", deduction_amount=50.0),
    ], [dict(shipment_id="s1", fiscal_quarter="FY2024Q1"), dict(shipment_id="s2", fiscal_quarter="FY2024Q2"),
        dict(shipment_id="s4", fiscal_quarter="FY2024Q4")])
    assert set(got) == {"FY2024Q1", "FY2024Q2", "FY2024Q3"}
    assert got["FY2024Q1"].deduction_qoq_change == 0.0 and got["FY2024Q1"].trend_direction == "better"
    assert got["FY2024Q2"].deduction_qoq_change == 0.0 and got["FY2024Q2"].trend_direction == "better"
    assert got["FY2024Q3"].total_shipments is None and got["FY2024Q3"].deduction_rate_pct is None
    assert got["FY2024Q3"].deduction_qoq_change == -50.0


def test_retailer_rate_uses_claim_invoices_and_leakage(spark):
    d = stage_deductions(R.claims(
        spark,
        dict(deduction_id="a", deduction_amount=10.0, invoice_amount=1000.0, fiscal_quarter="FY2024Q1"),
        dict(deduction_id="b", deduction_amount=20.0, invoice_amount=1000.0, fiscal_quarter="FY2024Q1"),
        dict(deduction_id="c", deduction_amount=10.0, invoice_amount=1000.0, is_valid=True, fiscal_quarter="FY2024Q3"),
    ), with_load_time=False)
    got = {r.fiscal_quarter: r for r in marts.retailer_performance(d, R.retailers(spark, {})).collect()}
    assert got["FY2024Q1"].deduction_rate_pct == 1.5
    q3 = got["FY2024Q3"]
    assert q3.recovery_rate_pct is None and q3.leakage_score == 30.4
    # The gap quarter is skipped: Q3 is compared with Q1.
    assert q3.invalid_rate_qoq_pts == -100.0 and q3.deduction_amt_qoq_change == -20.0
    assert got["FY2024Q1"].invalid_rate_qoq_pts is None


def test_warehouse_without_claims_has_zero_claim_columns(spark):
    s = stage_shipments(R.shipments(spark, dict(shipment_id="s1"), dict(shipment_id="s2", on_time=False)),
                        with_load_time=False)
    d = stage_deductions(R.claims(spark, dict(warehouse_id="WH9")), with_load_time=False)
    wh = spark.createDataFrame([("WH1", "North DC", "West", "large")],
                               "warehouse_id string, warehouse_name string, region string, capacity_tier string")
    r = one(marts.warehouse_otif(s, d, wh))
    assert (r.total_shipments, r.late_shipments, r.late_pct) == (2, 1, 50.0)
    assert (r.total_deductions, r.total_deduction_amt, r.invalid_deduction_amt, r.avg_deduction_amt,
            r.deductions_per_shipment) == (0, 0.0, 0.0, 0.0, 0.0)


def _series(spark, counts):
    rows, n = [], 0
    for q, c in enumerate(counts):
        year, qtr = 2022 + (q // 4), q % 4 + 1
        for _ in range(c):
            n += 1
            rows.append(dict(deduction_id=f"d{n}", deduction_amount=10.0, fiscal_quarter=f"FY{year}Q{qtr}"))
    d = stage_deductions(R.claims(spark, *rows), with_load_time=False)
    out = marts.deduction_anomalies(d, R.retailers(spark, {})).collect()
    return sorted(out, key=lambda r: r.fiscal_quarter)


@pytest.mark.parametrize("counts,last_z,direction", [
    ([1, 1, 1, 1, 1, 10], 2.04, "spike"),
    ([10, 10, 10, 10, 10, 1], -2.04, "drop"),
    ([1, 1, 1, 100], 1.5, "normal"),
    ([3, 3, 3], 0.0, "normal"),
    ([4], 0.0, "normal"),
])
def test_anomaly_scores(spark, counts, last_z, direction):
    out = _series(spark, counts)
    assert out[-1].count_zscore == last_z and out[-1].anomaly_direction == direction
    assert out[-1].is_anomaly == (direction != "normal")


def test_anomaly_published_small_series(spark):
    out = _series(spark, [1, 2, 1])
    assert [r.count_zscore for r in out] == [-0.58, 1.15, -0.58]
    assert out[0].avg_count_hist == 1.33


def test_reports_drop_null_keys_and_break_ties_by_name(spark):
    perf = spark.createDataFrame(
        [(None, 500.0, 10.0), ("Beta", 100.0, 20.0), ("Alpha", 100.0, 30.0), ("Gamma", 50.0, None)],
        "retailer_name string, gross_deduction_amt double, invalid_rate_pct double")
    out = reports.top_retailers(perf, 2).collect()
    assert [(r.retailer_name, r.gross_deduction_amt) for r in out] == [("Alpha", 100.0), ("Beta", 100.0)]
