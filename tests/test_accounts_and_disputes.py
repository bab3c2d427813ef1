"""Account margins, ledger postings, dispute cases and OTIF claim drivers."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.operators import accounts, current_state, disputes, drivers
from claimlens.operators.staging import stage_deductions, stage_shipments
from claimlens.plans import jobs
from claimlens.plans.inputs import Inputs
from claimlens.schemas import DISPUTE_TERMS, DISPUTES
from tests.conftest import data_dir
from tests.oracle import assert_same, run_sql
from tests.rows import claims, shipments


@pytest.mark.parametrize("sf", ["odd", "sf0.001", "sf0.01"])
def test_tables_equal_sql(spark, sf):
    assert_same(jobs.account_margin(spark, data_dir(sf)), accounts.ACCOUNT_MARGIN_SQL, data_dir(sf))
    assert_same(jobs.claim_ledger(spark, data_dir(sf)), accounts.CLAIM_LEDGER_SQL, data_dir(sf))


def test_ledger_follows_a_claim_to_another_account(spark):
    at = [dt.datetime(2024, 2, d) for d in range(1, 6)]
    rows = [dict(extracted_at=at[0]), dict(extracted_at=at[0]), dict(extracted_at=at[1]), dict(extracted_at=at[2], recovered_amount=40.1),
            dict(extracted_at=at[3], retailer_id=None, deduction_amount=90.0), dict(extracted_at=at[4], retailer_id=None, deduction_amount=90.5)]
    got = accounts.claim_ledger(stage_deductions(claims(spark, *rows))).orderBy("posted_at", F.desc("claimed_change")).collect()
    assert [(r.posted_at.day, r.retailer_id, r.claimed_change, r.recovered_change) for r in got] == [
        (1, "R1", 100.0, 0.0), (3, "R1", 0.0, 40.1), (4, None, 90.0, 0.0), (4, "R1", -100.0, -40.1), (5, None, 0.5, 0.0)]


def test_ledger_balances_equal_the_claims_of_any_day(spark):
    staged = Inputs(spark, data_dir("odd")).deductions
    ledger = accounts.claim_ledger(staged)
    for day in ("2023-06-30", "2024-09-30", "2030-01-01"):
        want = current_state.latest_versions(staged.where(F.col("extracted_at") <= F.lit(day).cast("timestamp_ntz")), accounts.ACCOUNT + ["deduction_amount", "recovered_amount"])

        def balances(df, a, b):
            sums = df.groupBy(*accounts.ACCOUNT).agg(F.sum(a), F.sum(b)).collect()
            return {tuple(r[:3]): (round(r[3], 2) + 0, round(r[4], 2) + 0) for r in sums if round(r[3], 2) or round(r[4], 2)}

        assert balances(ledger.where(F.col("posted_at") <= F.lit(day).cast("timestamp_ntz")), "claimed_change", "recovered_change") == balances(
            want, "deduction_amount", "recovered_amount")


def test_dispute_cases(spark):
    """March 31st is the last day of the quarter; R1 accepts disputes for 60 days, R2 sets no deadline."""
    c = lambda i, **more: dict(deduction_id=f"D{i}", **more)
    rows = [c(2), c(1, deduction_date=dt.date(2024, 1, 31), deduction_amount=0.1), c(1, deduction_date=dt.date(2024, 1, 31), deduction_amount=0.1),
            c(3, deduction_date=dt.date(2024, 1, 30)), c(4, is_valid=None), c(5, is_disputed=True), c(6), c(7), c(8, retailer_id="R2", deduction_date=dt.date(2020, 1, 1)),
            c(9, extracted_at=dt.datetime(2024, 4, 1)), c(10, extracted_at=dt.datetime(2024, 3, 31, 23), shipment_id="S9"),
            c(2, is_valid=True, extracted_at=dt.datetime(2024, 4, 2))]
    filed = spark.createDataFrame([(1, "D6", dt.date(2024, 3, 31), None, []), (2, "D7", dt.date(2024, 4, 1), "mail", []), (2, "D7", dt.date(2024, 4, 1), "mail", [])], DISPUTES)
    terms = spark.createDataFrame([("R1", 60), ("R2", None)], DISPUTE_TERMS)
    sent = stage_shipments(shipments(spark, {}, {}, dict(arrival_dt=None), dict(sku_id="SKU2")))
    got = {(r.retailer_id, r.shipment_id): r for r in disputes.dispute_case_files(stage_deductions(claims(spark, *rows)), sent, filed, terms).collect()}
    assert set(got) == {("R1", "SHP-1"), ("R2", "SHP-1"), ("R1", "S9")}
    case = got["R1", "SHP-1"]
    assert [x.deduction_id for x in case.claims] == ["D1", "D2", "D7"]
    assert (case.total_amount, case.file_by) == (200.1, dt.date(2024, 3, 31))
    assert [e.arrival_dt is None for e in case.evidence] == [True, False]
    assert got["R2", "SHP-1"].file_by is None and got["R1", "S9"].evidence == []


CASE_TOTALS_SQL = current_state.STAGED_CTES_SQL + """,
known AS (SELECT * FROM sd WHERE CAST(extracted_at AS DATE) <= DATE '2024-09-30'
          QUALIFY row_number() OVER (PARTITION BY deduction_id ORDER BY extracted_at DESC) = 1),
due AS (SELECT known.*, deduction_date + dispute_window_days AS deadline FROM known LEFT JOIN dispute_terms USING (retailer_id)
        WHERE NOT is_valid AND NOT is_disputed AND deduction_id NOT IN (
          SELECT deduction_id FROM disputes WHERE filed_date <= DATE '2024-09-30' AND deduction_id IS NOT NULL))
SELECT count(*) AS claims, count(DISTINCT (retailer_id, shipment_id)) AS cases, round(sum(deduction_amount), 2) AS money FROM due
WHERE deadline IS NULL OR deadline >= DATE '2024-09-30'
"""


def test_dispute_case_totals(spark):
    got = jobs.dispute_case_files(spark, data_dir("sf0.01"), dt.date(2024, 9, 30)).agg(
        F.sum(F.size("claims")), F.count(F.lit(1)), F.round(F.sum("total_amount"), 2)).first()
    assert got[1] > 0 and tuple(got) == tuple(run_sql(data_dir("sf0.01"), CASE_TOTALS_SQL).iloc[0])


def least_squares(rows):
    """Adjusted rates by a dense solution over all shipments. ``rows``: three ids and the claims of each shipment."""
    ids = [sorted({r[k] for r in rows}, key=str) for k in range(3)]
    x = np.array([[float(r[k] == i) for k in range(3) for i in ids[k]] for r in rows])
    y = np.array([r[3] for r in rows], float)
    effects, at, out = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0], 0, {}
    for k, kind in enumerate(drivers.KINDS):
        own = effects[at:at + len(ids[k])]
        centre = x[:, at:at + len(ids[k])].mean(0) @ own
        out |= {(kind, i): y.mean() + e - centre for i, e in zip(ids[k], own)}
        at += len(ids[k])
    return out


def test_drivers_equal_a_dense_solution(spark):
    rnd = np.random.default_rng(4)
    sent = [dict(shipment_id=f"S{i}", warehouse_id=f"W{rnd.integers(4)}", carrier_id=[None, "", "C"][rnd.integers(3)], retailer_id=f"R{rnd.integers(5)}") for i in range(300)]
    charged = [dict(deduction_id=f"D{i}", shipment_id=f"S{rnd.integers(320)}", reason_code=["OTIF-LATE", "OTIF-INFULL", "DAMAGE"][rnd.integers(3)]) for i in range(200)]
    n = {s["shipment_id"]: sum(c["shipment_id"] == s["shipment_id"] and c["reason_code"] != "DAMAGE" for c in charged) for s in sent}
    want = least_squares([(s["warehouse_id"], s["carrier_id"], s["retailer_id"], n[s["shipment_id"]]) for s in sent])
    got = drivers.otif_claim_drivers(shipments(spark, *sent, sent[0]), claims(spark, *charged)).collect()
    assert {(r.kind, r.id) for r in got} == set(want)
    assert all(math.isclose(r.adjusted_rate, want[r.kind, r.id], abs_tol=1e-8) for r in got)
    assert all(sum(r.shipments for r in got if r.kind == k) == 300 for k in drivers.KINDS)


def test_drivers_of_odd_tables(spark):
    one = drivers.otif_claim_drivers(shipments(spark, {}), claims(spark, {})).collect()
    assert {(r.kind, r.id, r.raw_rate, r.adjusted_rate) for r in one} == {("warehouse", "WH1", 1.0, 1.0), ("carrier", "C1", 1.0, 1.0), ("retailer", "R1", 1.0, 1.0)}
    assert drivers.otif_claim_drivers(shipments(spark), claims(spark)).count() == 0
    # Carrier and warehouse always go together: any solution that keeps the mean will do.
    pairs = [dict(shipment_id=f"S{i}", warehouse_id=f"W{i % 2}", carrier_id=f"C{i % 2}", retailer_id=f"R{i % 3}") for i in range(12)]
    got = drivers.otif_claim_drivers(shipments(spark, *pairs), claims(spark, dict(shipment_id="S1"))).collect()
    for kind in drivers.KINDS:
        assert math.isclose(sum(r.adjusted_rate * r.shipments for r in got if r.kind == kind), 1.0, abs_tol=1e-8)
