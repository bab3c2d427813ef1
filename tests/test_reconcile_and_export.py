"""Stored marts against their claims, quarter refreshes from totals, and the dashboard's CSV files."""

import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.plans import build, dashboard
from claimlens.plans.inputs import Inputs
from claimlens.sources.tables import read_result
from tests.conftest import data_dir
from tests.oracle import rows


@pytest.fixture(scope="module")
def store(spark):
    out = tempfile.mkdtemp(prefix="mart-store-")
    build.build_marts(spark, data_dir("odd"), out, partition_by_quarter=True).collect()
    return out


def statuses(spark, store):
    return {(r.mart, r.fiscal_quarter): r.status for r in build.reconcile_marts(spark, data_dir("odd"), store).collect()}


def test_all_is_well_after_a_build(spark, store):
    got = build.reconcile_marts(spark, data_dir("odd"), store).collect()
    assert {r.status for r in got} == {"ok"} and {r.mart for r in got} == set(build.MART_NAMES)
    assert all(r.mart_claims == r.source_claims > 0 for r in got)


def test_lost_doubled_changed_and_damaged_marts_are_noticed(spark, store):
    copy = tempfile.mkdtemp(prefix="mart-store-")
    shutil.copytree(store, copy, dirs_exist_ok=True)
    quarters = sorted(q for m, q in statuses(spark, copy) if m == "executive_kpis")
    lost, doubled, stale = quarters[:3]
    os.rename(f"{copy}/executive_kpis/fiscal_quarter={lost}", f"{copy}/_lost")
    part = spark.read.parquet(f"{copy}/reason_code_trends/fiscal_quarter={doubled}")
    part.write.mode("append").parquet(f"{copy}/reason_code_trends/fiscal_quarter={doubled}")
    part = spark.read.parquet(f"{store}/deduction_anomalies/fiscal_quarter={stale}")
    part.withColumn("total_deduction_amount", F.col("total_deduction_amount") + 2).write.mode("overwrite").parquet(
        f"{copy}/deduction_anomalies/fiscal_quarter={stale}")
    os.rename(f"{copy}/retailer_performance", f"{copy}/_gone")
    for folder, _, files in os.walk(f"{copy}/warehouse_otif"):
        for file in files:
            with open(os.path.join(folder, file), "wb") as f:
                f.write(b"damaged for the test")
    got = {k: s for k, s in statuses(spark, copy).items() if s != "ok"}
    missing = {(m, q): "missing" for m in ("retailer_performance", "warehouse_otif") for q in quarters}
    assert got == missing | {("executive_kpis", lost): "missing", ("reason_code_trends", doubled): "differs",
                             ("deduction_anomalies", stale): "differs"}


def test_marts_are_computed_from_totals_and_a_refresh_reads_one_quarter(spark, store, capsys):
    inputs = Inputs(spark, data_dir("odd"))
    stored = {n: spark.read.parquet(f"{store}/_totals/{n}").drop("part") for n in ("claims", "shipments")}
    for name, plan in build.mart_plans(inputs, stored).items():
        if name != "reason_code_trends":  # reads its own sorted rows
            assert not [f for f in plan().inputFiles() if "deductions" in f or "shipments.parquet" in f]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    for df in build._fact_totals(inputs, "FY2024Q1").values():
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        assert plan.count("FileScan") == 1 and "EqualTo(fiscal_quarter,FY2024Q1)" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_refresh_after_late_claims_equals_a_rebuild(spark, store):
    base, late, quarter = data_dir("odd"), tempfile.mkdtemp(prefix="raw-late-"), "FY2024Q1"
    for t in build.BUILD_TABLES:
        if t != "deductions":
            shutil.copy(f"{base}/{t}.parquet", f"{late}/{t}.parquet")
    claims = spark.read.parquet(f"{base}/deductions.parquet")
    more = claims.where(F.col("fiscal_quarter") == quarter).limit(30).withColumn("deduction_id", F.concat(F.lit("late-"), "deduction_id"))
    claims.unionAll(more).write.parquet(f"{late}/deductions.parquet")
    copy, whole = (tempfile.mkdtemp(prefix="mart-store-") for _ in range(2))
    shutil.copytree(store, copy, dirs_exist_ok=True)
    build.refresh_quarter_partition(spark, late, copy, quarter).collect()
    build.build_marts(spark, late, whole, partition_by_quarter=True).collect()
    for name in build.MART_NAMES:
        a, b = (rows(read_result(spark, f"{s}/{name}").where(F.col("fiscal_quarter") == quarter).toPandas()) for s in (copy, whole))
        assert a == b and a
    assert statuses(spark, store) == {k: "ok" for k in statuses(spark, store)}


def test_dashboard_files(spark):
    out = tempfile.mkdtemp(prefix="dashboard-")
    for _ in range(2):  # the second run replaces the files of the first
        got = {r.file: (r.row_count, r.claims) for r in dashboard.export_dashboard_files(spark, data_dir("odd"), out).collect()}
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == sorted(dashboard.FILES.values()) == sorted(got)
    inputs = Inputs(spark, data_dir("odd"))
    plans = build.mart_plans(inputs, {"claims": inputs.deductions, "shipments": inputs.shipments})
    for mart, file in dashboard.FILES.items():
        want = plans[mart]().toPandas()
        read = pd.read_csv(f"{out}/{file}", keep_default_na=False, na_values=[""])
        assert list(read.columns) == list(want.columns) and got[file] == (len(want), want[build.CLAIM_COLUMNS[mart][0]].sum())
        order = ["fiscal_quarter", build.CLAIM_COLUMNS[mart][1]]
        if mart != "deduction_anomalies":
            assert read[order].equals(read[order].sort_values(order, ascending=[True, False], kind="stable"))
        assert rows(read.astype({c: want[c].dtype for c in want if want[c].dtype != object})) == rows(want)


def test_text_survives_the_csv_file(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/one.csv"
    texts = ['a,b', 'say "hi"', "two\nlines", "é ü", " outer ", "back\\slash", None, '"', "'"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string").orderBy("n")
    dashboard.write_csv_file(df, path)
    assert [r.t for r in dashboard.read_csv_file(spark, path).collect()] == texts
    assert pd.read_csv(path)["t"].fillna("-").tolist() == [t or "-" for t in texts]
